"""Define and run data quality checks on the warehouse tables."""

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull

from chalkline.concurrency import run_concurrently
from chalkline.errors import MissingTableError
from chalkline.models.messages import INBOUND, OUTBOUND
from chalkline.operators.sieve import split_possible_duplicates
from chalkline.plans.catalog import TABLES
from chalkline.plans.programme import Programme
from chalkline.quality import assertions, checks

_LOG = logging.getLogger(__name__)

ERROR, WARN, PASS = "error", "warn", "pass"

RESULT_SCHEMA = "table_name string, check_name string, severity string, failures long, outcome string"


class Check(NamedTuple):
    """A data quality check. ``offenders`` takes the stored table and its programme and returns the failing rows."""

    table: str
    name: str
    offenders: Callable[[DataFrame, Programme], DataFrame]
    severity: str = ERROR


class CheckResult(NamedTuple):
    """The result of a check. ``failures`` is ``None`` if the check could not run, which counts as an error."""

    table_name: str
    check_name: str
    severity: str
    failures: int | None
    outcome: str


def _not_null(table_name: str, column: str, check_name: str | None = None) -> Check:
    check_name = check_name or f"{column}_not_null"
    return Check(
        table_name, check_name, lambda df, _: assertions.find_null_rows(df, column)
    )


def _unique_key_check(table_name: str, column: str) -> Check:
    def find_duplicate_keys(df: DataFrame, _: Programme) -> DataFrame:
        return assertions.find_duplicate_values(
            split_possible_duplicates(df, [column]).possible, column
        )

    return Check(table_name, "key_unique", find_duplicate_keys)


def _find_unknown_directions(events: DataFrame, _: Programme) -> DataFrame:
    return assertions.find_unaccepted_values(events, "direction", (INBOUND, OUTBOUND))


def _find_unknown_modules(answers: DataFrame, programme: Programme) -> DataFrame:
    lesson_map = programme.input("mini_module_map")
    return assertions.find_orphan_values(
        answers, "module_name", lesson_map, "module_name"
    )


def _find_lost_timestamps(events: DataFrame, programme: Programme) -> DataFrame:
    return checks.find_lost_timestamps(_stored(programme, "latest_messages"), events)


def _find_late_replies(sessions: DataFrame, programme: Programme) -> DataFrame:
    return checks.find_late_replies(sessions, programme.settings.reply_window_seconds)


CHECKS = (
    *(_not_null(table.name, table.key, "key_not_null") for table in TABLES.values()),
    *(_unique_key_check(table.name, table.key) for table in TABLES.values()),
    _not_null("message_events", "event_ts"),
    _not_null("message_daily_fact", "day"),
    _not_null("enrollment_fact", "enroll_day"),
    Check("message_events", "direction_accepted", _find_unknown_directions),
    Check("message_events", "timestamp_parses", _find_lost_timestamps),
    Check("module_responses", "module_name_accepted", _find_unknown_modules),
    Check(
        "reply_sessions",
        "latency_non_negative",
        lambda df, _: checks.find_negative_latencies(df),
    ),
    Check("reply_sessions", "latency_within_window", _find_late_replies, WARN),
    Check(
        "reply_sessions",
        "unmatched_inbound",
        lambda df, _: checks.unmatched_inbound(df),
        WARN,
    ),
)


def _stored(programme: Programme, table_name: str) -> DataFrame:
    published_df = programme.stored(table_name)
    return (
        TABLES[table_name].stored_in(programme.warehouse).read()
        if published_df is None
        else published_df
    )


def run_checks(programme: Programme, table_names: Iterable[str]) -> list[CheckResult]:
    """Run all checks on the given stored tables without stopping at failed checks. Nothing is written."""

    def run_check(check: Check) -> CheckResult:
        try:
            failure_count = check.offenders(
                _stored(programme, check.table), programme
            ).count()
        except (MissingTableError, AnalysisException) as exc:
            _LOG.error("%s of %s could not be run: %s", check.name, check.table, exc)
            return CheckResult(check.table, check.name, check.severity, None, ERROR)
        outcome = check.severity if failure_count else PASS
        return CheckResult(
            check.table, check.name, check.severity, failure_count, outcome
        )

    selected_checks = [
        check
        for table_name in table_names
        for check in CHECKS
        if check.table == table_name
    ]
    return list(run_concurrently(programme.spark, run_check, selected_checks).values())


COLUMN_RESULT_SCHEMA = (
    "table_name string, column_name string, check_name string,"
    " rows_checked long, failures long, outcome string"
)

# Columns, in addition to each table's primary key, that reports and joins rely on.
REQUIRED_COLUMNS = {
    "message_events": ("event_ts",),
    "module_responses": ("module_name",),
    "lesson_completion": ("contact_id",),
    "dim_learner": ("contact_id",),
    "daily_kpis": ("day",),
    "kpis_daily_mart": ("day",),
    "message_daily_fact": ("day",),
    "module_completion": ("day", "module_name"),
    "lesson_completion_curve": ("day", "module_name", "mini_module"),
    "session_latency": ("day", "latency_seconds"),
    "module_progression": ("module_name", "lessons_completed"),
    "contact_module_progress": ("contact_id", "module_name"),
    "learner_lesson_completion": ("contact_id", "module_name"),
    "enrollment_fact": ("contact_id", "enroll_day"),
    "cadre_map": ("cadre_raw",),
    "excluded_contacts": ("contact_id",),
    "mini_module_map": ("mini_module",),
}
UNIQUE_COLUMNS = {
    "daily_kpis": "day",
    "kpis_daily_mart": "day",
    "dim_learner": "contact_id",
    "enrollment_fact": "contact_id",
    "cadre_map": "cadre_raw",
    "mini_module_map": "mini_module",
}


def run_column_checks(programme: Programme) -> list[tuple]:
    """Run not-null and uniqueness checks on the stored and lookup tables without stopping at failed checks."""

    def run_check(check: tuple[str, str, str]) -> tuple:
        table_name, column, check_name = check
        try:
            df = (
                _stored(programme, table_name)
                if table_name in TABLES
                else programme.input(table_name)
            )
            row_count, failure_count = df.agg(
                count("*"), count_if(isnull(column))
            ).first()
            if check_name == "unique":
                failure_count = assertions.find_duplicate_values(df, column).count()
        except (MissingTableError, AnalysisException) as exc:
            _LOG.error(
                "%s of %s.%s could not be run: %s", check_name, table_name, column, exc
            )
            return *check, None, None, ERROR
        return *check, row_count, failure_count, ERROR if failure_count else PASS

    column_checks = [
        (table_name, column, "not_null")
        for table_name, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    column_checks += [
        (table_name, column, "unique") for table_name, column in UNIQUE_COLUMNS.items()
    ]
    return list(run_concurrently(programme.spark, run_check, column_checks).values())
