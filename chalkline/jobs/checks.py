"""One job per data quality check or audit. Checks return failing rows, so an empty result is a pass."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.identity.registry import CAPTURE_CODES
from chalkline.models.messages import INBOUND, OUTBOUND, STATUS_RANKS
from chalkline.operators.frames import union_all
from chalkline.plans.programme import Programme
from chalkline.quality import audits, checks
from chalkline.quality.assertions import (
    find_null_rows,
    find_orphan_values,
    find_duplicate_values,
    find_unaccepted_values,
)
from chalkline.settings import DEFAULTS, Settings
from chalkline.sources.schemas import FEED_KEYS, FEEDS


def check_not_null(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List rows in built tables that have a null key or required column."""
    data = Programme(spark, input_dir, settings)
    key_columns = {
        "latest_contacts": "id",
        "latest_messages": "id",
        "latest_statuses": "row_hash",
        "latest_packages": "id",
        "latest_response_pages": "page_id",
    }
    required_columns = {
        "message_events": "event_ts",
        "message_daily_fact": "day",
        "enrollment_fact": "enroll_day",
    }
    return union_all(
        find_null_rows(getattr(data, table), column).selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "id AS row_id" if table in required_columns else "string(NULL) AS row_id",
        )
        for table, column in (key_columns | required_columns).items()
    )


def check_unique(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List duplicate keys in the raw feeds and the unnested answers."""
    data = Programme(spark, input_dir, settings)
    feeds_with_keys = {feed: (data.input(feed), key) for feed, key in FEED_KEYS.items()}
    answer_keys = data.answer_tuples.selectExpr(
        "package_id || '-' || response_row_id AS key"
    )
    return union_all(
        find_duplicate_values(df, key).selectExpr(
            f"'{table}' AS table_name", "value AS key_value", "row_count AS copies"
        )
        for table, (df, key) in (
            feeds_with_keys | {"answer_tuples": (answer_keys, "key")}
        ).items()
    )


def check_accepted_values(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List directions, modules, delivery statuses and capture codes outside their accepted values."""
    data = Programme(spark, input_dir, settings)
    captures = data.input("phone_captures")
    lesson_map = data.input("mini_module_map")
    violations = {
        ("message_events", "direction"): find_unaccepted_values(
            data.phone_messages, "direction", (INBOUND, OUTBOUND)
        ),
        ("module_responses", "module_name"): find_orphan_values(
            data.module_questions, "module_name", lesson_map, "module_name"
        ),
        ("latest_statuses", "status"): find_unaccepted_values(
            data.status_steps, "status", (*STATUS_RANKS, "failed")
        ),
    }
    for column, codes in CAPTURE_CODES.items():
        violations["phone_captures", column] = find_unaccepted_values(
            captures, column, codes
        )
    return union_all(
        invalid_values.selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "value AS bad_value",
            "row_count",
        )
        for (table, column), invalid_values in violations.items()
    )


def check_orphan_references(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find foreign keys missing from their parent table, which dashboard filters would silently drop."""
    data = Programme(spark, input_dir, settings)
    data.share("answered_questions")
    learner_reference = (data.contact_phones, "contact_id")
    relations = {
        "enrollment_learner": (
            data.enrollment_beside_lessons,
            "contact_id",
            *learner_reference,
        ),
        "exclusion_learner": (
            data.input("excluded_contacts"),
            "contact_id",
            *learner_reference,
        ),
        "answer_package": (
            data.answered_questions,
            "package_id",
            data.latest_packages,
            "id",
        ),
        "status_message": (
            data.message_status,
            "message_id",
            data.phone_messages,
            "message_id",
        ),
        "lesson_map": (
            data.lesson_completion,
            "mini_module",
            data.input("mini_module_map"),
            "mini_module",
        ),
        "message_day": (data.message_daily_fact, "day", data.dim_date, "date_day"),
    }
    return union_all(
        find_orphan_values(*check_args).selectExpr(
            f"'{relation}' AS relation",
            "string(value) AS missing_value",
            "row_count AS child_rows",
        )
        for relation, check_args in relations.items()
    )


def check_negative_latency(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List sessions whose reply precedes the inbound message."""
    return checks.find_negative_latencies(
        Programme(spark, input_dir, settings).reply_sessions
    )


def check_late_replies(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List replies sent after the reply window, which are excluded from latency metrics."""
    data = Programme(spark, input_dir, settings)
    return checks.find_late_replies(data.reply_sessions, settings.reply_window_seconds)


def check_unmatched_inbound(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List inbound messages that never received a reply."""
    return checks.unmatched_inbound(
        Programme(spark, input_dir, settings).reply_sessions
    )


def check_timestamp_parse(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List messages whose raw timestamp cannot be parsed, to catch upstream type drift."""
    return checks.find_unparseable_timestamps(
        Programme(spark, input_dir, settings).untimed_messages
    )


def check_published_identifiers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find learners whose own phone number or name has leaked into a published free-text column."""
    data = Programme(spark, input_dir, settings)
    return checks.find_leaked_identifiers(data.learner_places, data.plain_profiles)


def reconcile_totals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile monthly outbound counts against the chat provider's priced message counts."""
    data = Programme(spark, input_dir, settings)
    control_totals = audits.count_priced_messages(
        data.status_prices, settings.time_zone
    )
    return audits.reconcile_totals(data.phone_messages, control_totals)


def sync_repull_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure duplication in each day's syncs and flag days with a full historical resync."""
    data = Programme(spark, input_dir, settings)
    return audits.sync_repull_audit(
        {feed: data.input(feed) for feed in FEEDS}, settings.time_zone
    )


def unclassified_flow_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List flows whose answers map to no lesson, with reason and volume, to help fix classification rules."""
    data = Programme(spark, input_dir, settings)
    return audits.unclassified_flow_audit(
        data.answer_activity, data.package_classification
    )


def unmapped_cadres(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List raw job titles that have no label in the cadre map, with their contact counts."""
    data = Programme(spark, input_dir, settings)
    return audits.unmapped_cadres(data.contact_details, data.input("cadre_map"))


def question_catalog_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List lesson flow questions that are required but undeclared, or declared but never answered."""
    data = Programme(spark, input_dir, settings)
    return audits.question_catalog_audit(
        data.module_questions, data.latest_packages, data.package_labels
    )
