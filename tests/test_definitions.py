"""Tests that every job with an exact result matches its reference SQL definition."""

from dataclasses import replace

import pytest

from chalkline.cli import JOBS
from chalkline.concurrency import run_concurrently
from chalkline.jobs.year_end import CLOSING_DATE
from chalkline.plans.catalog import TABLES
from chalkline.settings import DEFAULTS, Settings
from chalkline.sources.warehouse import Warehouse
from tests.results import assert_matches_sql_definition

_YEAR_END_SETTINGS = Settings(build_date=CLOSING_DATE)
_CALENDAR_DIMENSIONS = {"dim_date", "dim_month"}
_SQL_DEFINITION_NAMES = {
    "warehouse_build": "table_sizes",
    "gated_build": "build_outcomes",
    "data_test_suite": "data_test_results",
    "identity_linkage_build": "linkage_coverage",
    "keyed_upsert": "monthly_contact_merges",
}
_TESTED_ELSEWHERE = {
    "approx_active_learners",
    "approx_latency_percentiles",
    "clinical_assessment_report",
    "completion_risk_model",
    "delivery_failure_model",
    "probabilistic_identity_match",
    "refresh_message_fact",
}
_EXACT_MATCH_JOBS = [name for name in JOBS if name not in _TESTED_ELSEWHERE]
_WAREHOUSE_READER_JOBS = [
    name
    for name in _EXACT_MATCH_JOBS
    if name not in TABLES
    and name not in _SQL_DEFINITION_NAMES
    and not name.startswith("go_live")
]


def _run_checks_in_parallel(spark, names, check) -> dict[str, Exception | None]:
    """Run the checks concurrently (several times faster) and map each name to its exception, or None."""

    def capture_exception(name: str) -> Exception | None:
        try:
            check(name)
        except Exception as error:
            return error
        return None

    return run_concurrently(spark, capture_exception, names)


def _run_job_checks(spark, names, input_dir, settings=_YEAR_END_SETTINGS):
    def check_job(name: str) -> None:
        result = JOBS[name](
            spark, input_dir, DEFAULTS if name in _CALENDAR_DIMENSIONS else settings
        )
        if name in _TESTED_ELSEWHERE:
            result.collect()
        else:
            assert_matches_sql_definition(
                result, _SQL_DEFINITION_NAMES.get(name, name), input_dir
            )

    return _run_checks_in_parallel(spark, names, check_job)


def _raise_if_failed(error: Exception | None) -> None:
    if error is not None:
        raise error


@pytest.fixture(scope="module")
def from_odd_exports(spark, odd_dir):
    return _run_job_checks(spark, JOBS, odd_dir)


@pytest.fixture(scope="module")
def from_empty_exports(spark, empty_dir):
    return _run_job_checks(spark, JOBS, empty_dir)


@pytest.fixture(scope="module")
def from_warehouse(spark, sample_dir, tmp_path_factory):
    settings = replace(
        _YEAR_END_SETTINGS, warehouse_dir=str(tmp_path_factory.mktemp("warehouse"))
    )
    JOBS["warehouse_build"](spark, sample_dir, settings)
    JOBS["identity_linkage_build"](spark, sample_dir, settings)
    warehouse = Warehouse(spark, settings.warehouse_dir)

    def check_table(name: str) -> None:
        assert_matches_sql_definition(
            TABLES[name].stored_in(warehouse).read(), name, sample_dir
        )

    reuse_settings = replace(settings, reuse_stored=True)
    return _run_checks_in_parallel(spark, TABLES, check_table) | _run_job_checks(
        spark, _WAREHOUSE_READER_JOBS, sample_dir, reuse_settings
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_on_edge_case_exports(from_odd_exports, name):
    _raise_if_failed(from_odd_exports[name])


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_exports(from_empty_exports, name):
    _raise_if_failed(from_empty_exports[name])


@pytest.mark.parametrize("name", [*TABLES, *_WAREHOUSE_READER_JOBS])
def test_stored_table_or_downstream_job_matches_sql_definition(from_warehouse, name):
    _raise_if_failed(from_warehouse[name])
