"""Date-dependent jobs pinned to a fixed build date for 2026 year-end reporting.

By default the calendar ends at the latest sync, so results change as new data arrives. These variants pin
the build date to the year-end closing date so that the annual report figures are reproducible.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from chalkline.jobs import builds, checks, identity, reports, tables
from chalkline.settings import DEFAULTS, Settings

CLOSING_DATE = date(2027, 1, 5)


def _with_closing_date(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(job)
    def wrapper(
        spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
    ) -> DataFrame:
        return job(spark, input_dir, replace(settings, build_date=CLOSING_DATE))

    return wrapper


warehouse_build = _with_closing_date(builds.warehouse_build)
gated_build = _with_closing_date(builds.gated_build)
data_test_suite = _with_closing_date(builds.data_test_suite)
check_required_columns = _with_closing_date(builds.check_required_columns)
kpis_daily_mart = _with_closing_date(builds.kpis_daily_mart)
daily_kpis = _with_closing_date(tables.daily_kpis)
go_live_daily_kpis = _with_closing_date(tables.go_live_daily_kpis)
module_completion = _with_closing_date(tables.module_completion)
go_live_module_completion = _with_closing_date(tables.go_live_module_completion)
lesson_completion_curve = _with_closing_date(tables.lesson_completion_curve)
enrollment_curve_by_county = _with_closing_date(reports.enrollment_curve_by_county)
approx_active_learners = _with_closing_date(reports.approx_active_learners)
check_orphan_references = _with_closing_date(checks.check_orphan_references)
registry_flags = _with_closing_date(identity.registry_flags)
registry_provenance = _with_closing_date(identity.registry_provenance)
