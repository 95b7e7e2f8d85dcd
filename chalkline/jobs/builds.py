"""Jobs that build, test or refresh multiple warehouse tables in one run."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.models.staging import CONTACT_VERSION_ORDER
from chalkline.operators.frames import create_run_summary
from chalkline.plans import build, data_tests, incremental, sync
from chalkline.plans.catalog import CHAT_TABLES
from chalkline.plans.programme import Programme
from chalkline.settings import DEFAULTS, Settings


def warehouse_build(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild all 26 chat tables from the raw exports and return their row counts."""
    return build.build_warehouse(Programme(spark, input_dir, settings))


def gated_build(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the tables, blocking data that fails an error-level check from reaching downstream tables."""
    return build.build_with_quality_gates(Programme(spark, input_dir, settings))


def data_test_suite(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all data tests against the warehouse, or against a temporary build if none is configured."""
    data = Programme(spark, input_dir, settings)
    if settings.warehouse_dir is None:
        build.publish_all(data, CHAT_TABLES)
    return create_run_summary(
        spark, data_tests.run_checks(data, CHAT_TABLES), data_tests.RESULT_SCHEMA
    )


def check_required_columns(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate non-key columns in the warehouse, or in a temporary build if none is configured."""
    data = Programme(spark, input_dir, settings)
    if settings.warehouse_dir is None:
        build.publish_all(data, CHAT_TABLES)
    return create_run_summary(
        spark, data_tests.run_column_checks(data), data_tests.COLUMN_RESULT_SCHEMA
    )


def kpis_daily_mart(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the daily KPIs and their dashboard mart from stored upstream tables, and return the mart."""
    data = Programme(spark, input_dir, settings)
    return build.refresh_with_downstream(data, "daily_kpis")["kpis_daily_mart"]


def identity_linkage_build(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the phone registry, identity links and current phone numbers, and report their coverage."""
    return build.build_linkage(Programme(spark, input_dir, settings))


def keyed_upsert(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the contacts feed into ``latest_contacts`` in monthly batches and return a summary per batch."""
    data = Programme(spark, input_dir, settings)
    table = data.warehouse.latest("latest_contacts", ["id"], CONTACT_VERSION_ORDER)
    return sync.merge_by_month(table, data.input("contacts"))


def refresh_message_fact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally refresh the daily message fact table from newly synced rows and return the changes."""
    return incremental.refresh_message_fact(Programme(spark, input_dir, settings))
