"""Publish the reporting tables to fixed paths, where a dashboard reads them as plain Parquet.

Each version is written to a staging directory and renamed into place, so readers never see a partial write.
The previous version is archived under ``_earlier``. On storage without atomic directory renames, such as
object stores, publish only while no dashboard is refreshing.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from chalkline.checkpoints import CODEC
from chalkline.concurrency import run_concurrently
from chalkline.errors import SettingsError
from chalkline.operators.frames import create_run_summary, union_all
from chalkline.plans.build import publish_all, validate_inputs
from chalkline.plans.catalog import CHAT_INPUTS, CHAT_TABLES
from chalkline.plans.programme import Programme
from chalkline.sources import files

REPORTING_TABLES = tuple(
    name for name, table in CHAT_TABLES.items() if not table.restricted
)

# Parquet readers skip files whose names start with an underscore.
_OWNERSHIP_MARKER = "_published_by_chalkline"


def publish_dashboard(programme: Programme, destination: str) -> DataFrame:
    """Publish each reporting table to ``<destination>/<name>`` and return total, added and removed row counts.

    The warehouse is rebuilt first; with ``reuse_stored``, only missing tables are built. A changed row
    counts as both removed and added. An interrupted job can safely be rerun.
    """
    spark = programme.spark
    for name in REPORTING_TABLES:
        target_path = f"{destination}/{name}"
        if files.exists(spark, target_path) and not files.exists(
            spark, f"{target_path}/{_OWNERSHIP_MARKER}"
        ):
            raise SettingsError(
                f"{target_path} holds something that this job did not publish"
            )
    if not programme.settings.reuse_stored:
        validate_inputs(programme, CHAT_INPUTS)
    publish_all(
        programme, [name for name in CHAT_TABLES if programme.stored(name) is None]
    )
    counts = run_concurrently(
        spark,
        lambda name: _publish_table(programme, name, destination),
        REPORTING_TABLES,
    )
    summary_rows = [(name, *table_counts) for name, table_counts in counts.items()]
    return create_run_summary(
        spark,
        summary_rows,
        "table_name string, row_count long, rows_added long, rows_removed long",
    )


def _publish_table(
    programme: Programme, table_name: str, destination: str
) -> tuple[int, int, int]:
    spark = programme.spark
    version_id = f"{table_name}-{uuid.uuid4().hex[:12]}"
    target_path = f"{destination}/{table_name}"
    staging_path = f"{destination}/_drafts/{version_id}"
    programme.stored(table_name).write.parquet(staging_path, compression=CODEC)
    files.create_text(spark, f"{staging_path}/{_OWNERSHIP_MARKER}", version_id)
    if not files.exists(spark, target_path):
        files.move(spark, staging_path, target_path)
        row_count = spark.read.parquet(target_path).count()
        return row_count, row_count, 0
    files.move(
        spark, target_path, archive_path := f"{destination}/_earlier/{version_id}"
    )
    files.move(spark, staging_path, target_path)
    version_dfs = (
        spark.read.parquet(path).withColumn("_is_current", lit(path == target_path))
        for path in (archive_path, target_path)
    )
    return _count_row_changes(union_all(version_dfs))


def _count_row_changes(versions_df: DataFrame) -> tuple[int, int, int]:
    """Return the current row count and the numbers of rows added and removed since the previous version."""
    counts_df = versions_df.groupBy(*versions_df.drop("_is_current").columns).agg(
        count_if("_is_current").alias("_now"),
        count_if(~col("_is_current")).alias("_before"),
    )
    measures = ("_now", "if(_before = 0, _now, 0)", "if(_now = 0, _before, 0)")
    return tuple(
        counts_df.selectExpr(
            *(f"coalesce(sum({measure}), 0)" for measure in measures)
        ).first()
    )
