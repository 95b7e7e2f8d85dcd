"""Ingest the chat platform's export files and read exports with column type drift."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from chalkline.checkpoints import CODEC
from chalkline.concurrency import run_concurrently
from chalkline.functions.times import parse_epoch, is_epoch_millis, local_month_start
from chalkline.operators.frames import union_all
from chalkline.sources.inputs import build_cast_sql, read_schema_versions
from chalkline.sources.schemas import FEEDS

# The platform exports these two columns under names that are SQL reserved words.
_EXPORT_COLUMN_ALIASES = {"to_phone": "to", "from_phone": "from"}

LANDING_COLUMNS = ("event_ts", "event_month")
"""Columns added at ingestion to feeds with an epoch timestamp, so a sync can skip files before its cursor."""

_LONG_AGO = date(2000, 1, 1)
_FAR_AHEAD = date(9999, 12, 1)


def with_landing_columns(df: DataFrame) -> DataFrame:
    """Add the parsed ``event_ts`` and the ``event_month`` partition column.

    ``event_month`` is never earlier than the event's actual month. Very old events share one sentinel month
    and events after their extraction month share another, so outliers add at most two partitions.
    """
    month = local_month_start("event_ts")
    partition_month = when(
        month > local_month_start("extracted_at"), _FAR_AHEAD
    ).otherwise(greatest(month, lit(_LONG_AGO)))
    return df.withColumn("event_ts", parse_epoch(col("timestamp"))).withColumn(
        "event_month", partition_month
    )


def _read_export_stream(
    spark: SparkSession, folder: str, feed_schema: StructType
) -> DataFrame:
    """Stream a directory of JSON Lines files, accepting either name for an aliased column."""
    aliases = {
        name: alias
        for name, alias in _EXPORT_COLUMN_ALIASES.items()
        if name in feed_schema.names
    }
    read_schema = StructType(
        [*feed_schema, *(StructField(c, StringType()) for c in aliases.values())]
    )
    raw_df = spark.readStream.schema(read_schema).json(folder, mode="FAILFAST")
    return raw_df.select(
        *(
            coalesce(c, aliases[c]).alias(c) if c in aliases else c
            for c in feed_schema.names
        )
    )


def land_exports(
    spark: SparkSession,
    export_dir: str,
    input_dir: str,
    feeds: Sequence[str] = tuple(FEEDS),
) -> dict[str, DataFrame]:
    """Append new JSON Lines files from ``<export_dir>/<feed>`` to each feed's raw table.

    Each feed runs as an ``availableNow`` stream whose checkpoint tracks processed files, so a file
    is loaded exactly once across reruns and restarts. Payloads are kept as strings even if malformed,
    but a line that is not a JSON object fails the load instead of producing a row of nulls.
    Files may be uncompressed or gzipped.
    """

    def ingest_feed(feed: str) -> DataFrame:
        table_path = f"{input_dir}/{feed}.parquet"
        stream_df = _read_export_stream(spark, f"{export_dir}/{feed}", FEEDS[feed])
        writer = stream_df.writeStream
        if "timestamp" in stream_df.columns:
            writer = with_landing_columns(stream_df).writeStream.partitionBy(
                "event_month"
            )
        writer.trigger(availableNow=True).start(
            table_path,
            format="parquet",
            compression=CODEC,
            checkpointLocation=f"{input_dir}/checkpoints/{feed}",
        ).awaitTermination()
        return (
            spark.read.schema(FEEDS[feed])
            .parquet(table_path)
            .select(*stream_df.columns)
        )

    return run_concurrently(spark, ingest_feed, feeds)


def _profile_columns(feed: str, df: DataFrame) -> DataFrame:
    def build_metrics_sql(name: str, dtype: str) -> str:
        empty_sql = f"count_if(`{name}` = '')"
        bytes_sql = f"coalesce(sum(octet_length(`{name}`)), 0)"
        if dtype != "string":
            empty_sql = bytes_sql = "bigint(NULL)"
        return (
            f"struct('{name}' AS column_name, count(*) AS row_count,"
            f" count_if(`{name}` IS NULL) AS null_count,"
            f" {empty_sql} AS empty_count, {bytes_sql} AS total_bytes)"
        )

    metrics = array(
        *(expr(build_metrics_sql(name, dtype)) for name, dtype in df.dtypes)
    )
    return df.agg(metrics.alias("columns")).select(
        lit(feed).alias("feed"), inline("columns")
    )


def profile_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, empty strings and bytes for every column in a single pass over each feed."""
    return union_all(_profile_columns(feed, df) for feed, df in feeds.items())


def read_drifted_epochs(
    spark: SparkSession, path: str, column: str = "timestamp"
) -> DataFrame:
    """Read a Parquet directory whose epoch column type varies between files, and report the drift.

    Casts the column to string and adds ``stored_type`` (``text``, ``decimal`` or another type name),
    ``event_ts`` and ``epoch_unit``. Unparseable values yield a null timestamp instead of failing the load.
    """

    def cast_to_string(df: DataFrame) -> DataFrame:
        dtype = df.schema[column].dataType.typeName()
        cast_sql = build_cast_sql(column, dtype, "string")
        type_label = "text" if dtype == "string" else dtype
        return df.withColumns({column: expr(cast_sql), "stored_type": lit(type_label)})

    epoch = col(column)
    unit = when(is_epoch_millis(epoch), "milliseconds").otherwise("seconds")
    return (
        union_all(cast_to_string(df) for df in read_schema_versions(spark, path))
        .withColumn("event_ts", parse_epoch(epoch))
        .withColumn("epoch_unit", when(isnotnull("event_ts"), unit))
    )
