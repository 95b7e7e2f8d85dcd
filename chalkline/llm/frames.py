"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from chalkline.checkpoints import CODEC, checkpoint_df, new_checkpoint_path
from chalkline.operators.frames import join_skew_safe
from chalkline.operators.sieve import split_by_key_bitmap

# Broadcast row limit. With a few long columns per row, the hash table stays below 200 MB.
BROADCAST_KEYS = 2_000_000

_SETTINGS_LOCK = Lock()


def limit_arrow_batch_size(rows: DataFrame) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    With Spark's default, batches of long documents can be so large that a few workers exhaust executor memory.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf = rows.sparkSession.conf
    if conf.get(conf_key, None) is None:
        conf.set(conf_key, 4 << 20)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return a single-use DataFrame whose shuffle files are deleted as soon as its action finishes.

    Otherwise the files would accumulate on executor disks until garbage collection triggers cleanup.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return rows.select("*")


def materialize_sequentially(
    dfs: Sequence[DataFrame], label: str, scratch_dir: str | None = None
) -> DataFrame:
    """Append DataFrames to one table in shared storage, deleting shuffle files after each write.

    If given, ``scratch_dir`` holds one table per ``label``, readable only while that directory exists.
    """
    spark = dfs[0].sparkSession
    path = (
        f"{scratch_dir}/{label}" if scratch_dir else new_checkpoint_path(spark, label)
    )
    with _shuffle_cleanup_enabled(spark):
        for df in dfs:
            df.write.option("parquet.block.size", 16 << 20).parquet(
                path, "append", compression=CODEC
            )
    return spark.read.schema(dfs[0].schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, True)
        try:
            yield
        finally:
            spark.conf.set(conf_key, previous_value)


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast checkpointed keys if their row count is within the limit; otherwise leave the join to shuffle."""
    return broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df


def prefiltered_join(
    rows: DataFrame, keys_df: DataFrame, join_key: str, how: Literal["inner", "anti"]
) -> DataFrame:
    """Join large rows to checkpointed keys while minimizing the shuffle of unmatched rows.

    Small key sets are broadcast. For larger ones, a broadcast bitmap filter selects the rows to join.
    """
    if keys_df.count() <= BROADCAST_KEYS:
        return rows.join(broadcast(keys_df), join_key, how)
    candidates_df, unmatched_df = split_by_key_bitmap(rows, keys_df.select(join_key))
    joined_df = candidates_df.join(keys_df, join_key, how)
    return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df


def compute_split_counts(df: DataFrame, target_size: int, name: str) -> DataFrame:
    """Compute the number of splits per ``cell`` so that each has a total ``size`` of about ``target_size``."""
    return df.groupBy("cell").agg(
        least(ceil(F.sum("size") / target_size), count("*")).alias(name)
    )


def split_into_tiles(
    queries_df: DataFrame, candidates_df: DataFrame, target_size: int
) -> DataFrame:
    """Split cells into bounded tiles so that each query-candidate pair in a cell shares exactly one tile.

    Both inputs have the columns ``cell``, ``id`` and ``size``. A tile is keyed by ``(cell, band, part)`` and
    holds a total size of about ``target_size`` from each side, which spreads a skewed cell over many tasks.
    """
    splits_df = compute_split_counts(queries_df, target_size, "bands").join(
        compute_split_counts(candidates_df, target_size, "parts"), "cell"
    )
    splits_df = broadcast_if_small(checkpoint_df(splits_df))

    def assign_tiles(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        return (
            join_skew_safe(df, splits_df, "cell", how="inner")
            .withColumn(salt_column, pmod(xxhash64("id"), f"{salt_column}s"))
            .withColumn(
                replica_column, explode(expr(f"sequence(0, {replica_column}s - 1)"))
            )
            .withColumn("is_seeker", lit(salt_column == "band"))
            .drop("bands", "parts")
        )

    return assign_tiles(queries_df, "band", "part").unionByName(
        assign_tiles(candidates_df, "part", "band")
    )
