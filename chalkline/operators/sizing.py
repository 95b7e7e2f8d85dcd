"""Broadcast, repartition and compaction heuristics based on input file size. None of them affects results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Thresholds are compressed file sizes; the same rows take several times as much space in memory.
BROADCAST_BYTES = 4 << 20
BYTES_PER_CORE = 16 << 20
SMALL_FILE_BYTES = 1 << 20
SMALL_PARTITION_BYTES = 16 << 10

FILES_PER_PARTITION = 4


def _estimate_size_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a scan, or a very large default if unknown."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(rows: DataFrame, source_df: DataFrame) -> DataFrame:
    """Broadcast ``rows`` if ``source_df``, whose row count is an upper bound on theirs, is small.

    Otherwise, adaptive query execution chooses the join strategy from runtime statistics.
    """
    return (
        broadcast(rows) if _estimate_size_bytes(source_df) <= BROADCAST_BYTES else rows
    )


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small table with fewer files than cores, so that expensive parsing uses every core."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _estimate_size_bytes(table) < num_cores * BYTES_PER_CORE
        and len(table.inputFiles()) < num_cores
    )
    return table.repartition(num_cores) if is_small else table


def should_compact(table: DataFrame, folders: int) -> bool:
    """Return whether a table's partitions are too small to justify a second file or have too many small files."""
    size_bytes = _estimate_size_bytes(table)
    is_small = size_bytes <= SMALL_PARTITION_BYTES * folders
    return (
        is_small
        or len(table.inputFiles())
        > FILES_PER_PARTITION * folders + size_bytes // SMALL_FILE_BYTES
    )
