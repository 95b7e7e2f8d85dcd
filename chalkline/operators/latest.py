"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from chalkline.operators.sieve import split_possible_duplicates


def build_version_struct(
    columns: Sequence[str], key_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Build a struct that sorts by ``order_cols``, with the remaining non-key columns as tiebreakers.

    The ordering is total, so the latest record is deterministic regardless of partitioning or duplicates.
    """
    return struct(
        *order_cols, *(name for name in columns if name not in {*key_cols, *order_cols})
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ordered by :func:`build_version_struct`. Nulls sort lowest.

    Uses an aggregation rather than a ranking window: partial aggregation removes duplicates before the
    shuffle, so even a hot key shuffles only one row per task. Also works on streaming DataFrames.
    """
    columns = df.columns
    latest_df = df.groupBy(*key_cols).agg(
        F.max(build_version_struct(columns, key_cols, order_cols)).alias("_winner")
    )
    return latest_df.selectExpr(
        *(f"`{c}`" if c in key_cols else f"_winner.`{c}`" for c in columns)
    )


def deduplicate_repeated_keys(
    df: DataFrame, key_col: str, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate``, which keeps one row per key, shuffling only rows whose key may be duplicated.

    Intended for writing full rows with large payloads, which are cheaper to rescan than to shuffle.
    """
    possible_duplicates_df, unique_df = split_possible_duplicates(df, [key_col])
    return deduplicate(possible_duplicates_df).unionByName(unique_df)
