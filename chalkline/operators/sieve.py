"""Bitmap pre-filters that avoid shuffling rows a join or aggregation cannot affect.

The bitmap is a Bloom filter with a single hash function. Its size is bounded, so it can always be broadcast.
A row whose bit is unset matches none of the keys; the remaining rows are candidates for the exact operation.
Adding keys only raises the false positive rate, and hash collisions never change the final result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

WORDS = 1 << 20
"""The bitmap size in 64-bit words."""


class BitmapSplit(NamedTuple):
    """Rows split into possible matches and definite non-matches. Rows with the same key stay together."""

    possible: DataFrame
    others: DataFrame


def split_by_key_bitmap(rows: DataFrame, keys_df: DataFrame) -> BitmapSplit:
    """Split ``rows``, without shuffling them, by whether they may have a null-safe match in ``keys_df``."""
    # Cast to matching types, because equal numbers of different types hash differently.
    cast_keys = (
        col(name).try_cast(rows.schema[name].dataType) for name in keys_df.columns
    )
    return _split_by_hashes(
        rows, keys_df.columns, keys_df.select(xxhash64(*cast_keys).alias("_hash"))
    )


def split_possible_duplicates(rows: DataFrame, key: Sequence[str]) -> BitmapSplit:
    """Split ``rows`` by whether their key may be duplicated. Costs an extra scan but shuffles only hashes."""
    hash_counts = rows.groupBy(xxhash64(*key).alias("_hash")).count()
    return _split_by_hashes(rows, key, hash_counts.filter("count > 1"))


def build_hash_bitmap(hashes_df: DataFrame, hash_col: str) -> DataFrame:
    """Build a sparse bitmap of ``_bits`` per ``_word``. Each hash sets bit ``hash mod (64 * WORDS)``."""
    word_index, mask = _place(col(hash_col))
    return hashes_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def _place(hash_value: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask for a hash."""
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(hash_value, lit(64)).cast("int")
    )
    return pmod(shiftright(hash_value, 6), lit(WORDS)), mask


def _split_by_hashes(
    rows: DataFrame, key: Sequence[str], hashes_df: DataFrame
) -> BitmapSplit:
    word_index, mask = _place(xxhash64(*key))
    joined_df = rows.join(
        broadcast(build_hash_bitmap(hashes_df, "_hash")),
        word_index == col("_word"),
        "left",
    )
    is_set = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    return BitmapSplit(
        *(
            joined_df.filter(condition).drop("_word", "_bits")
            for condition in (is_set, ~is_set)
        )
    )
