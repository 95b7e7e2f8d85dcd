"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def find_changed_rows(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return inserted, updated and deleted keys, with non-key columns in ``old`` and ``new`` structs.

    A struct is null if the key is missing from that snapshot. Each snapshot must have one row per
    key. Both key and value comparisons are null-safe.
    """
    key_struct = struct(*key_columns).alias("_key")
    value_struct = struct(*(name for name in new_df.columns if name not in key_columns))
    return (
        old_df.select(key_struct, value_struct.alias("old"))
        .join(new_df.select(key_struct, value_struct.alias("new")), "_key", "full")
        .filter("old IS DISTINCT FROM new")
        .select("_key.*", "old", "new")
    )
