"""Generic column-level data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull


def _count_values(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value. Filtering nulls after aggregation lets checks share the table's plan."""
    counts = df.groupBy(col(column).alias("value")).agg(
        count(column).alias("row_count")
    )
    return counts.filter("row_count > 0")


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null. Empty strings are not treated as null."""
    return df.filter(isnull(column))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``value`` that occurs more than once, with its ``row_count``."""
    return _count_values(df, column).filter("row_count > 1")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return each non-null ``value`` that has no exact match in ``accepted_values``, with its ``row_count``."""
    return _count_values(df.filter(~col(column).isin(*accepted_values)), column)


def find_orphan_values(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null ``value`` missing from the parent column, with its ``row_count``.

    Values are aggregated before the join to avoid skew from hot keys.
    """
    parent_keys = parent_df.select(col(parent_column).alias("value"))
    return _count_values(df, column).join(parent_keys, "value", "anti")
