"""DataFrame helpers for unions, joins and column expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat_ws, explode, expr, grouping, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_skew_safe(
    left_df: DataFrame, right_df: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join on potentially skewed keys using null-safe equality.

    Adaptive query execution splits a skewed partition only when both sides are shuffled for the join
    itself. A plain equi-join would reuse the partitioning of an aggregated ``right_df`` and propagate
    its own downstream, leaving the hot key in one task. The null-safe comparison prevents both, as
    long as neither side comes directly from another ``join_skew_safe`` on the same keys. A plain join
    is cheaper when the keys cannot be skewed.
    """
    key_aliases = {name: f"_other_{name}" for name in join_keys}
    join_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    joined = left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def semi_join_null_safe(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all columns of ``keys_df``, using null-safe equality."""
    return join_skew_safe(df, keys_df.distinct(), *keys_df.columns, how="semi")


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    The optimiser inlines a column's expression into each downstream filter on it, which would parse a
    payload several times. Wrapping the expression in a generator acts as an optimisation barrier.
    """
    return df.withColumn(name, explode(array(expression)))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name. Empty or all-null input sums to 0."""
    return [expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]


def grouping_label(*dimensions: str) -> Column:
    """Label a cube row with its comma-separated grouping set, or ``total`` for the grand total."""
    label = concat_ws(",", *(when(grouping(name) == 0, name) for name in dimensions))
    return when(label == "", "total").otherwise(label)


def create_run_summary(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of job status rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
