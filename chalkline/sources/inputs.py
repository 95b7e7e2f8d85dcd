"""Read input tables from a directory without modifying it."""

from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from chalkline.errors import MissingTableError, SchemaError
from chalkline.operators.frames import union_all
from chalkline.sources import files
from chalkline.sources.schemas import INPUTS
from chalkline.sources.store import StoredTable


def require_columns(table: str, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` if a declared column is missing, since Spark would silently read it as null."""
    present = set(columns)
    missing = [name for name in INPUTS[table].names if name not in present]
    if missing:
        raise SchemaError(
            f"input table {table} lacks the columns: {', '.join(missing)}"
        )


def build_cast_sql(column: str, source_type: str, target_type: str) -> str:
    """Build a SQL expression that casts a column to ``target_type``, yielding null if the cast fails."""
    # Cast floats through decimal to avoid scientific notation in the resulting string.
    is_float_to_string = source_type in ("float", "double") and target_type == "string"
    value_sql = (
        f"try_cast(`{column}` AS decimal(38, 9))"
        if is_float_to_string
        else f"`{column}`"
    )
    return f"try_cast({value_sql} AS {target_type})"


def conform_to_schema(
    table: str, df: DataFrame, optional_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the declared columns and cast them to their declared types, e.g. a numeric ID to string."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in INPUTS[table]}
    expected |= {name: actual[name] for name in optional_columns if name in actual}
    require_columns(table, actual)
    if list(actual.items()) == list(expected.items()):
        return df
    return df.selectExpr(
        *(
            f"{build_cast_sql(c, actual[c], dtype)} AS `{c}`"
            for c, dtype in expected.items()
        )
    )


def read_schema_versions(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read a Parquet table as one DataFrame per group of consecutive files with compatible schemas.

    Schema merging compares file footers on the executors. Types change at a point in time, so on a
    conflict, bisecting the files by modification time finds the groups in a few steps.
    """

    def try_read_merged(*paths: str) -> DataFrame | None:
        try:
            return spark.read.parquet(*paths, mergeSchema=True)
        except (Py4JJavaError, PySparkException) as exc:
            if "CANNOT_MERGE" not in str(exc):
                raise
            return None

    def bisect_and_read(paths: list[str]) -> list[DataFrame]:
        dfs = []
        for half in (paths[: len(paths) // 2], paths[len(paths) // 2 :]):
            df = try_read_merged(*half)
            dfs += bisect_and_read(half) if df is None else [df]
        return dfs

    if (merged_df := try_read_merged(path)) is not None:
        return [merged_df]
    files_df = (
        spark.read.format("binaryFile").load(path).select("modificationTime", "path")
    )
    return bisect_and_read([file.path for file in sorted(files_df.collect())])


def read_input(
    spark: SparkSession,
    input_dir: str,
    table: str,
    optional_columns: Sequence[str] = (),
) -> DataFrame:
    """Read ``<table>.parquet`` with its declared schema, falling back to the stored table ``<table>``.

    Column types may vary between files. Each of ``optional_columns`` is kept only if it is present in
    every schema version.
    """
    path = f"{input_dir}/{table}.parquet"
    if files.exists(spark, path):
        dfs = read_schema_versions(spark, path)
        common_columns = [
            name for name in optional_columns if all(name in df.columns for df in dfs)
        ]
        return union_all(conform_to_schema(table, df, common_columns) for df in dfs)
    stored_table = StoredTable(spark, f"{input_dir}/{table}")
    if not stored_table.exists():
        raise MissingTableError(f"input table {table} is not in {input_dir}")
    return conform_to_schema(table, stored_table.read(), optional_columns)
