"""Helpers to collect DataFrames as Python values and compare them with their SQL definitions."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from chalkline.definitions import get_definition_sql


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return round(value, 8) if isinstance(value, float) else value


def values(df, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    normalized_rows = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_by_key(df, key, *columns) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = values(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def run_sql(sql: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def assert_equals_sql(df, sql: str, input_dir: str) -> None:
    columns, rows = run_sql(sql, input_dir)
    assert df.columns == columns
    actual = Counter(values(df))
    expected = Counter(rows)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert not missing and not extra, f"missing {missing[:3]}, unexpected {extra[:3]}"


def assert_matches_sql_definition(df, name: str, input_dir: str) -> None:
    assert_equals_sql(df, get_definition_sql(name), input_dir)


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
