"""Load the manually maintained CSV lookup tables."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from chalkline.concurrency import run_concurrently
from chalkline.operators.frames import union_all
from chalkline.sources.inputs import require_columns
from chalkline.sources.schemas import LOOKUPS
from chalkline.sources.store import StoredTable

_LOG = logging.getLogger(__name__)

# CSV options for spreadsheet exports. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A contact may be excluded twice, and a question may have several correct answers. In any other
# lookup, a duplicate key would cause join fan-out or make the rule order ambiguous.
_LOOKUPS_ALLOWING_DUPLICATES = ("excluded_contacts", "answer_key")

_LABEL_COLUMNS = {
    "cadre_map": "cadre",
    "excluded_contacts": "reason",
    "mini_module_map": "lesson_title",
}


class LoadedLookup(NamedTuple):
    """A stored lookup table with its null and duplicate key counts. The key is the first column."""

    rows: DataFrame
    null_keys: int
    repeated_keys: int


def read_lookup(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """Read ``<name>.csv`` with its declared schema, so an ID like ``007`` remains a string.

    Columns may appear in any order. Empty strings are read as null. A missing column or a malformed row
    fails the read.
    """
    path = f"{csv_dir}/{name}.csv"
    schema = LOOKUPS[name]
    header = spark.read.options(**CSV_DIALECT).csv(path).columns
    require_columns(name, header)
    fields = [
        schema[c] if c in schema.names else StructField(c, StringType()) for c in header
    ]
    reader = spark.read.schema(StructType(fields)).options(**CSV_DIALECT)
    return reader.csv(path, mode="FAILFAST", enforceSchema=False).select(*schema.names)


def load_lookups(
    spark: SparkSession, csv_dir: str, input_dir: str, names: Sequence[str]
) -> dict[str, LoadedLookup]:
    """Overwrite each lookup's input table from its CSV file, and report null and duplicate keys."""

    def load_lookup(name: str) -> LoadedLookup:
        df = StoredTable(spark, f"{input_dir}/{name}").replace(
            read_lookup(spark, csv_dir, name)
        )
        key_counts = df.groupBy(col(df.columns[0]).alias("key")).count()
        null_count, duplicate_count = key_counts.selectExpr(
            "coalesce(sum(count) FILTER (WHERE key IS NULL), 0)",
            "count_if(key IS NOT NULL AND count > 1)",
        ).first()
        result = LoadedLookup(
            df,
            null_count,
            0 if name in _LOOKUPS_ALLOWING_DUPLICATES else duplicate_count,
        )
        if result.null_keys or result.repeated_keys:
            _LOG.warning("%s has %d null and %d repeated keys", name, *result[1:])
        return result

    return run_concurrently(spark, load_lookup, names)


def list_entries(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Union the lookups that have a label column into one DataFrame for manual review."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS lookup_name",
            f"{df.columns[0]} AS lookup_key",
            f"{_LABEL_COLUMNS[name]} AS label",
            *(column for column in df.columns[1:] if column != _LABEL_COLUMNS[name]),
        )
        for name, df in lookups.items()
        if name in _LABEL_COLUMNS
    )
