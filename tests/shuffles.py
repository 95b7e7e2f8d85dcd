"""Helpers to measure shuffle volume for a DataFrame or for all of a job's writes."""

import io
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

_SHUFFLE_STAGE_PATTERN = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
_BYTES_PER_UNIT = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}


def measure_shuffles(df) -> Counter:
    """Execute the DataFrame and return the total ``rows`` and uncompressed ``bytes`` shuffled."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    metrics = Counter()
    for size, unit, row_count in re.findall(_SHUFFLE_STAGE_PATTERN, plan.getvalue()):
        metrics.update(bytes=float(size) * _BYTES_PER_UNIT[unit], rows=float(row_count))
    return metrics


@contextmanager
def shuffled_by_writes():
    """Accumulate :func:`measure_shuffles` for every DataFrame written as Parquet within the context."""
    metrics = Counter()
    original_parquet = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **kwargs) -> None:
        metrics.update(measure_shuffles(writer._df))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield metrics
