"""Skew-safe running aggregates and as-of joins over each key's timeline.

A plain window partitioned by key would put all rows of a hot key in one task. Instead, each timeline is
split into time slices. Rows are aggregated within their slice, and only one summary row per slice passes
through the per-key window.

Placeholder timestamps, such as the Unix epoch or midnight, can be shared by any number of rows. The first
timestamp of each time bucket therefore gets its own slice, which is salted to spread it across tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    stack,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from chalkline.functions.times import SECONDS_PER_HOUR, time_bucket
from chalkline.operators.frames import union_all

_NUM_SALT_BUCKETS = 1024


class Fold(NamedTuple):
    """An aggregation over ``value``, with a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def least(cls, value: Column) -> "Fold":
        """Create an aggregation that returns the minimum non-null value."""
        return cls(value, F.min, F.least)

    @classmethod
    def greatest(cls, value: Column) -> "Fold":
        """Create an aggregation that returns the maximum non-null value."""
        return cls(value, F.max, F.greatest)

    @classmethod
    def total(cls, value: Column) -> "Fold":
        """Create an aggregation that returns the sum, or 0 if there are no values."""
        return cls(
            value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )


def compute_running_aggregates(
    df: DataFrame,
    key_col: str,
    timestamp_col: str,
    aggregations: Mapping[str, Fold],
    *,
    keep: Column,
    from_end: bool = False,
    settled: Column | None = None,
    payload: Sequence[str] = (),
    slice_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return rows matching ``keep``, with aggregates over all rows of their key at or before their timestamp.

    With ``from_end``, the aggregates cover rows at or after the timestamp. Key and timestamp must be non-null.
    Rows that satisfy ``settled`` after aggregation within their slice are final and are shuffled only once.
    ``payload`` lists columns that no aggregation or condition reads; they are set to null before the shuffle
    on rows that do not match ``keep``.
    """
    sort_order = desc if from_end else asc
    slice_window = Window.partitionBy(key_col, "_slice", "_salt")
    running_window = slice_window.orderBy(sort_order(timestamp_col))
    pruned_payload = {name: when(keep, col(name)) for name in payload}
    partial_df = (
        _with_slice_and_salt(df, timestamp_col, slice_seconds)
        .withColumns(pruned_payload)
        .withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in aggregations.items()
            }
            | {"_is_last": lead(timestamp_col).over(running_window).isNull()}
        )
    )

    # The last row of a slice holds its totals and emits the summary row. Non-key input columns are set to
    # null, so the summary is deterministic across task retries regardless of how ties are broken.
    is_summary = col("_is_summary")
    needs_merge = keep if settled is None else keep & ~settled
    summary_flags = array(when(needs_merge, False), when(col("_is_last"), True))
    with_summaries_df = (
        partial_df.withColumn("_is_summary", explode(summary_flags))
        .filter(is_summary.isNotNull())
        .withColumns({c: when(~is_summary, col(c)) for c in df.columns if c != key_col})
    )

    # Accumulate each key's summaries across slices, then propagate the preceding totals back to each slice.
    # A salted row has seen only some of the rows at its timestamp, so its carry-over includes its own slice.
    is_salted = isnotnull("_salt")
    detail_partition_cols = (
        when(~is_summary, col(name)) for name in ("_slice", "_salt")
    )
    inclusive_window = Window.partitionBy(key_col, *detail_partition_cols).orderBy(
        sort_order("_slice")
    )
    preceding_window = inclusive_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        name: agg.aggregate(when(is_summary, col(name)))
        for name, agg in aggregations.items()
    }
    carryover_exprs = {
        f"_carried_{name}": when(is_salted, total.over(inclusive_window)).otherwise(
            total.over(preceding_window)
        )
        for name, total in totals.items()
    }
    merge_exprs = {
        name: agg.combine(
            when(~is_salted, col(name)), F.max(f"_carried_{name}").over(slice_window)
        )
        for name, agg in aggregations.items()
    }
    result_df = (
        with_summaries_df.withColumns(carryover_exprs)
        .withColumns(merge_exprs)
        .filter(~is_summary)
    )
    result_df = result_df.select(*df.columns, *aggregations)
    return (
        result_df
        if settled is None
        else result_df.union(
            partial_df.filter(keep & settled).select(result_df.columns)
        )
    )


def _with_slice_and_salt(
    df: DataFrame, timestamp_col: str, slice_seconds: int
) -> DataFrame:
    """Add ``_slice`` to every row, and ``_salt`` to rows exactly at the start of a time bucket."""
    is_bucket_start = unix_micros(timestamp_col) % (slice_seconds * 1_000_000) == 0
    return df.withColumns(
        {
            "_slice": 2 * time_bucket(timestamp_col, slice_seconds)
            - is_bucket_start.cast("int"),
            "_salt": when(
                is_bucket_start, pmod(xxhash64(*df.columns), lit(_NUM_SALT_BUCKETS))
            ),
        }
    )


def next_event_time(
    events: DataFrame,
    key_col: str,
    timestamp_col: str,
    is_target: Column,
    output_col: str,
    payload: Sequence[str] = (),
) -> DataFrame:
    """Return each non-target event with the time of its key's earliest target event at or after it.

    This is a forward as-of join. It needs only a few sorts, whereas a non-equi join would pair every
    event of a key with every later one. The ``payload`` columns of target events are not shuffled.
    """
    aggs = {output_col: Fold.least(when(is_target, col(timestamp_col)))}
    return compute_running_aggregates(
        events,
        key_col,
        timestamp_col,
        aggs,
        keep=~is_target,
        from_end=True,
        settled=isnotnull(output_col),
        payload=payload,
    )


def join_point_in_time_owners(
    events: DataFrame,
    periods: DataFrame,
    key_col: str,
    timestamp_col: str,
    owner_col: str,
) -> DataFrame:
    """Add ``holders``, the number of the key's periods covering each event, and the owner if there is exactly one.

    ``periods`` has ``key_col``, ``owner_col``, ``valid_from`` and an exclusive ``valid_to`` that is null for
    open periods. A sweep line over period boundaries avoids a range join between events and periods.
    When exactly one period is active, it is the one that ends last among those started so far.
    """
    ownership = struct(isnull("valid_to").alias("is_open"), "valid_to", owner_col)
    boundaries = periods.select(
        key_col,
        ownership.alias("_claim"),
        stack(lit(2), "valid_from", lit(1), "valid_to", lit(-1)).alias(
            timestamp_col, "_step"
        ),
    ).filter(col(timestamp_col).isNotNull())
    aggs = {"holders": Fold.total(col("_step")), "_last": Fold.greatest(col("_claim"))}
    running_df = compute_running_aggregates(
        union_all([events, boundaries]),
        key_col,
        timestamp_col,
        aggs,
        keep=isnull("_step"),
    )
    sole_owner = when(col("holders") == 1, col("_last")[owner_col]).alias(owner_col)
    return running_df.select(*events.columns, "holders", sole_owner)
