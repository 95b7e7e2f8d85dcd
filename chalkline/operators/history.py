"""Build SCD Type 2 validity periods from timestamped observations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, max_by, when

from chalkline.functions.times import SECONDS_PER_HOUR, time_bucket


def build_validity_periods(
    observations: DataFrame,
    key_col: str,
    timestamp_col: str,
    value_col: str,
    *,
    first_of: Sequence[str] = (),
    latest_of: Sequence[str] = (),
    folded: Mapping[str, Callable[[str], Column]] | None = None,
    slice_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Collapse each key's consecutive equal values into periods with ``valid_from`` and ``valid_to``.

    Each key must have at most one observation per timestamp, and key, timestamp and value must be non-null.
    ``first_of`` columns come from a period's first observation, ``latest_of`` columns take their latest
    non-null value, and ``folded`` columns are aggregated with a sum, minimum or maximum. ``valid_to`` is the
    start of the next period, or null if there is none.

    Periods are first built within time slices. Only the first and last period of a slice can extend into
    another, so the per-key merge sees at most two rows per slice, even for a hot key.
    """
    folded = folded or {}
    periods = observations.select(
        key_col,
        value_col,
        col(timestamp_col).alias("valid_from"),
        lit(None).cast("timestamp_ltz").alias("valid_to"),
        time_bucket(timestamp_col, slice_seconds).alias("_slice"),
        lit(True).alias("_may_continue"),
        *(expr(f"struct({timestamp_col}, {name}) AS {name}") for name in first_of),
        *(
            expr(f"if({c} IS NULL, NULL, struct({timestamp_col}, {c})) AS {c}")
            for c in latest_of
        ),
        *folded,
    )
    agg_exprs = [
        *(F.min(name).alias(name) for name in first_of),
        *(F.max(name).alias(name) for name in latest_of),
        *(agg_func(name).alias(name) for name, agg_func in folded.items()),
    ]
    slice_periods = _merge_adjacent_periods(periods, key_col, value_col, agg_exprs)
    is_final = expr("NOT _may_continue AND valid_to IS NOT NULL")
    regrouped_df = slice_periods.withColumn("_slice", when(is_final, col("_slice")))
    return _merge_adjacent_periods(
        regrouped_df, key_col, value_col, agg_exprs
    ).selectExpr(
        key_col,
        value_col,
        "valid_from",
        "valid_to",
        *(f"{c}.{c}" for c in (*first_of, *latest_of)),
        *folded,
    )


def _merge_adjacent_periods(
    periods: DataFrame, key_col: str, value_col: str, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Merge consecutive periods that have the same value within each key and time slice."""
    slice_window = Window.partitionBy(key_col, "_slice").orderBy("valid_from")
    previous_value = lag(value_col).over(slice_window)
    is_continuation = col("_may_continue") & previous_value.eqNullSafe(col(value_col))
    flagged_df = periods.withColumns(
        {
            "_start": when(~is_continuation, col("valid_from")),
            "_is_first": previous_value.isNull(),
            "valid_to": coalesce("valid_to", lead("valid_from").over(slice_window)),
        }
    )
    return (
        flagged_df.withColumn("_start", F.max("_start").over(slice_window))
        .groupBy(key_col, "_slice", "_start", value_col)
        .agg(
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.max("_is_first").alias("_may_continue"),
            *agg_exprs,
        )
        .withColumnRenamed("_start", "valid_from")
    )
