"""Gap-filled daily time series with running totals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by reports."""

    first: date
    last: date

    @property
    def eve(self) -> date:
        """The day before the range starts, used as the bucket for all earlier history."""
        return self.first - timedelta(days=1)

    def clamp(self, day: Column) -> Column:
        """Clamp out-of-range dates to the day before or the day after the range.

        Grouping by the result preserves the opening balance and bounds the number of groups, even
        when the data contains outlier dates.
        """
        day_after_end = self.last + timedelta(days=1)
        return (
            when(day < self.first, self.eve)
            .when(day > self.last, day_after_end)
            .otherwise(day)
        )


def days_between(start_date: Column, end_date: Column) -> Column:
    """Return the inclusive array of dates, or null (which explodes to no rows) if the range is empty."""
    return when(start_date <= end_date, sequence(start_date, end_date))


def build_daily_series(
    daily_df: DataFrame,
    calendar: Calendar,
    *,
    by: Sequence[str] = (),
    cumulative: Mapping[str, str],
    spans: str | None = None,
) -> DataFrame:
    """Fill in missing calendar days for each group and add running totals.

    ``daily_df`` must already be aggregated to one row per group and clamped, non-null ``day``, so the
    calendar length bounds the rows per group in every window. ``cumulative`` maps each running total to
    its source column; totals include days before the calendar starts. Other measures are null on
    filled days. If ``spans`` names a boolean column, every group's series is limited to the range from
    the first to the last day on which that column is true in any group.
    """
    day = col("day")
    start_date = lit(calendar.first)
    end_date = lit(calendar.last)
    if spans is not None:
        active_day = when(col(spans), day)
        global_window = Window.partitionBy()
        start_date = greatest(start_date, F.min(active_day).over(global_window))
        end_date = least(
            end_date, coalesce(F.max(active_day).over(global_window), lit(calendar.eve))
        )

    # Each row expands to cover the days until the next row. A group's first row also covers earlier days.
    group_window = Window.partitionBy(*by).orderBy("day")
    range_start = when(row_number().over(group_window) > 1, day)
    date_ranges_df = daily_df.withColumns(
        {"_first": start_date, "_last": end_date}
    ).withColumns(
        {
            "_first": greatest("_first", range_start),
            "_last": least("_last", date_sub(lead(day).over(group_window), 1)),
            **{
                name: F.sum(source_col).over(group_window)
                for name, source_col in cumulative.items()
            },
        }
    )
    measure_cols = [
        name for name in daily_df.columns if name not in {*by, "day", spans}
    ]
    return date_ranges_df.withColumn(
        "_shown", explode(days_between(col("_first"), col("_last")))
    ).selectExpr(
        *by,
        "_shown AS day",
        *(f"if(_shown = day, {name}, NULL) AS {name}" for name in measure_cols),
        *(
            f"if(_shown >= day, coalesce({name}, 0), 0) AS {name}"
            for name in cumulative
        ),
    )
