"""Date and month dimensions for the fact tables.

Both take a single-row DataFrame with ``build_date``, which is configured or derived from the data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    explode,
    expr,
    format_string,
    lit,
    month,
    quarter,
    sequence,
    trunc,
    weekofyear,
)

from chalkline.functions.times import local_date
from chalkline.operators.series import days_between


def get_latest_sync_day(feed: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return the feed's latest sync date as ``build_date``, which is null if the feed is empty."""
    return feed.agg(local_date(F.max("extracted_at"), time_zone).alias("build_date"))


def _is_in_build_period(unit: str) -> Column:
    return trunc("date_day", unit) == trunc("build_date", unit)


def dim_date(start: date, build_date_df: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per day from ``start`` to the build date.

    Week labels pair the calendar year with the ISO week, so 2027-01-01 is in ``2027-W53``.
    """
    days = explode(days_between(lit(start), col("build_date")))
    day = col("date_day")
    year = F.year(day)
    week = weekofyear(day)
    weekday = F.weekday(day) + 1
    week_start = trunc(day, "week")
    return build_date_df.withColumn("date_day", days).select(
        day,
        year.alias("year"),
        month(day).alias("month_number"),
        date_format(day, "MMMM").alias("month_name"),
        date_format(day, "MMM yyyy").alias("month_year"),
        trunc(day, "month").alias("month_start"),
        format_string("Q%d", quarter(day)).alias("quarter"),
        week.alias("week_number"),
        weekday.alias("weekday_number"),
        date_format(day, "EEEE").alias("weekday_name"),
        (weekday >= 6).alias("is_weekend"),
        date_format(day, "yyyyMM").alias("year_month_sort"),
        format_string("%d-W%02d", year, week).alias("year_week"),
        (year * 100 + week).alias("year_week_sort"),
        week_start.alias("week_start"),
        date_add(week_start, 6).alias("week_end"),
        _is_in_build_period("quarter").alias("is_current_quarter"),
        _is_in_build_period("month").alias("is_current_month"),
    )


def dim_month(start: date, build_date_df: DataFrame) -> DataFrame:
    """Build the month dimension, from the month of ``start`` through the month of the build date."""
    months = sequence(lit(start.replace(day=1)), "build_date", expr("INTERVAL 1 MONTH"))
    return (
        build_date_df.filter(col("build_date") >= start)
        .select(explode(months).alias("date_month"))
        .withColumns(
            {
                "month_year": date_format("date_month", "MMM yyyy"),
                "year_month_sort": date_format("date_month", "yyyyMM"),
            }
        )
    )
