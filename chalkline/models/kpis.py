"""Daily programme KPIs for enrolment, message delivery and reply latency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, rint

from chalkline.functions.rates import ratio
from chalkline.functions.text import surrogate_key
from chalkline.models.messages import (
    DELIVERY_COUNTS,
    latency_histogram,
    latency_percentile,
)
from chalkline.operators.frames import sum_columns, union_all
from chalkline.operators.series import Calendar, build_daily_series


def daily_kpis(
    first_answer_days: DataFrame,
    message_counts: DataFrame,
    sessions_in_window: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Build one KPI row per day from the first to the last enrolment or outbound message.

    On days with no activity, counts are 0, while rates and the median are undefined and left null.
    """
    day = calendar.clamp(col("day")).alias("day")
    enrolments = (
        first_answer_days.withColumnRenamed("enroll_day", "day")
        .groupBy(day)
        .agg(count("contact_id").alias("enrolled"))
    )
    delivery_counts = message_counts.filter("outbound_msgs > 0").select(
        day, *DELIVERY_COUNTS
    )
    daily_metrics = (
        union_all(
            [enrolments, delivery_counts, latency_histogram(sessions_in_window, day)]
        )
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            *sum_columns("enrolled", *DELIVERY_COUNTS),
            rint(latency_percentile(0.5)).alias("median_latency_seconds"),
            expr("count(enrolled) + count(outbound_msgs) > 0 AS is_active"),
        )
    )
    cumulative_columns = {"enrolled_cumulative": "enrolled"}
    return (
        build_daily_series(
            daily_metrics, calendar, cumulative=cumulative_columns, spans="is_active"
        )
        .fillna(0, list(DELIVERY_COUNTS))
        .select(
            surrogate_key("day").alias("id"),
            "day",
            "enrolled_cumulative",
            "outbound_msgs",
            ratio("delivered_msgs", "sent_msgs", 3).alias("message_success_rate"),
            "failed_msgs",
            ratio("failed_msgs", "outbound_msgs", 3).alias("downtime_rate"),
            "median_latency_seconds",
            "delivered_msgs",
            "sent_msgs",
        )
    )


def kpis_daily_mart(kpis: DataFrame) -> DataFrame:
    """Drop the daily rate columns, so that dashboards divide sums instead of averaging rates."""
    return kpis.drop("message_success_rate", "downtime_rate")
