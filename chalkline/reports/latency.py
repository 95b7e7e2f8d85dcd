"""Reply latency percentiles, always computed over sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx, trunc

from chalkline.models.messages import latency_histogram, latency_percentile
from chalkline.operators.frames import join_skew_safe, grouping_label

EXACT_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
_APPROX_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def unpack_percentiles(percentiles: dict[str, float]) -> list[str]:
    """Return SQL expressions that unpack the ``percentiles`` array column into named columns."""
    return [f"double(percentiles[{i}]) AS {name}" for i, name in enumerate(percentiles)]


def latency_percentiles(timely_sessions: DataFrame, learners: DataFrame) -> DataFrame:
    """Return exact latency percentiles overall, by month, by cadre and by both."""
    dimensions = ("month", "cadre")
    sessions_with_cadre = join_skew_safe(
        timely_sessions, learners.select("contact_id", "cadre"), "contact_id"
    )
    return (
        latency_histogram(
            sessions_with_cadre, trunc("day", "month").alias("month"), "cadre"
        )
        .cube(*dimensions)
        .agg(
            grouping_label(*dimensions).alias("grouped_by"),
            F.sum("sessions").alias("sessions"),
            latency_percentile(list(EXACT_PERCENTILES.values())).alias("percentiles"),
        )
        .selectExpr(
            "grouped_by",
            *dimensions,
            "sessions",
            *unpack_percentiles(EXACT_PERCENTILES),
        )
    )


def approx_latency_percentiles(
    sessions: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate latency percentiles per day, per month and overall, including late replies.

    Without the reply window, latencies are unbounded and a histogram could grow too large, so each
    period uses a mergeable quantile sketch. The rank error of an estimate is at most ``relative_error``.
    """
    periods_expr = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL)"
    percentiles = percentile_approx(
        "latency_seconds", list(_APPROX_PERCENTILES.values()), round(1 / relative_error)
    )
    return (
        sessions.filter("latency_seconds IS NOT NULL")
        .selectExpr("latency_seconds", f"{periods_expr} AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(count("*").alias("sessions"), percentiles.alias("percentiles"))
        .selectExpr(
            "grain",
            "period_start",
            "sessions",
            *unpack_percentiles(_APPROX_PERCENTILES),
        )
    )
