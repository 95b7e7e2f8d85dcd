"""Composite service health score per reporting period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when, zeroifnull

from chalkline.functions.rates import ratio
from chalkline.models.messages import count_messages, is_outbound
from chalkline.operators.frames import sum_columns, union_all
from chalkline.reports.delivery import with_delivery_rates


@dataclass(frozen=True)
class HealthTargets:
    """Latency thresholds, component weights and band cutoffs for the health score."""

    prompt_seconds: int = 30
    tolerable_seconds: int = 120
    success_weight: float = 0.4
    uptime_weight: float = 0.3
    responsiveness_weight: float = 0.3
    healthy_score: float = 85.0
    degraded_score: float = 70.0
    fewest_messages: int = 20


DEFAULT_TARGETS = HealthTargets()


def product_health_index(
    deliveries: DataFrame, sessions: DataFrame, targets: HealthTargets = DEFAULT_TARGETS
) -> DataFrame:
    """Compute a 0-100 health score and its components for each day, week and month with messages.

    The score is a weighted mean of message success, uptime (one minus downtime) and responsiveness.
    Responsiveness is an Apdex score: a prompt reply counts as 1, a tolerable one as 0.5, and a slower or
    missing one as 0. Components with no data are excluded rather than treated as 0. Each period is
    scored from its own counts, so a low-volume day cannot skew its month. Periods with too few
    messages to assess are assigned the ``quiet`` band.
    """
    latency = col("latency_seconds")
    reply_counts = sessions.groupBy("day").agg(
        count("*").alias("sessions"),
        count_if(latency <= targets.prompt_seconds).alias("prompt"),
        count_if(latency <= targets.tolerable_seconds).alias("tolerable"),
    )
    daily_counts = union_all(
        [count_messages(deliveries.filter(is_outbound()), "day"), reply_counts]
    )
    periods_expr = (
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
    )
    period_metrics = with_delivery_rates(
        daily_counts.filter("day IS NOT NULL")
        .selectExpr("*", f"{periods_expr} AS (grain, period_start)")
        .groupBy("grain", "period_start")
        .agg(*sum_columns(*daily_counts.drop("day").columns))
    ).withColumn("responsiveness", ratio(expr("(prompt + tolerable) / 2"), "sessions"))

    components = (
        (col("success_rate"), targets.success_weight),
        (1 - col("downtime_rate"), targets.uptime_weight),
        (col("responsiveness"), targets.responsiveness_weight),
    )
    weighted_sum = sum(
        zeroifnull(component) * weight for component, weight in components
    )
    total_weight = sum(
        when(component.isNotNull(), weight).otherwise(0)
        for component, weight in components
    )
    score = col("health_score")
    band = (
        when(expr("outbound_msgs + sessions") < targets.fewest_messages, "quiet")
        .when(score >= targets.healthy_score, "healthy")
        .when(score >= targets.degraded_score, "degraded")
        .otherwise("critical")
    )
    return period_metrics.withColumn(
        "health_score", ratio(100 * weighted_sum, total_weight, 1)
    ).select(
        "grain",
        "period_start",
        "outbound_msgs",
        "sessions",
        "success_rate",
        "downtime_rate",
        "responsiveness",
        score,
        band.alias("health_band"),
    )
