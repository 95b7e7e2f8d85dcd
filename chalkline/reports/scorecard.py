"""All-time headline metrics for the dashboard scorecard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    row_number,
    size,
    struct,
    zeroifnull,
)

from chalkline.functions.rates import ratio
from chalkline.models.curriculum import is_post_test
from chalkline.models.lessons import LESSON
from chalkline.models.messages import latency_histogram, latency_percentile
from chalkline.operators.frames import union_all


def _metric_struct(name: str, value: Column, sample_size: Column) -> Column:
    return struct(
        lit(name).alias("metric"),
        value.cast("double").alias("value"),
        zeroifnull(sample_size).alias("base"),
    )


def _rate_metric_struct(name: str, numerator: Column | str, denominator: str) -> Column:
    return _metric_struct(
        name, ratio(F.sum(numerator), F.sum(denominator)), F.sum(denominator)
    )


def _aggregate_metrics(
    df: DataFrame, *metrics: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    return (
        df.groupBy(*by).agg(array(*metrics).alias("cards")).select(*by, inline("cards"))
    )


def _compute_completion_metrics(lessons: DataFrame) -> DataFrame:
    """Compute module completion rates in one pass over lesson states, counting each learner once per module."""
    learner_window = Window.partitionBy("module_name", "contact_id")
    module_lessons = collect_set("mini_module").over(Window.partitionBy("module_name"))
    learner_counts = (
        lessons.withColumns(
            {
                "once": row_number().over(learner_window.orderBy("mini_module")) == 1,
                "done": count_if("completed").over(learner_window),
                "passed": bool_or(col("completed") & is_post_test()).over(
                    learner_window
                ),
            }
        )
        .groupBy(*LESSON, "done")
        .agg(
            expr("count_if(once) AS learners"),
            expr("count_if(once AND passed) AS passers"),
        )
        .withColumn("total_lessons", size(module_lessons))
    )
    return _aggregate_metrics(
        learner_counts,
        _rate_metric_struct("posttest_completion_rate", "passers", "learners"),
        _rate_metric_struct(
            "completion_rate", expr("if(done = total_lessons, learners, 0)"), "learners"
        ),
        by=("module_name",),
    )


def headline_scorecard(
    enrollments: DataFrame,
    message_counts: DataFrame,
    timely_sessions: DataFrame,
    lessons: DataFrame,
) -> DataFrame:
    """Return each headline ``metric`` with its ``value`` and sample size (``base``)."""
    enrollment = _aggregate_metrics(
        enrollments, _metric_struct("enrolled_users", count("*"), count("*"))
    )
    delivery = _aggregate_metrics(
        message_counts,
        _rate_metric_struct("message_success_rate", "delivered_msgs", "sent_msgs"),
        _rate_metric_struct("downtime_rate", "failed_msgs", "outbound_msgs"),
    )
    latency = _aggregate_metrics(
        latency_histogram(timely_sessions),
        _metric_struct(
            "median_latency_seconds", latency_percentile(0.5), F.sum("sessions")
        ),
    )
    return union_all(
        [enrollment, delivery, latency, _compute_completion_metrics(lessons)]
    ).select("metric", "module_name", "value", "base")
