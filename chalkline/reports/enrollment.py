"""Enrollment, funnel, retention and active learner reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    trunc,
    unix_date,
    when,
)

from chalkline.functions.rates import ratio
from chalkline.functions.times import local_date
from chalkline.models.curriculum import is_post_test
from chalkline.operators.frames import union_all
from chalkline.operators.series import Calendar, build_daily_series, days_between
from chalkline.reports.segments import SEGMENT_KEY, explode_by_segment

FUNNEL_STAGES = {
    "registered": 1,
    "enrolled": 2,
    "started_lesson": 3,
    "completed_lesson": 4,
    "completed_posttest": 5,
}

_ACTIVITY_WINDOW_DAYS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}


def enrollment_by_segment(enrollments: DataFrame, learners: DataFrame) -> DataFrame:
    """Count enrolled contacts per segment, and how many of them are excluded."""
    return (
        explode_by_segment(enrollments, learners, "is_excluded")
        .groupBy(*SEGMENT_KEY)
        .agg(
            count("*").alias("enrolled"),
            count_if("is_excluded").alias("excluded"),
            F.min("enroll_day").alias("first_enroll_day"),
            F.max("enroll_day").alias("last_enroll_day"),
        )
    )


def daily_enrollment(enrollments: DataFrame) -> DataFrame:
    """Return new and cumulative counts for days with enrollments. The unpartitioned window has one row per day."""
    return (
        enrollments.filter("enroll_day IS NOT NULL")
        .groupBy(col("enroll_day").alias("day"))
        .agg(count("*").alias("newly_enrolled"))
        .withColumn(
            "enrolled_cumulative", F.sum("newly_enrolled").over(Window.orderBy("day"))
        )
    )


def enrollment_curve(
    enrollments: DataFrame, learners: DataFrame, dimension: str, calendar: Calendar
) -> DataFrame:
    """Return new and cumulative enrollments for every calendar day, grouped by a learner column."""
    daily_counts = (
        enrollments.filter("enroll_day IS NOT NULL")
        .join(learners.select("contact_id", dimension), "contact_id", "left")
        .groupBy(dimension, calendar.clamp(col("enroll_day")).alias("day"))
        .agg(count("*").alias("newly_enrolled"))
    )
    running_totals = {"enrolled_cumulative": "newly_enrolled"}
    return build_daily_series(
        daily_counts, calendar, by=[dimension], cumulative=running_totals
    ).fillna(0, "newly_enrolled")


def enrollment_funnel(
    learners: DataFrame, enrollments: DataFrame, lessons: DataFrame
) -> DataFrame:
    """Count registered learners reaching each funnel stage per county, with stage-to-stage conversion rates."""
    is_completed = col("completed")
    lesson_stage = (
        when(is_completed & is_post_test(), FUNNEL_STAGES["completed_posttest"])
        .when(is_completed, FUNNEL_STAGES["completed_lesson"])
        .otherwise(FUNNEL_STAGES["started_lesson"])
    )
    furthest_stages = (
        enrollments.select(
            "contact_id", lit(FUNNEL_STAGES["enrolled"]).alias("furthest")
        )
        .union(lessons.select("contact_id", lesson_stage))
        .groupBy("contact_id")
        .agg(F.max("furthest").alias("furthest"))
    )
    stage_structs = [
        expr(
            f"struct({stage_no} AS stage_no, '{name}' AS stage, count_if(furthest >= {stage_no}) AS learners)"
        )
        for name, stage_no in FUNNEL_STAGES.items()
    ]
    previous_stage_count = lag("learners").over(
        Window.partitionBy("county").orderBy("stage_no")
    )
    return (
        learners.select("contact_id", "county")
        .join(furthest_stages, "contact_id", "left")
        .fillna({"furthest": FUNNEL_STAGES["registered"]})
        .groupBy("county")
        .agg(array(*stage_structs).alias("stages"))
        .select("county", inline("stages"))
        .withColumn("conversion_rate", ratio("learners", previous_stage_count))
    )


def _active_days(answers: DataFrame, time_zone: str) -> DataFrame:
    return answers.filter("contact_id IS NOT NULL AND response_ts IS NOT NULL").select(
        "contact_id", local_date("response_ts", time_zone).alias("day")
    )


def cohort_retention(answers: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return retention by week for each weekly enrollment cohort. An answer to any flow counts as activity."""
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_learners").over(Window.partitionBy("cohort_week"))
    return (
        _active_days(answers, time_zone)
        .select("contact_id", trunc("day", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("contact_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_learners"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_rate", ratio("active_learners", "cohort_size"))
    )


def approx_active_learners(
    answers: DataFrame, calendar: Calendar, time_zone: str = "UTC", precision: int = 15
) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day and all-time active learners for every calendar day.

    Answers are scanned once to build daily HyperLogLog sketches, which are merged over each window.
    The standard error is about 0.6 percent at the default ``precision``.
    """
    max_window_days = max(_ACTIVITY_WINDOW_DAYS.values())
    # Older activity only affects the all-time count, so it shares a single sketch.
    sketch_day = greatest("day", date_sub(lit(calendar.first), max_window_days))
    sketches = (
        _active_days(answers, time_zone)
        .filter(col("day") <= calendar.last)
        .groupBy(sketch_day.alias("day"))
        .agg(hll_sketch_agg("contact_id", precision).alias("sketch"))
    )
    date_spine = answers.sparkSession.range(1, numPartitions=1).select(
        explode(days_between(lit(calendar.first), lit(calendar.last))).alias("day")
    )
    day_window = Window.orderBy(unix_date("day"))
    rolling_windows = {
        name: day_window.rangeBetween(1 - days, 0)
        for name, days in _ACTIVITY_WINDOW_DAYS.items()
    }
    estimates = [
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(name)
        for name, window in (rolling_windows | {"active_ever": day_window}).items()
    ]
    return (
        union_all([sketches, date_spine])
        .select("day", "sketch", *estimates)
        .filter("sketch IS NULL")
        .drop("sketch")
    )
