"""Daily cumulative curves of module and lesson completion.

To avoid one row per learner per day, each learner is reduced to their milestone dates. Milestones
are counted per day, and running totals are then computed over the calendar.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    row_number,
    size,
    when,
)

from chalkline.functions.rates import ratio
from chalkline.functions.text import surrogate_key
from chalkline.models.curriculum import is_post_test, with_lesson_labels
from chalkline.models.lessons import LESSON
from chalkline.operators.frames import alias_columns
from chalkline.operators.series import Calendar, build_daily_series


def _count_milestones(
    lessons: DataFrame,
    calendar: Calendar,
    milestone_dates: Mapping[str, Column],
    *by: str,
) -> DataFrame:
    """Count how often each milestone was ``reached`` per group and day.

    A null milestone date produces a count of 0 dated before the calendar starts, so that its group
    is preserved.
    """
    day = coalesce(calendar.clamp(col("reached_on")), lit(calendar.eve))
    return (
        lessons.select(*by, *alias_columns(milestone_dates))
        .unpivot(list(by), list(milestone_dates), "milestone", "reached_on")
        .groupBy(*by, "milestone", day.alias("day"))
        .agg(count("reached_on").alias("reached"))
    )


def _sum_milestone_counts(milestone: str, condition: str = "true") -> Column:
    return expr(f"sum(if(milestone = '{milestone}' AND {condition}, reached, 0))")


def module_completion(lessons: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute daily cumulative starts and completions per module, from its first start date.

    The headline rate counts learners who completed the post-test; the strict rate counts those who
    completed every lesson that has data. The series ends at the latest lesson start in any module.
    """
    learner_window = Window.partitionBy("module_name", "contact_id")
    is_first_row = row_number().over(learner_window.orderBy("mini_module")) == 1
    complete_date = col("complete_date")
    milestone_dates = {
        "lesson_start": col("start_date"),
        "lesson_end": complete_date,
        "module_start": when(is_first_row, F.min("start_date").over(learner_window)),
        "post_test": when(
            is_first_row,
            F.min(when(is_post_test(), complete_date)).over(learner_window),
        ),
        "last_lesson_end": when(
            is_first_row, F.max(complete_date).over(learner_window)
        ),
    }
    lesson_progress = lessons.withColumn(
        "lessons_done", count(complete_date).over(learner_window)
    )
    module_lessons = collect_set("mini_module").over(Window.partitionBy("module_name"))
    daily_counts = (
        _count_milestones(
            lesson_progress, calendar, milestone_dates, *LESSON, "lessons_done"
        )
        .withColumn("total_lessons", size(module_lessons).cast("long"))
        .groupBy("module_name", "total_lessons", "day")
        .agg(
            (_sum_milestone_counts("lesson_start") > 0).alias("has_starts"),
            _sum_milestone_counts("module_start").alias("starters"),
            _sum_milestone_counts("post_test").alias("passers"),
            _sum_milestone_counts(
                "last_lesson_end", "lessons_done = total_lessons"
            ).alias("finishers"),
            _sum_milestone_counts("lesson_end").alias("lesson_ends"),
        )
    )
    cumulative_columns = {
        "cumulative_started": "starters",
        "posttest_completed": "passers",
        "cumulative_completed": "finishers",
        "lessons_done": "lesson_ends",
    }
    return (
        build_daily_series(
            daily_counts,
            calendar,
            by=("module_name", "total_lessons"),
            cumulative=cumulative_columns,
            spans="has_starts",
        )
        .filter("cumulative_started > 0")
        .select(
            surrogate_key("module_name", "day").alias("id"),
            "day",
            "module_name",
            "cumulative_started",
            "posttest_completed",
            ratio("posttest_completed", "cumulative_started", 3).alias(
                "posttest_completion_rate"
            ),
            "cumulative_completed",
            ratio("cumulative_completed", "cumulative_started", 3).alias(
                "completion_rate"
            ),
            ratio("lessons_done", expr("cumulative_started * total_lessons"), 3).alias(
                "module_progress"
            ),
            ratio("lessons_done", "cumulative_started", 2).alias(
                "avg_lessons_completed"
            ),
            "total_lessons",
        )
    )


def lesson_completion_curve(
    lessons: DataFrame, lesson_map: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute daily cumulative starts and completions per lesson, zero-filled before its first start."""
    milestone_dates = {
        "lesson_start": col("start_date"),
        "lesson_end": col("complete_date"),
    }
    daily_counts = (
        _count_milestones(lessons, calendar, milestone_dates, *LESSON)
        .groupBy(*LESSON, "day")
        .agg(
            (_sum_milestone_counts("lesson_start") > 0).alias("has_starts"),
            _sum_milestone_counts("lesson_start").alias("starts"),
            _sum_milestone_counts("lesson_end").alias("ends"),
        )
    )
    cumulative_columns = {
        "cumulative_started": "starts",
        "cumulative_completed": "ends",
    }
    series = build_daily_series(
        daily_counts,
        calendar,
        by=LESSON,
        cumulative=cumulative_columns,
        spans="has_starts",
    )
    completion_rate = coalesce(
        ratio("cumulative_completed", "cumulative_started", 3), lit(0.0)
    )
    return with_lesson_labels(series, lesson_map).select(
        surrogate_key(*LESSON, "day").alias("id"),
        "day",
        *LESSON,
        "lesson_label",
        "lesson_order",
        "lesson_sort",
        *cumulative_columns,
        completion_rate.alias("completion_rate"),
    )
