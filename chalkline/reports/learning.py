"""Reports on completion by segment, learner drop-off and the stability of completion metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    desc,
    expr,
    percentile,
    row_number,
    struct,
)

from chalkline.functions.rates import ratio
from chalkline.models.lessons import LESSON, LESSON_STATE_KEY, filter_lesson_answers
from chalkline.operators.changes import find_changed_rows
from chalkline.reports.segments import SEGMENT_KEY, explode_by_segment


def lesson_completion_by_segment(
    labelled_lessons: DataFrame, learners: DataFrame
) -> DataFrame:
    """Return started and completed counts and the completion rate per lesson and segment."""
    return (
        explode_by_segment(labelled_lessons, learners)
        .groupBy(*SEGMENT_KEY, *LESSON, "lesson_label", "lesson_sort")
        .agg(count("*").alias("started"), count_if("completed").alias("completed"))
        .withColumn("completion_rate", ratio("completed", "started"))
    )


def posttest_by_segment(progress: DataFrame, learners: DataFrame) -> DataFrame:
    """Return the post-test completion rate and mean lessons completed per module and segment."""
    started_count = count("*")
    posttest_count = count_if("posttest_completed")
    return (
        explode_by_segment(progress, learners)
        .groupBy(*SEGMENT_KEY, "module_name")
        .agg(
            started_count.alias("started"),
            posttest_count.alias("posttest_completed"),
            ratio(posttest_count, started_count).alias("posttest_rate"),
            ratio(F.sum("lessons_completed"), started_count).alias(
                "avg_lessons_completed"
            ),
        )
    )


def progression_rule_comparison(
    variant_progress: DataFrame, pooled_progress: DataFrame
) -> DataFrame:
    """Count contacts per module by number of lessons completed under the any-variant and pooled rules."""
    join_keys = ["module_name", "contact_id"]
    return (
        variant_progress.selectExpr(*join_keys, "lessons_completed AS variant_lessons")
        .join(
            pooled_progress.selectExpr(
                *join_keys, "lessons_completed AS pooled_lessons"
            ),
            join_keys,
            "left",
        )
        .groupBy("module_name", "variant_lessons", "pooled_lessons")
        .agg(count("*").alias("contacts"))
    )


def completion_restatements(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return published lesson completions that a rebuild has ``revoked`` or ``redated``."""
    old_completions, new_completions = (
        lessons.filter("completed").select(*LESSON_STATE_KEY, "complete_date")
        for lessons in (published, rebuilt)
    )
    return (
        find_changed_rows(old_completions, new_completions, LESSON_STATE_KEY)
        .filter("old IS NOT NULL")
        .selectExpr(
            *LESSON_STATE_KEY,
            "if(new IS NULL, 'revoked', 'redated') AS change",
            "old.complete_date AS old_complete_date",
            "new.complete_date AS new_complete_date",
        )
    )


def question_dropoff(module_answers: DataFrame) -> DataFrame:
    """For each question, count contacts who answered it, dropped off at it, or are missing only that answer.

    To avoid joining contacts to their skipped questions, contacts are grouped by number of questions answered.
    ``only_missing`` is the count missing exactly one question, minus those among them who answered this one.
    """
    attempt_window = Window.partitionBy("package_id", "contact_id")
    contact_counts = (
        filter_lesson_answers(module_answers)
        .groupBy("package_id", "mini_module", "contact_id", "question_key")
        .agg(F.max(struct("response_ts", "response_row_id")).alias("last_answer"))
        .withColumns(
            {
                "answered": count("*").over(attempt_window),
                "is_last": row_number().over(
                    attempt_window.orderBy(desc("last_answer"))
                )
                == 1,
            }
        )
        .groupBy("package_id", "question_key", "mini_module", "answered")
        .agg(count("*").alias("contacts"), count_if("is_last").alias("ended_here"))
    )
    package_window = Window.partitionBy("package_id")
    question_number = dense_rank().over(package_window.orderBy("question_key"))
    return (
        contact_counts.withColumn("question_number", question_number)
        .withColumn(
            "lacking", F.max("question_number").over(package_window) - col("answered")
        )
        .withColumns(
            {
                "package_contacts": F.sum("ended_here").over(package_window),
                "one_short": expr("sum(if(lacking = 1, ended_here, 0))").over(
                    package_window
                ),
            }
        )
        .groupBy("package_id", "question_key", "mini_module", "package_contacts")
        .agg(
            expr("sum(contacts) AS answered_contacts"),
            expr("sum(if(lacking > 0, ended_here, 0)) AS stopped_here"),
            expr("max(one_short) - sum(if(lacking = 1, contacts, 0)) AS only_missing"),
        )
    )


def lesson_durations(lessons: DataFrame) -> DataFrame:
    """Return exact percentiles of days from start to completion for each lesson."""
    duration_days = datediff("complete_date", "start_date").alias("days")
    learner_count = col("count")
    return (
        lessons.filter("complete_date IS NOT NULL")
        .groupBy(*LESSON, duration_days)
        .count()
        .groupBy(*LESSON)
        .agg(
            F.sum(learner_count).alias("completions"),
            ratio(expr("sum(if(days = 0, count, 0))"), F.sum(learner_count)).alias(
                "same_day_share"
            ),
            percentile("days", 0.5, learner_count).alias("p50_days"),
            percentile("days", 0.9, learner_count).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )
