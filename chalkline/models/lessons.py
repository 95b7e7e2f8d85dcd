"""Lesson completion and module progress per contact.

Flows have no completion marker. A contact completes a flow by answering every question that any
contact has answered in it, so a new question retroactively raises the required count for everyone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
)

from chalkline.functions.text import surrogate_key
from chalkline.functions.times import local_date
from chalkline.models.curriculum import is_post_test, with_lesson_labels
from chalkline.operators.frames import join_skew_safe

LESSON = ("module_name", "mini_module")
LESSON_STATE_KEY = (*LESSON, "contact_id")
QUESTION = ("package_id", "question_key")


def filter_lesson_answers(module_answers: DataFrame) -> DataFrame:
    """Keep answers with a non-null lesson and contact."""
    return module_answers.filter("mini_module IS NOT NULL AND contact_id IS NOT NULL")


def count_required_questions(answers: DataFrame, *by: str) -> DataFrame:
    """Count the distinct questions answered in each group as ``required``."""
    return answers.groupBy(*by).agg(count_distinct("question_key").alias("required"))


def _aggregate_attempts(answers: DataFrame, *by: str) -> DataFrame:
    """Count distinct questions ``answered`` per contact and group, with first and last timestamps.

    Repeated answers are pre-aggregated to one row per contact and question to limit skew. Rows are
    then repartitioned by contact, so that downstream per-learner steps need no further shuffle.
    """
    return (
        answers.groupBy("contact_id", *by, "question_key")
        .agg(
            F.min("response_ts").alias("first_ts"),
            F.max("response_ts").alias("last_ts"),
        )
        .repartition("contact_id")
        .groupBy("contact_id", *by)
        .agg(
            count("*").alias("answered"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def compute_lesson_states(
    answers: DataFrame, required_counts: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Compute lesson states by comparing answered and required question counts per package.

    A lesson may be deployed as several packages. Completing any one of them completes the lesson, on
    the date of the last answer in that package.
    """
    is_complete = col("answered") >= col("required")
    return (
        join_skew_safe(
            _aggregate_attempts(answers, *LESSON, "package_id"),
            required_counts,
            "package_id",
        )
        .groupBy(*LESSON_STATE_KEY)
        .agg(
            local_date(F.min("first_ts"), time_zone).alias("start_date"),
            bool_or(is_complete).alias("completed"),
            local_date(F.min(when(is_complete, col("last_ts"))), time_zone).alias(
                "complete_date"
            ),
        )
        .select(surrogate_key(*LESSON_STATE_KEY).alias("id"), "*")
    )


def lesson_completion(module_answers: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return each contact's completion state for every lesson they have started."""
    answers = filter_lesson_answers(module_answers)
    return compute_lesson_states(
        answers, count_required_questions(answers, "package_id"), time_zone
    )


def contact_module_progress(lessons: DataFrame) -> DataFrame:
    """Count started and completed lessons per contact and module, and flag post-test completion."""
    return (
        lessons.groupBy("module_name", "contact_id")
        .agg(
            count("*").alias("lessons_started"),
            count_if("completed").alias("lessons_completed"),
            bool_or(col("completed") & is_post_test()).alias("posttest_completed"),
        )
        .select(surrogate_key("module_name", "contact_id").alias("id"), "*")
    )


def learner_lesson_completion(lessons: DataFrame, lesson_map: DataFrame) -> DataFrame:
    """Return lesson states with display labels and curriculum sort order."""
    return with_lesson_labels(lessons, lesson_map).selectExpr(
        "id", "contact_id", *LESSON, "lesson_label", "lesson_sort", "completed"
    )


def compute_pooled_progress(module_answers: DataFrame) -> DataFrame:
    """Count each contact's ``lessons_completed`` per module under the stricter, pooled rule.

    Under this rule, a lesson requires the union of the questions in all its packages. Answers with a
    null ``contact_id`` are grouped as a single contact.
    """
    answers = module_answers.filter("mini_module IS NOT NULL")
    return (
        join_skew_safe(
            _aggregate_attempts(answers, *LESSON),
            count_required_questions(answers, *LESSON),
            *LESSON
        )
        .groupBy("module_name", "contact_id")
        .agg(expr("count_if(answered >= required) AS lessons_completed"))
    )


def module_progression(progress: DataFrame) -> DataFrame:
    """Count contacts by module and number of completed lessons, under either completion rule."""
    return (
        progress.groupBy("module_name", "lessons_completed")
        .agg(count("*").alias("contacts"))
        .select(surrogate_key("module_name", "lessons_completed").alias("id"), "*")
    )
