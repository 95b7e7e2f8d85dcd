"""Convert completed chat lessons to mentee records for the in-person system."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from chalkline.models.lessons import LESSON_STATE_KEY
from chalkline.operators.frames import join_skew_safe

LOADED = "loaded"

# Prefer roles active on the completion date, then the latest start date, then the highest mentee id.
_SELECTED_MENTEE_EXPR = """array_max(transform(
    filter(mentees, role -> role.mentee_id IS NOT NULL),
    role -> struct(
        (complete_date BETWEEN coalesce(role.start_date, complete_date)
            AND coalesce(role.end_date, complete_date)) IS TRUE AS was_running,
        role.start_date AS start_date,
        role.mentee_id AS mentee_id))).mentee_id"""


def build_mentee_lesson_sessions(
    lessons: DataFrame, links: DataFrame, users: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each completed lesson with one ``mentee_id``, its ``post_test_score`` and an ``outcome``.

    The outcome is ``unlinked`` if the contact has no user, ``no_mentee`` if the user has no mentee role,
    and ``loaded`` otherwise. The role is selected within each row, so multiple roles cause no fan-out.
    """
    skip_reason = when(isnull("user_id"), "unlinked").when(
        isnull("mentee_id"), "no_mentee"
    )
    outcome = skip_reason.otherwise(LOADED)
    completed_lessons = (
        lessons.filter("completed")
        .join(scores, list(LESSON_STATE_KEY), "left")
        .join(links.select("contact_id", "user_id"), "contact_id", "left")
    )
    return (
        join_skew_safe(
            completed_lessons, users.selectExpr("id AS user_id", "mentees"), "user_id"
        )
        .withColumn("mentee_id", expr(_SELECTED_MENTEE_EXPR))
        .select(
            "id",
            "contact_id",
            "module_name",
            "mini_module",
            "complete_date",
            "user_id",
            "mentee_id",
            outcome.alias("outcome"),
            col("score").alias("post_test_score"),
        )
    )
