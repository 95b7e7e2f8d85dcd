"""A unified view of each user's training across the chat and in-person channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from chalkline.models.curriculum import is_post_test
from chalkline.operators.frames import join_skew_safe, sum_columns, union_all

_ENGAGEMENT_CONDITIONS = {
    "mentee_users": "true",
    "linked_users": "is_linked",
    "virtual_users": "is_virtual",
    "in_person_users": "is_in_person",
    "hybrid_users": "is_virtual AND is_in_person",
    "certified_users": "certified",
}


def get_mentee_roles(users: DataFrame) -> DataFrame:
    """Return one row per user and mentee role, with the role's mentee id and location."""
    return (
        users.select(expr("id AS user_id"), explode("mentees").alias("role"))
        .filter("role IS NOT NULL")
        .select("user_id", "role.*")
    )


def _attribute_lessons_to_users(lessons: DataFrame, links: DataFrame) -> DataFrame:
    """Add the linked ``user_id`` to each lesson state, dropping unlinked contacts."""
    resolved_links = links.filter("user_id IS NOT NULL").select("contact_id", "user_id")
    return lessons.join(resolved_links, "contact_id")


def _join_mentee_totals_to_users(
    mentee_totals: DataFrame, users: DataFrame
) -> DataFrame:
    """Join per-mentee aggregates to every user with that mentee id."""
    roles = (
        get_mentee_roles(users)
        .select("user_id", "mentee_id")
        .filter("mentee_id IS NOT NULL")
    )
    return join_skew_safe(roles, mentee_totals, "mentee_id", how="inner").drop(
        "mentee_id"
    )


def cross_channel_progress(
    users: DataFrame,
    links: DataFrame,
    lessons: DataFrame,
    records: DataFrame,
    lesson_map: DataFrame,
) -> DataFrame:
    """Return the completion channel, or ``outstanding``, for every lesson in each module a user started."""
    curriculum = lesson_map.filter("module_name IS NOT NULL").select(
        "module_name", "mini_module"
    )
    chat_lessons = _attribute_lessons_to_users(lessons, links).selectExpr(
        "user_id", "mini_module", "completed AS in_chat", "complete_date AS done_on"
    )
    sessions = (
        records.filter("kind = 'training_session'")
        .groupBy("mentee_id", "mini_module")
        .agg(lit(True).alias("in_person"), F.min("held_on").alias("done_on"))
    )
    is_virtual = bool_or("in_chat")
    is_in_person = bool_or("in_person")
    status = (
        when(is_virtual & is_in_person, "both")
        .when(is_virtual, "virtual")
        .when(is_in_person, "in_person")
    )
    outcome = struct(status.alias("status"), F.min("done_on").alias("done_on"))
    # Each map is bounded by the number of lessons in the module.
    module_progress = (
        join_skew_safe(
            union_all([chat_lessons, _join_mentee_totals_to_users(sessions, users)]),
            curriculum,
            "mini_module",
            how="inner",
        )
        .groupBy("user_id", "module_name", "mini_module")
        .agg(outcome.alias("outcome"))
        .groupBy("user_id", "module_name")
        .agg(
            map_from_entries(collect_list(struct("mini_module", "outcome"))).alias(
                "done"
            )
        )
    )
    return join_skew_safe(
        module_progress, curriculum, "module_name", how="inner"
    ).selectExpr(
        "user_id",
        "module_name",
        "mini_module",
        "coalesce(done[mini_module].status, 'outstanding') AS status",
        "done[mini_module].done_on AS first_done_on",
    )


def _union_module_activity(
    users: DataFrame, links: DataFrame, lessons: DataFrame, records: DataFrame
) -> DataFrame:
    """Union user and module activity from both channels, leaving the other channel's columns null."""
    virtual_activity = _attribute_lessons_to_users(lessons, links).select(
        "user_id",
        "module_name",
        lit(True).alias("is_virtual"),
        "start_date",
        (col("completed") & is_post_test()).alias("passed"),
    )
    in_person_activity = (
        records.filter("module_name IS NOT NULL")
        .groupBy("mentee_id", "module_name")
        .agg(
            expr("true AS is_in_person"),
            expr("min(held_on) AS held_on"),
            expr("max(if(kind = 'module_assessment', score, NULL)) AS score"),
            expr("bool_or(kind = 'certification') AS certified"),
        )
    )
    return union_all(
        [virtual_activity, _join_mentee_totals_to_users(in_person_activity, users)]
    )


def channel_journeys(
    users: DataFrame, links: DataFrame, lessons: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the starting channel and training outcomes for each user and module."""
    first_virtual_date = F.min("start_date")
    first_in_person_date = F.min("held_on")
    journey = (
        when(count("is_in_person") == 0, "virtual_only")
        .when(count("is_virtual") == 0, "in_person_only")
        .when(first_virtual_date < first_in_person_date, "virtual_first")
        .when(first_virtual_date > first_in_person_date, "in_person_first")
        .otherwise("hybrid")
    )
    return (
        _union_module_activity(users, links, lessons, records)
        .groupBy("user_id", "module_name")
        .agg(
            first_virtual_date.alias("first_virtual_on"),
            first_in_person_date.alias("first_in_person_on"),
            journey.alias("journey"),
            expr("bool_or(passed) IS TRUE AS posttest_completed"),
            F.max("score").alias("best_score"),
            expr("bool_or(certified) IS TRUE AS certified"),
        )
    )


def facility_engagement(
    users: DataFrame, links: DataFrame, lessons: DataFrame, records: DataFrame
) -> DataFrame:
    """Count distinct engaged users per facility, per county and overall."""
    flag_cols = ("is_linked", "is_virtual", "is_in_person", "certified")
    linked_users = links.selectExpr("user_id", "true AS is_linked")
    engagement = (
        union_all(
            [_union_module_activity(users, links, lessons, records), linked_users]
        )
        .groupBy(col("user_id").alias("id"))
        .agg(*(bool_or(flag).alias(flag) for flag in flag_cols))
    )
    geo_groups = expr(
        """array_distinct(flatten(transform(array_compact(mentees), role -> array(
            struct('facility' AS geo_level, role.county AS county, role.facility AS facility),
            struct('county' AS geo_level, role.county AS county, NULL AS facility),
            struct('total' AS geo_level, NULL AS county, NULL AS facility)))))"""
    )
    memberships = users.join(engagement, "id", "left").select(
        inline(geo_groups),
        *(
            expr(f"int({cond}) AS {name}")
            for name, cond in _ENGAGEMENT_CONDITIONS.items()
        ),
    )
    # Emit the total row even if no user has a mentee role.
    default_total_row = users.sparkSession.range(1, numPartitions=1).selectExpr(
        "'total' AS geo_level"
    )
    return (
        union_all([memberships, default_total_row])
        .groupBy("geo_level", "county", "facility")
        .agg(*sum_columns(*_ENGAGEMENT_CONDITIONS))
    )
