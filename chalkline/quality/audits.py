"""Audits of feed syncs and manually maintained lookups, and reconciliation with chat provider totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    map_keys,
    trunc,
    when,
)

from chalkline.functions.payloads import parse_payload, payload_text
from chalkline.functions.text import is_non_empty
from chalkline.functions.times import local_date, local_month_start
from chalkline.models.lessons import filter_lesson_answers
from chalkline.models.messages import is_outbound
from chalkline.models.staging import with_event_time
from chalkline.operators.frames import join_skew_safe, sum_columns, union_all
from chalkline.sources.schemas import FEED_KEYS


def count_priced_messages(statuses: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count priced messages as ``control_msgs``, grouped by the month the provider first priced them."""
    return (
        with_event_time(statuses.filter(isnotnull("id") & is_non_empty("pricing")))
        .groupBy("id")
        .agg(local_month_start(F.min("event_ts"), time_zone).alias("month"))
        .groupBy("month")
        .agg(count("*").alias("control_msgs"))
    )


def reconcile_totals(messages: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Reconcile outbound counts per ``month`` with ``control_msgs`` from status events or an invoice."""
    outbound_counts = (
        messages.filter(is_outbound())
        .groupBy(trunc("day", "month").alias("month"))
        .agg(count("*").alias("outbound_msgs"))
    )
    return (
        union_all([outbound_counts, control_totals])
        .groupBy("month")
        .agg(*sum_columns("outbound_msgs", "control_msgs"))
        .selectExpr(
            "*",
            "outbound_msgs - control_msgs AS difference",
            "outbound_msgs = control_msgs AS reconciled",
        )
    )


def sync_repull_audit(
    feeds: Mapping[str, DataFrame], time_zone: str = "UTC"
) -> DataFrame:
    """Count new and previously loaded keys in each feed's daily load.

    A misconfigured sync cursor raises no error; it shows up as a day that reloads at least half the known keys.
    """
    loaded_keys = union_all(
        df.selectExpr(f"'{feed}' AS feed", f"{FEED_KEYS[feed]} AS key", "extracted_at")
        for feed, df in feeds.items()
    )
    first_sync_day = F.min("sync_day").over(Window.partitionBy("key", "feed"))
    cumulative_keys = F.sum("new_keys").over(
        Window.partitionBy("feed").orderBy("sync_day")
    )
    return (
        loaded_keys.filter("key IS NOT NULL")
        .groupBy("feed", "key", local_date("extracted_at", time_zone).alias("sync_day"))
        .count()
        .withColumn("is_new", col("sync_day") == first_sync_day)
        .groupBy("feed", "sync_day")
        .agg(
            expr("sum(count) AS raw_rows"),
            expr("count_if(is_new) AS new_keys"),
            expr("count_if(NOT is_new) AS repulled_keys"),
        )
        .withColumn("known_keys", cumulative_keys - col("new_keys"))
        .withColumn(
            "is_full_repull", expr("known_keys > 0 AND 2 * repulled_keys >= known_keys")
        )
    )


def unclassified_flow_audit(answers: DataFrame, classification: DataFrame) -> DataFrame:
    """Return flows that have answers but map to no lesson, with the first matching reason."""
    reason = (
        when(isnull("is_denied"), "unknown_package")
        .when(col("is_denied"), "denied")
        .when(isnull("module_name"), "no_module")
        .when(isnull("mini_module"), "no_lesson")
    )
    return (
        answers.groupBy("package_id")
        .agg(
            count("*").alias("answers"),
            count_distinct("contact_id").alias("contacts"),
            F.max("response_ts").alias("last_answer_ts"),
        )
        .join(classification, "package_id", "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(
            "package_id",
            "package_title",
            "reason",
            "answers",
            "contacts",
            "last_answer_ts",
        )
    )


def unmapped_cadres(contact_details: DataFrame, cadre_map: DataFrame) -> DataFrame:
    """Count contacts per raw cadre value with no label in ``cadre_map``, to help extend the mapping."""
    mapped_cadres = cadre_map.filter(is_non_empty("cadre"))
    return (
        contact_details.filter("cadre_raw IS NOT NULL")
        .groupBy("cadre_raw")
        .agg(count("*").alias("contacts"))
        .join(mapped_cadres, "cadre_raw", "anti")
    )


def _get_declared_questions(packages: DataFrame) -> DataFrame:
    """Return the questions declared in the latest definition of each flow."""
    schema = "struct<resources: array<struct<schema: struct<questions: map<string, string>>>>>"
    resources = explode(parse_payload("attributes", schema)["resources"])
    return (
        packages.select(expr("id AS package_id"), resources.alias("resource"))
        .withColumn("question_key", explode(map_keys("resource.schema.questions")))
        .select("package_id", payload_text("question_key").alias("question_key"))
    )


def question_catalog_audit(
    module_answers: DataFrame, packages: DataFrame, classification: DataFrame
) -> DataFrame:
    """Find mismatches between each lesson flow's answered (and so required) and declared questions.

    An ``undeclared`` question, such as one on a tester-only branch, becomes required for all learners.
    An ``unanswered`` question is not required yet, but will revoke completions once anyone answers it.
    """
    lesson_flows = classification.filter("mini_module IS NOT NULL AND NOT is_denied")
    lesson_answers = filter_lesson_answers(module_answers).select(
        "package_id", "question_key", "contact_id"
    )
    mismatched_questions = (
        union_all([lesson_answers, _get_declared_questions(packages)])
        .groupBy("package_id", "question_key")
        .agg(
            count_distinct("contact_id").alias("answered_contacts"),
            bool_or(isnull("contact_id")).alias("is_declared"),
        )
        .filter("answered_contacts = 0 OR NOT is_declared")
    )
    return join_skew_safe(
        mismatched_questions, lesson_flows, "package_id", how="inner"
    ).selectExpr(
        "package_id",
        "question_key",
        "mini_module",
        "if(is_declared, 'unanswered', 'undeclared') AS finding",
        "answered_contacts",
    )
