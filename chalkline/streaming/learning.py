"""Streaming tables for enrollment and lesson completion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from chalkline.models.answers import (
    ANSWER_KEY,
    answer_tuples,
    select_answer_versions,
    enrollment_fact,
)
from chalkline.models.curriculum import join_curriculum
from chalkline.models.lessons import (
    LESSON,
    LESSON_STATE_KEY,
    QUESTION,
    filter_lesson_answers,
    compute_lesson_states,
)
from chalkline.models.staging import EXTRACT_VERSION_ORDER
from chalkline.operators.frames import union_all
from chalkline.sources.store import KEPT, StoredTable
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.runner import StreamingTable, start_stream


def stream_enrollment(
    responses: DataFrame,
    warehouse: Warehouse,
    time_zone: str = "UTC",
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Start a stream that updates each contact's enrollment date as response pages arrive.

    A running minimum is not enough: a correction can move the date later or reassign an answer to
    another contact. The date is therefore recomputed for every contact affected by a micro-batch.
    """
    name = "live_enrollment"
    table = warehouse.reporting(name, ["contact_id"], "enroll_day")
    answers = warehouse.latest(f"{name}_answers", ANSWER_KEY, EXTRACT_VERSION_ORDER)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        changes = answers.merge(batch_df, batch_id).filter("contact_id IS NOT NULL")
        affected_df = answers.matching(changes.select("contact_id"))
        table.upsert(
            enrollment_fact(affected_df, time_zone),
            batch_id,
            instead_of=changes.filter(f"NOT {KEPT}"),
        )

    versions = select_answer_versions(answer_tuples(responses), through="contact_id")
    query = start_stream(
        versions, warehouse.stream_checkpoint(name), process_batch, trigger_interval
    )
    return StreamingTable(table, query)


def _update_question_counts(
    counts_table: StoredTable, changes: DataFrame, batch_id: str
) -> DataFrame:
    """Update the answer count per question and return the questions whose count changed to or from zero."""
    counts = changes.selectExpr(
        *QUESTION, f"if({KEPT}, 1L, -1L) AS gained", "0L AS answers"
    )
    if counts_table.exists():
        counts = union_all([counts, counts_table.read().drop("gained")])
    updated_counts = (
        counts.groupBy(*QUESTION)
        .agg(
            expr("sum(answers) + sum(gained) AS answers"), expr("sum(gained) AS gained")
        )
        .filter("gained != 0")
    )
    count_changes = counts_table.update(
        updated_counts.withColumn(KEPT, col("answers") > 0), batch_id
    )
    return count_changes.filter("answers IN (0, gained)")


def stream_lesson_completion(
    responses: DataFrame,
    classification: DataFrame,
    warehouse: Warehouse,
    time_zone: str = "UTC",
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Start a stream that updates lesson states, retracting completions when a flow gains a question.

    Each micro-batch recomputes the affected contacts. Other contacts in a lesson are recomputed only
    when a flow's required questions change. The classification is snapshotted when the stream first
    starts and reused for its lifetime, so all rows are classified consistently.
    """
    name = "live_lesson_completion"
    table = warehouse.reporting(name, LESSON_STATE_KEY, "start_date")
    answers = warehouse.latest(f"{name}_answers", ANSWER_KEY, EXTRACT_VERSION_ORDER)
    counts_table = warehouse.restricted(f"{name}_questions", QUESTION)
    flows_table = warehouse.restricted(f"{name}_flows")
    flows = (
        flows_table.read()
        if flows_table.exists()
        else flows_table.replace(classification)
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        changes = filter_lesson_answers(
            join_curriculum(answers.merge(batch_df, batch_id), flows)
        )
        changed_questions = _update_question_counts(counts_table, changes, batch_id)
        affected_df = answers.matching(changes.select("contact_id"))
        if table.exists() and not changed_questions.isEmpty():
            affected_flows = flows.join(
                join_curriculum(changed_questions, flows), list(LESSON), "semi"
            )
            # Duplicates from this union are harmless because only distinct questions are counted.
            affected_df = affected_df.union(
                answers.matching(affected_flows.select("package_id"))
            )
        required = (
            counts_table.read().groupBy("package_id").agg(count("*").alias("required"))
        )
        states = compute_lesson_states(
            filter_lesson_answers(join_curriculum(affected_df, flows)),
            required,
            time_zone,
        )
        table.upsert(states, batch_id, instead_of=changes.filter(f"NOT {KEPT}"))

    versions = select_answer_versions(answer_tuples(responses), through="question_key")
    query = start_stream(
        versions, warehouse.stream_checkpoint(name), process_batch, trigger_interval
    )
    return StreamingTable(table, query)
