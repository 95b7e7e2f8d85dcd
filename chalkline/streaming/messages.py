"""Streaming tables for message events, delivery status and reply sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from chalkline.checkpoints import checkpoint_df
from chalkline.functions.text import surrogate_key
from chalkline.functions.times import local_date
from chalkline.models import messages, staging
from chalkline.operators.frames import semi_join_null_safe, sum_columns, union_all
from chalkline.operators.sieve import split_by_key_bitmap
from chalkline.reports.delivery import with_delivery_rates
from chalkline.settings import DEFAULTS
from chalkline.sources.store import KEPT, LatestTable
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.runner import StreamingTable, start_stream

_DAILY_COUNTS = ("inbound_msgs", *messages.DELIVERY_COUNTS)


def stream_message_events(
    message_stream: DataFrame,
    phone_owners: DataFrame,
    warehouse: Warehouse,
    time_zone: str = "UTC",
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Maintain one typed row per message, attributed using a snapshot of phone owners taken at stream start.

    A later duplicate replaces the stored envelope and its row only if it ranks higher in the version order.
    """
    name = "live_message_events"
    table = warehouse.restricted(name, ["message_id"], "event_ts")
    envelopes = warehouse.latest(
        f"{name}_messages", ["message_id"], staging.EVENT_VERSION_ORDER
    )
    owners = checkpoint_df(phone_owners)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        changes = envelopes.merge(batch_df, batch_id)
        typed = messages.typed_messages(
            messages.with_user_key(changes.filter(KEPT)), time_zone
        )
        events = messages.message_events(messages.attributed(typed, owners))
        superseded = changes.filter(f"NOT {KEPT}").select(
            "message_id", "event_ts", KEPT
        )
        updates = union_all([events.withColumn(KEPT, lit(True)), superseded])
        table.update(updates, batch_id, lists_displaced=True)

    query = start_stream(
        staging.select_message_envelopes(message_stream),
        warehouse.stream_checkpoint(name),
        process_batch,
        trigger_interval,
    )
    return StreamingTable(table, query)


def live_message_status(
    status_stream: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingTable:
    """Maintain each message's most advanced delivery status and the earliest timestamp of each status.

    The state holds only min and max aggregates, so duplicate and out-of-order events do not affect it.
    """
    name = "live_message_status"
    table = warehouse.restricted(
        name, ["message_id"], "least(sent_at, delivered_at, read_at)"
    )
    status_timestamps = [
        F.min(when(col("status") == status, col("event_ts"))).alias(f"{status}_at")
        for status in messages.STATUS_RANKS
    ]
    states = (
        staging.select_status_updates(status_stream)
        .filter("message_id IS NOT NULL")
        .groupBy("message_id")
        .agg(*messages.delivery_state_aggregates(), *status_timestamps)
    )
    query = start_stream(
        states, warehouse.stream_checkpoint(name), table.upsert, trigger_interval
    )
    return StreamingTable(table, query)


def _union_delivery_feeds(
    message_stream: DataFrame, status_stream: DataFrame
) -> DataFrame:
    """Union the message and status feeds, preserving each feed's tie-break order."""
    envelopes = staging.select_message_envelopes(message_stream).drop(
        "text", "type", "contacts"
    )
    status_updates = staging.select_status_updates(status_stream).withColumnRenamed(
        "row_hash", "record"
    )
    return union_all(
        [
            envelopes.selectExpr("'message' AS feed", "message_id AS record", "*"),
            status_updates.selectExpr("'notice' AS feed", "*"),
        ]
    )


def _compute_daily_deltas(
    records: LatestTable, changes: DataFrame, time_zone: str
) -> DataFrame:
    """Compute daily count deltas for a merge: add each message's new state and subtract its previous state.

    The previous state is the stored records, minus the new ones, plus the superseded ones. Messages
    unaffected by the merge therefore net to zero.
    """
    day = when(col("feed") == "message", local_date("event_ts", time_zone)).alias("day")
    changes = changes.filter("message_id IS NOT NULL")
    record_counts = (
        union_all([records.around(changes.select("message_id")), changes])
        .filter("message_id IS NOT NULL")
        .groupBy("message_id", day, "is_outbound", "status", "has_error")
        .agg(
            count_if(isnull(KEPT)).alias("now"),
            expr(f"sum(if({KEPT}, -1, 1)) AS before"),
        )
    )
    states = (
        record_counts.withColumn("sign", explode(lit([1, -1])))
        .filter("if(sign = 1, now, before) > 0")
        .groupBy("message_id", "sign")
        .agg(
            F.max("day").alias("day"),
            F.max("is_outbound").alias("is_outbound"),
            *messages.delivery_state_aggregates(),
        )
        .filter("day IS NOT NULL")
        .select("*", messages.direction())
    )
    return messages.count_messages(
        messages.with_delivery_outcomes(states), "day", "sign"
    ).selectExpr("day", *(f"sign * {name} AS {name}" for name in _DAILY_COUNTS))


def live_daily_delivery(
    message_stream: DataFrame,
    status_stream: DataFrame,
    warehouse: Warehouse,
    time_zone: str = "UTC",
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Maintain daily volume, success and downtime metrics from the message and status streams.

    A status update may arrive before its message or months after it. Each message affected by a batch
    is subtracted from the day it was previously counted on, then recounted in its current state.
    """
    name = "live_daily_delivery"
    table = warehouse.reporting(name)
    records = warehouse.latest(
        f"{name}_records", ["record", "feed"], staging.EVENT_VERSION_ORDER
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if table.last_batch() == batch_id:
            return
        counts = _compute_daily_deltas(
            records, records.merge(batch_df, batch_id), time_zone
        )
        if table.exists():
            counts = union_all([counts, table.read()])
        daily_totals = (
            counts.groupBy("day")
            .agg(*sum_columns(*_DAILY_COUNTS))
            .filter("inbound_msgs + outbound_msgs > 0")
        )
        table.replace(with_delivery_rates(daily_totals), batch=batch_id)

    combined_stream = _union_delivery_feeds(message_stream, status_stream)
    query = start_stream(
        combined_stream,
        warehouse.stream_checkpoint(name),
        process_batch,
        trigger_interval,
    )
    return StreamingTable(table, query)


def _find_affected_days(timeline: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the days per phone whose sessions a change may affect, with the ``next_reply`` after each day.

    These are the day of the change and the preceding days, back to the most recent one with a reply. The window
    runs over one row per phone and day, regardless of message volume. Phones with no changes return no rows.
    """
    first_reply = F.min(when(col("is_outbound"), col("event_ts")))
    changed_days = changes.selectExpr("user_key", "day", "day AS changed_on")
    days = (
        union_all(
            [
                split_by_key_bitmap(timeline, changed_days.select("user_key")).possible,
                changed_days,
            ]
        )
        .groupBy("user_key", "day")
        .agg(first_reply.alias("first_reply"), F.max("changed_on").alias("changed_on"))
    )
    desc_window = Window.partitionBy("user_key").orderBy(desc("day"))
    lookahead_columns = {
        "next_reply": F.min("first_reply").over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "next_change": F.min("changed_on").over(desc_window),
    }
    is_affected = col("next_change") <= coalesce(
        local_date("next_reply"), "next_change"
    )
    return (
        days.withColumns(lookahead_columns)
        .filter(is_affected)
        .select("user_key", "day", "next_reply")
    )


def _filter_session_envelopes(envelopes: DataFrame) -> DataFrame:
    """Filter to envelopes that can belong to a session and add their UTC date."""
    return envelopes.filter("event_ts IS NOT NULL AND user_key != ''").select(
        "user_key",
        "message_id",
        "event_ts",
        "is_outbound",
        local_date("event_ts").alias("day"),
    )


def get_messages_to_rematch(envelopes: LatestTable, changes: DataFrame) -> DataFrame:
    """Return the messages that need rematching after a merge, excluding the rest of each phone's history."""
    affected_days = checkpoint_df(
        _find_affected_days(
            _filter_session_envelopes(envelopes.read()),
            _filter_session_envelopes(changes),
        )
    )
    affected_messages = semi_join_null_safe(
        _filter_session_envelopes(envelopes.read_days(affected_days.select("day"))),
        affected_days.drop("next_reply"),
    )
    next_replies = affected_days.dropna().selectExpr(
        "user_key", "next_reply AS event_ts", "true AS is_outbound"
    )
    return union_all([affected_messages, next_replies]).select(
        "user_key", "message_id", "event_ts", messages.direction()
    )


def stream_reply_sessions(
    message_stream: DataFrame,
    warehouse: Warehouse,
    window_seconds: int = DEFAULTS.reply_window_seconds,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Incrementally match each learner message to its reply, marking it ``answered``, ``late`` or ``waiting``.

    For each phone, a batch rematches only the days between the replies before and after a changed message.
    """
    name = "live_reply_sessions"
    table = warehouse.reporting(name, ["id"], "in_ts")
    envelopes = warehouse.latest(
        f"{name}_messages", ["message_id"], staging.EVENT_VERSION_ORDER
    )
    message_hash = surrogate_key("message_id")
    outcome = (
        when(isnull("out_ts"), "waiting")
        .when(col("latency_seconds") > window_seconds, "late")
        .otherwise("answered")
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        changes = envelopes.merge(batch_df, batch_id)
        conversations = get_messages_to_rematch(envelopes, changes).withColumn(
            "id", message_hash
        )
        sessions = messages.match_replies(conversations).select(
            "id",
            "in_ts",
            "out_ts",
            "latency_seconds",
            outcome.alias("outcome"),
            lit(True).alias(KEPT),
        )
        superseded = changes.filter(f"NOT {KEPT} AND NOT is_outbound").select(
            message_hash.alias("id"), col("event_ts").alias("in_ts"), KEPT
        )
        table.update(union_all([sessions, superseded]), batch_id)

    keyed_stream = messages.with_user_key(
        staging.select_message_envelopes(message_stream)
    )
    query = start_stream(
        keyed_stream, warehouse.stream_checkpoint(name), process_batch, trigger_interval
    )
    return StreamingTable(table, query)
