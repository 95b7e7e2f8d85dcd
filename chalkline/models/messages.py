"""Message events, delivery status and reply latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile,
    unix_seconds,
    when,
    zeroifnull,
)

from chalkline.functions.payloads import first_element_field
from chalkline.functions.text import extract_digits, surrogate_key
from chalkline.functions.times import local_date
from chalkline.operators.frames import (
    join_skew_safe,
    sum_columns,
    with_column_computed_once,
)
from chalkline.operators.timeline import next_event_time

INBOUND, OUTBOUND = "inbound", "outbound"

# Delivery statuses in lifecycle order. Any other status has rank 0.
STATUS_RANKS = {"sent": 1, "delivered": 2, "read": 3}

# Placeholder contact id for the surrogate key of fact rows whose phone matches no profile.
_UNATTRIBUTED = "(unattributed)"

MESSAGE_COUNTS = (
    "outbound_msgs",
    "inbound_msgs",
    "delivered_msgs",
    "sent_msgs",
    "failed_msgs",
)
DELIVERY_COUNTS = ("outbound_msgs", "sent_msgs", "delivered_msgs", "failed_msgs")


def is_outbound() -> Column:
    """Return whether a typed message was sent by the service."""
    return col("direction") == OUTBOUND


def direction() -> Column:
    """Derive ``direction`` from a message envelope's ``is_outbound`` flag."""
    return when(col("is_outbound"), OUTBOUND).otherwise(INBOUND).alias("direction")


def with_user_key(envelopes: DataFrame) -> DataFrame:
    """Add ``user_key``, the phone digits of the recipient (outbound) or the sender (inbound)."""
    sender = first_element_field("contacts", "wa_id")
    phone = when(col("is_outbound"), col("to_phone")).otherwise(sender)
    return with_column_computed_once(envelopes, "user_key", extract_digits(phone))


def typed_messages(keyed_envelopes: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Derive the surrogate key, direction and local date for the output of :func:`with_user_key`."""
    return keyed_envelopes.select(
        surrogate_key("message_id").alias("id"),
        "message_id",
        direction(),
        "user_key",
        "event_ts",
        local_date("event_ts", time_zone).alias("day"),
        "type",
    )


def attributed(df: DataFrame, phone_owners: DataFrame) -> DataFrame:
    """Look up ``contact_id`` by ``user_key``, or null if unmatched. No rows are added or dropped."""
    return join_skew_safe(
        df, phone_owners.selectExpr("phone_key AS user_key", "contact_id"), "user_key"
    )


def attribute_and_drop_excluded(df: DataFrame, phone_directory: DataFrame) -> DataFrame:
    """Look up ``contact_id`` and drop rows for excluded phones. Unmatched rows are kept."""
    phone_lookup = phone_directory.selectExpr(
        "phone_key AS user_key", "contact_id", "is_excluded"
    )
    return (
        join_skew_safe(df, phone_lookup, "user_key")
        .filter("is_excluded IS NOT TRUE")
        .drop("is_excluded")
    )


def message_events(attributed_messages: DataFrame) -> DataFrame:
    """Select the warehouse columns from typed, attributed messages."""
    return attributed_messages.selectExpr(
        "id", "message_id", "direction", "user_key", "contact_id", "event_ts", "day"
    )


def delivery_state_aggregates() -> list[Column]:
    """Return aggregates for a message's highest status rank and whether any update had an error."""
    rank = zeroifnull(array_position(lit(list(STATUS_RANKS)), col("status"))).cast(
        "int"
    )
    return [F.max(rank).alias("status_rank"), bool_or("has_error").alias("any_error")]


def message_status(status_updates: DataFrame) -> DataFrame:
    """Aggregate status updates to one row per message, regardless of their order."""
    return (
        status_updates.filter("message_id IS NOT NULL")
        .groupBy("message_id")
        .agg(*delivery_state_aggregates())
        .select(surrogate_key("message_id").alias("id"), "*")
    )


def with_delivery_outcomes(messages: DataFrame) -> DataFrame:
    """Add ``sent``, ``delivered`` and ``failed`` flags, which are only true for outbound messages.

    A message can be both delivered and failed. All three flags are false if it has no status.
    """
    outcomes = {
        "sent": col("status_rank") >= STATUS_RANKS["sent"],
        "delivered": col("status_rank") >= STATUS_RANKS["delivered"],
        "failed": col("any_error"),
    }
    outbound = is_outbound()
    return messages.withColumns(
        {
            name: (outbound & outcome).eqNullSafe(True)
            for name, outcome in outcomes.items()
        }
    )


def join_delivery_status(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join messages to their status. No shuffle is needed if both are already grouped by message."""
    return with_delivery_outcomes(
        messages.join(statuses.drop("id"), "message_id", "left")
    )


def count_messages(deliveries: DataFrame, *by: Column | str) -> DataFrame:
    """Count the rows from :func:`with_delivery_outcomes` by direction and outcome for each group."""
    outbound = is_outbound()
    return deliveries.groupBy(*by).agg(
        count_if(outbound).alias("outbound_msgs"),
        count_if(~outbound).alias("inbound_msgs"),
        count_if("delivered").alias("delivered_msgs"),
        count_if("sent").alias("sent_msgs"),
        count_if("failed").alias("failed_msgs"),
    )


def message_daily_fact(counts: DataFrame) -> DataFrame:
    """Sum the attributed output of :func:`count_messages` per learner and day.

    Pre-aggregating by phone and day limits skew: a high-volume phone enters the attribution join as
    one row per day. Null keys are kept, so messages without a contact or timestamp are counted too.
    """
    contact_key = coalesce("contact_id", lit(_UNATTRIBUTED))
    return (
        counts.groupBy("contact_id", "day")
        .agg(*sum_columns(*MESSAGE_COUNTS))
        .select(surrogate_key(contact_key, "day").alias("id"), "*")
    )


def match_replies(messages: DataFrame) -> DataFrame:
    """Match each inbound message to the first outbound timestamp at or after it for the same phone.

    Several messages may share a reply, and there is no maximum delay. Timestamps are truncated to
    seconds for latency, so 0.9 s to 1.1 s gives 1. Messages without a timestamp or phone are dropped.
    """
    events = (
        messages.filter("event_ts IS NOT NULL AND user_key != ''")
        .withColumns({"in_ts": col("event_ts"), "is_reply": is_outbound()})
        .drop("message_id", "direction", "event_ts", "type")
    )
    passthrough_columns = events.drop("user_key", "in_ts", "is_reply").columns
    matched = next_event_time(
        events, "user_key", "in_ts", col("is_reply"), "out_ts", passthrough_columns
    )
    return matched.withColumn(
        "latency_seconds", unix_seconds("out_ts") - unix_seconds("in_ts")
    )


def reply_sessions(attributed_matches: DataFrame) -> DataFrame:
    """Select the warehouse columns from the attributed output of :func:`match_replies`."""
    return attributed_matches.selectExpr(
        "id", "day", "user_key", "contact_id", "in_ts", "out_ts", "latency_seconds"
    )


def filter_within_reply_window(sessions: DataFrame, window_seconds: int) -> DataFrame:
    """Keep sessions with a reply latency between 0 and ``window_seconds``, inclusive."""
    return sessions.filter(col("latency_seconds").between(0, window_seconds))


def session_latency(sessions: DataFrame, window_seconds: int) -> DataFrame:
    """Return one row per session answered within the reply window, without phone numbers.

    Row-level latencies let reports compute exact percentiles.
    """
    return filter_within_reply_window(sessions, window_seconds).selectExpr(
        "id", "day", "contact_id", "latency_seconds"
    )


def latency_histogram(sessions: DataFrame, *by: Column | str) -> DataFrame:
    """Count ``sessions`` per group and whole second of latency.

    Latencies within the reply window have low cardinality, so exact percentiles can be computed from
    these counts without collecting a group's rows.
    """
    return sessions.groupBy(*by, "latency_seconds").agg(count("*").alias("sessions"))


def latency_percentile(quantile: float | list[float]) -> Column:
    """Aggregate :func:`latency_histogram` rows to exact, linearly interpolated percentiles."""
    return percentile("latency_seconds", quantile, col("sessions"))
