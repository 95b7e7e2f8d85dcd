"""Data quality checks for reply latency, timestamp parsing and PII leaks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    contains,
    explode,
    isnotnull,
    length,
    lower,
    trim,
    when,
)

from chalkline.functions.text import extract_digits, is_non_empty
from chalkline.models.staging import with_event_time

# Published columns that contain learner-entered text.
_FREE_TEXT_COLUMNS = ("county", "facility", "learning_path")

# Shorter phone numbers and names cause false positives in ordinary text.
_MIN_PHONE_LENGTH = 7
_MIN_NAME_LENGTH = 4


def find_negative_latencies(sessions: DataFrame) -> DataFrame:
    """Return sessions with negative latency, which indicates a message matched to an earlier reply."""
    return sessions.filter("latency_seconds < 0")


def find_late_replies(sessions: DataFrame, window_seconds: int) -> DataFrame:
    """Return sessions answered after the reply window and therefore excluded from latency metrics."""
    return sessions.filter(col("latency_seconds") > window_seconds)


def unmatched_inbound(sessions: DataFrame) -> DataFrame:
    """Return inbound messages with no matching reply."""
    return sessions.filter("out_ts IS NULL").drop("out_ts", "latency_seconds")


def _select_raw_timestamps(messages: DataFrame) -> DataFrame:
    return messages.filter(isnotnull("id") & is_non_empty("timestamp")).selectExpr(
        "id AS message_id", "timestamp AS raw_timestamp"
    )


def find_unparseable_timestamps(messages: DataFrame) -> DataFrame:
    """Return deduplicated messages whose non-empty timestamp is not a valid epoch, a sign of type drift."""
    return _select_raw_timestamps(with_event_time(messages).filter("event_ts IS NULL"))


def find_lost_timestamps(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return deduplicated messages that have a raw timestamp but a null ``event_ts`` in the stored event."""
    return _select_raw_timestamps(messages).join(
        events.filter("event_ts IS NULL"), "message_id", "semi"
    )


def find_leaked_identifiers(learners: DataFrame, profiles: DataFrame) -> DataFrame:
    """Flag published free text containing the learner's own phone number or name, without returning the PII."""
    identifiers = profiles.select(
        "contact_id",
        extract_digits("phone").alias("phone"),
        trim("given_name").alias("name"),
    )
    has_phone = (length("phone") >= _MIN_PHONE_LENGTH) & contains(
        extract_digits("value"), "phone"
    )
    has_name = (length("name") >= _MIN_NAME_LENGTH) & lower("value").contains(
        lower("name")
    )
    findings = array(when(has_phone, "phone"), when(has_name, "name"))
    return (
        learners.join(identifiers, "contact_id")
        .unpivot(
            ["learner_key", "phone", "name"],
            list(_FREE_TEXT_COLUMNS),
            "column_name",
            "value",
        )
        .select("learner_key", "column_name", explode(findings).alias("finding"))
        .filter("finding IS NOT NULL")
    )
