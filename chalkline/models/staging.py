"""Staging models that deduplicate each raw feed to one row per record.

Feeds contain late-arriving rows, duplicates and multiple versions. Keys are compared as exact
strings, and null is treated as a regular key so that the data tests can report it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from chalkline.checkpoints import materialize_parquet
from chalkline.functions.text import is_non_empty
from chalkline.functions.times import parse_epoch
from chalkline.operators.latest import latest_per_key

CONTACT_VERSION_ORDER = ("updated_at", "extracted_at")
EVENT_VERSION_ORDER = ("event_ts", "extracted_at")
EXTRACT_VERSION_ORDER = ("extracted_at",)


def with_event_time(feed: DataFrame) -> DataFrame:
    """Add ``event_ts``, parsed from the epoch ``timestamp`` of a message or status update."""
    return feed.withColumn("event_ts", parse_epoch(col("timestamp")))


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """Keep each contact's most recently updated version, even if an older one was extracted later."""
    return latest_per_key(contacts, ["id"], CONTACT_VERSION_ORDER)


def latest_messages(messages: DataFrame) -> DataFrame:
    """Keep the latest version of each message, by parsed event time and then extraction time."""
    return latest_per_key(with_event_time(messages), ["id"], EVENT_VERSION_ORDER).drop(
        "event_ts"
    )


def find_unparseable_time_messages(messages: DataFrame) -> DataFrame:
    """Return all versions of messages that have a non-empty timestamp but no parseable one.

    Only ids are shuffled to find them. The ids are materialised so that Spark knows their small size
    and can filter the messages without shuffling them.
    """
    unparseable_ids = (
        with_event_time(messages.filter(is_non_empty("timestamp")))
        .groupBy("id")
        .agg(count("event_ts").alias("readable"))
        .filter("readable = 0")
    )
    return messages.join(materialize_parquet(unparseable_ids, "untimed"), "id", "semi")


def latest_statuses(statuses: DataFrame, through: str = "extracted_at") -> DataFrame:
    """Deduplicate status updates by ``row_hash``, keeping all distinct updates for each message.

    Ties are broken in column order, so columns after ``through`` can be pruned before the shuffle
    without changing the deduplicated values of the rest.
    """
    required_columns = {
        *statuses.columns[: statuses.columns.index(through) + 1],
        "row_hash",
        *EVENT_VERSION_ORDER,
    }
    timestamped = with_event_time(statuses)
    projected = timestamped.select(
        *(name for name in timestamped.columns if name in required_columns)
    )
    return latest_per_key(projected, ["row_hash"], EVENT_VERSION_ORDER).drop("event_ts")


def latest_packages(packages: DataFrame) -> DataFrame:
    """Keep the most recently extracted definition of each flow, even if it is malformed."""
    return latest_per_key(packages, ["id"], EXTRACT_VERSION_ORDER)


def latest_response_pages(pages: DataFrame) -> DataFrame:
    """Keep the most recently extracted version of each response page, even if it is malformed."""
    return latest_per_key(pages, ["page_id"], EXTRACT_VERSION_ORDER)


def select_message_envelopes(messages: DataFrame) -> DataFrame:
    """Select the columns metrics need from messages with an id, preserving deduplication order.

    Metrics use a message's timestamp, direction and phone. The body is only needed as a tie-breaker
    ahead of an inbound message's sender, so the long outbound bodies are nulled before any shuffle.
    """
    return with_event_time(messages.filter("id IS NOT NULL")).selectExpr(
        "id AS message_id",
        "event_ts",
        "extracted_at",
        "to_phone",
        "from_phone",
        "_vnd IS NOT NULL AS is_outbound",
        "if(_vnd IS NULL, text, NULL) AS text",
        "type",
        "contacts",
    )


def deduplicate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Deduplicate message envelopes, keeping the same version as :func:`latest_messages`."""
    return latest_per_key(envelopes, ["message_id"], EVENT_VERSION_ORDER)


def select_status_updates(statuses: DataFrame) -> DataFrame:
    """Select the status columns that delivery metrics need, preserving deduplication order."""
    return with_event_time(statuses).select(
        "row_hash",
        "event_ts",
        "extracted_at",
        expr("id AS message_id"),
        "status",
        is_non_empty("errors").alias("has_error"),
    )


def deduplicate_status_updates(status_updates: DataFrame) -> DataFrame:
    """Deduplicate status updates, keeping the same version as :func:`latest_statuses`."""
    return latest_per_key(status_updates, ["row_hash"], EVENT_VERSION_ORDER)
