"""Incremental sync of raw feeds into stored tables, without reloading the full history."""

from datetime import UTC, date, datetime
from math import floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from chalkline.errors import CursorError
from chalkline.functions.times import local_month_start
from chalkline.models.staging import EVENT_VERSION_ORDER
from chalkline.operators.frames import create_run_summary, sum_columns, union_all
from chalkline.sources.exports import LANDING_COLUMNS, with_landing_columns
from chalkline.sources.schemas import FEED_KEYS
from chalkline.sources.store import KEPT, LatestTable
from chalkline.sources.warehouse import Warehouse

SYNC_SCHEMA = (
    "feed string, sync_no int, cursor_from long, cursor_to long,"
    " rows_read long, stored_keys long, missed_rows long"
)

# Upper bound for plausible epoch seconds; a larger cursor was most likely given in milliseconds.
_MAX_CURSOR_SECONDS = 100_000_000_000


class SyncResult(NamedTuple):
    """Metrics for one sync. ``missed_rows`` counts late-arriving rows with an event time before the cursor."""

    feed: str
    sync_no: int
    cursor_from: int
    cursor_to: int
    rows_read: int
    stored_keys: int
    missed_rows: int


def parse_cursor_seconds(cursor: str | int | None) -> int:
    """Parse a cursor given as epoch seconds or an ISO 8601 string, assuming UTC if it has no offset."""
    text = str(cursor)
    if text.isascii() and text.isdigit():
        if int(text) > _MAX_CURSOR_SECONDS:
            raise CursorError(f"cursor {cursor!r} is too large for epoch seconds")
        return int(text)
    try:
        cursor_ts = datetime.fromisoformat(text)
    except ValueError:
        raise CursorError(
            f"cursor {cursor!r} is neither epoch seconds nor ISO text"
        ) from None
    return floor(cursor_ts.replace(tzinfo=cursor_ts.tzinfo or UTC).timestamp())


def open_synced_table(warehouse: Warehouse, feed: str) -> LatestTable:
    """Open the target table of :func:`sync_feed`, which has one row per key with its ``event_ts``."""
    return warehouse.latest(f"synced_{feed}", [FEED_KEYS[feed]], EVENT_VERSION_ORDER)


def sync_feed(
    warehouse: Warehouse, feed: str, source: DataFrame, start: str | int
) -> SyncResult:
    """Upsert messages or status updates from the stored cursor onward, or from ``start`` on the first run.

    The cursor advances to the latest event time read, ignoring events timestamped after their extraction:
    clock skew in one row could otherwise cause all later rows to be skipped. It is committed atomically
    with the data, so it never gets ahead of the written rows. If the source already has the landing columns,
    only files from the cursor onward and files from new extracts are read.
    """
    table = open_synced_table(warehouse, feed)
    metadata = table.notes()
    initial_cursor = parse_cursor_seconds(start)
    cursor = parse_cursor_seconds(metadata.get("cursor", start))
    df = (
        source
        if set(LANDING_COLUMNS) <= set(source.columns)
        else with_landing_columns(source)
    )

    previous_mark = lit(metadata.get("seen_through")).cast("long")
    new_df = df.filter(
        previous_mark.isNull() | (col("extracted_at") > timestamp_micros(previous_mark))
    )
    max_extracted_at = greatest(unix_micros(F.max("extracted_at")), previous_mark)
    in_scope_df = new_df.filter(_is_at_or_after_cursor(initial_cursor))
    missed_rows, high_water_mark = in_scope_df.agg(
        count_if(~_is_at_or_after_cursor(cursor)), max_extracted_at
    ).first()

    batch_df = df.filter(_is_at_or_after_cursor(cursor)).drop("event_month")
    max_valid_event_ts = unix_seconds(
        expr("max(event_ts) FILTER (WHERE event_ts <= extracted_at)")
    )
    rows_read, next_cursor = batch_df.agg(
        count("*"), greatest(max_valid_event_ts, lit(cursor))
    ).first()

    changes = table.set_aside(table.improvements(batch_df))
    new_key_count = changes.dropna(subset=table.key).selectExpr(
        f"count_if({KEPT}) - count_if(NOT {KEPT})"
    )
    stored_keys = metadata.get("stored_keys", 0) + new_key_count.first()[0]
    sync_no = metadata.get("sync_no", 0) + 1
    sync_state = {
        "cursor": next_cursor,
        "seen_through": high_water_mark,
        "sync_no": sync_no,
    }
    table.update(changes, lists_displaced=True, stored_keys=stored_keys, **sync_state)
    return SyncResult(
        feed, sync_no, cursor, next_cursor, rows_read, stored_keys, missed_rows
    )


def _is_at_or_after_cursor(cursor: int) -> Column:
    """Match events at or after the cursor, comparing raw columns to allow partition and row group pruning."""
    cursor_ts = timestamp_seconds(lit(cursor))
    return (col("event_month") >= local_month_start(cursor_ts)) & (
        col("event_ts") >= cursor_ts
    )


def _is_extracted_in_month(month: date) -> Column:
    """Match rows extracted in a UTC month, using a range to allow Parquet predicate pushdown."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=UTC)
    return (col("extracted_at") >= start) & (col("extracted_at") < end)


def merge_by_month(table: LatestTable, feed: DataFrame) -> DataFrame:
    """Merge a feed into a table in batches by extraction month, oldest first, and return per-batch metrics.

    Each batch is committed separately, so an interrupted backfill loses at most one month of progress.
    """
    initial_count = table.read().count() if table.exists() else 0
    batches = sorted(
        feed.groupBy(local_month_start("extracted_at"))
        .agg(count("*"), count_distinct(struct(*table.key)))
        .collect()
    )
    batch_sizes = create_run_summary(
        feed.sparkSession, batches, "batch_month date, batch_rows long, ids long"
    )
    metric_dfs = [batch_sizes.selectExpr("*", "0 AS new", "0 AS updated")]
    for month, *_ in batches:
        changes = table.merge(feed.filter(_is_extracted_in_month(month)))
        change_flags = changes.selectExpr(
            f"int({KEPT}) AS new", f"int(NOT {KEPT}) AS updated"
        )
        metric_dfs.append(change_flags.withColumn("batch_month", lit(month)))
    inserted = col("new") - col("updated")
    return (
        union_all(metric_dfs)
        .groupBy("batch_month")
        .agg(*sum_columns("batch_rows", "ids", "new", "updated"))
        .select(
            "batch_month",
            "batch_rows",
            inserted.alias("inserted"),
            "updated",
            expr("ids - new AS unchanged"),
            (F.sum(inserted).over(Window.orderBy("batch_month")) + initial_count).alias(
                "table_rows"
            ),
        )
    )
