"""Incremental updates that recompute only the stored rows affected by late-arriving data."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from chalkline.checkpoints import checkpoint_df, materialize_parquet
from chalkline.identity.registry import (
    REGISTRY_KEY,
    phone_registry,
    diff_registries,
    verify_one_active_number,
)
from chalkline.models import messages, staging
from chalkline.models.messages import MESSAGE_COUNTS
from chalkline.operators.changes import find_changed_rows
from chalkline.operators.frames import (
    join_skew_safe,
    semi_join_null_safe,
    sum_columns,
    union_all,
)
from chalkline.plans.programme import Programme
from chalkline.sources.store import KEPT, StoredTable
from chalkline.sources.warehouse import Warehouse

_PHONE_DAY = ("user_key", "day")
_LEARNER_DAY = ("contact_id", "day")


class _HighWaterMark(NamedTuple):
    """A feed's last sync time in epoch microseconds and its row count."""

    last_sync: int | None = None
    rows: int = 0


def _count_phone_days(
    envelopes: DataFrame, status_updates: DataFrame, time_zone: str
) -> DataFrame:
    keyed_df = messages.with_user_key(staging.deduplicate_envelopes(envelopes))
    typed_df = messages.typed_messages(keyed_df, time_zone)
    statuses = messages.message_status(
        staging.deduplicate_status_updates(status_updates)
    )
    return messages.count_messages(
        messages.join_delivery_status(typed_df, statuses), *_PHONE_DAY
    )


def _is_within_high_water_mark(extent: _HighWaterMark) -> Column:
    """Match rows up to the high-water mark, comparing the raw column to allow Parquet predicate pushdown."""
    if extent.last_sync is None:
        return lit(False)
    return col("extracted_at") <= timestamp_micros(lit(extent.last_sync))


def _compute_high_water_mark(
    feed: DataFrame, counted: _HighWaterMark
) -> tuple[_HighWaterMark, bool]:
    """Return the feed's high-water mark and whether syncs after ``counted`` explain its row count change."""
    new_df = feed.filter(~_is_within_high_water_mark(counted))
    last_sync, new_count = new_df.agg(
        unix_micros(F.max("extracted_at")), count("*")
    ).first()
    total = feed.count()
    return (
        _HighWaterMark(last_sync if new_count else counted.last_sync, total),
        total == counted.rows + new_count,
    )


def _compute_phone_day_deltas(
    envelopes: DataFrame,
    statuses: DataFrame,
    counted: Sequence[_HighWaterMark],
    time_zone: str,
) -> DataFrame:
    """Return count deltas for the affected messages: their current counts and their negated previous counts.

    Two key-only scans of the status updates identify the affected rows. Each feed is then scanned once for those rows.
    """

    def materialize_keys(df: DataFrame, column: str) -> DataFrame:
        return materialize_parquet(df.select(column).distinct(), "keys")

    is_old_envelope, is_old_status = map(_is_within_high_water_mark, counted)
    # A redelivered status update may have a different message_id than the version it replaces; both are affected.
    redelivered = semi_join_null_safe(
        statuses, materialize_keys(statuses.filter(~is_old_status), "row_hash")
    )
    ids = materialize_keys(
        union_all([redelivered, envelopes.filter(~is_old_envelope)]), "message_id"
    )
    envelopes = checkpoint_df(semi_join_null_safe(envelopes, ids))
    statuses = checkpoint_df(
        semi_join_null_safe(
            statuses, materialize_keys(semi_join_null_safe(statuses, ids), "row_hash")
        )
    )

    old_counts = _count_phone_days(
        envelopes.filter(is_old_envelope), statuses.filter(is_old_status), time_zone
    )
    return _count_phone_days(envelopes, statuses, time_zone).union(
        old_counts.withColumns({name: -col(name) for name in MESSAGE_COUNTS})
    )


def _with_owners(counts: DataFrame, owners: DataFrame) -> DataFrame:
    return join_skew_safe(
        counts.select(*_PHONE_DAY, *MESSAGE_COUNTS), owners, "user_key"
    )


def _get_current_owners(programme: Programme) -> DataFrame:
    """Return each phone's contact and whether its messages are excluded from the fact table."""
    if programme.settings.apply_exclusions:
        return programme.phone_directory.selectExpr(
            "phone_key AS user_key", "contact_id", "is_excluded"
        )
    return programme.phone_owners.selectExpr(
        "phone_key AS user_key", "contact_id", "false AS is_excluded"
    )


def _refresh_phone_days(
    programme: Programme, table: StoredTable, batch_id: str
) -> None:
    """Update the counts and owner per phone and day, and record each feed's high-water mark."""
    envelopes = staging.select_message_envelopes(programme.input("messages"))
    status_updates = staging.select_status_updates(programme.input("message_statuses"))
    metadata = table.notes()
    time_zone = programme.settings.time_zone
    previous_marks = tuple(
        _HighWaterMark(*mark) for mark in metadata.get("counted", [(), ()])
    )
    feeds = programme.input("messages"), programme.input("message_statuses")
    current_marks, is_append_only = zip(
        *map(_compute_high_water_mark, feeds, previous_marks), strict=True
    )
    if metadata.get("time_zone") != time_zone or not all(is_append_only):
        counts = _count_phone_days(envelopes, status_updates, time_zone)
        phone_days = _with_owners(counts, _get_current_owners(programme))
        table.replace(
            phone_days, batch=batch_id, counted=current_marks, time_zone=time_zone
        )
        return

    owners = checkpoint_df(_get_current_owners(programme))
    stored_owners = (
        table.read()
        .selectExpr("user_key", "struct(contact_id, is_excluded) AS noted")
        .distinct()
    )
    changed_owners = join_skew_safe(stored_owners, owners, "user_key").filter(
        "noted != struct(contact_id, is_excluded)"
    )
    existing_df = table.matching(checkpoint_df(changed_owners.select("user_key")))
    counts = existing_df
    if previous_marks != current_marks:
        deltas = checkpoint_df(
            _compute_phone_day_deltas(
                envelopes, status_updates, previous_marks, time_zone
            )
        )
        existing_df = existing_df.union(
            table.matching(deltas.select(*_PHONE_DAY))
        ).distinct()
        combined_df = existing_df.select(*deltas.columns).union(deltas)
        counts = combined_df.groupBy(*_PHONE_DAY).agg(*sum_columns(*MESSAGE_COUNTS))
        counts = counts.filter("outbound_msgs + inbound_msgs > 0")
    table.revise(
        existing_df, _with_owners(counts, owners), batch_id, counted=current_marks
    )


def _propagate_to_fact(
    phone_days: StoredTable,
    fact: StoredTable,
    previous_batch_id: str | None,
    **metadata: object,
) -> DataFrame:
    """Aggregate the counts per learner and day into the fact table and return the changed rows.

    If the fact table was built from the previous batch of counts, only learner-days in the latest change set
    are recomputed. After an interrupted run or a write by another job, all of them are recomputed.
    """

    def aggregate(counts: DataFrame) -> DataFrame:
        return messages.message_daily_fact(counts.filter("is_excluded IS NOT TRUE"))

    batch_id = phone_days.last_batch()
    changes = phone_days.last_changes()
    if not fact.exists():
        inserted_df = fact.replace(
            aggregate(phone_days.read()), batch=batch_id, **metadata
        )
        return inserted_df.withColumn(KEPT, lit(True))
    if changes is None or fact.last_batch() != previous_batch_id:
        return fact.revise(
            fact.read(), aggregate(phone_days.read()), batch_id, **metadata
        )
    changed_keys = changes.select(*_LEARNER_DAY)
    return fact.revise(
        fact.matching(changed_keys),
        aggregate(phone_days.matching(changed_keys)),
        batch_id,
        **metadata,
    )


def _split_before_and_after(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    return changes.filter(f"NOT {KEPT}").drop(KEPT), changes.filter(KEPT).drop(KEPT)


def refresh_message_fact(programme: Programme) -> DataFrame:
    """Incrementally refresh the daily message fact table and return its inserts, updates and deletes.

    Counts are stored per phone and day. Rows synced since the last refresh are applied as deltas,
    regardless of event date, and only the affected messages are deduplicated again. A profile change
    reattributes its phones' counts without reprocessing messages. If the row count of previously
    processed syncs has changed, all counts are recomputed.
    """
    table_name = "message_daily_fact"
    phone_days = programme.warehouse.restricted("message_phone_days", _PHONE_DAY, "day")
    previous_batch_id = phone_days.last_batch()
    _refresh_phone_days(programme, phone_days, uuid.uuid4().hex)
    fact = programme.warehouse.reporting(table_name, _LEARNER_DAY, "day")
    changes = _propagate_to_fact(
        phone_days, fact, previous_batch_id, built_with=programme.built_with(table_name)
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return find_changed_rows(*_split_before_and_after(changes), _LEARNER_DAY).select(
        *_LEARNER_DAY,
        change_type.alias("change"),
        *(f"new.{name}" for name in MESSAGE_COUNTS),
    )


def merge_phone_captures(
    warehouse: Warehouse, users: DataFrame, captures: DataFrame, new_captures: DataFrame
) -> DataFrame:
    """Merge ``new_captures`` into the stored registry and return the audit trail.

    ``captures`` holds all captures to date. A backdated capture can split or merge closed validity periods,
    so the full history of each ``user_id`` in ``new_captures`` is rebuilt. Other users are unchanged.
    """
    table = warehouse.restricted("phone_registry", REGISTRY_KEY, "valid_from")
    affected_ids = new_captures.select("user_id")
    affected_users = users.join(affected_ids.toDF("id").distinct(), "id", "semi")
    histories = phone_registry(
        affected_users, semi_join_null_safe(captures, affected_ids)
    )
    changes = table.revise(table.matching(affected_ids), histories)
    verify_one_active_number(table.read())
    return diff_registries(*_split_before_and_after(changes))
