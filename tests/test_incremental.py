"""Tests that incremental syncs, merges and refreshes match a full rebuild, even when interrupted or rerun."""

import pytest
from pyspark.sql.functions import col

from chalkline.cli import main
from chalkline.errors import CursorError
from chalkline.models.staging import CONTACT_VERSION_ORDER, with_event_time
from chalkline.plans import incremental, sync
from chalkline.plans.programme import Programme
from chalkline.settings import Settings
from chalkline.sources.exports import with_landing_columns
from chalkline.sources.warehouse import Warehouse
from tests.results import assert_matches_sql_definition, values
from tests.rows import (
    BASE_EPOCH,
    parse_timestamp,
    make_capture,
    make_contact,
    make_input_df,
    make_message_status,
    parse_date,
    outbound,
    make_programme,
    make_user,
)
from tests.stops import stopped_at_commit_of

_FACT_SOURCES = ("contacts", "messages", "message_statuses")


def _filter_inputs_as_of(programme: Programme, cutoff_day: str) -> Programme:
    before_cutoff = col("extracted_at") < parse_timestamp(cutoff_day)
    return programme.with_inputs(
        **{feed: programme.input(feed).filter(before_cutoff) for feed in _FACT_SOURCES}
    )


@pytest.mark.parametrize(
    "cursor",
    [BASE_EPOCH, str(BASE_EPOCH), "2026-07-01T10:00:00.900Z", "2026-07-01T13:00+03:00"],
)
def test_parses_supported_cursor_formats(cursor):
    assert sync.parse_cursor_seconds(cursor) == BASE_EPOCH


@pytest.mark.parametrize(
    "cursor", [None, "", "yesterday", "-5", "01/07/2026", BASE_EPOCH * 1000]
)
def test_sync_rejects_invalid_cursor(spark, tmp_path, cursor):
    warehouse = Warehouse(spark, str(tmp_path))
    source = make_input_df(spark, "messages", [outbound("a", "1", BASE_EPOCH)])
    with pytest.raises(CursorError):
        sync.sync_feed(warehouse, "messages", source, cursor)
    sync.open_synced_table(warehouse, "messages").replace(
        with_event_time(source), cursor=cursor
    )
    with pytest.raises(CursorError):
        sync.sync_feed(warehouse, "messages", source, BASE_EPOCH)


def test_sync_resumes_from_stored_cursor(spark, tmp_path):
    def run_sync(rows):
        source = make_input_df(spark, "messages", rows)
        return sync.sync_feed(
            Warehouse(spark, str(tmp_path)), "messages", source, BASE_EPOCH
        )[1:]

    initial_rows = [
        outbound("too old", "1", BASE_EPOCH - 1),
        outbound("a", "1", f"{BASE_EPOCH + 10}.7"),
        outbound("years ahead", "1", BASE_EPOCH + 10**8),
        outbound("untimed", "1", None),
        outbound(None, "1", BASE_EPOCH),
    ]
    late_rows = [
        outbound("missed", "1", BASE_EPOCH + 5, parse_timestamp("08-01")),
        outbound("b", "1", BASE_EPOCH + 20, parse_timestamp("08-01")),
    ]
    assert run_sync([]) == (1, BASE_EPOCH, BASE_EPOCH, 0, 0, 0)
    assert run_sync(initial_rows) == (2, BASE_EPOCH, BASE_EPOCH + 10, 3, 2, 0)
    with stopped_at_commit_of("synced_messages"):
        run_sync(initial_rows + late_rows)
    assert run_sync(initial_rows + late_rows) == (
        3,
        BASE_EPOCH + 10,
        BASE_EPOCH + 20,
        3,
        3,
        1,
    )
    assert run_sync([]) == (4, BASE_EPOCH + 20, BASE_EPOCH + 20, 0, 3, 0)
    assert run_sync(initial_rows + late_rows) == (
        5,
        BASE_EPOCH + 20,
        BASE_EPOCH + 20,
        2,
        3,
        0,
    )


def test_monthly_merges_keep_latest_contacts_and_are_idempotent(
    spark, odd_dir, tmp_path
):
    table = Warehouse(spark, str(tmp_path)).latest(
        "contacts", ["id"], CONTACT_VERSION_ORDER
    )
    contacts = Programme(spark, odd_dir).input("contacts")
    sync.merge_by_month(table, contacts)
    rerun_summary = sync.merge_by_month(
        table, contacts.filter(col("extracted_at") < parse_timestamp("08-01"))
    )
    assert set(values(rerun_summary, "inserted", "updated", "table_rows")) == {
        (0, 0, table.read().count())
    }
    assert_matches_sql_definition(table.read(), "latest_contacts", odd_dir)


def test_refresh_reports_changes_from_late_statuses_updated_timestamps_and_new_profiles(
    spark, tmp_path
):
    late_arrival_ts = parse_timestamp("12-20")
    programme = make_programme(
        spark,
        tmp_path,
        contacts=[
            make_contact("1", whatsapp_id="11"),
            make_contact("2", late_arrival_ts, late_arrival_ts, whatsapp_id="22"),
        ],
        messages=[
            outbound("delivered late", "11", BASE_EPOCH),
            outbound("moved", "11", BASE_EPOCH + 86400),
            outbound("moved", "11", BASE_EPOCH + 2 * 86400, late_arrival_ts),
            outbound("untouched", "11", BASE_EPOCH + 3 * 86400),
            outbound("claimed", "22", None),
        ],
        message_statuses=[
            make_message_status(
                "delivered late", "delivered", extracted=late_arrival_ts
            )
        ],
    )
    assert set(
        values(
            incremental.refresh_message_fact(_filter_inputs_as_of(programme, "12-01")),
            "change",
        )
    ) == {("insert",)}
    assert values(
        incremental.refresh_message_fact(programme),
        "contact_id",
        "day",
        "change",
        "sent_msgs",
    ) == [
        (None, None, "delete", None),
        ("1", parse_date("07-01"), "update", 1),
        ("1", parse_date("07-02"), "delete", None),
        ("1", parse_date("07-03"), "insert", 0),
        ("2", None, "insert", 0),
    ]


def test_interrupted_and_repeated_refreshes_match_full_rebuild(
    spark, odd_dir, tmp_path
):
    programme = Programme(
        spark, odd_dir, Settings(warehouse_dir=str(tmp_path), partition_grain="week")
    )
    incremental.refresh_message_fact(_filter_inputs_as_of(programme, "08-01"))
    with stopped_at_commit_of("message_daily_fact"):
        incremental.refresh_message_fact(_filter_inputs_as_of(programme, "11-01"))
    with stopped_at_commit_of("message_phone_days"):
        incremental.refresh_message_fact(programme)
    assert not incremental.refresh_message_fact(programme).isEmpty()
    assert incremental.refresh_message_fact(programme).isEmpty()
    fact = programme.warehouse.reporting("message_daily_fact").read()
    assert_matches_sql_definition(fact, "message_daily_fact", odd_dir)


def test_backdated_captures_split_and_merge_validity_periods(spark, tmp_path):
    users = [
        make_user(name, "1")
        for name in ("split", "earlier", "moved on", "verified", "quiet")
    ]
    existing_captures = [
        make_capture("split", "1", "08-01"),
        make_capture("earlier", "2", "08-01"),
    ]
    new_captures = [
        make_capture("split", "9", "07-01"),
        make_capture("earlier", "+2", "07-01"),
        make_capture("moved on", "3", "09-01"),
        make_capture(
            "verified", "1", "09-01", verification_status="verified_in_person"
        ),
        make_capture("stranger", "4", "09-01"),
    ]
    programme = make_programme(
        spark,
        tmp_path,
        programme_users=users,
        phone_captures=existing_captures + new_captures,
    )
    initial_programme = programme.with_inputs(
        phone_captures=make_input_df(spark, "phone_captures", existing_captures)
    )
    old_ids = set(
        values(initial_programme.publish("phone_registry"), "phone_registry_id")
    )

    def run_merge():
        tables = programme.input("programme_users"), programme.input("phone_captures")
        new_captures_df = make_input_df(spark, "phone_captures", new_captures)
        return incremental.merge_phone_captures(
            programme.warehouse, *tables, new_captures_df
        )

    assert values(run_merge(), "user_id", "valid_from", "change", "phone_number") == [
        ("earlier", parse_timestamp("06-01"), "revised", "1"),
        ("earlier", parse_timestamp("07-01"), "opened", "2"),
        ("earlier", parse_timestamp("08-01"), "removed", "2"),
        ("moved on", parse_timestamp("06-01"), "closed", "1"),
        ("moved on", parse_timestamp("09-01"), "opened", "3"),
        ("split", parse_timestamp("06-01"), "closed", "1"),
        ("split", parse_timestamp("07-01"), "opened", "9"),
        ("split", parse_timestamp("08-01"), "opened", "1"),
        ("verified", parse_timestamp("06-01"), "revised", "1"),
    ]
    assert run_merge().isEmpty()
    stored_registry = programme.warehouse.restricted("phone_registry").read()
    assert_matches_sql_definition(
        stored_registry, "phone_registry", programme.input_dir
    )
    assert len(old_ids - set(values(stored_registry, "phone_registry_id"))) == 1


def test_merging_edge_case_captures_matches_full_registry_rebuild(
    spark, odd_dir, tmp_path
):
    programme = Programme(spark, odd_dir, Settings(warehouse_dir=str(tmp_path)))
    existing_captures = programme.input("phone_captures").filter(
        col("received_at") < parse_timestamp("09-01")
    )
    programme.with_inputs(phone_captures=existing_captures).publish("phone_registry")
    main(
        [
            "merge-captures",
            "--since",
            "2026-09-01",
            "--input",
            odd_dir,
            "--warehouse",
            str(tmp_path),
        ]
    )
    assert_matches_sql_definition(
        programme.warehouse.restricted("phone_registry").read(),
        "phone_registry",
        odd_dir,
    )


def test_refresh_includes_rows_appended_to_already_processed_sync(spark, tmp_path):
    first_message = outbound("a", "1", BASE_EPOCH)
    late_message = outbound("b", "1", BASE_EPOCH)
    incremental.refresh_message_fact(
        make_programme(spark, tmp_path, messages=[first_message])
    )
    changes = incremental.refresh_message_fact(
        make_programme(spark, tmp_path, messages=[first_message, late_message])
    )
    assert values(changes, "change", "outbound_msgs") == [("update", 2)]


def test_refresh_rewrites_only_partitions_with_late_rows_or_reassigned_phones(
    spark, tmp_path
):
    late_arrival_ts = parse_timestamp("12-20")
    existing_messages = [
        outbound(f"m{day}", str(day), BASE_EPOCH + 86400 * day) for day in range(5)
    ]
    programme = make_programme(
        spark,
        tmp_path,
        messages=[
            *existing_messages,
            outbound("late", "1", BASE_EPOCH + 86400, late_arrival_ts),
        ],
        contacts=[make_contact("7", late_arrival_ts, late_arrival_ts, whatsapp_id="3")],
    )
    fact = programme.warehouse.reporting("message_daily_fact")
    incremental.refresh_message_fact(_filter_inputs_as_of(programme, "12-01"))
    partitions_before = set(fact.folders())
    incremental.refresh_message_fact(programme)
    assert sorted(path[-5:] for path in partitions_before - set(fact.folders())) == [
        "07-02",
        "07-04",
    ]
    assert_matches_sql_definition(
        spark.read.parquet(*fact.folders()), "message_daily_fact", programme.input_dir
    )


def test_sync_of_landed_feed_prunes_month_partitions_before_cursor(spark, tmp_path):
    rows = [
        outbound("old", "1", BASE_EPOCH - 86400),
        outbound("new", "1", BASE_EPOCH),
        outbound("ahead", "1", BASE_EPOCH + 10**8),
    ]
    landed = with_landing_columns(make_input_df(spark, "messages", rows))
    landed.write.partitionBy("event_month").parquet(str(tmp_path / "feed"))
    for path in tmp_path.glob("feed/event_month=2026-06-01/*.parquet"):
        # Corrupt this partition so the read fails unless it is pruned.
        path.write_bytes(b"made-up junk")
    source = spark.read.schema(landed.schema).parquet(str(tmp_path / "feed"))
    assert (
        sync.sync_feed(
            Warehouse(spark, str(tmp_path / "out")), "messages", source, BASE_EPOCH
        ).rows_read
        == 2
    )
