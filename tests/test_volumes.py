"""Test that jobs shuffle and write little more than the rows they change. All messages are synthetic."""

import gzip
import json
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from chalkline.operators import sieve
from chalkline.operators.sizing import FILES_PER_PARTITION
from chalkline.plans import sync
from chalkline.plans.data_tests import CHECKS
from chalkline.sources.exports import land_exports
from chalkline.sources.store import LatestTable
from chalkline.sources.warehouse import Warehouse
from tests import results, rows
from tests.rows import BASE_EPOCH, inbound, outbound
from tests.shuffles import measure_shuffles, shuffled_by_writes
from tests.test_streaming import Landing

# Hashed IDs compress poorly, so the day's partition is large on disk as well as in row count.
MESSAGE_IDS = [sha256(str(n).encode()).hexdigest() for n in range(2000)]
HISTORICAL_MESSAGES = [
    inbound(message_id, str(n), BASE_EPOCH + n)
    for n, message_id in enumerate(MESSAGE_IDS)
]
LATE_MESSAGES = [
    inbound("new", "9999", BASE_EPOCH + 3000),
    inbound(MESSAGE_IDS[7], "7", BASE_EPOCH + 3001),
]


def run_small_batch(spark, base_dir, table_name: str):
    """Apply a small batch to a high-volume day and return the live table and the row count shuffled by its writes."""
    landing = Landing(spark, base_dir, rows.write_inputs(base_dir / "static"))
    landing.add(messages=HISTORICAL_MESSAGES).catch_up(table_name)
    with shuffled_by_writes() as shuffle_metrics:
        live_df = landing.add(messages=LATE_MESSAGES).catch_up(table_name)
    return live_df, shuffle_metrics["rows"]


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_bitmap_filter_has_no_false_negatives_regardless_of_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS k")
    keys_df = spark.range(40).selectExpr("int(nullif(id, 0)) AS k")
    candidates, unmatched = (
        [row.k for row in split_df.collect()]
        for split_df in sieve.split_by_key_bitmap(df, keys_df)
    )
    assert set(candidates) >= {None, *range(1, 40)} and unmatched
    assert len({*candidates, *unmatched}) == len(candidates) + len(unmatched) == 1000
    assert sieve.build_hash_bitmap(spark.range(1000), "id").count() <= words
    assert measure_shuffles(sieve.split_by_key_bitmap(df, keys_df).others)["rows"] <= 40


def test_repeated_merges_compact_small_files(spark, tmp_path):
    table = LatestTable(spark, str(tmp_path), ["id"], ["version"])
    for row_id in range(FILES_PER_PARTITION + 2):
        table.merge(
            spark.range(row_id, row_id + 1).selectExpr(
                "id", "DATE '2026-07-01' AS version"
            )
        )
    assert (table.read().count(), len(table.read().inputFiles())) == (
        FILES_PER_PARTITION + 2,
        1,
    )


def test_daily_delivery_does_not_shuffle_unchanged_records(spark, tmp_path):
    daily_df, shuffled_rows = run_small_batch(spark, tmp_path, "daily_delivery")
    assert (
        results.values(daily_df, "inbound_msgs") == [(2001,)]
        and 0 < shuffled_rows < 200
    )


def test_publishing_latest_messages_shuffles_only_bodies_of_duplicates(spark, tmp_path):
    body = "made up " * 250
    messages = [
        outbound(f"m{n % 200}" if n % 100 else None, "1", BASE_EPOCH + n)
        for n in range(205)
    ]
    programme = rows.make_programme(
        spark, tmp_path, messages=[message | {"text": body} for message in messages]
    )
    with shuffled_by_writes() as shuffle_metrics:
        published_df = programme.publish("latest_messages")
    results.assert_matches_sql_definition(
        published_df, "latest_messages", programme.input_dir
    )
    assert 0 < shuffle_metrics["bytes"] < 20 * len(body)


def test_reply_sessions_do_not_shuffle_unchanged_conversations(spark, tmp_path):
    sessions_df, shuffled_rows = run_small_batch(spark, tmp_path, "reply_sessions")
    assert (
        results.values(sessions_df, "outcome") == [("waiting",)] * 2001
        and 0 < shuffled_rows < 200
    )


def test_message_events_do_not_shuffle_unchanged_messages(spark, tmp_path):
    events_df, shuffled_rows = run_small_batch(spark, tmp_path, "message_events")
    assert events_df.count() == 2001 and 0 < shuffled_rows < 200
    assert results.collect_by_key(events_df, "message_id", "event_ts")[
        MESSAGE_IDS[7]
    ] == rows.parse_timestamp("07-01 10:50:01")


def test_sync_does_not_shuffle_unchanged_rows(spark, tmp_path):
    def sync_messages(messages):
        source_df = rows.make_input_df(spark, "messages", messages)
        return sync.sync_feed(
            Warehouse(spark, str(tmp_path)), "messages", source_df, BASE_EPOCH
        )

    sync_messages(HISTORICAL_MESSAGES)
    with shuffled_by_writes() as shuffle_metrics:
        assert sync_messages(HISTORICAL_MESSAGES + LATE_MESSAGES).stored_keys == 2001
    assert 0 < shuffle_metrics["rows"] < 200
    assert (
        sync.open_synced_table(Warehouse(spark, str(tmp_path)), "messages")
        .read()
        .count()
        == 2001
    )


def test_uniqueness_check_shuffles_only_candidate_duplicate_keys(spark):
    check = next(
        check for check in CHECKS if check[:2] == ("message_events", "key_unique")
    )
    duplicates_df = check.offenders(
        spark.range(1002).selectExpr("lpad(id % 1000, 500, '0') AS id"), None
    )
    assert results.values(duplicates_df) == [("0" * 500, 2), ("0" * 499 + "1", 2)]
    assert 0 < measure_shuffles(duplicates_df)["bytes"] < 100 * 500


def test_gzipped_exports_land_as_zstd_parquet(spark, tmp_path):
    export_path = tmp_path / "exports" / "contacts" / "1.json.gz"
    export_path.parent.mkdir(parents=True)
    export_path.write_bytes(
        gzip.compress(json.dumps({"id": "007", "details": ""}).encode())
    )
    landed = land_exports(
        spark, str(tmp_path / "exports"), str(tmp_path / "in"), ["contacts"]
    )
    assert results.values(landed["contacts"], "id", "details", "uuid") == [
        ("007", "", None)
    ]
    (parquet_file,) = tmp_path.glob("in/contacts.parquet/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
