"""Test stored table overwrites, upserts, merges and consistency after failed writes."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from chalkline.checkpoints import new_checkpoint_path
from chalkline.errors import MissingTableError, PrivacyError
from chalkline.operators.frames import create_run_summary
from chalkline.sources import files
from chalkline.sources.store import KEPT, LatestTable, PartitionLayout, StoredTable
from chalkline.sources.warehouse import Warehouse
from tests.results import get_executed_plan, collect_by_key, values
from tests.rows import parse_timestamp


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_run_summary(spark, rows, "k string, v int")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), ["k"])


def test_reading_unwritten_table_raises_missing_table_error(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(table, pairs):
    table.replace(pairs(("a", 1)), first="kept")
    snapshot_df = table.read()
    table.replace(pairs(("b", 2)), second="too")
    assert (values(snapshot_df), values(table.read())) == ([("a", 1)], [("b", 2)])
    assert table.notes() == {"first": "kept", "second": "too"}
    (superseded_dir,) = table.superseded_folders()
    assert values(table.spark.read.parquet(superseded_dir)) == [("a", 1)]


def test_failed_write_is_not_committed(table, pairs):
    table.replace(pairs(("a", 1)), cursor=1)
    failing_df = (
        pairs(("b", 2))
        .repartition(2)
        .withColumn("v", raise_error("made up").cast("int"))
    )
    with pytest.raises(Exception, match="made up"):
        table.replace(failing_df, cursor=2)
    assert (values(table.read()), table.notes()) == ([("a", 1)], {"cursor": 1})


def test_rows_failing_audit_are_not_committed(table, pairs):
    def fail_audit(df):
        raise ValueError(f"{df.count()} bad rows")

    with pytest.raises(ValueError, match="1 bad rows"):
        table.replace(pairs(("a", 1)), audit=fail_audit)
    assert not table.exists()


@pytest.mark.parametrize("layout", [None, PartitionLayout("DATE '2026-07-01' + v")])
def test_data_files_match_current_rows_after_upserts_and_deletes(
    spark, tmp_path, pairs, layout
):
    table = StoredTable(spark, str(tmp_path), ["k"], layout)
    rng, expected, keys = random.Random(3), {}, [None, *"abcdef"]
    for batch_id in range(7):
        upsert_keys, delete_keys = rng.sample(keys, 3), rng.sample(keys, 2)
        table.upsert(
            pairs(*((key, batch_id) for key in upsert_keys)),
            str(batch_id),
            instead_of=pairs(*((key, None) for key in delete_keys)),
        )
        expected = {
            k: v for k, v in expected.items() if k not in delete_keys
        } | dict.fromkeys(upsert_keys, batch_id)
        assert (
            collect_by_key(StoredTable(table.spark, table.path).read(), "k", "v")
            == expected
        )
        assert (
            collect_by_key(spark.read.parquet(*table.folders()), "k", "v") == expected
        )
    superseded_dirs = table.superseded_folders()
    assert superseded_dirs and not any(
        path.startswith(old_dir)
        for path in table.folders()
        for old_dir in superseded_dirs
    )


def test_replayed_batch_is_not_reapplied(table, pairs):
    first_changes_df = table.update(
        pairs(("a", 1)).withColumn(KEPT, lit(True)), batch="first"
    )
    replay_changes_df = table.update(
        pairs(("a", 2)).withColumn(KEPT, lit(True)), batch="first"
    )
    assert values(replay_changes_df) == values(first_changes_df)
    assert values(table.read()) == [("a", 1)]


def test_revise_returns_only_changed_rows(table, pairs):
    table.replace(pairs(("same", 1), ("gone", 2), (None, 3)))
    new_df = pairs(("same", 1), (None, 4), ("new", 5))
    changes_df = table.revise(table.read(), new_df)
    assert values(changes_df) == [
        (None, 3, False),
        (None, 4, True),
        ("gone", 2, False),
        ("new", 5, True),
    ]
    assert values(table.read()) == values(new_df)


@pytest.fixture
def versions(spark):
    def make_versioned_df(*rows):
        versioned_rows = [
            (key, owner, day and parse_timestamp(f"07-{day:02d}"))
            for key, owner, day in rows
        ]
        return create_run_summary(
            spark, versioned_rows, "k string, owner string, version timestamp"
        )

    return make_versioned_df


def test_merge_keeps_latest_version_and_reports_superseded_rows(
    spark, tmp_path, versions
):
    table = LatestTable(spark, str(tmp_path), ["k"], ["version"])
    table.merge(versions(("a", "ann", 1), ("b", "ann", 5), (None, "bo", None)))
    batch_df = versions(
        ("a", "bo", 2), ("a", "bo", 2), ("b", "stale", 4), (None, "bo", None)
    )
    assert values(table.merge(batch_df).drop("version")) == [
        ("a", "ann", False),
        ("a", "bo", True),
    ]
    assert values(
        table.matching(create_run_summary(spark, [("ann",)], "owner string")), "k"
    ) == [("b",)]
    assert table.merge(batch_df).isEmpty()
    assert collect_by_key(table.read(), "k", "owner") == {
        "a": "bo",
        "b": "ann",
        None: "bo",
    }


def test_batch_reads_and_rewrites_only_affected_partitions(spark, tmp_path, versions):
    def get_partition_days(paths):
        return {int(re.search(r"=2026-07-(\d+)", path)[1]) for path in paths}

    table = LatestTable(spark, str(tmp_path), ["k"], ["version"])
    table.merge(versions(*((f"k{day}", "ann", day) for day in range(1, 11))))
    matched_df = table.matching(versions(("k3", "bo", 9)).select("k"))
    assert get_partition_days(matched_df.inputFiles()) == {
        3
    } and "BroadcastHashJoin" in get_executed_plan(matched_df)
    dirs_before = set(table.folders())
    table.merge(versions(("k3", "bo", 9)))
    assert (
        get_partition_days(dirs_before - set(table.folders())),
        get_partition_days(set(table.folders()) - dirs_before),
    ) == ({3, 9}, {9})


def test_reporting_tables_reject_pii_columns(spark, tmp_path, pairs):
    phones_df = pairs(("15550001", 1)).withColumnRenamed("k", "user_key")
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(PrivacyError, match="user_key"):
        warehouse.reporting("sessions").replace(phones_df)
    assert not (tmp_path / "reporting").exists()
    assert warehouse.restricted("sessions").replace(phones_df).count() == 1


def test_marker_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "marker")
    files.create_text(spark, path, "fïrst")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "fïrst"


def test_checkpoint_paths_are_unique_and_under_shared_checkpoint_root(spark):
    checkpoint_path = new_checkpoint_path(spark, "trial")
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(shared_dir.removeprefix("file:")).is_relative_to(
        Path(checkpoint_path.removeprefix("file:")).parent
    )
    assert checkpoint_path != new_checkpoint_path(spark, "trial")
