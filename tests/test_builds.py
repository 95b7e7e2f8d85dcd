"""Tests for warehouse builds, quality gates, data tests and refreshes, run through the CLI where possible."""

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chalkline.cli import main
from chalkline.errors import (
    MissingTableError,
    RegistryError,
    SchemaError,
    SettingsError,
)
from chalkline.identity import registry
from chalkline.jobs.year_end import CLOSING_DATE
from chalkline.plans import build
from chalkline.plans.catalog import CHAT_TABLES
from chalkline.plans.dashboard import REPORTING_TABLES, publish_dashboard
from chalkline.plans.data_tests import run_checks
from chalkline.plans.programme import Programme
from chalkline.settings import Settings
from chalkline.sources import files
from chalkline.sources.inputs import read_input
from chalkline.sources.warehouse import Warehouse
from tests.example import EXAMPLE_INPUTS
from tests.results import assert_matches_sql_definition, collect_by_key, values
from tests.rows import (
    BASE_EPOCH,
    make_arrow_table,
    inbound,
    outbound,
    make_programme,
    make_user,
    write_inputs,
)
from tests.stops import stopped_at_commit_of

_BUILD_DATE_ARGS = ("--build-date", "2027-01-05")


def _count_table_versions(warehouse: Path) -> dict[str, int]:
    return {
        path.parent.name: len(list(path.glob("*.json")))
        for path in warehouse.glob("*/*/_versions")
    }


def _run_and_get_rewritten_tables(
    warehouse: Path, *command: str, exit_code: int = 0
) -> set[str]:
    versions_before = _count_table_versions(warehouse)
    assert main([*command, "--warehouse", str(warehouse)]) == exit_code
    return {
        name
        for name, count in _count_table_versions(warehouse).items()
        if count != versions_before.get(name)
    }


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("example"), **EXAMPLE_INPUTS)


@pytest.fixture(scope="module")
def warehouse(spark, inputs, tmp_path_factory) -> Path:
    """Return the path of a warehouse whose first build was interrupted and then rerun."""
    warehouse_dir = tmp_path_factory.mktemp("built")
    command = [
        "build",
        "--input",
        inputs,
        "--warehouse",
        str(warehouse_dir),
        *_BUILD_DATE_ARGS,
    ]
    with stopped_at_commit_of("message_events"):
        main(command)
    assert "daily_kpis" not in _count_table_versions(warehouse_dir)
    assert main(command) == 0
    return warehouse_dir


def test_restarted_build_writes_each_table_to_restricted_or_reporting(
    spark, inputs, warehouse
):
    for name, table in CHAT_TABLES.items():
        assert (warehouse / "restricted" / name).exists() == table.restricted
        assert (warehouse / "reporting" / name).exists() != table.restricted
    kpis = Warehouse(spark, str(warehouse)).reporting("daily_kpis").read()
    assert_matches_sql_definition(kpis, "daily_kpis", inputs)


def test_data_tests_are_read_only_and_pass_with_warnings(inputs, warehouse):
    assert _run_and_get_rewritten_tables(warehouse, "test", "--input", inputs) == set()


def test_refresh_reads_stored_upstream_and_rewrites_only_target_and_downstream(
    tmp_path, warehouse
):
    rewritten = _run_and_get_rewritten_tables(
        warehouse, "refresh", "daily_kpis", "--input", str(tmp_path), *_BUILD_DATE_ARGS
    )
    assert rewritten == {"daily_kpis", "kpis_daily_mart"}


def test_refresh_rejects_upstream_tables_built_with_different_settings(
    inputs, warehouse, capsys
):
    command = ("refresh", "daily_kpis", "--input", inputs, "--apply-exclusions")
    assert _run_and_get_rewritten_tables(warehouse, *command, exit_code=2) == set()
    assert "was built with" in capsys.readouterr().err


@pytest.mark.parametrize(
    "changed",
    [
        ("latency_percentiles", "--reply-window-seconds", "10"),
        ("check_orphan_references", "--build-date", "2026-08-01"),
    ],
)
def test_tables_with_different_reply_window_or_build_date_are_not_reused(
    inputs, warehouse, capsys, changed
):
    command = ("run", *changed, "--input", inputs, "--reuse-stored")
    assert _run_and_get_rewritten_tables(warehouse, *command, exit_code=2) == set()
    assert "was built with" in capsys.readouterr().err


def test_republishing_dashboard_overwrites_tables_at_fixed_paths(
    spark, inputs, warehouse, tmp_path
):
    destination = tmp_path / "dashboard"
    stored_programme = Programme(
        spark,
        inputs,
        Settings(
            build_date=CLOSING_DATE, warehouse_dir=str(warehouse), reuse_stored=True
        ),
    )

    def publish(programme):
        return collect_by_key(
            publish_dashboard(programme, str(destination)),
            "table_name",
            "row_count",
            "rows_added",
            "rows_removed",
        )

    first_summary = publish(stored_programme)
    assert first_summary["dim_learner"] == (4, 4, 0)
    assert {path.name for path in destination.glob("[!_]*")} == set(REPORTING_TABLES)

    # Add one message and simulate schema drift: the second file stores timestamps as decimals.
    mixed_schema_dir = tmp_path / "mixed" / "messages.parquet"
    mixed_schema_dir.mkdir(parents=True)
    messages = make_arrow_table(
        "messages",
        [*EXAMPLE_INPUTS["messages"], outbound("m10", "15550001", BASE_EPOCH + 9)],
    )
    decimal_timestamps = messages["timestamp"].cast(pa.decimal128(38, 9))
    pq.write_table(messages[:5], mixed_schema_dir / "1.parquet")
    pq.write_table(
        messages.set_column(
            messages.column_names.index("timestamp"), "timestamp", decimal_timestamps
        )[5:],
        mixed_schema_dir / "2.parquet",
    )
    drifted_inputs = {
        "messages": read_input(spark, str(mixed_schema_dir.parent), "messages")
    }
    settings = replace(stored_programme.settings, warehouse_dir=str(tmp_path / "out"))
    original_move = files.move

    def move_or_fail(spark, source, target):
        if target == f"{destination}/dim_month":
            raise RuntimeError("stopped by the test")
        original_move(spark, source, target)

    second_summary = publish(Programme(spark, inputs, settings, drifted_inputs))
    assert {
        name: counts[1:] for name, counts in second_summary.items() if any(counts[1:])
    } == dict.fromkeys(("message_daily_fact", "daily_kpis", "kpis_daily_mart"), (1, 1))
    with patch.object(files, "move", move_or_fail), pytest.raises(
        RuntimeError, match="stopped"
    ):
        publish(stored_programme)
    assert publish(stored_programme)["daily_kpis"] == (
        first_summary["daily_kpis"][0],
        0,
        0,
    )
    for name in REPORTING_TABLES:
        assert pq.read_table(destination / name).num_rows == first_summary[name][0]


def test_publish_rejects_unmanaged_directory(spark, inputs, tmp_path):
    (tmp_path / "daily_kpis").mkdir()
    with pytest.raises(SettingsError, match="did not publish"):
        publish_dashboard(Programme(spark, inputs), str(tmp_path))


def test_report_runs_from_warehouse_without_raw_inputs(spark, tmp_path, warehouse):
    output_path = str(tmp_path / "result")
    command = (
        "run",
        "delivery_rates",
        "--input",
        str(tmp_path),
        "--reuse-stored",
        "--save-to",
        output_path,
    )
    assert _run_and_get_rewritten_tables(warehouse, *command) == set()
    total = spark.read.parquet(output_path).filter("grouped_by = 'total'")
    assert values(total, "outbound_msgs", "downtime_rate") == [(4, 0.25)]


def test_failed_check_blocks_only_downstream_tables(spark, inputs, tmp_path, warehouse):
    def get_non_passing_outcomes():
        outcomes = (
            Warehouse(spark, str(warehouse)).reporting(build.BUILD_OUTCOMES).read()
        )
        return collect_by_key(
            outcomes.filter("outcome != 'passed'"),
            "table_name",
            "outcome",
            "error_failures",
        )

    invalid_message = inbound("bad", "15550001", "made-up junk")
    invalid_inputs = write_inputs(
        tmp_path,
        **EXAMPLE_INPUTS | {"messages": [*EXAMPLE_INPUTS["messages"], invalid_message]},
    )
    downstream = {
        "reply_sessions",
        "session_latency",
        "message_daily_fact",
        "daily_kpis",
        "kpis_daily_mart",
    }
    rewritten = _run_and_get_rewritten_tables(
        warehouse, "build", "--gated", "--input", invalid_inputs, exit_code=1
    )
    assert CHAT_TABLES.keys() - rewritten == downstream
    assert get_non_passing_outcomes() == {
        "message_events": ("failed", 2)
    } | dict.fromkeys(downstream, ("skipped", None))
    _run_and_get_rewritten_tables(
        warehouse, "test", "--input", invalid_inputs, exit_code=1
    )
    for table in ("daily_kpis", "session_latency"):
        assert (
            _run_and_get_rewritten_tables(
                warehouse, "refresh", table, "--input", invalid_inputs, exit_code=2
            )
            == set()
        )
    refreshed = _run_and_get_rewritten_tables(
        warehouse, "refresh", "message_events", "--input", invalid_inputs, exit_code=2
    )
    assert refreshed == {"message_events"}

    assert (
        _run_and_get_rewritten_tables(warehouse, "build", "--gated", "--input", inputs)
        > CHAT_TABLES.keys()
    )
    assert get_non_passing_outcomes() == {"reply_sessions": ("warned", 0)}


def test_build_with_exclusions(spark, tmp_path):
    programme = make_programme(
        spark, tmp_path, {"apply_exclusions": True}, **EXAMPLE_INPUTS
    )
    build.build_warehouse(programme)
    for name in ("daily_kpis", "module_completion"):
        assert_matches_sql_definition(
            programme.warehouse.reporting(name).read(),
            f"go_live_{name}",
            programme.input_dir,
        )


def test_missing_table_or_column_fails_build_before_writing(spark, tmp_path):
    programme = make_programme(spark, tmp_path)
    with pytest.raises(MissingTableError, match="contacts"):
        build.build_warehouse(
            Programme(spark, str(tmp_path / "nowhere"), programme.settings)
        )
    path = Path(programme.input_dir, "messages.parquet")
    pq.write_table(pq.read_table(path).drop_columns("_vnd"), path)
    with pytest.raises(SchemaError, match="messages lacks the columns: _vnd"):
        build.build_warehouse(programme)
    assert not Path(programme.warehouse.root).exists()


def test_all_checks_run_and_detect_injected_errors(spark, tmp_path):
    programme = make_programme(spark, tmp_path, **EXAMPLE_INPUTS)
    invalid_sessions = programme.reply_sessions.selectExpr(
        "if(out_ts IS NULL, NULL, 'x') AS id", "-1 AS latency_seconds"
    )
    programme.warehouse.restricted("reply_sessions").replace(invalid_sessions)
    programme.warehouse.restricted("message_events").replace(
        programme.message_events.replace("inbound", "in")
    )
    results = run_checks(programme, ["reply_sessions", "message_events"])
    assert {r.check_name: r.failures for r in results if r.outcome == "error"} == {
        "key_not_null": 1,
        "key_unique": 1,
        "latency_non_negative": 5,
        "direction_accepted": 1,
        "unmatched_inbound": None,
        "timestamp_parses": None,
    }


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("session_latency", "day"),
        ("message_daily_fact", "day"),
        ("enrollment_fact", "contact_id"),
    ],
)
def test_published_fact_tables_are_sorted(spark, sample_dir, name, column):
    paths = sorted(Programme(spark, sample_dir).publish(name).inputFiles())
    stored_values = [
        v for path in paths for v in pq.read_table(path)[column].drop_null().to_pylist()
    ]
    assert stored_values and stored_values == sorted(stored_values)


def test_registry_with_two_active_numbers_is_not_published(spark, tmp_path):
    programme = make_programme(
        spark, tmp_path, programme_users=[make_user("u", "15550001")]
    )
    duplicated_registry = programme.phone_registry.union(programme.phone_registry)
    with (
        patch.object(registry, "phone_registry", return_value=duplicated_registry),
        pytest.raises(RegistryError),
    ):
        build.build_linkage(programme)
    assert _count_table_versions(Path(programme.warehouse.root)) == {}


def test_stream_and_sync_read_ingested_exports(spark, tmp_path):
    record = {"id": "m", "row_hash": "h", "status": "read", "timestamp": BASE_EPOCH}
    (tmp_path / "exports/message_statuses").mkdir(parents=True)
    (tmp_path / "exports/message_statuses/1.jsonl").write_text(
        json.dumps(record | {"extracted_at": "2026-07-02T00:00:00Z"})
    )
    (tmp_path / "cadre_map.csv").write_text("cadre_raw,cadre\nA,a\n")
    path_args = ["--input", str(tmp_path / "raw"), "--warehouse", str(tmp_path / "out")]
    source_args = ["--exports", str(tmp_path / "exports"), "--lookups", str(tmp_path)]
    assert main(["ingest", *source_args, *path_args]) == 0
    assert main(["stream", "message_status", *path_args]) == 0
    assert main(["sync", "message_statuses", "--start", "2026-06-01", *path_args]) == 0
    output_warehouse = Warehouse(spark, str(tmp_path / "out"))
    assert values(
        output_warehouse.restricted("live_message_status").read(), "status_rank"
    ) == [(3,)]
    assert (
        output_warehouse.restricted("synced_message_statuses").notes()["cursor"]
        == BASE_EPOCH
    )
