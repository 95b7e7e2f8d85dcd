"""Test reading inputs, lookups and exports using synthetic files, some intentionally malformed."""

import csv
import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chalkline.errors import SchemaError
from chalkline.plans.programme import Programme
from chalkline.sources import exports, lookups
from chalkline.sources.inputs import read_input
from tests.results import collect_by_key, values
from tests.rows import BASE_EPOCH, make_arrow_table, parse_timestamp, outbound


def _write_csv(path, *rows, encoding="utf-8", ending="\n"):
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=ending).writerows(rows)


def _write_jsonl(path, *records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(record) + "\n" for record in records))


def test_decimal_epoch_is_parsed_like_string_epoch(spark, tmp_path):
    table = make_arrow_table("messages", [outbound("a", "1", None)]).drop_columns(
        "timestamp"
    )
    epochs = pa.array([Decimal(BASE_EPOCH)], pa.decimal128(38, 9))
    pq.write_table(
        table.append_column("timestamp", epochs), tmp_path / "messages.parquet"
    )
    assert values(Programme(spark, str(tmp_path)).typed_messages, "event_ts") == [
        (parse_timestamp("07-01 10:00"),)
    ]


@pytest.mark.parametrize(
    ("encoding", "ending"), [("utf-8", "\n"), ("utf-8-sig", "\r\n")]
)
def test_load_lookups_preserves_values(spark, tmp_path, encoding, ending):
    entries = {
        "007": ' said "stop",\ntwice ',
        " 8 ": "é 🙂 \\",
        "#9": "",
        "1e3": "NULL",
    }
    rows = [(reason, "ignored", contact_id) for contact_id, reason in entries.items()]
    header = ("reason", "remark", "contact_id")
    _write_csv(
        tmp_path / "excluded_contacts.csv",
        header,
        *rows,
        encoding=encoding,
        ending=ending,
    )
    lookups.load_lookups(
        spark, str(tmp_path), str(tmp_path / "in"), ["excluded_contacts"]
    )
    loaded_df = read_input(spark, str(tmp_path / "in"), "excluded_contacts")
    assert collect_by_key(loaded_df, "contact_id", "reason") == entries | {"#9": None}


def test_load_lookups_reports_invalid_keys_and_overwrites_previous_version(
    spark, tmp_path
):
    def load_cadre_map(*rows):
        _write_csv(tmp_path / "cadre_map.csv", ("cadre_raw", "cadre"), *rows)
        load_stats = lookups.load_lookups(
            spark, str(tmp_path), str(tmp_path / "in"), ["cadre_map"]
        )
        return load_stats["cadre_map"][1:]

    assert load_cadre_map(("A", "a"), ("A", "b"), ("A", "c"), ("", "d"), ("", "e")) == (
        2,
        1,
    )
    assert load_cadre_map(("B", "b")) == (0, 0)
    assert values(read_input(spark, str(tmp_path / "in"), "cadre_map")) == [("B", "b")]


def test_read_lookup_rejects_missing_column_or_invalid_type(spark, tmp_path):
    header = (
        "mini_module",
        "module_name",
        "lesson_order",
        "lesson_title",
        "module_order",
    )
    _write_csv(tmp_path / "mini_module_map.csv", header[:-1])
    with pytest.raises(SchemaError, match="module_order"):
        lookups.read_lookup(spark, str(tmp_path), "mini_module_map")
    _write_csv(tmp_path / "mini_module_map.csv", header, ("a", "A", "first", "t", "1"))
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        lookups.read_lookup(spark, str(tmp_path), "mini_module_map").collect()


def test_each_export_file_is_ingested_once(spark, tmp_path):
    def ingest_exports():
        return exports.land_exports(
            spark, str(tmp_path / "new"), str(tmp_path / "in"), ["messages"]
        )

    extracted_at = "2026-07-01T13:00:00.123456+03:00"
    first_record = {
        "id": "007",
        "to": "1555",
        "text": '{"body": "cut\noff',
        "extracted_at": extracted_at,
    }
    _write_jsonl(tmp_path / "new/messages/1.jsonl", first_record, first_record)
    ingest_exports()
    ingest_exports()
    _write_jsonl(
        tmp_path / "new/messages/2.jsonl",
        {"id": "", "to_phone": "é", "extracted_at": extracted_at},
    )
    profile_df = exports.profile_feeds(ingest_exports())

    ingested_df = read_input(spark, str(tmp_path / "in"), "messages")
    expected_ts = parse_timestamp("07-01 10:00:00.123456")
    assert values(ingested_df, "id", "to_phone", "text", "extracted_at") == [
        ("", "é", None, expected_ts),
        *[("007", "1555", first_record["text"], expected_ts)] * 2,
    ]
    column_stats = collect_by_key(
        profile_df,
        "column_name",
        "row_count",
        "null_count",
        "empty_count",
        "total_bytes",
    )
    assert column_stats["id"] == (3, 0, 1, 6)
    assert column_stats["to_phone"] == (3, 0, 0, 10)
    assert column_stats["type"] == (3, 3, 0, 0)
    assert column_stats["extracted_at"] == (3, 0, None, None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_epoch_parsing_is_consistent_across_stored_types(
    spark, configured, tmp_path, ansi
):
    configured({"spark.sql.ansi.enabled": ansi})
    epochs = ["0", f"{BASE_EPOCH}.5", f"{BASE_EPOCH}250"]
    columns_by_type = {
        "text": pa.array([*epochs, "soon"]),
        "decimal": pa.array(
            [*map(Decimal, epochs), Decimal(10**19)], pa.decimal128(38, 9)
        ),
        "double": pa.array([*map(float, epochs), float("nan")]),
    }
    for stored_type, column in columns_by_type.items():
        pq.write_table(pa.table({"timestamp": column}), tmp_path / stored_type)
    parsed_df = exports.read_drifted_epochs(spark, str(tmp_path))
    actual = values(
        parsed_df.selectExpr("stored_type", "unix_millis(event_ts)", "epoch_unit")
    )
    expected = [
        (None, None),
        (0, "seconds"),
        (BASE_EPOCH * 1000 + 250, "milliseconds"),
        (BASE_EPOCH * 1000 + 500, "seconds"),
    ]
    assert actual == [
        (stored_type, *row)
        for stored_type in sorted(columns_by_type)
        for row in expected
    ]
