"""Generate a small synthetic dataset covering the edge cases that the table specifications allow."""

import random
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from chalkline.sources.schemas import FEEDS, IN_PERSON
from tests.rows import (
    BASE_EPOCH,
    make_response,
    parse_timestamp,
    make_capture,
    make_contact,
    inbound,
    make_message_status,
    outbound,
    make_package,
    make_response_page,
    make_raw_page,
    make_training_record,
    make_mentee_role,
    make_user,
    write_inputs,
)

_NON_NULLABLE_COLUMNS = {"extracted_at", "capture_id", "received_at", "kind"}
_LOOKUPS = (
    "cadre_map",
    "excluded_contacts",
    "mini_module_map",
    "title_rules",
    "answer_key",
    "pretest_map",
)
_LATE_TIMESTAMP = parse_timestamp("12-15")

_EDGE_CASE_ROWS = {
    "contacts": [
        make_contact(
            "007", whatsapp_id="+1 555-0007", provider_cadre=" ", cadre="lab_-_tech"
        ),
        make_contact(
            "7.000",
            parse_timestamp("07-11"),
            whatsapp_id=15550007,
            name=" Ola Demo ",
            facility="OLA DEMO",
        ),
        make_contact(
            "8", whatsapp_id="15550008", county="north", facility="(1555) 000-8"
        ),
        make_contact(
            "8",
            _LATE_TIMESTAMP,
            _LATE_TIMESTAMP,
            whatsapp_id="15550007",
            cadre_1="system-tester",
        ),
        make_contact(
            "9", county=" north ", facility="Rivr-Clinic é", enrollment_date="31/2/2026"
        ),
        make_contact("18446744073709551616", whatsapp_id="15550001"),
        make_contact("10", details='{"whatsapp_id": "15550010", "na'),
    ],
    "messages": [
        inbound("tie-in", "15550007", f"{BASE_EPOCH}.9"),
        outbound("tie-out", "+1 555 0007", BASE_EPOCH * 1000 + 900),
        outbound("moved", "15550008", BASE_EPOCH),
        inbound("moved", "15550007", BASE_EPOCH + 40 * 86400, _LATE_TIMESTAMP),
        inbound("asked", "15550008", BASE_EPOCH - 5),
        outbound("far", "15550008", "100000000000"),
        outbound("zero", "15550008", "0", _vnd=""),
        inbound("spaces", "", " "),
        inbound("", "15550007", BASE_EPOCH + 7200, contacts='[{"wa_id": 15550007}, 5]'),
    ],
    "message_statuses": [
        make_message_status(
            "moved", "sent", errors='[{"code": 1}, {"code": "1"}, {}, 4]', pricing="{"
        ),
        make_message_status(
            "tie-out", "read", row_hash="handed-over", errors='{"code": 2}'
        ),
        make_message_status(
            "zero",
            "delivered",
            BASE_EPOCH + 1,
            _LATE_TIMESTAMP,
            row_hash="handed-over",
            errors="[]",
        ),
        make_message_status(
            "far",
            "failed",
            "never",
            errors='[{"code": ""}]',
            pricing='{"billable": true}',
        ),
    ],
    "flow_results_packages": [
        make_package("odd-a", "Triage: danger\nsigns"),
        make_package("odd-b", "waste sharps", questions=["q1", "unused"]),
        make_package("odd-b", "Cold Chain post.test", parse_timestamp("06-01")),
        make_package("", "triage intro"),
    ],
    "flow_results_responses": [
        make_response_page(
            "odd-a",
            make_response(7, "q1", "05-01", row="x"),
            make_response("c-8", "", None),
            "gone",
            [],
            None,
        ),
        make_response_page(
            "odd-a",
            make_response(9, "q2", "08-01", [1.5, {"b": 1, "a": None}], "x"),
            extracted=_LATE_TIMESTAMP,
        ),
        make_response_page(
            "odd-b",
            make_response(7.0, "q1", None),
            make_response(None, "q9", "12-31"),
            make_response(11, "q1", None),
        ),
        make_raw_page(
            '{"attributes": {"responses": [["1/7/2026", 1, "7.", 2, "q", false]]}}'
        ),
        make_raw_page('{"id": "odd-a", "attributes": {"responses": {"a": [1]}}}'),
    ],
    "programme_users": [
        make_user(
            "odd-1",
            "15550007",
            mentees=[
                make_mentee_role("m1", "River Clinic", "North"),
                None,
                make_mentee_role("m1"),
            ],
        ),
        make_user(
            "odd-2",
            "+15550007",
            created=None,
            mentees=[make_mentee_role("m1", "Rivercliniq", " north")],
        ),
    ],
    "phone_captures": [
        make_capture("odd-1", "15550008", "07-01 10:00", meta_id="15550007"),
        make_capture("odd-1", "15550007", "07-01 10:20", change_reason="correction"),
        make_capture("odd-1", "15550007", "07-01 10:00", received_at=_LATE_TIMESTAMP),
        make_capture("odd-2", "15550008", "06-15", is_shared_device=True),
    ],
    "training_records": [
        make_training_record("m1", "training_session", None, "triage_danger_signs"),
        make_training_record(
            "m1", "module_assessment", "Triage", None, "05-01", Decimal("71.50")
        ),
        make_training_record("m1", "visit", "Unheard of"),
    ],
}


def _assign_hot_key(table_name: str, row: dict, first_row: dict) -> dict:
    """Assign the table's hot key to a row to simulate data skew."""
    if table_name == "messages":
        phones = {
            c: re.sub(r"999700\d{6}", "999100000001", row[c])
            for c in row
            if _has_phone(row, c)
        }
        return row | phones
    key_column = {"message_statuses": "id", "phone_captures": "user_id"}.get(table_name)
    return row | {key_column: first_row[key_column]} if key_column else row


def _has_phone(row: dict, column: str) -> bool:
    return column in ("to_phone", "contacts") and row[column] is not None


def _perturb_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    non_nullable = (
        _NON_NULLABLE_COLUMNS if table_name in FEEDS else _NON_NULLABLE_COLUMNS | {"id"}
    )

    def inject_nulls(row: dict) -> dict:
        return {
            c: v if c in non_nullable or rng.random() > 0.03 else None
            for c, v in row.items()
        }

    if table_name == "phone_captures":
        rows = list({row["capture_id"]: row for row in rows}.values())
    rows = [
        inject_nulls(
            _assign_hot_key(table_name, row, rows[0]) if rng.random() < 0.33 else row
        )
        for row in rows
    ]
    duplicates = rng.sample(rows, len(rows) // 8)
    if table_name in FEEDS:
        return rows + [inject_nulls(row) for row in duplicates]
    return rows + duplicates if table_name == "phone_captures" else rows


def write_edge_case_inputs(source_dir: Path, output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {
        n: pq.read_table(source_dir / f"{n}.parquet").to_pylist()
        for n in (*_EDGE_CASE_ROWS, *_LOOKUPS)
    }
    for name in (*FEEDS, *IN_PERSON):
        tables[name] = _perturb_rows(name, tables[name], rng) + _EDGE_CASE_ROWS[name]
    return write_inputs(output_dir, **tables)
