"""Builders for small input tables. All names, phone numbers and messages in the tests are synthetic."""

import itertools
import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chalkline.plans.programme import Programme
from chalkline.settings import Settings
from chalkline.sources.schemas import INPUTS

_id_counter = itertools.count(1)


def parse_timestamp(text: str) -> datetime:
    """Parse a string such as ``07-01 10:00`` as a UTC timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=UTC)


def parse_date(text: str) -> date:
    return parse_timestamp(text).date()


BASE_EPOCH = int(parse_timestamp("07-01 10:00").timestamp())
SYNCED_AT = parse_timestamp("07-10")


def make_contact(id, updated=SYNCED_AT, extracted=SYNCED_AT, details=None, **fields):
    details = json.dumps(fields) if details is None else details
    return {
        "id": id,
        "details": details,
        "updated_at": updated,
        "extracted_at": extracted,
    }


def _make_message(id, epoch, extracted, **columns):
    timestamp = None if epoch is None else str(epoch)
    return {
        "id": id,
        "timestamp": timestamp,
        "extracted_at": extracted,
        "type": "text",
    } | columns


def inbound(id, phone, epoch, extracted=SYNCED_AT, **columns):
    return (
        _make_message(id, epoch, extracted, contacts=json.dumps([{"wa_id": phone}]))
        | columns
    )


def outbound(id, phone, epoch, extracted=SYNCED_AT, **columns):
    return _make_message(id, epoch, extracted, to_phone=phone, _vnd="{}") | columns


def make_message_status(id, status, epoch=BASE_EPOCH, extracted=SYNCED_AT, **columns):
    row = {
        "id": id,
        "status": status,
        "timestamp": str(epoch),
        "extracted_at": extracted,
    }
    return row | {"row_hash": f"{id}/{status}"} | columns


def make_package(id, title, extracted=SYNCED_AT, questions=()):
    resources = [{"schema": {"questions": {key: {} for key in questions}}}]
    attributes = json.dumps({"title": title, "resources": resources})
    return {"id": id, "attributes": attributes, "extracted_at": extracted}


def make_response(contact_id, question, day, value="yes", row=None):
    timestamp = None if day is None else parse_timestamp(day).isoformat()
    return [
        timestamp,
        row or f"r{next(_id_counter):06d}",
        contact_id,
        "s",
        question,
        value,
        {},
    ]


def make_raw_page(data, extracted=SYNCED_AT):
    return {
        "page_id": f"page{next(_id_counter)}",
        "data": data,
        "extracted_at": extracted,
    }


def make_response_page(package_id, *responses, extracted=SYNCED_AT):
    return make_raw_page(
        json.dumps({"id": package_id, "attributes": {"responses": responses}}),
        extracted,
    )


def make_rules(*rules):
    """Build ordered rules from (kind, pattern, module, lesson); a leading ``^`` matches at a word start."""
    return [
        {
            "rule_order": order,
            "rule_kind": kind,
            "match_mode": "word_start" if pattern.startswith("^") else "contains",
            "title_pattern": pattern.removeprefix("^"),
            **dict(zip(("module_name", "mini_module"), labels, strict=False)),
        }
        for order, (kind, pattern, *labels) in enumerate(rules)
    ]


def make_mentee_role(
    mentee_id, facility=None, county=None, end_date=None, start_date=None
):
    role = {"mentee_id": mentee_id, "facility": facility, "county": county}
    return role | {"start_date": start_date, "end_date": end_date}


def make_user(id, phone=None, created="06-01", name=None, mentees=()):
    created_at = created and parse_timestamp(created)
    return {
        "id": id,
        "phone_number": phone,
        "created_at": created_at,
        "name": name,
        "mentees": mentees,
    }


def make_capture(user_id, phone, captured, **columns):
    row = {
        "user_id": user_id,
        "phone_number": phone,
        "captured_at": captured and parse_timestamp(captured),
    }
    return {"capture_id": next(_id_counter), "received_at": SYNCED_AT} | row | columns


def make_training_record(mentee_id, kind, module, lesson=None, day=None, score=None):
    row = {
        "mentee_id": mentee_id,
        "kind": kind,
        "module_name": module,
        "mini_module": lesson,
    }
    return row | {
        "id": f"record{next(_id_counter)}",
        "held_on": day and parse_date(day),
        "score": score,
    }


def make_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUTS[name]))


def make_input_df(spark, name: str, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUTS[name])


def write_inputs(output_dir: Path, **tables) -> str:
    """Write the input tables as Parquet. Omitted tables are written empty, except ``pretest_map``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUTS.keys() - {"pretest_map"} | tables.keys():
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_programme(
    spark, base_dir: Path, settings: dict | None = None, **tables
) -> Programme:
    """Build a Programme from the given rows, with its inputs and warehouse under ``base_dir``."""
    input_dir = write_inputs(base_dir / f"input{next(_id_counter)}", **tables)
    return Programme(
        spark,
        input_dir,
        Settings(warehouse_dir=str(base_dir / "out"), **(settings or {})),
    )
