"""Test that live tables match their definitions on all data received, despite late data, replays and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chalkline.jobs.streams import LIVE_TABLES, start_live_table
from chalkline.models.staging import EVENT_VERSION_ORDER
from chalkline.plans.programme import Programme
from chalkline.reports.enrollment import daily_enrollment
from chalkline.settings import Settings
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.messages import get_messages_to_rematch
from tests.example import CURRICULUM
from tests.results import assert_matches_sql_definition, collect_by_key, values
from tests.rows import (
    BASE_EPOCH,
    make_response,
    make_arrow_table,
    parse_timestamp,
    inbound,
    make_message_status,
    parse_date,
    outbound,
    make_response_page,
    write_inputs,
)
from tests.stops import stopped_at_commit_of

_STREAMING_SOURCES = ("messages", "message_statuses", "flow_results_responses")
_SQL_DEFINITION_NAMES = {
    "message_status": "message_milestones",
    "reply_sessions": "reply_outcomes",
    "enrollment": "enrollment_fact",
}


class Landing:
    """A landing directory seeded with static tables from a source directory. Streaming sources start empty."""

    def __init__(
        self, spark, base_dir: Path, source_dir: str, partition_grain: str = "day"
    ) -> None:
        self.spark = spark
        self.inputs = base_dir / "landing"
        self.files = 0
        self.settings = Settings(
            warehouse_dir=str(base_dir / "out"), partition_grain=partition_grain
        )
        for path in Path(source_dir).glob("*.parquet"):
            (self.inputs / path.name).mkdir(parents=True)
            if path.stem not in _STREAMING_SOURCES:
                self.add(**{path.stem: pq.read_table(path).to_pylist()})

    def add(self, **tables) -> "Landing":
        for name, rows in tables.items():
            self.files += 1
            path = self.inputs / f"{name}.parquet" / f"{self.files}.parquet"
            pq.write_table(make_arrow_table(name, rows), path)
        return self

    def catch_up(self, name: str):
        """Simulate a stream restart, process all available data and return the output table."""
        return start_live_table(
            Programme(self.spark, str(self.inputs), self.settings), name
        ).drained()


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, tmp_path, write_inputs(tmp_path / "static", **CURRICULUM))


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_handles_out_of_order_and_duplicate_rows_across_crash(
    spark, odd_dir, tmp_path, name
):
    landing = Landing(spark, tmp_path, odd_dir, "month")
    rng = random.Random(5)
    feeds = {
        feed: pq.read_table(f"{odd_dir}/{feed}.parquet").to_pylist()
        for feed in _STREAMING_SOURCES
    }
    feeds = {feed: rng.sample(rows, len(rows)) for feed, rows in feeds.items()}
    definition_name = _SQL_DEFINITION_NAMES.get(name, name)

    landing.add(**{feed: rows[0::3] for feed, rows in feeds.items()})
    assert_matches_sql_definition(
        landing.catch_up(name), definition_name, str(landing.inputs)
    )

    landing.add(**{feed: rows[1::3] + rows[0::6] for feed, rows in feeds.items()})
    with stopped_at_commit_of(f"live_{name}"):
        landing.catch_up(name)

    result_df = landing.add(
        **{feed: rows[2::3] for feed, rows in feeds.items()}
    ).catch_up(name)
    assert_matches_sql_definition(result_df, definition_name, odd_dir)
    if name == "enrollment":
        assert_matches_sql_definition(
            daily_enrollment(result_df), "daily_enrollment", odd_dir
        )


def test_replayed_micro_batch_is_not_double_counted(landing):
    landing.add(message_statuses=[make_message_status("m", "delivered")])
    assert landing.catch_up("daily_delivery").isEmpty()

    landing.add(messages=[outbound("m", "1", BASE_EPOCH)])
    with stopped_at_commit_of("live_daily_delivery", after=True):
        landing.catch_up("daily_delivery")
    assert collect_by_key(
        landing.catch_up("daily_delivery"), "day", "delivered_msgs"
    ) == {parse_date("07-01"): 1}

    landing.add(messages=[outbound("m", "1", BASE_EPOCH + 86400)])
    assert collect_by_key(
        landing.catch_up("daily_delivery"), "day", "delivered_msgs"
    ) == {parse_date("07-02"): 1}


def test_stream_recovers_from_lost_checkpoint(landing, tmp_path, monkeypatch):
    landing.add(messages=[outbound("a", "1", BASE_EPOCH)]).catch_up("daily_delivery")
    monkeypatch.setattr(
        Warehouse, "stream_checkpoint", lambda *_: str(tmp_path / "new_checkpoint")
    )
    daily_df = landing.add(messages=[outbound("b", "1", BASE_EPOCH)]).catch_up(
        "daily_delivery"
    )
    assert values(daily_df, "outbound_msgs") == [(2,)]


def test_replies_are_rematched_as_messages_arrive(landing):
    def process_messages(*messages):
        sessions_df = landing.add(messages=messages).catch_up("reply_sessions")
        return values(sessions_df, "latency_seconds", "outcome")

    assert process_messages(
        inbound("asked", "1", BASE_EPOCH), outbound("slow", "1", BASE_EPOCH + 3601)
    ) == [(3601, "late")]
    assert process_messages(outbound("slow", "2", BASE_EPOCH + 3602)) == [
        (None, "waiting")
    ]
    assert process_messages(outbound("quick", "1", BASE_EPOCH + 5)) == [(5, "answered")]
    assert process_messages(outbound("asked", "1", BASE_EPOCH + 1)) == []


def test_corrected_response_updates_or_deletes_enrollment(landing):
    def process_responses(extract_date, *responses):
        landing.add(
            flow_results_responses=[
                make_response_page(
                    "p", *responses, extracted=parse_timestamp(extract_date)
                )
            ]
        )
        return collect_by_key(
            landing.catch_up("enrollment"), "contact_id", "enroll_day"
        )

    original = (
        make_response(1, "q", "07-01", row="a"),
        make_response(1, "q", "07-05"),
        make_response(2, "q", "07-02", row="b"),
    )
    assert process_responses("08-01", *original) == {
        "1": parse_date("07-01"),
        "2": parse_date("07-02"),
    }
    corrected = make_response(3, "q", "07-01", row="a"), make_response(
        None, "q", "07-02", row="b"
    )
    assert process_responses("08-02", *corrected) == {
        "1": parse_date("07-05"),
        "3": parse_date("07-01"),
    }


def test_new_question_revokes_completions_until_removed_by_correction(landing):
    def process_responses(extract_date, *responses):
        landing.add(
            flow_results_responses=[
                make_response_page(
                    "post", *responses, extracted=parse_timestamp(extract_date)
                )
            ]
        )
        return collect_by_key(
            landing.catch_up("lesson_completion"), "contact_id", "completed"
        )

    assert process_responses("08-01", make_response(1, "t1", "07-01")) == {"1": True}
    assert process_responses("08-02", make_response(2, "t2", "07-02", row="x")) == {
        "1": False,
        "2": False,
    }
    assert process_responses("08-03", make_response(3, "t1", "07-02", row="x")) == {
        "1": True,
        "3": True,
    }


def test_late_message_reprocesses_only_partitions_between_adjacent_replies(landing):
    history = [
        make_message(f"{make_message.__name__}{day}", "1", BASE_EPOCH + 86400 * day)
        for day in range(10)
        for make_message in (inbound, outbound)
    ]
    landing.add(messages=history).catch_up("reply_sessions")
    sessions_df = landing.add(
        messages=[inbound("late", "1", BASE_EPOCH + 86400 * 5 + 60)]
    ).catch_up("reply_sessions")
    assert values(sessions_df, "latency_seconds") == [(0,)] * 10 + [(86340,)]
    warehouse = Warehouse(landing.spark, landing.settings.warehouse_dir)
    messages_table = warehouse.latest(
        "live_reply_sessions_messages", ["message_id"], EVENT_VERSION_ORDER
    )
    rematch_df = get_messages_to_rematch(
        messages_table, messages_table.last_changes()
    ).filter("direction = 'inbound'")
    assert values(rematch_df, "message_id") == [("inbound4",), ("inbound5",), ("late",)]
    assert len(rematch_df.inputFiles()) == 2
