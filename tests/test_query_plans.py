"""Test the physical plan properties that determine whether queries scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chalkline.operators import sizing
from chalkline.operators.frames import join_skew_safe
from chalkline.plans.catalog import TABLES
from chalkline.plans.programme import Programme
from tests.results import get_executed_plan


@pytest.fixture
def large(spark, configured, monkeypatch, sample_dir):
    """Return a Programme whose queries are planned as if every table were large."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizing, "BYTES_PER_CORE", 0)
    return Programme(spark, sample_dir)


def _get_initial_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _extract_shuffle_keys(plan: str) -> set[tuple[str, ...]]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\), ENSURE", plan)
    return {tuple(re.findall(r"(\w+)#\d+", key)) for key in keys}


@pytest.mark.parametrize("name", TABLES)
def test_plan_has_no_cross_joins_python_udfs_or_forced_broadcasts(large, name):
    plan = _get_initial_plan(getattr(large, name))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow|Broadcast", plan
    )


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("daily_kpis", ["_vnd", "row_hash", "data"]),
        ("module_completion", ["data"]),
        ("module_progression", ["data"]),
        ("reply_sessions", ["_vnd", "details"]),
    ],
)
def test_each_large_feed_is_scanned_once(large, name, feeds):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(getattr(large, name))
    )
    assert [sum(f"{column}#" in scan for scan in scans) for column in feeds] == [
        1
    ] * len(feeds)


def test_daily_kpis_prunes_unused_columns(large):
    assert not re.search(
        r"\b(interactive|pricing|conversation|links)#",
        _get_initial_plan(large.daily_kpis),
    )


def test_payload_is_validated_and_parsed_once_despite_downstream_filters(large):
    assert (
        _get_initial_plan(large.phone_directory.where("is_excluded")).count("from_json")
        == 2
    )


def test_windows_are_partitioned_by_key_and_time_slice(large):
    assert ("user_key", "_slice", "_salt") in _extract_shuffle_keys(
        _get_initial_plan(large.reply_sessions)
    )
    registry_keys = _extract_shuffle_keys(_get_initial_plan(large.phone_registry))
    assert ("user_id", "_slice") in registry_keys and ("user_id",) not in registry_keys


def test_skewed_partition_is_split_when_joining_aggregated_lookup(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS row", "if(id % 3 = 0, '0', string(id)) AS k"
    )
    lookup_df = spark.range(5_000).groupBy(col("id").cast("string").alias("k")).count()
    aggregated_df = (
        join_skew_safe(skewed_df, lookup_df, "k")
        .groupBy("k", "row")
        .agg(F.sum("count"))
    )
    assert "skew=true" in get_executed_plan(aggregated_df)


@pytest.mark.parametrize(
    ("frame", "unread"),
    [
        ("status_steps", "errors"),
        ("status_errors", "pricing"),
        ("status_prices", "conversation"),
    ],
)
def test_status_reports_prune_unused_trailing_columns(large, frame, unread):
    assert not re.search(
        rf"\b({unread}|conversation)#", _get_initial_plan(getattr(large, frame))
    )


def test_untimed_messages_filters_bodies_with_broadcast_semi_join_before_shuffle(
    spark, sample_dir
):
    plan = _get_initial_plan(Programme(spark, sample_dir).untimed_messages)
    assert re.search(
        r"BroadcastHashJoin[^\n]*LeftSemi[^\n]*\n(?:(?!.*Exchange).*\n)*?.*FileScan.*_vnd",
        plan,
    )


def test_messages_answered_in_same_hour_are_shuffled_once(large):
    plan = get_executed_plan(large.phone_sessions)
    assert "Union" in plan and "ReusedExchange" in plan and plan.count("FileScan") == 1
