"""Compare the generic operators with brute-force implementations on random data with a hot key."""

import itertools
import random
from collections import Counter
from datetime import timedelta
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, unix_seconds

from chalkline.operators.changes import find_changed_rows
from chalkline.operators.components import connected_components
from chalkline.operators.frames import semi_join_null_safe, create_run_summary
from chalkline.operators.history import build_validity_periods
from chalkline.operators.latest import latest_per_key
from chalkline.operators.series import Calendar, build_daily_series
from chalkline.operators.spelling import find_fuzzy_matches, find_candidate_pairs
from chalkline.operators.timeline import join_point_in_time_owners, next_event_time
from tests.results import collect_by_key, values
from tests.rows import parse_timestamp, parse_date


@pytest.fixture
def dice():
    return random.Random(11)


def _random_skewed_key(rng):
    return "hot" if rng.random() < 0.4 else f"k{rng.randrange(25)}"


def _random_timestamp(rng):
    """Sample from a small set of timestamps so that ties and slice boundaries are common."""
    return parse_timestamp("07-01") + timedelta(minutes=10 * rng.randrange(300))


def _make_partitioned_df(spark, rows, schema):
    return create_run_summary(spark, rows, schema).repartition(5)


def test_latest_per_key(spark, dice):
    def random_value():
        return dice.choice([None, "", "a", "Z", "é", "～", "🙂"])

    def sort_key(row):
        return [
            (value is not None, (value or "").encode())
            for value in (row[2], row[0], row[3])
        ]

    rows = [
        (random_value(), random_value(), random_value(), random_value())
        for _ in range(150)
    ]
    expected = {
        key: max((r for r in rows if r[1] == key), key=sort_key)
        for _, key, _, _ in rows
    }
    df = _make_partitioned_df(
        spark, rows * 2, "a string, k string, version string, b string"
    )
    actual = values(latest_per_key(df, ["k"], ["version"]))
    assert len(actual) == len(expected) and set(actual) == set(expected.values())


def test_next_event_time(spark, dice):
    rows = [
        (i, _random_skewed_key(dice), _random_timestamp(dice), dice.random() < 0.15)
        for i in range(600)
    ]
    expected = {
        i: min(
            (
                t
                for _, k, t, other_is_target in rows
                if other_is_target and k == key and t >= time
            ),
            default=None,
        )
        for i, key, time, is_target in rows
        if not is_target
    }
    events_df = _make_partitioned_df(
        spark, rows, "i int, k string, t timestamp, wanted boolean"
    )
    assert (
        collect_by_key(
            next_event_time(events_df, "k", "t", col("wanted"), "next"), "i", "next"
        )
        == expected
    )


@pytest.mark.parametrize("reply_second", [0, 1, 86_400])
def test_events_with_placeholder_timestamp_are_spread_across_partitions(
    spark, configured, reply_second
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events_df = spark.range(4001).selectExpr(
        "id", "'hot' AS k", f"timestamp_seconds(if(id = 0, {reply_second}, 0)) AS t"
    )
    matched_df = next_event_time(events_df, "k", "t", col("id") == 0, "next")
    rows = matched_df.select(unix_seconds("next"), spark_partition_id()).collect()
    assert [second for second, _ in rows] == [reply_second] * 4000
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1000


def test_join_point_in_time_owners(spark, dice):
    def random_period(index):
        start = _random_timestamp(dice)
        end = (
            start + timedelta(minutes=10 * dice.randint(1, 12))
            if dice.random() < 0.9
            else None
        )
        return _random_skewed_key(dice), f"u{index}", start, end

    periods = [random_period(index) for index in range(120)]
    events = [
        (i, _random_skewed_key(dice), _random_timestamp(dice)) for i in range(600)
    ]
    expected = {}
    for i, key, time in events:
        owners = [
            u
            for k, u, start, end in periods
            if k == key and start <= time and (end is None or time < end)
        ]
        expected[i] = (len(owners), owners[0] if len(owners) == 1 else None)
    result_df = join_point_in_time_owners(
        _make_partitioned_df(spark, events, "i int, k string, t timestamp"),
        _make_partitioned_df(
            spark,
            periods,
            "k string, u string, valid_from timestamp, valid_to timestamp",
        ),
        "k",
        "t",
        "u",
    )
    assert collect_by_key(result_df, "i", "holders", "u") == expected
    assert {0, 1, 2} <= {count for count, _ in expected.values()}


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**9])
def test_validity_periods_are_independent_of_slice_size(spark, dice, slice_seconds):
    observations = {
        (_random_skewed_key(dice), _random_timestamp(dice)): (
            dice.choice("aaab"),
            *dice.choices([None, None, 1, 2, 3], k=2),
        )
        for _ in range(900)
    }
    rows = sorted((*key, *attributes) for key, attributes in observations.items())
    expected = []
    for key, key_rows in itertools.groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[2])]
        for run, next_run in itertools.zip_longest(runs, runs[1:]):
            latest_note = next(
                (row[4] for row in reversed(run) if row[4] is not None), None
            )
            _, start, value, first_reason, _ = run[0]
            expected.append(
                (
                    key,
                    value,
                    start,
                    next_run and next_run[0][1],
                    first_reason,
                    latest_note,
                )
            )
    observations_df = _make_partitioned_df(
        spark, rows, "k string, t timestamp, v string, why int, note int"
    )
    periods_df = build_validity_periods(
        observations_df,
        "k",
        "t",
        "v",
        first_of=["why"],
        latest_of=["note"],
        slice_seconds=slice_seconds,
    )
    assert values(periods_df) == sorted(expected)


def test_connected_components(spark, dice):
    nodes = dice.sample(range(1000), 400)
    chain_edges = list(itertools.pairwise(nodes[:150]))
    star_edges = [(nodes[150], neighbor) for neighbor in nodes[151:280]]
    random_edges = [
        (dice.choice(nodes[280:]), dice.choice(nodes[280:])) for _ in range(70)
    ]
    edges = chain_edges + star_edges + star_edges + random_edges
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    result_df = connected_components(
        _make_partitioned_df(spark, [*edges, (5, None)], "a int, b int"), "a", "b"
    )
    assert collect_by_key(result_df, "node", "root") == {
        n: root for n, root in roots.items() if n != root
    }


def _edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def test_fuzzy_matching_finds_all_pairs_within_max_edits_at_any_length(spark, dice):
    alphabet = "abcdefgé𐐨"

    def add_typos(word):
        for _ in range(dice.randint(0, 3)):
            i = dice.randint(0, len(word))
            word = (
                word[:i] + dice.choice(["", *alphabet]) + word[i + dice.randint(0, 1) :]
            )
        return word

    lengths = [1, 2, 3, 3, 5, 12, *range(44, 53), 150]
    references = {
        (dice.choice("xy"), "".join(dice.choices(alphabet, k=length)))
        for length in lengths
    }
    queries = {
        (dice.choice([g, g, "y"]), add_typos(word))
        for g, word in sorted(references)
        for _ in range(8)
    }
    pairs = (
        (g, a, b)
        for g, a in queries
        for h, b in references
        if g == h and abs(len(a) - len(b)) < 3
    )
    expected = [
        (g, a, b, distance)
        for g, a, b in pairs
        if (distance := _edit_distance(a, b)) <= 2
    ]
    result_df = find_fuzzy_matches(
        _make_partitioned_df(spark, list(queries), "g string, a string"),
        _make_partitioned_df(spark, list(references), "g string, b string"),
        "a",
        "b",
        max_edits=2,
    )
    assert values(result_df, "g", "a", "b", "distance") == sorted(expected)


def test_blocking_limits_candidate_pairs_for_names_with_long_common_prefix(spark, dice):
    def make_names_df(schema):
        prefix = "countyreferralhospitalandteachingcentreofthenorthernregion"
        return _make_partitioned_df(
            spark,
            [
                (prefix + "".join(dice.choices(ascii_lowercase, k=8)),)
                for _ in range(1000)
            ],
            schema,
        )

    assert (
        find_candidate_pairs(
            make_names_df("a string"), make_names_df("b string"), "a", "b", 2
        ).count()
        < 3000
    )


def _collect_series(spark, rows, **options):
    calendar = Calendar(parse_date("07-01"), parse_date("07-05"))
    daily_df = (
        _make_partitioned_df(
            spark,
            [(g, parse_date(day), n) for g, day, n in rows],
            "g string, day date, n long",
        )
        .groupBy("g", calendar.clamp(col("day")).alias("day"))
        .agg(F.sum("n").alias("n"), (F.sum("n") > 0).alias("busy"))
    )
    series_df = build_daily_series(
        daily_df, calendar, by=["g"], cumulative={"total": "n"}, **options
    )
    return values(series_df, "g", F.day("day"), "n", "total")


def test_daily_series_fills_gaps_and_preserves_opening_balance(spark):
    rows = [("a", "01-01", 5), ("a", "06-30", 1), ("a", "07-03", 2), (None, "12-31", 9)]
    assert _collect_series(spark, rows) == [
        (None, day, None, 0) for day in range(1, 6)
    ] + [
        ("a", 1, None, 6),
        ("a", 2, None, 6),
        ("a", 3, 2, 8),
        ("a", 4, None, 8),
        ("a", 5, None, 8),
    ]


def test_daily_series_spans_flagged_date_range_across_all_groups(spark):
    rows = [("a", "07-02", 1), ("b", "07-03", 2), ("b", "07-05", 0)]
    assert _collect_series(spark, rows, spans="busy") == [
        ("a", 2, 1, 1),
        ("a", 3, None, 1),
        ("b", 2, None, 0),
        ("b", 3, 2, 2),
    ]


@pytest.mark.parametrize(
    "row", [("a", "07-02", 0), ("a", "01-01", 1), ("a", "12-01", 1)]
)
def test_daily_series_is_empty_when_no_flagged_range_overlaps_calendar(spark, row):
    assert _collect_series(spark, [row], spans="busy") == []


def test_find_changed_rows_treats_nulls_as_equal(spark):
    old_df = _make_partitioned_df(
        spark,
        [(None, 1), ("same", None), ("gone", None), ("to null", 1)],
        "k string, v int",
    )
    new_df = _make_partitioned_df(
        spark,
        [(None, 1), ("same", None), ("new", 2), ("to null", None)],
        "k string, v int",
    )
    assert collect_by_key(
        find_changed_rows(old_df, new_df, ["k"]), "k", "old", "new"
    ) == {
        "gone": ({"v": None}, None),
        "new": (None, {"v": 2}),
        "to null": ({"v": 1}, {"v": None}),
    }


def test_semi_join_null_safe_treats_nulls_as_equal(spark, dice):
    rows = [
        (
            i,
            dice.choice([None, _random_skewed_key(dice)]),
            dice.choice([None, *range(40)]),
        )
        for i in range(2000)
    ]
    join_keys = [(None, None), *(row[1:] for row in dice.choices(rows, k=150))]
    result_df = semi_join_null_safe(
        _make_partitioned_df(spark, rows, "i int, k string, n int"),
        _make_partitioned_df(spark, join_keys, "k string, n int"),
    )
    assert values(result_df) == [row for row in rows if row[1:] in join_keys]
