"""Tests for column expressions, using deliberately malformed input strings."""

from datetime import UTC, date, datetime
from hashlib import md5

import pytest
from pyspark.sql.functions import col, lit, regexp_like, unix_millis

from chalkline.functions import text
from chalkline.functions.payloads import (
    first_element_field,
    parse_payload,
    payload_text,
)
from chalkline.functions.rates import ratio
from chalkline.functions.times import any_time, local_date, parse_epoch, local_hour
from chalkline.operators.frames import create_run_summary
from tests.results import collect_by_key, values
from tests.rows import BASE_EPOCH, parse_timestamp


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configured, request):
    """Return a helper that asserts an expression's output for each input string, with ANSI mode on and off."""
    configured({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(expression, cases: dict) -> None:
        df = create_run_summary(
            spark, [(case,) for case in cases], "x string"
        ).repartition(1)
        assert (
            collect_by_key(df.withColumn("y", expression(col("x"))), "x", "y") == cases
        )

    return assert_outputs


def test_parse_epoch(check):
    check(
        lambda column: unix_millis(parse_epoch(column)),
        {
            "0": 0,
            f"{BASE_EPOCH}": BASE_EPOCH * 1000,
            f"{'0' * 30}{BASE_EPOCH}.5": BASE_EPOCH * 1000 + 500,
            f"{BASE_EPOCH}.9999999999999": BASE_EPOCH * 1000 + 999,
            f"{BASE_EPOCH}123.900000000": BASE_EPOCH * 1000 + 123,
            "100000000000.000": 10**14,
            "100000000000.0000000001": 10**11,
            "253402300799999": 253402300799999,
        }
        | dict.fromkeys(
            [
                None,
                "",
                " 1",
                "1\n",
                "1.",
                ".5",
                "-1",
                "1e9",
                "١٢",
                "253402300800000",
                "9" * 40,
            ]
        ),
    )


def test_parses_mixed_timestamp_formats(check):
    check(
        any_time,
        {
            "2026-07-01": parse_timestamp("07-01"),
            "2026-07-01 10:00:00": parse_timestamp("07-01 10:00"),
            "2026-07-01T10:00:00.123987654321Z": parse_timestamp("07-01 10:00:00.123"),
            "2026-07-02T01:00:00+03:00": parse_timestamp("07-01 22:00"),
            "2026-07-01 01:00:00.5-00:30": parse_timestamp("07-01 01:30:00.500"),
            "1969-12-31T23:59:59.9999Z": datetime(
                1969, 12, 31, 23, 59, 59, 999000, UTC
            ),
            "1/7/2026": parse_timestamp("07-01"),
            "01/07/2026": parse_timestamp("07-01"),
            f"{BASE_EPOCH}": parse_timestamp("07-01 10:00"),
            "2026": datetime(1970, 1, 1, 0, 33, 46, tzinfo=UTC),
        }
        | dict.fromkeys(
            [
                None,
                "",
                "now",
                "2026-02-30",
                "31/2/2026",
                "7/13/2026",
                "2026-7-1",
                "0000-01-01",
            ]
            + ["2026-07-01Z", "2026-07-01T10:00", "2026-07-01T24:00:00", " 2026-07-01"]
        ),
    )


def test_local_date_and_hour_respect_time_zone(check):
    check(
        lambda c: local_date(any_time(c)), {"1969-12-31T23:59:59Z": date(1969, 12, 31)}
    )
    check(
        lambda c: local_date(any_time(c), "Asia/Dubai"),
        {"2026-07-01T21:00:00Z": date(2026, 7, 2)},
    )
    check(lambda c: local_hour(any_time(c), "Asia/Dubai"), {"2026-07-01T21:00:00Z": 1})


def test_normalizes_contact_ids(check):
    max_uint64 = str(2**64 - 1)
    check(
        text.strict_contact_id,
        {
            "7": "7",
            "007": "7",
            "7.": "7",
            "70.000": "70",
            "000": "0",
            f"00{max_uint64}": max_uint64,
        }
        | dict.fromkeys([None, "", "7.5", "-7", "+7", " 7", "7\n", "c-7", str(2**64)]),
    )
    check(
        text.lenient_contact_id,
        {
            "7.0": "7",
            "c-7": "7",
            "007": "007",
            "7.50": "750",
            "70": "70",
            "x": None,
            ".0": None,
        },
    )


def test_normalizes_phones_and_labels(check):
    check(
        text.phone_digits,
        {"+1 (555) 000-1": "15550001", "0155": "0155", "n/a": None, "٣": None},
    )
    check(text.clean_label, {" tésmara ": "TÉSMARA", "\tx": "\tX", "  ": None})
    check(text.plain_form, {" St. Zoé's  No-2 ": "stzoésno2", "--": None})


def test_surrogate_key_preserves_null_position(check):
    expected = {"a": md5(b"a-3").hexdigest(), None: md5(b"-3").hexdigest()}
    check(lambda column: text.surrogate_key(column, lit(3)), expected)


def test_wildcard_to_regex(check):
    def matches(pattern):
        return regexp_like(lit("a+b (c)\nd\\e"), text.wildcard_to_regex(pattern))

    check(
        matches,
        {
            "a+b": True,
            "(c)_d": True,
            "a%%e": True,
            "d\\e": True,
            "a.b": False,
            "": True,
        },
    )


def test_payload_values_preserve_original_literals(spark):
    cases = {
        '{"v": "a\\"b"}': 'a"b',
        '{"v": 4100062357.0}': "4100062357.0",
        '{"v":-0}': "-0",
        '{"v":\n1.50E+3 }': "1.50E+3",
        '{"v": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"v": true}': "true",
        '{"v": [0.10,2.0, {"b": 1e3, "a": null}]}': '[0.10,2.0,{"b":1e3,"a":null}]',
        '{"v": "it\'s 2.50, or [1.0] mg"}': "it's 2.50, or [1.0] mg",
        '{"v": ["dose: 2.50 mg"]}': '["dose: 2.50 mg"]',
        '{"inner": {"v": "no"}, "v": "yes"}': "yes",
    } | dict.fromkeys(
        [
            None,
            "",
            "[]",
            "7",
            '{"v": null}',
            '{"V": 1}',
            '[{"v": 1}]',
            '{"v": "a", "w',
            "{'v': 1}",
        ]
        + ['{"v": 1} x', '{"v": 1, "w": NaN}', '{"v": 01.5}', '{"v": 1, "w": "cut']
        + [
            '{"v": 1},{}',
            '{"v": 1}]junk',
            '{"v": 1}]',
            '{"v": 1}}',
            '{"v": 1},"w": 2',
            '{"v": 1}],"w":[2',
        ]
        + ['{"v": "O\\\'Neil"}', '{"v": 1, "w": {"x": \'y\'}}', '{"v": 1, "w": "\t"}'],
        "",
    )
    payloads = create_run_summary(
        spark, [(case,) for case in cases], "x string"
    ).repartition(1)
    parsed = payloads.withColumn("p", parse_payload("x", "struct<v: string>"))
    assert (
        collect_by_key(parsed.withColumn("y", payload_text("p.v")), "x", "y") == cases
    )


def test_first_element_field_follows_payload_parsing_rules(check):
    check(
        lambda column: first_element_field(column, "v"),
        {
            '[{"v": 15550003.0}]': "15550003.0",
            '[{"p": {"a": 1, "a": 2}, "v": "1"}]': "1",
            '[{"v": "1"}, 7]': "1",
        }
        | dict.fromkeys(
            [
                None,
                "[]",
                '{"v": "1"}',
                '[7, {"v": "1"}]',
                '[{"v": "1"}],[1]',
                '["{\\"v\\": 1}"]',
            ],
            "",
        ),
    )


def test_ratios_round_half_to_even(spark):
    pairs = create_run_summary(
        spark, [(1, 16), (3, 16), (0, 5), (2, 0)], "part long, whole long"
    )
    assert values(pairs.select("part", ratio("part", "whole", 3))) == [
        (0, 0.0),
        (1, 0.062),
        (2, None),
        (3, 0.188),
    ]
