"""Tests for the data models against hand-calculated expected results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, length

from chalkline.jobs.year_end import CLOSING_DATE
from chalkline.models import lessons
from chalkline.quality import audits
from chalkline.reports.delivery import extract_error_codes
from tests.example import CURRICULUM, EXAMPLE_INPUTS
from tests.results import collect_by_key, values
from tests.rows import (
    BASE_EPOCH,
    make_response,
    parse_timestamp,
    make_contact,
    inbound,
    make_message_status,
    parse_date,
    outbound,
    make_package,
    make_response_page,
    make_programme,
    make_raw_page,
    make_rules,
)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return make_programme(
        spark,
        tmp_path_factory.mktemp("example"),
        {"build_date": CLOSING_DATE},
        **EXAMPLE_INPUTS,
    )


def test_contact_profiles(example):
    columns = ("cadre", "county", "is_blocked", "is_excluded")
    assert collect_by_key(example.contact_profile, "contact_id", *columns) == {
        "1": ("Field Aide", "NORTH", False, False),
        "2": ("Other Cadre not listed", None, False, False),
        "3": ("Clerk", None, False, True),
        "4": (None, None, True, False),
    }


def test_daily_kpis_fill_inactive_days_with_zero_counts_and_null_rates(example):
    assert values(example.daily_kpis.drop("id")) == [
        (parse_date("07-01"), 2, 2, 0.5, 1, 0.5, 2.0, 1, 2),
        (parse_date("07-02"), 3, 0, None, 0, None, None, 0, 0),
        (parse_date("07-03"), 4, 2, 1.0, 0, 0.0, 0.0, 1, 1),
    ]


def test_daily_kpis_with_exclusions(spark, tmp_path):
    kpis = make_programme(
        spark, tmp_path, {"apply_exclusions": True}, **EXAMPLE_INPUTS
    ).daily_kpis
    assert values(kpis.drop("id"))[1:] == [
        (parse_date("07-02"), 2, 0, None, 0, None, None, 0, 0),
        (parse_date("07-03"), 3, 1, None, 0, 0.0, None, 0, 0),
    ]


def test_daily_kpis_respect_reply_window_build_date_and_time_zone(spark, tmp_path):
    settings = {
        "reply_window_seconds": 3601,
        "build_date": parse_date("07-01"),
        "time_zone": "Pacific/Pago_Pago",
    }
    kpis = make_programme(spark, tmp_path, settings, **EXAMPLE_INPUTS).daily_kpis
    assert collect_by_key(kpis, "day", "median_latency_seconds") == {
        parse_date("06-30"): 4.0,
        parse_date("07-01"): None,
    }


def test_any_finished_variant_completes_a_lesson(example):
    assert values(example.lesson_completion.drop("id", "module_name")) == [
        ("hyg_post_test", "1", parse_date("07-03"), True, parse_date("07-03")),
        ("hyg_soap", "1", parse_date("07-01"), True, parse_date("07-02")),
        ("hyg_soap", "2", parse_date("07-01"), True, parse_date("07-03")),
        ("hyg_soap", "3", parse_date("07-02"), True, parse_date("07-04")),
    ]


def test_module_completion_series_ends_on_latest_start_date(example):
    assert values(example.module_completion.drop("id", "module_name")) == [
        (parse_date("07-01"), 2, 0, 0.0, 0, 0.0, 0.0, 0.0, 2),
        (parse_date("07-02"), 3, 0, 0.0, 0, 0.0, 0.167, 0.33, 2),
        (parse_date("07-03"), 3, 1, 0.333, 1, 0.333, 0.5, 1.0, 2),
    ]


def test_progression_histogram_differs_by_completion_rule(example):
    by_variant = lessons.module_progression(example.contact_module_progress)
    assert collect_by_key(
        example.module_progression, "lessons_completed", "contacts"
    ) == {0: 2, 1: 1}
    assert collect_by_key(by_variant, "lessons_completed", "contacts") == {1: 2, 2: 1}


def test_unmapped_lesson_gets_fallback_label_and_sorts_last(example):
    labels = values(example.learner_lesson_completion, "lesson_label", "lesson_sort")
    assert set(labels) == {("Using soap", 302), ("post_test", 1299)}


def test_lookup_audits(example):
    unmapped = audits.unmapped_cadres(
        example.contact_details, example.input("cadre_map")
    )
    assert values(unmapped) == [("PORTER", 1)]
    questions = audits.question_catalog_audit(
        example.module_questions, example.latest_packages, example.package_labels
    )
    assert values(questions) == [
        ("soap1", "q2", "hyg_soap", "undeclared", 2),
        ("soap1", "q3", "hyg_soap", "unanswered", 0),
    ]


def test_calendar_labels(example):
    new_year = example.dim_date.filter("date_day = '2027-01-01'")
    assert values(
        new_year, "year_week", "weekday_name", "week_start", "is_current_month"
    ) == [("2027-W53", "Friday", parse_date("12-28"), True)]


def test_calendar_dimensions_are_empty_when_build_date_precedes_start(spark, tmp_path):
    programme = make_programme(
        spark,
        tmp_path,
        {"calendar_start": parse_date("06-20"), "build_date": parse_date("06-10")},
    )
    assert programme.dim_date.isEmpty() and programme.dim_month.isEmpty()


def test_latency_truncates_timestamps_to_seconds_and_window_end_is_inclusive(
    spark, tmp_path
):
    messages = [
        inbound("a", "1", f"{BASE_EPOCH}.9"),
        outbound("b", "1", f"{BASE_EPOCH + 1}.1"),
        inbound("c", "2", BASE_EPOCH),
        outbound("d", "+2", BASE_EPOCH + 3600),
    ]
    latencies = make_programme(spark, tmp_path, messages=messages).session_latency
    assert values(latencies, "latency_seconds") == [(1,), (3600,)]


def test_error_flag_is_derived_from_errors_field_not_status(spark, tmp_path):
    statuses = [
        make_message_status("a", "read", errors="[]"),
        make_message_status("b", "failed"),
        make_message_status("c", "READ", errors=""),
    ]
    message_status = make_programme(
        spark, tmp_path, message_statuses=statuses
    ).message_status
    assert collect_by_key(message_status, "message_id", "status_rank", "any_error") == {
        "a": (3, True),
        "b": (0, False),
        "c": (0, False),
    }


def test_shared_phone_causes_no_fan_out_and_is_excluded_if_any_contact_is(
    spark, tmp_path
):
    tables = {
        "contacts": [
            make_contact("9", whatsapp_id="155"),
            make_contact("10", whatsapp_id="+1 55"),
        ],
        "excluded_contacts": [{"contact_id": "9"}, {"contact_id": "9"}],
        "messages": [
            inbound("shared", "155", BASE_EPOCH),
            outbound("stranger", "177", BASE_EPOCH),
        ],
    }
    without_exclusions = make_programme(spark, tmp_path, **tables).message_events
    with_exclusions = make_programme(
        spark, tmp_path, {"apply_exclusions": True}, **tables
    ).message_events
    assert collect_by_key(without_exclusions, "message_id", "contact_id") == {
        "shared": "10",
        "stranger": None,
    }
    assert collect_by_key(with_exclusions, "message_id", "contact_id") == {
        "stranger": None
    }


def test_malformed_pages_and_tuples_do_not_affect_valid_records(spark, tmp_path):
    # These pages are deliberately malformed.
    valid_tuple = '["1/7/2026", 5, 4100062357.0, "s", "[q]", [2.50, "{x}"], {}]'
    pages = [
        make_raw_page(
            '{"attributes": {"responses": [' + valid_tuple + ']}, "id": "whole"}'
        ),
        make_raw_page(
            '{"attributes": {"responses": ["[1, 2]", {"a": 1}, '
            + valid_tuple
            + ']}, "id": "mixed"}'
        ),
        make_raw_page(
            '{"id": "short", "attributes": {"responses": [[null, "r"], null]}}'
        ),
        make_raw_page(
            '{"id": "cut", "attributes": {"responses": [' + valid_tuple + ", "
        ),
        make_raw_page('{"id": "shape", "attributes": []}'),
        make_raw_page(None),
    ]
    parsed_row = (
        parse_timestamp("07-01"),
        "5",
        "4100062357",
        "s",
        "[q]",
        '[2.50,"{x}"]',
    )
    empty_row = (None, "", None, "", "", "")
    tuples = make_programme(spark, tmp_path, flow_results_responses=pages).answer_tuples
    assert values(tuples.drop("page_id", "extracted_at")) == [
        ("mixed", *empty_row),
        ("mixed", *empty_row),
        ("mixed", *parsed_row),
        ("short", *empty_row),
        ("short", None, "r", None, "", "", ""),
        ("whole", *parsed_row),
    ]


def test_large_page_is_not_truncated(spark, tmp_path):
    long_answer = "made up, 1.5 times \\ " * 20_000
    tuples = [make_response(float(n), "q", "07-01") for n in range(20_000)] + [
        make_response(1, "q", None, long_answer)
    ]
    answers = make_programme(
        spark, tmp_path, flow_results_responses=[make_response_page("p", *tuples)]
    ).flow_responses
    stats = answers.agg(
        count("*"), count_distinct("contact_id"), F.max(length("answer_value"))
    )
    assert values(stats) == [(20_001, 20_000, len(long_answer))]


def test_later_pages_update_answers_but_do_not_delete_them(spark, tmp_path):
    original_page = make_response_page(
        "p",
        make_response(1, "q", "07-02", "old", "r1"),
        make_response(1, "q", "07-01", "kept", "r2"),
    )
    updated_page = make_response_page(
        "p",
        make_response(2, "q", "07-01", "new", "r1"),
        extracted=parse_timestamp("08-01"),
    )
    answers = make_programme(
        spark, tmp_path, flow_results_responses=[updated_page, *[original_page] * 5]
    ).flow_responses
    assert collect_by_key(answers, "response_row_id", "contact_id", "answer_value") == {
        "r1": ("2", "new"),
        "r2": ("1", "kept"),
    }


def test_question_answered_only_by_testers_is_not_required_with_exclusions(
    spark, tmp_path
):
    tables = CURRICULUM | {
        "contacts": [make_contact("2", cadre="System Tester")],
        "flow_results_responses": [
            make_response_page(
                "post", make_response(1, "t1", None), make_response(2, "debug", "07-01")
            )
        ],
    }
    columns = ("contact_id", "completed", "complete_date")
    without_exclusions = make_programme(spark, tmp_path, **tables).lesson_completion
    with_exclusions = make_programme(
        spark, tmp_path, {"apply_exclusions": True}, **tables
    ).lesson_completion
    assert values(without_exclusions, *columns) == [
        ("1", False, None),
        ("2", False, None),
    ]
    assert values(with_exclusions, *columns) == [("1", True, None)]


def test_title_rules_classify_packages(spark, tmp_path):
    title_rules = make_rules(
        ("deny", "demo"),
        ("module", "^art", "Art"),
        ("module", "hand_ver", "Shifts"),
        ("lesson", "C++ (1)", "Art", "art_code"),
        ("lesson", "%red%blue", "Art", "art_colours"),
        ("lesson", "%", "Shifts", "shifts_any"),
    )
    expected = {
        "ART Handover": ("Art", None, False),
        "m2_art_handover": ("Shifts", "shifts_any", False),
        "Start: éart, red\nand blue": ("Art", "art_colours", False),
        "art c++ (1) red blue demonstration": ("Art", "art_code", True),
        "Chart cc (1)": (None, None, False),
        "": (None, None, False),
    }
    packages = [make_package(f"p{i}", title) for i, title in enumerate(expected)]
    programme = make_programme(
        spark, tmp_path, title_rules=title_rules[::-1], flow_results_packages=packages
    )
    columns = ("module_name", "mini_module", "is_denied")
    assert (
        collect_by_key(programme.package_classification, "package_title", *columns)
        == expected
    )


def test_json_payloads_with_trailing_content_are_invalid_in_every_model(
    spark, tmp_path
):
    # These payloads are deliberately malformed.
    valid_page = make_response_page("p", make_response(1, "q", "07-01"))["data"]
    programme = make_programme(
        spark,
        tmp_path,
        contacts=[
            make_contact("1", details='{"whatsapp_id": "11"},{}'),
            make_contact("2", whatsapp_id=15550003.0),
        ],
        messages=[
            inbound("junk", None, BASE_EPOCH, contacts='[{"wa_id": "11"}],[1]'),
            inbound("number", 15550003.0, BASE_EPOCH),
        ],
        message_statuses=[
            make_message_status("junk", "failed", errors='[{"code": 7}]]')
        ],
        flow_results_packages=[
            make_package("p", None) | {"attributes": '{"title": "T"}]'}
        ],
        flow_results_responses=[
            make_raw_page(valid_page + suffix)
            for suffix in (",{}", "]junk", "}", ',"k": 1')
        ],
    )
    assert programme.answer_tuples.isEmpty()
    assert collect_by_key(programme.contact_profile, "contact_id", "phone") == {
        "1": "",
        "2": "15550003.0",
    }
    assert collect_by_key(programme.message_events, "user_key", "contact_id") == {
        "": None,
        "155500030": "2",
    }
    assert values(programme.package_classification, "package_title") == [("",)]
    assert values(extract_error_codes(programme.status_errors)) == [("junk", None)]
