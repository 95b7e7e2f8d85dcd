"""Test reports against hand-calculated results and check their invariants."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from chalkline.jobs import identity, reports, tables
from tests.example import CURRICULUM, EXAMPLE_INPUTS
from tests.results import collect_by_key, values
from tests.rows import (
    BASE_EPOCH,
    make_response,
    parse_timestamp,
    make_capture,
    make_message_status,
    parse_date,
    outbound,
    make_response_page,
    make_training_record,
    make_mentee_role,
    make_user,
    write_inputs,
)

# Contacts 1 and 2 are users; contact 3 is not. Users c and d share a phone number that matches no contact.
_IN_PERSON_INPUTS = {
    "programme_users": [
        make_user(
            "a",
            "15550001",
            mentees=[
                make_mentee_role(
                    "a1", "Ford", "North", parse_date("07-02"), parse_date("06-01")
                ),
                make_mentee_role("a2", "Lake", "North", start_date=parse_date("08-01")),
            ],
        ),
        make_user("b", "15550002"),
        make_user("c", "15550007", mentees=[make_mentee_role("c1", "Lake", "North")]),
        make_user("d", "15550007", mentees=[make_mentee_role("d1", "Lake", "North")]),
        make_user("e", mentees=[make_mentee_role("e1", "Lake", "North")]),
    ],
    "phone_captures": [
        make_capture(
            "d",
            "15550007",
            "06-15",
            verification_status="verified_in_person",
            notes="seen",
            record_source="app",
        ),
        make_capture(
            "d",
            "+1 555 0007",
            "06-20",
            record_source="paper",
            received_at=parse_timestamp("09-01"),
        ),
    ],
    "training_records": [
        make_training_record(
            "a1", "module_assessment", "Hygiene", None, "06-20", Decimal(80)
        ),
        make_training_record("a2", "certification", "Hygiene", None, "08-05"),
        make_training_record("c1", "training_session", "Hygiene", "hyg_soap", "07-01"),
    ],
    "answer_key": [
        {"package_id": "post", "question_key": "t1", "correct_answer": " Yes"}
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("example"), **EXAMPLE_INPUTS, **_IN_PERSON_INPUTS
    )


def test_headline_scorecard(spark, example):
    assert collect_by_key(
        reports.headline_scorecard(spark, example), "metric", "value", "base"
    ) == {
        "enrolled_users": (4, 4),
        "message_success_rate": (0.66666667, 3),
        "downtime_rate": (0.25, 4),
        "median_latency_seconds": (1, 3),
        "posttest_completion_rate": (0.33333333, 3),
        "completion_rate": (0.33333333, 3),
    }


def test_monthly_product_health_index(spark, example):
    monthly_df = reports.product_health_index(spark, example).filter("grain = 'month'")
    # 0.4 * 2/3 delivered + 0.3 * 3/4 without error + 0.3 * 3/5 answered promptly.
    assert values(monthly_df, "period_start", "health_score", "health_band") == [
        (parse_date("07-01"), 67.2, "quiet")
    ]


def test_default_settings_do_not_filter_messages_by_date(spark, tmp_path):
    sent_times = [parse_timestamp("05-26"), datetime(2027, 2, 10, tzinfo=UTC)]
    input_dir = write_inputs(
        tmp_path,
        messages=[
            outbound(str(time), "1", int(time.timestamp()), time) for time in sent_times
        ],
    )
    monthly_df = reports.product_health_index(spark, input_dir).filter(
        "grain = 'month'"
    )
    assert collect_by_key(monthly_df, "period_start", "outbound_msgs") == {
        parse_date("05-01"): 1,
        date(2027, 2, 1): 1,
    }
    assert values(tables.daily_kpis(spark, input_dir), "day", "outbound_msgs")[-1] == (
        date(2027, 2, 10),
        1,
    )


def test_service_health_totals_reconcile_across_groupings(spark, example):
    health_df = reports.facility_service_health(spark, example).cache()
    north_df = health_df.filter("grouped_by = 'county' AND county = 'NORTH'")
    columns = ("inbound_msgs", "outbound_msgs", "success_rate", "p50", "p90")
    assert values(north_df, *columns) == [(2, 2, 1.0, 2.5, 3.7)]
    totals_df = health_df.groupBy("grouped_by").sum(
        "inbound_msgs", "outbound_msgs", "failed_msgs", "sessions"
    )
    assert [row[1:] for row in values(totals_df)] == [(5, 4, 1, 3)] * 5


def test_billing_counts_each_message_once_using_first_priced_status(spark, tmp_path):
    def make_priced_status(message_id, status, day_offset, category, billable):
        return make_message_status(
            message_id,
            status,
            BASE_EPOCH + 86400 * day_offset,
            pricing=f'{{"category": "{category}", "billable": {billable}}}',
        )

    statuses = [
        make_priced_status("a", "sent", 0, "service", "false"),
        make_priced_status("a", "read", 40, "utility", "true"),
        make_priced_status("b", "sent", 1, "service", "true"),
        make_priced_status("c", "sent", 40, "utility", "true"),
        make_message_status("d", "sent"),
    ]
    billing_df = reports.billing_by_category(
        spark, write_inputs(tmp_path, message_statuses=statuses * 2)
    )
    assert values(billing_df) == [
        (parse_date("07-01"), "service", 2, 1),
        (parse_date("08-01"), "utility", 1, 1),
    ]


def test_outage_windows_merge_consecutive_hours_meeting_failure_threshold(
    spark, tmp_path
):
    hourly_counts = [(4, 2), (3, 3), (2, 2), (3, 2), (3, 1)]
    messages = [
        outbound(f"{h}.{n}", str(n), BASE_EPOCH + 3600 * h)
        for h, (sent, _) in enumerate(hourly_counts)
        for n in range(sent)
    ]
    failed_statuses = [
        make_message_status(f"{h}.{n}", "failed", errors="[]")
        for h, (_, failed) in enumerate(hourly_counts)
        for n in range(failed)
    ]
    outages_df = reports.outage_windows(
        spark,
        write_inputs(tmp_path, messages=messages, message_statuses=failed_statuses),
    )
    assert values(outages_df) == [
        (parse_timestamp("07-01 10:00"), parse_timestamp("07-01 12:00"), 7, 5, 3),
        (parse_timestamp("07-01 13:00"), parse_timestamp("07-01 14:00"), 3, 2, 2),
    ]


def test_question_dropoff(spark, example):
    dropoff_df = reports.question_dropoff(spark, example).filter("package_id = 'soap1'")
    columns = ("package_contacts", "answered_contacts", "stopped_here", "only_missing")
    assert collect_by_key(dropoff_df, "question_key", *columns) == {
        "q1": (3, 3, 1, 0),
        "q2": (3, 2, 0, 1),
    }


def test_lesson_durations(spark, example):
    assert values(reports.lesson_durations(spark, example).drop("module_name")) == [
        ("hyg_post_test", 1, 1.0, 0, 0, 0),
        ("hyg_soap", 3, 0.0, 2, 2, 2),
    ]


def test_enrollment_funnel_counts_are_non_increasing(spark, example):
    funnel_df = reports.enrollment_funnel(spark, example).filter("county IS NULL")
    stages = [
        row[1:] for row in values(funnel_df, "stage_no", "learners", "conversion_rate")
    ]
    assert stages == [(3, None), (3, 1.0), (2, 0.66666667), (2, 1.0), (0, 0.0)]


def test_cohort_retention(spark, tmp_path):
    responses = [
        make_response(1, "q", "07-01"),
        make_response(2, "q", "07-05"),
        make_response(2, "q", "07-13"),
        make_response(3, "q", "07-06"),
    ]
    cohorts_df = reports.cohort_retention(
        spark,
        write_inputs(
            tmp_path, flow_results_responses=[make_response_page("p", *responses)]
        ),
    )
    assert values(
        cohorts_df, "cohort_week", "weeks_since", "cohort_size", "retention_rate"
    ) == [
        (parse_date("06-29"), 0, 2, 1.0),
        (parse_date("06-29"), 2, 2, 0.5),
        (parse_date("07-06"), 0, 1, 1.0),
    ]


def test_new_question_revokes_or_redates_completions(spark, tmp_path):
    pages = [
        make_response_page(
            "post", make_response(1, "t1", "07-01"), make_response(2, "t1", "07-01")
        ),
        make_response_page("soap1", make_response(3, "q1", "07-01")),
        make_response_page(
            "post", make_response(2, "t2", "11-01"), extracted=parse_timestamp("11-02")
        ),
    ]
    restatements_df = reports.completion_restatements(
        spark, write_inputs(tmp_path, flow_results_responses=pages, **CURRICULUM)
    )
    assert collect_by_key(
        restatements_df, "contact_id", "change", "new_complete_date"
    ) == {"1": ("revoked", None), "2": ("redated", parse_date("11-01"))}


def test_chat_number_gaps(spark, example):
    assert values(identity.chat_number_gaps(spark, example)) == [
        ("North", "Lake", 4, 1, 1, 1, 0.75)
    ]


def test_registry_flags(spark, example):
    flags = collect_by_key(
        identity.registry_flags(spark, example),
        "user_id",
        "is_dormant",
        "is_shared",
        "linked_contacts",
    )
    assert flags == {
        "a": (False, False, 1),
        "b": (False, False, 1),
        "c": (True, True, 0),
        "d": (True, True, 0),
    }


def test_registry_provenance(spark, example):
    columns = (
        "observations",
        "record_source",
        "notes",
        "created_at",
        "updated_at",
        "last_activity_at",
    )
    rows = collect_by_key(
        identity.registry_provenance(spark, example), "user_id", *columns
    )
    assert rows["d"] == (
        3,
        "programme_users",
        "seen",
        parse_timestamp("06-01"),
        parse_timestamp("09-01"),
        None,
    )
    assert rows["a"] == (
        1,
        "programme_users",
        None,
        parse_timestamp("06-01"),
        parse_timestamp("06-01"),
        parse_timestamp("07-01 10:00:03"),
    )


def test_channel_journeys(spark, example):
    journeys = collect_by_key(
        identity.channel_journeys(spark, example),
        "user_id",
        "journey",
        "best_score",
        "certified",
    )
    assert journeys == {
        "a": ("in_person_first", 80, True),
        "b": ("virtual_only", None, False),
        "c": ("in_person_only", None, False),
    }


def test_user_with_multiple_roles_is_counted_once_per_county(spark, example):
    engagement_df = identity.facility_engagement(spark, example)
    assert values(engagement_df.select(engagement_df.columns[:4])) == [
        ("county", "North", None, 4),
        ("facility", "North", "Ford", 1),
        ("facility", "North", "Lake", 4),
        ("total", None, None, 4),
    ]


def test_completed_lessons_use_role_active_that_day_or_fall_back_to_latest(
    spark, example
):
    sessions_df = identity.mentee_lesson_sessions(spark, example)
    assert values(
        sessions_df,
        "contact_id",
        "mini_module",
        "mentee_id",
        "outcome",
        "post_test_score",
    ) == [
        ("1", "hyg_post_test", "a2", "loaded", 100),
        ("1", "hyg_soap", "a1", "loaded", None),
        ("2", "hyg_soap", None, "no_mentee", None),
        ("3", "hyg_soap", None, "unlinked", None),
    ]
