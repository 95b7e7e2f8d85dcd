"""One job per report."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chalkline.models.lessons import compute_pooled_progress
from chalkline.models.messages import count_messages, is_outbound
from chalkline.plans.programme import Programme
from chalkline.reports import (
    assessments,
    delivery,
    enrollment,
    health,
    latency,
    learning,
    places,
    scorecard,
)
from chalkline.settings import DEFAULTS, Settings


def headline_scorecard(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the dashboard's headline metrics over the full history."""
    data = Programme(spark, input_dir, settings)
    outbound_totals = count_messages(data.deliveries.filter(is_outbound()))
    return scorecard.headline_scorecard(
        data.enrollment_beside_lessons,
        outbound_totals,
        data.timely_sessions,
        data.lesson_completion,
    )


def delivery_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report message success and downtime for every combination of month, job category and county."""
    data = Programme(spark, input_dir, settings)
    return delivery.delivery_rates(data.message_daily_fact, data.learner_segments)


def delivery_error_breakdown(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down failed messages by month and error code."""
    data = Programme(spark, input_dir, settings)
    return delivery.delivery_error_breakdown(data.phone_messages, data.status_errors)


def outage_windows(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    min_messages: int = 3,
    min_failed_share: float = 0.5,
) -> DataFrame:
    """Find windows of consecutive hours with an outbound failure rate of at least ``min_failed_share``."""
    deliveries = Programme(spark, input_dir, settings).deliveries
    return delivery.outage_windows(deliveries, min_messages, min_failed_share)


def product_health_index(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine message success, downtime and reply latency into one score per day, week and month."""
    data = Programme(spark, input_dir, settings)
    return health.product_health_index(data.deliveries, data.phone_sessions)


def latency_percentiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report exact reply latency percentiles by month and job category."""
    data = Programme(spark, input_dir, settings)
    return latency.latency_percentiles(data.session_latency, data.learner_segments)


def facility_service_health(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report volume, success, downtime and reply latency per facility and county, overall and by month."""
    data = Programme(spark, input_dir, settings)
    data.share("phone_messages")
    return places.service_health(
        data.message_daily_fact, data.session_latency, data.learner_places
    )


def approx_latency_percentiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate reply latency percentiles, including late replies, to tune the reply window."""
    return latency.approx_latency_percentiles(
        Programme(spark, input_dir, settings).phone_sessions
    )


def enrollment_by_segment(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count enrolled learners by job category, county and facility."""
    data = Programme(spark, input_dir, settings)
    return enrollment.enrollment_by_segment(data.enrollment_fact, data.dim_learner)


def enrollment_curve_by_county(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report new and cumulative enrollment per county for every calendar day."""
    data = Programme(spark, input_dir, settings)
    return enrollment.enrollment_curve(
        data.enrollment_fact, data.learner_places, "county", data.calendar
    )


def enrollment_funnel(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count registered learners per county who enroll, start, finish and pass a post-test."""
    data = Programme(spark, input_dir, settings)
    return enrollment.enrollment_funnel(
        data.learner_places, data.enrollment_beside_lessons, data.lesson_completion
    )


def cohort_retention(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the share of each weekly enrollment cohort still answering flows in later weeks."""
    data = Programme(spark, input_dir, settings)
    return enrollment.cohort_retention(data.answer_activity, settings.time_zone)


def approx_active_learners(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily, weekly, four-weekly and all-time active learners for every calendar day."""
    data = Programme(spark, input_dir, settings)
    answers = data.answer_activity
    return enrollment.approx_active_learners(answers, data.calendar, settings.time_zone)


def lesson_completion_by_segment(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare lesson completion across job categories, counties and facilities."""
    data = Programme(spark, input_dir, settings)
    lessons = data.learner_lesson_completion
    return learning.lesson_completion_by_segment(lessons, data.learner_segments)


def posttest_by_segment(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare module completion and progress across job categories, counties and facilities."""
    data = Programme(spark, input_dir, settings)
    return learning.posttest_by_segment(
        data.contact_module_progress, data.learner_segments
    )


def clinical_assessment_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score pre-tests and post-tests, using the ``answer_key`` input if present, and report the gain."""
    data = Programme(spark, input_dir, settings)
    lookups = data.optional_input("answer_key"), data.optional_input("pretest_map")
    return assessments.clinical_assessment_report(
        data.module_responses,
        data.learner_segments,
        data.input("training_records"),
        *lookups
    )


def progression_rule_comparison(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the difference in learner progress between the two completion rules."""
    data = Programme(spark, input_dir, settings)
    pooled_progress = compute_pooled_progress(data.module_questions)
    return learning.progression_rule_comparison(
        data.contact_module_progress, pooled_progress
    )


def completion_restatements(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    published_at: datetime = datetime(2026, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Find completions as of ``published_at`` that were revoked or redated by later response pages."""
    current_data = Programme(spark, input_dir, settings)
    snapshot_pages = current_data.input("flow_results_responses").filter(
        col("extracted_at") < published_at
    )
    snapshot_data = current_data.with_inputs(flow_results_responses=snapshot_pages)
    return learning.completion_restatements(
        snapshot_data.lesson_completion, current_data.lesson_completion
    )


def question_dropoff(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report learner drop-off by flow and question, and identify questions that block completion."""
    return learning.question_dropoff(
        Programme(spark, input_dir, settings).module_questions
    )


def lesson_durations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the number of days from lesson start to completion."""
    data = Programme(spark, input_dir, settings)
    return learning.lesson_durations(data.lesson_completion)


def billing_by_category(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each month's priced and billable messages by the provider's price category."""
    data = Programme(spark, input_dir, settings)
    return delivery.billing_by_category(data.status_prices, settings.time_zone)
