"""One job per warehouse table. Publishing jobs overwrite the table and return the stored result."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.programme import Programme
from chalkline.settings import DEFAULTS, Settings


def _enable_exclusions(settings: Settings) -> Settings:
    return replace(settings, apply_exclusions=True)


def latest_contacts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest raw record for each contact."""
    return Programme(spark, input_dir, settings).latest_contacts


def latest_messages(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest raw record for each message."""
    return Programme(spark, input_dir, settings).latest_messages


def latest_statuses(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate redelivered status notifications."""
    return Programme(spark, input_dir, settings).latest_statuses


def latest_packages(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most recently extracted definition of each flow."""
    return Programme(spark, input_dir, settings).latest_packages


def latest_response_pages(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most recently extracted version of each response page."""
    return Programme(spark, input_dir, settings).latest_response_pages


def contact_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten each contact's details into a clean profile, with job category and exclusion flag."""
    return Programme(spark, input_dir, settings).contact_profile


def phone_directory(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each phone number to a single contact and flag shared or excluded numbers."""
    return Programme(spark, input_dir, settings).phone_directory


def dim_learner(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the de-identified learner dimension that reports slice by."""
    return Programme(spark, input_dir, settings).publish("dim_learner")


def message_events(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per message with its direction, timestamp and learner."""
    return Programme(spark, input_dir, settings).message_events


def message_status(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each message's most advanced delivery status and an error flag."""
    return Programme(spark, input_dir, settings).message_status


def reply_sessions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each inbound message to the service's first reply and compute the latency."""
    return Programme(spark, input_dir, settings).reply_sessions


def session_latency(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one row per timely reply, without phone numbers, ordered by day."""
    return Programme(spark, input_dir, settings).publish("session_latency")


def message_daily_fact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish message and delivery counts per learner and day, ordered by day."""
    return Programme(spark, input_dir, settings).publish("message_daily_fact")


def daily_kpis(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish daily enrolment, message success, downtime and latency KPIs, with no date gaps."""
    return Programme(spark, input_dir, settings).publish("daily_kpis")


def go_live_daily_kpis(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the daily KPIs with test accounts and excluded contacts filtered out."""
    return daily_kpis(spark, input_dir, _enable_exclusions(settings))


def answer_tuples(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unnest the raw response pages into typed answer rows, including duplicates."""
    return Programme(spark, input_dir, settings).answer_tuples


def flow_responses(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate answers, keeping the latest version of each."""
    return Programme(spark, input_dir, settings).flow_responses


def enrollment_fact(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the date of each contact's first answer, ordered by contact."""
    return Programme(spark, input_dir, settings).publish("enrollment_fact")


def package_classification(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each flow into a module and lesson by its title, and flag copies and test flows."""
    return Programme(spark, input_dir, settings).package_classification


def module_responses(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label every curriculum answer with its module and lesson."""
    return Programme(spark, input_dir, settings).module_responses


def lesson_completion(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return when each learner started each lesson and whether they completed it."""
    return Programme(spark, input_dir, settings).lesson_completion


def learner_lesson_completion(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each learner's lesson statuses with display labels and curriculum order."""
    return Programme(spark, input_dir, settings).publish("learner_lesson_completion")


def contact_module_progress(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each learner's started and completed lessons and post-test status per module."""
    return Programme(spark, input_dir, settings).publish("contact_module_progress")


def module_progression(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish learner counts by module and number of completed lessons."""
    return Programme(spark, input_dir, settings).publish("module_progression")


def module_completion(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each module's daily curve of starts, post-test completions and strict completions."""
    return Programme(spark, input_dir, settings).publish("module_completion")


def go_live_module_completion(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the module curves, excluding test accounts from both counts and completion thresholds."""
    return module_completion(spark, input_dir, _enable_exclusions(settings))


def lesson_completion_curve(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish cumulative starts and completions per lesson and day."""
    return Programme(spark, input_dir, settings).publish("lesson_completion_curve")


def dim_module(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the modules that have learning data, with their display rank."""
    return Programme(spark, input_dir, settings).dim_module


def dim_date(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date dimension, which by default ends on the date of the latest message sync."""
    return Programme(spark, input_dir, settings).dim_date


def dim_month(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the month dimension, which by default ends with the month of the latest message sync."""
    return Programme(spark, input_dir, settings).dim_month
