"""Jobs that train a model on data before ``first_test_day`` and use it to score all rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkline.models.messages import join_delivery_status
from chalkline.plans.programme import Programme
from chalkline.prediction.completion import completion_scores
from chalkline.prediction.delivery import failure_scores
from chalkline.settings import DEFAULTS, Settings

FIRST_TEST_DAY = date(2026, 10, 1)


def completion_risk_model(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Predict module completion from a learner's first week of activity, to target reminders."""
    data = Programme(spark, input_dir, settings)
    data.share("module_questions")
    tables = data.lesson_completion, data.module_questions, data.learner_segments
    return completion_scores(*tables, first_test_day, settings.time_zone)


def delivery_failure_model(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    first_test_day: date = FIRST_TEST_DAY,
) -> DataFrame:
    """Predict which outbound messages will fail, to identify phone numbers that need verification."""
    data = Programme(spark, input_dir, settings)
    deliveries = join_delivery_status(data.typed_messages, data.message_status)
    return failure_scores(deliveries, first_test_day, settings.time_zone)
