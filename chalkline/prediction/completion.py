"""Predict post-test completion from a learner's first week of activity in a module."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, datediff, expr, log

from chalkline.checkpoints import checkpoint_df
from chalkline.functions.times import local_date
from chalkline.models.curriculum import is_post_test
from chalkline.operators.frames import alias_columns, join_skew_safe
from chalkline.prediction.scoring import split_by_day, with_scores

_LEARNER_KEY = ("module_name", "contact_id")
_PROFILE_FEATURES = ("cadre", "county", "learning_path")
_DAYS_OBSERVED = 7


def _build_first_week_features(
    starts: DataFrame, module_answers: DataFrame, time_zone: str
) -> DataFrame:
    """Build answer volume, lesson coverage and activity features for each learner's first week in a module."""
    daily_counts = module_answers.groupBy(
        *_LEARNER_KEY, "mini_module", local_date("response_ts", time_zone).alias("day")
    ).count()
    features = {
        "answers": log(F.sum("count")),
        "lessons": count_distinct("mini_module"),
        "active_days": expr("bit_count(bit_or(shiftleft(1, days_in)))"),
        "last_active_day": F.max("days_in"),
        "tried_post_test": F.max(is_post_test().eqNullSafe(True).cast("int")),
    }
    return (
        daily_counts.join(
            starts.select(*_LEARNER_KEY, "start_date"), list(_LEARNER_KEY)
        )
        .withColumn("days_in", datediff("day", "start_date"))
        .filter(col("days_in").between(0, _DAYS_OBSERVED - 1))
        .groupBy(*_LEARNER_KEY)
        .agg(*alias_columns(features))
    )


def completion_scores(
    lessons: DataFrame,
    module_answers: DataFrame,
    learners: DataFrame,
    first_test_day: date,
    time_zone: str = "UTC",
) -> DataFrame:
    """Predict the completion probability of each learner who started a module; low scores indicate risk.

    Only modules with at least one completed post-test are scored. Features are the module, the profile
    and the learner's own first-week activity. Lesson completion is excluded to avoid data leakage,
    because it depends on other learners' later answers.
    """
    outcomes = checkpoint_df(
        lessons.groupBy(*_LEARNER_KEY).agg(
            F.min("start_date").alias("start_date"),
            bool_or(col("completed") & is_post_test()).alias("label"),
        )
    )
    eligible_modules = outcomes.filter("label").select("module_name").distinct()
    starts = join_skew_safe(
        outcomes.filter("start_date IS NOT NULL"),
        eligible_modules,
        "module_name",
        how="semi",
    )
    features_df = _build_first_week_features(starts, module_answers, time_zone)
    examples = (
        starts.join(features_df, list(_LEARNER_KEY))
        .join(learners.select("contact_id", *_PROFILE_FEATURES), "contact_id", "left")
        .select("*", split_by_day("start_date", first_test_day))
    )
    numeric_cols = features_df.drop(*_LEARNER_KEY).columns
    return with_scores(
        examples, numeric_cols, ("module_name", *_PROFILE_FEATURES), penalty=0.1
    ).select(*_LEARNER_KEY, "start_date", "split", "label", "score")
