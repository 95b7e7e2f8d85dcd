"""Predict outbound message failures from each recipient's delivery history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, lag, log, log1p, zeroifnull

from chalkline.functions.rates import round_half_even
from chalkline.functions.times import local_hour
from chalkline.models.messages import count_messages, is_outbound
from chalkline.operators.frames import alias_columns, join_skew_safe
from chalkline.prediction.scoring import split_by_day, with_scores

_RECENT_ACTIVE_DAYS = 3

# Smooth with a prior of five messages at a typical failure rate, so that short histories
# do not produce extreme estimates.
_PRIOR_FAILURES, _PRIOR_SUCCESSES = 0.25, 4.75


def _failure_log_odds(window: WindowSpec) -> Column:
    failed, sent = (
        zeroifnull(F.sum(name).over(window))
        for name in ("failed_msgs", "outbound_msgs")
    )
    return log((failed + _PRIOR_FAILURES) / (sent - failed + _PRIOR_SUCCESSES))


def _build_history_features(deliveries: DataFrame) -> DataFrame:
    """Build delivery history features for each phone and active day, using only earlier days.

    The windows run over daily counts, so even a high-volume phone has at most one row per day.
    """
    window = Window.partitionBy("user_key").orderBy("day")
    features = {
        "failure_odds": _failure_log_odds(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "recent_failure_odds": _failure_log_odds(
            window.rowsBetween(-_RECENT_ACTIVE_DAYS, -1)
        ),
        "silence": log1p(zeroifnull(datediff("day", lag("day").over(window)))),
    }
    # Rounding lets training aggregate most messages into a few thousand distinct examples.
    rounded_features = {
        name: round_half_even(value, 1) for name, value in features.items()
    }
    return count_messages(deliveries, "user_key", "day").select(
        "user_key", "day", *alias_columns(rounded_features)
    )


def failure_scores(
    deliveries: DataFrame, first_test_day: date, time_zone: str = "UTC"
) -> DataFrame:
    """Predict the failure probability of each outbound message that has a date and a recipient.

    Features are the message type, the time of day and the phone's history from earlier days only.
    """
    valid_df = deliveries.filter("day IS NOT NULL AND user_key != ''")
    features_df = _build_history_features(valid_df)
    numeric_cols = features_df.drop("user_key", "day").columns
    quarter_of_day = floor(local_hour("event_ts", time_zone) / 6).cast("string")
    examples = join_skew_safe(
        valid_df.filter(is_outbound()), features_df, "user_key", "day"
    ).select(
        "message_id",
        "day",
        split_by_day("day", first_test_day),
        col("failed").alias("label"),
        *numeric_cols,
        "type",
        quarter_of_day.alias("quarter_of_day"),
    )
    return with_scores(
        examples, numeric_cols, ("type", "quarter_of_day"), penalty=0.005
    ).select("message_id", "day", "split", "label", "score")
