"""Train a logistic regression on historical data and score all rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chalkline.checkpoints import checkpoint_df

TRAIN, TEST = "train", "test"

# Gradients are summed in task completion order, so the last digits of a score vary between
# runs. Rounding makes the scores reproducible.
_SCORE_DECIMALS = 4


def split_by_day(date_col: str, first_test_day: date) -> Column:
    """Assign rows to the train or test split by date, so that test data is always later than training data."""
    return when(col(date_col) < first_test_day, TRAIN).otherwise(TEST).alias("split")


def with_scores(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    penalty: float,
    num_features: int = 1 << 16,
) -> DataFrame:
    """Add ``score``, the probability of ``label`` under a model fitted on the train split only.

    ``numeric_cols`` must be non-null and ``categorical_cols`` must be strings. Every categorical value is
    hashed into one of ``num_features`` buckets. Identical examples are aggregated into one weighted row to
    reduce the work per iteration. If either class is missing from training, every row gets the smoothed base rate.
    """
    examples = checkpoint_df(examples)
    train_df = examples.filter(col("split") == TRAIN)
    weighted_df = checkpoint_df(
        train_df.groupBy("label", *numeric_cols, *categorical_cols).count()
    )
    positives, total = weighted_df.selectExpr(
        "coalesce(sum(count) FILTER (WHERE label), 0)", "coalesce(sum(count), 0)"
    ).first()
    if positives in (0, total):
        return examples.withColumn("score", lit((positives + 1) / (total + 2)))

    hasher = FeatureHasher(
        inputCols=[*numeric_cols, *categorical_cols],
        outputCol="features",
        numFeatures=num_features,
    )
    features_df = hasher.transform(weighted_df).selectExpr(
        "double(label) AS label", "features", "count"
    )
    model = LogisticRegression(weightCol="count", regParam=penalty, tol=1e-5).fit(
        features_df
    )
    score = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
    return model.transform(hasher.transform(examples)).select(
        *examples.columns, score.alias("score")
    )
