"""Pre-test and post-test scoring and knowledge gain metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    bround,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    sqrt,
    stddev,
    struct,
    when,
)

from chalkline.checkpoints import checkpoint_df
from chalkline.functions.rates import ratio
from chalkline.functions.text import clean_label
from chalkline.models.curriculum import is_post_test
from chalkline.models.lessons import (
    LESSON,
    LESSON_STATE_KEY,
    QUESTION,
    filter_lesson_answers,
    count_required_questions,
)
from chalkline.operators.frames import join_skew_safe, grouping_label
from chalkline.operators.latest import latest_per_key

# Without a pre-test map, a module's introductory lesson is treated as its pre-test.
_PRE_TEST_PATTERN = "(?i)pre.?test|getting.started"


def get_first_attempts(module_answers: DataFrame) -> DataFrame:
    """Return each contact's first ``answer`` to each lesson question, trimmed and case-normalized.

    Later attempts are not scored because the learner has already seen the feedback.
    """
    sort_key = struct(isnull("response_ts"), "response_ts", "response_row_id")
    return (
        filter_lesson_answers(module_answers)
        .groupBy(*LESSON_STATE_KEY, *QUESTION)
        .agg(
            clean_label(min_by("answer_value", sort_key)).alias("answer"),
            F.max("response_ts").alias("last_ts"),
        )
    )


def infer_answer_key(attempts: DataFrame) -> DataFrame:
    """Infer a fallback answer key from the most common first answer to each question."""
    answer_counts = (
        attempts.filter("answer IS NOT NULL")
        .groupBy(*QUESTION, col("answer").alias("correct_answer"))
        .count()
    )
    return latest_per_key(answer_counts, QUESTION, ["count"]).drop("count")


def score_package_attempts(attempts: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Compute each contact's ``score`` and ``finished`` flag for each package in the answer key.

    ``score`` is the percentage of the package's answer key questions answered correctly; a question may have
    several accepted answers. ``finished`` requires an answer to every question that any contact has answered.
    """
    accepted_answers = answer_key.groupBy(*QUESTION).agg(
        collect_set(clean_label("correct_answer")).alias("accepted")
    )
    scored_question_counts = accepted_answers.groupBy("package_id").agg(
        count("*").alias("keyed")
    )
    package_totals = scored_question_counts.join(
        count_required_questions(attempts, "package_id"), "package_id"
    )
    attempt_totals = (
        join_skew_safe(attempts, accepted_answers, *QUESTION)
        .groupBy(*LESSON_STATE_KEY, "package_id")
        .agg(
            count("*").alias("answered"),
            count_if(array_contains("accepted", col("answer"))).alias("correct"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return join_skew_safe(
        attempt_totals, package_totals, "package_id", how="inner"
    ).selectExpr(
        *LESSON_STATE_KEY,
        "package_id",
        "last_ts",
        "answered >= required AS finished",
        "100 * correct / keyed AS score",
    )


def _first_finished_score(condition: Column) -> Column:
    """Aggregate matching attempts to the score of the earliest finished one, so variants are never pooled."""
    sort_key = struct(isnull("last_ts"), "last_ts", "package_id", "score")
    return F.min(when(col("finished") & condition, sort_key))["score"]


def lesson_scores(module_answers: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Return each contact's ``score`` per lesson, from the first package in the answer key they finished."""
    scored_attempts = score_package_attempts(
        checkpoint_df(get_first_attempts(module_answers)), answer_key
    )
    return scored_attempts.groupBy(*LESSON_STATE_KEY).agg(
        _first_finished_score(lit(True)).alias("score")
    )


def _filter_test_lessons(df: DataFrame, pretest_map: DataFrame | None) -> DataFrame:
    """Filter to rows from pre-test and post-test lessons."""
    if pretest_map is None:
        return df.filter(is_post_test() | col("mini_module").rlike(_PRE_TEST_PATTERN))
    pretest_lessons = pretest_map.selectExpr(*LESSON, "true AS is_pre_test").distinct()
    return (
        join_skew_safe(df, pretest_lessons, *LESSON)
        .filter(is_post_test() | col("is_pre_test"))
        .drop("is_pre_test")
    )


def learner_scores(scored_attempts: DataFrame) -> DataFrame:
    """Return ``pre_score``, ``post_score`` and whether each test was started, per module and contact."""
    test_filters = {"pre": ~is_post_test(), "post": is_post_test()}
    return scored_attempts.groupBy("module_name", "contact_id").agg(
        *(
            _first_finished_score(condition).alias(f"{test}_score")
            for test, condition in test_filters.items()
        ),
        *(
            bool_or(condition).alias(f"{test}_started")
            for test, condition in test_filters.items()
        ),
    )


def _in_person_benchmark(training_records: DataFrame) -> DataFrame:
    """Return the count and mean score of deduplicated in-person assessments per module."""
    return (
        training_records.filter("kind = 'module_assessment' AND score IS NOT NULL")
        .select("mentee_id", "module_name", "held_on", "score")
        .distinct()
        .groupBy("module_name")
        .agg(
            count("*").alias("in_person_assessments"),
            bround(avg("score"), 2).cast("double").alias("in_person_avg_score"),
        )
    )


def _deterministic_mean(value: Column | str) -> Column:
    """Compute the mean with decimal arithmetic so the result does not depend on task completion order."""
    column = col(value) if isinstance(value, str) else value
    return avg(column.cast("decimal(18, 9)")).cast("double")


def clinical_assessment_report(
    module_answers: DataFrame,
    learners: DataFrame,
    training_records: DataFrame,
    answer_key: DataFrame | None = None,
    pretest_map: DataFrame | None = None,
) -> DataFrame:
    """Report test scores and knowledge gain per module: overall, by cadre, by county and by both.

    Only finished attempts are scored, and gains include only learners who finished both tests, to avoid
    attrition bias. Learners who started a test but never finished it are counted separately.
    ``normalized_gain`` is the mean gain divided by the mean maximum possible gain. The module's
    in-person assessments are included as a benchmark.

    Without ``answer_key``, tests are scored against :func:`infer_answer_key`. Scores then measure
    agreement with peers rather than correctness, as indicated by ``key_source``.
    """
    attempts = checkpoint_df(
        get_first_attempts(_filter_test_lessons(module_answers, pretest_map))
    )
    key_source = "consensus" if answer_key is None else "answer_key"
    scores = learner_scores(
        score_package_attempts(
            attempts, infer_answer_key(attempts) if answer_key is None else answer_key
        )
    )

    dimensions = ("module_name", "cadre", "county")
    grouping_sets = [dimensions[:1], dimensions[:2], dimensions[::2], dimensions]
    gain = col("post_score") - col("pre_score")
    max_possible_gain = when(gain.isNotNull(), 100 - col("pre_score"))
    report = (
        scores.join(
            learners.select("contact_id", "cadre", "county"), "contact_id", "left"
        )
        .groupingSets([list(grouping) for grouping in grouping_sets], *dimensions)
        .agg(
            grouping_label(*dimensions).alias("grouped_by"),
            lit(key_source).alias("key_source"),
            count("pre_score").alias("pretest_learners"),
            count("post_score").alias("posttest_learners"),
            expr("count_if(pre_started AND pre_score IS NULL) AS unfinished_pretests"),
            expr(
                "count_if(post_started AND post_score IS NULL) AS unfinished_posttests"
            ),
            count(gain).alias("paired_learners"),
            count_if(gain > 0).alias("improved_learners"),
            bround(_deterministic_mean("pre_score"), 2).alias("avg_pretest_score"),
            bround(_deterministic_mean("post_score"), 2).alias("avg_posttest_score"),
            bround(_deterministic_mean(gain), 2).alias("avg_gain"),
            ratio(stddev(gain), sqrt(count(gain)), 2).alias("gain_std_error"),
            ratio(
                _deterministic_mean(gain), _deterministic_mean(max_possible_gain), 3
            ).alias("normalized_gain"),
        )
    )
    return join_skew_safe(
        report, _in_person_benchmark(training_records), "module_name"
    ).fillna(0, "in_person_assessments")
