"""Tests for sketch error bounds and model accuracy on held-out days."""

from collections import defaultdict
from math import ceil, floor

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from chalkline.definitions import get_definition_sql
from chalkline.jobs import predictions, reports, year_end
from chalkline.models.messages import join_delivery_status
from chalkline.operators.frames import create_run_summary
from chalkline.operators.series import Calendar
from chalkline.plans.programme import Programme
from chalkline.prediction.completion import completion_scores
from chalkline.prediction.delivery import failure_scores
from chalkline.prediction.scoring import with_scores
from chalkline.reports.enrollment import approx_active_learners
from tests.results import assert_matches_sql_definition, collect_by_key, run_sql, values
from tests.rows import BASE_EPOCH, parse_date


@pytest.fixture(params=["sample_dir", "odd_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_learners_are_within_five_percent(spark, input_dir):
    exact = sorted(run_sql(get_definition_sql("active_learners"), input_dir)[1])
    estimated = values(year_end.approx_active_learners(spark, input_dir))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[1:] == pytest.approx(exact_row[1:], rel=0.05)


def test_approx_active_learners_at_high_cardinality(spark):
    answers = spark.range(400_000).selectExpr(
        "string(id % 150000) AS contact_id",
        f"timestamp_seconds({BASE_EPOCH} + 86400 * (id DIV 100000)) AS response_ts",
    )
    last_active_day, inactive_day = values(
        approx_active_learners(
            answers, Calendar(parse_date("07-04"), parse_date("07-05"))
        )
    )
    assert last_active_day[1:] == pytest.approx(
        (100_000, 150_000, 150_000, 150_000), rel=0.02
    )
    assert inactive_day[1:] == (0, *last_active_day[2:])


def test_approx_latency_rank_error_is_within_half_a_percent(spark, input_dir):
    latencies_by_period = defaultdict(list)
    for _, day, *_, latency in run_sql(get_definition_sql("reply_sessions"), input_dir)[
        1
    ]:
        if latency is not None:
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                latencies_by_period[period].append(latency)
    estimated = values(reports.approx_latency_percentiles(spark, input_dir))
    assert {row[:2]: row[2] for row in estimated} == {
        k: len(v) for k, v in latencies_by_period.items()
    }
    for grain, start, n, *estimates in estimated:
        sorted_latencies = sorted(latencies_by_period[grain, start])
        for p, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(floor((p - 0.005) * n), 1)
            max_rank = min(ceil((p + 0.005) * n) + 1, n)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )


def _compute_holdout_auc(scored) -> float:
    rows = pd.DataFrame(
        values(scored, "split", "label", "score"), columns=["split", "label", "score"]
    )
    assert rows.score.between(0, 1).all()
    holdout = rows[rows.split == "test"]
    positives = holdout.label.sum()
    negatives = (~holdout.label).sum()
    return (
        holdout.score.rank()[holdout.label].mean() - (positives + 1) / 2
    ) / negatives


@pytest.fixture(scope="module")
def completion(spark, sample_dir):
    return predictions.completion_risk_model(spark, sample_dir)


@pytest.fixture(scope="module")
def delivery(spark, sample_dir):
    return predictions.delivery_failure_model(spark, sample_dir)


def test_completion_model_scores_every_starter_and_meets_auc_threshold(
    completion, sample_dir
):
    assert_matches_sql_definition(
        completion.drop("score"), "module_starters", sample_dir
    )
    assert _compute_holdout_auc(completion) >= 0.8


def test_delivery_model_scores_every_message_and_meets_auc_threshold(
    delivery, sample_dir
):
    assert_matches_sql_definition(
        delivery.drop("score"), "addressed_messages", sample_dir
    )
    assert _compute_holdout_auc(delivery) >= 0.68


def test_completion_scores_have_no_leakage_from_test_labels_or_data_after_first_week(
    spark, completion, sample_dir
):
    programme = Programme(spark, sample_dir)
    join_keys = ["module_name", "contact_id"]
    module_starts = completion.selectExpr(*join_keys, "split", "start_date AS began")
    flipped_lessons = programme.lesson_completion.join(
        module_starts, join_keys, "left"
    ).withColumn("completed", expr("completed != (split <=> 'test')"))
    first_week_answers = programme.module_questions.join(
        module_starts, join_keys
    ).where("unix_seconds(response_ts) < (unix_date(began) + 7) * 86400L")
    rescored = completion_scores(
        flipped_lessons,
        first_week_answers,
        programme.learner_segments,
        predictions.FIRST_TEST_DAY,
    )
    assert values(rescored, *join_keys, "label") != values(
        completion, *join_keys, "label"
    )
    assert values(rescored.drop("label")) == values(completion.drop("label"))


def test_delivery_scores_have_no_leakage_from_same_day_or_future_statuses(
    spark, delivery, sample_dir
):
    programme = Programme(spark, sample_dir)
    day = col("day")
    flipped_messages = join_delivery_status(
        programme.typed_messages, programme.message_status
    ).withColumn("failed", col("failed") != (day >= parse_date("11-02")))
    rescored = failure_scores(
        flipped_messages.repartition(5), predictions.FIRST_TEST_DAY
    )
    before, after = (
        collect_by_key(scores.where(day <= parse_date("11-02")), "message_id", "score")
        for scores in (delivery, rescored)
    )
    assert before == after


def test_single_class_training_set_falls_back_to_smoothed_base_rate(spark):
    rows = [
        ("train", False, 1.0, "a"),
        ("train", False, 2.0, None),
        ("test", True, 3.0, "b"),
    ]
    examples = create_run_summary(
        spark, rows, "split string, label boolean, x double, kind string"
    )
    assert values(with_scores(examples, ["x"], ["kind"], 0.1), "score") == [(0.25,)] * 3


def test_rare_category_in_high_cardinality_feature_affects_score(spark):
    rows = [
        ("train", n % 5 == 0, f"county {county}")
        for county in range(200)
        for n in range(20)
    ]
    rows += [("train", True, "always")] * 8 + [("train", False, "never")] * 8
    scored = with_scores(
        create_run_summary(spark, rows, "split string, label boolean, county string"),
        [],
        ["county"],
        0.1,
    )
    scores = collect_by_key(
        scored.select("county", "score").distinct(), "county", "score"
    )
    assert scores["never"] < 0.1 < scores["county 7"] < 0.5 < scores["always"]
