"""Test the quality and toxicity classifiers on held-out documents."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from chalkline import checkpoints
from chalkline.llm import frames, toxicity
from chalkline.llm.quality import fit_quality, score_quality
from chalkline.llm.queries import quality_grades, read_table, toxicity_scores
from chalkline.llm.toxicity import (
    fit_calibration_curve,
    fit_toxicity,
    score_toxicity,
    token_probabilities,
)
from chalkline.llm.training import (
    SampleLimits,
    sample_labelled_texts,
    get_labelled_texts,
    minimize,
    sigmoid,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tests.results import collect_by_key, values
from tests.shuffles import measure_shuffles, shuffled_by_writes

LABELLED_SCHEMA = "doc_id long, text string, label int"


def held_out_rates(
    spark, sf_dir: str, scored_df, label_col: str, prediction_col: str
) -> dict[int, float]:
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, sf_dir, "labels"), "doc_id"
    )
    return collect_by_key(
        held_out_df.groupBy(label_col).agg(
            avg(col(prediction_col).cast("int")).alias("rate")
        ),
        label_col,
        "rate",
    )


def test_held_out_quality(spark, sample_dir):
    rates = held_out_rates(
        spark, sample_dir, quality_grades(spark, sample_dir), "quality", "selected"
    )
    assert rates[1] >= 0.98 and rates[0] <= 0.1


def test_held_out_toxicity(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    rates = held_out_rates(
        spark, sf_dir, toxicity_scores(spark, sf_dir), "toxic", "predicted"
    )
    assert rates[1] >= 0.91 and rates[0] <= 0.005, rates


def test_quality_model_predicts_five_ordinal_grades(spark):
    rng, rows = random.Random(11), []
    for doc_id in range(750):
        grade = 1 + doc_id % 5
        # Deliberately corrupt words, at a higher rate for lower grades.
        words = (
            f"{word.upper()}!!" if rng.random() > grade / 5 else word
            for word in generate_text(rng, 80).split()
        )
        rows.append((doc_id, " ".join(words), grade))
    docs = with_conflicting_columns(
        frame(
            spark,
            [*rows, *((None, text, None) for text in EDGE_CASE_TEXTS)],
            LABELLED_SCHEMA,
        ),
        "selected",
    )
    model = fit_quality(docs, docs.filter("doc_id < 500 OR doc_id IS NULL"), "label")
    assert (
        model.grades.tolist() == [1, 2, 3, 4, 5]
        and (np.diff(model.thresholds) > 0).all()
    )
    scored = score_quality(docs, model, min_grade=4).drop("text").collect()
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in scored
    )
    held_out = [row for row in scored if (row.doc_id or 0) >= 500]
    assert np.mean([abs(row.expected_grade - row.label) for row in held_out]) < 0.3
    assert np.mean([row.selected == (row.label >= 4) for row in held_out]) > 0.95
    assert score_quality(frame(spark, [(1, None)]), model).first().selected is not None


def test_toxicity_model_is_normalized_and_handles_unseen_word_forms(spark):
    rng = random.Random(12)
    # "Zorblat" is a made-up insult.
    rows = [
        (
            n,
            f"{generate_text(rng, 20)} {'zorblat' * (n % 4 == 0)} {generate_text(rng, 20)}",
            int(n % 4 == 0),
        )
        for n in range(300)
    ]
    docs = frame(
        spark,
        [*rows, (None, "x", 1), (300, None, 1), (301, "y", None)],
        LABELLED_SCHEMA,
    )
    model = fit_toxicity(docs, docs, "label")
    hashes = np.append(model.tables["continuation"][0], np.uint64(1))
    for context_index in [*range(0, len(hashes), 97), len(hashes) - 1]:
        probabilities = token_probabilities(
            model.tables,
            hashes,
            np.full(len(hashes), context_index),
            np.arange(len(hashes)),
        )
        assert probabilities.sum(axis=0) == pytest.approx([1, 1])

    texts = [
        f"{generate_text(rng, 20)} “ZORBLATS”!",
        generate_text(rng, 20),
        *EDGE_CASE_TEXTS,
    ]
    unseen_docs = with_conflicting_columns(frame(spark, enumerate(texts)), "score")
    scored = score_toxicity(unseen_docs, model).sort("doc_id").collect()
    assert [row.is_toxic for row in scored] == [True] + [False] * (len(texts) - 1)
    assert [row.score for row in scored[2:5]] == [0, 0, 0]
    assert score_toxicity(frame(spark, [(1, None)]), model).first().score == 0


def test_toxicity_model_trains_on_all_labelled_texts(spark):
    docs = frame(spark, [(n, f"{n:05d}", n % 2) for n in range(7000)], LABELLED_SCHEMA)
    tokens, _ = fit_toxicity(docs, docs, "label").tables["continuation"]
    assert len(tokens) == 7000


def test_multi_pass_join_model_matches_broadcast_model_scores(spark, monkeypatch):
    rng = random.Random(14)
    # "Zorblat" is a made-up insult.
    rows = [
        (n, f"{generate_text(rng, 30)} {'zorblat' * (n % 4 == 0)}", int(n % 4 == 0))
        for n in range(300)
    ]
    docs = frame(
        spark,
        [*rows, *rows[:9], *((None, text, None) for text in EDGE_CASE_TEXTS)],
        LABELLED_SCHEMA,
    )
    labels = docs.filter("doc_id < 200")
    broadcast_model = fit_toxicity(docs, labels, "label")
    monkeypatch.setattr(toxicity, "_PASS_BYTES", 15_000)
    join_model = fit_toxicity(docs, labels, "label", broadcast_terms=50)
    assert not join_model.tables and 0 < len(join_model.weights.common[0]) <= 50
    expected, actual = (
        score_toxicity(docs, model).sort("text").collect()
        for model in (broadcast_model, join_model)
    )
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict()) for row in expected
    ]


@pytest.fixture
def insults(spark):
    rng = random.Random(16)
    # "Zorblat" is a made-up insult.
    rows = [
        (n, f"{generate_text(rng, 10)} {'zorblat' * (n % 4 == 0)}", int(n % 4 == 0))
        for n in range(100)
    ]
    return frame(
        spark,
        [*rows, *rows[:9], (None, "zorblat", None), (100, None, 0)],
        LABELLED_SCHEMA,
    )


@pytest.mark.parametrize(
    ("broadcast_terms", "kept"), [(2_000_000, []), (50, ["ratios", "weights"])]
)
def test_fit_toxicity_cleans_up_intermediate_checkpoints(
    insults, tmp_path, monkeypatch, broadcast_terms, kept
):
    checkpoints.checkpoint_df(insults)
    monkeypatch.setattr(checkpoints, "_shared_folder", lambda spark: str(tmp_path))
    (tmp_path / "unrelated").write_text("stays")
    model = fit_toxicity(
        insults, insults.filter("doc_id < 80"), "label", broadcast_terms=broadcast_terms
    )
    assert (
        sorted(path.name.split("-")[1] for path in tmp_path.glob("chalkline-*")) == kept
    )
    assert (tmp_path / "unrelated").read_text() == "stays"
    assert all(
        row.is_toxic == (row.label != 0)
        for row in score_toxicity(insults, model).collect()
    )


def test_large_toxicity_model_is_broadcast_once(spark, insults):
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        score_toxicity(
            insults, fit_toxicity(insults, insults, "label", broadcast_terms=50)
        )
    assert broadcast_spy.call_count == 1


def test_unlabelled_texts_are_not_shuffled_when_keys_exceed_broadcast_limit(
    insults, monkeypatch, configured
):
    padding = 50_000
    docs = insults.withColumn(
        "text", expr(f"if(doc_id < 60, text, rpad(text, {padding}))")
    )
    labels = docs.filter("doc_id < 60").drop("text")
    expected = values(
        score_toxicity(docs, fit_toxicity(docs, labels, "label")), "doc_id", "score"
    )
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 10)
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        0
        < measure_shuffles(get_labelled_texts(docs.drop("label"), labels))["bytes"]
        < padding
    )
    model = fit_toxicity(docs, labels, "label", broadcast_terms=50)
    with shuffled_by_writes() as shuffle_metrics:
        scores = score_toxicity(docs, model).select("doc_id", "score")
    assert (
        0 < shuffle_metrics["bytes"] < 10 * padding
        and 0 < measure_shuffles(scores)["bytes"] < padding
    )
    assert values(scores, "doc_id", "score") == [pytest.approx(row) for row in expected]


def test_weighted_calibration_matches_repeated_samples():
    rng = np.random.default_rng(15)
    is_toxic = np.arange(60) % 3 == 0
    text_counts = rng.integers(1, 9, 60)
    ratios = rng.normal(is_toxic, 0.5)
    expected = fit_calibration_curve(
        np.repeat(ratios, text_counts), np.repeat(is_toxic, text_counts)
    )
    assert fit_calibration_curve(ratios, is_toxic, text_counts) == pytest.approx(
        expected
    )


def test_calibration_is_robust_to_outliers_and_label_noise():
    rng = np.random.default_rng(13)
    benign_ratios = rng.normal(-0.01, 0.003, 2000)
    insult_ratios = rng.normal(0.06, 0.015, 200)
    toxic_ratios = np.concatenate([insult_ratios, benign_ratios[:20], [2.0, 3.0, 5.0]])
    ratios = np.concatenate([benign_ratios, toxic_ratios])
    slope, intercept = fit_calibration_curve(
        ratios, np.arange(len(ratios)) >= len(benign_ratios)
    )
    assert (
        sigmoid(slope * insult_ratios + intercept).min()
        >= 0.7
        > sigmoid(slope * benign_ratios + intercept).max()
    )


@pytest.mark.parametrize("texts", [2, 200])
def test_calibration_rejects_nothing_when_classes_are_indistinguishable(texts):
    _, intercept = fit_calibration_curve(np.zeros(texts), np.arange(texts) % 2 == 0)
    assert sigmoid(intercept) < 0.5


@pytest.mark.parametrize("rows", [[], [(1, "some text", 1), (2, None, None)]])
def test_classifiers_reject_nothing_with_fewer_than_two_classes(spark, rows):
    docs = frame(spark, rows, LABELLED_SCHEMA)
    assert values(score_toxicity(docs, fit_toxicity(docs, docs, "label")), "score") == [
        (0.0,)
    ] * len(rows)
    assert values(
        score_quality(docs, fit_quality(docs, docs, "label")), "selected"
    ) == [(True,)] * len(rows)


def test_sampling_respects_limits_without_truncating_texts(spark):
    docs = frame(
        spark,
        [(n, f"{n:010d}" * (1 + 99 * (n % 2)), n % 2) for n in range(200)],
        LABELLED_SCHEMA,
    )
    sample = sample_labelled_texts(
        docs.drop("label"), docs.drop("text"), SampleLimits(rows=30, chars=5500)
    )
    assert sorted(len(row.text) for row in sample.collect()) == [10] * 30 + [1000] * 5


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    solution = minimize(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3)
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-3)
