"""Document quality scoring using ordinal regression on graded ratings.

The model is McCullagh's cumulative link (1980): one weight vector over hashed text features gives a
document a score s, and ordered thresholds t give P(grade above the k-th) = sigmoid(s - t[k]). Executors
compute all features. The weights are fitted on a bounded sample, broadcast, and applied without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, lit

from chalkline.llm.batches import (
    to_list_array,
    chain,
    hash_strings,
    index_words,
    list_sizes,
    get_string_buffers,
    iter_text_slices,
)
from chalkline.llm.frames import (
    select_id_and_text,
    limit_arrow_batch_size,
    sanitize_text,
)
from chalkline.llm.training import (
    SampleLimits,
    sample_labelled_texts,
    minimize,
    sigmoid,
)

# A word's shape is the set of character classes it contains; all other bytes form one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_CHAR_CLASS_BITS = np.array(
    [
        1
        << next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class QualityModel:
    """The training grades in ascending order, the thresholds between them, and the shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade_column: str = "quality",
    *,
    sample_limits: SampleLimits = SampleLimits(),
    n_features: int = 1 << 18,
    l2_penalty: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the model to numeric grades, sampling rated documents up to ``sample_limits`` per grade.

    Features are hashed into ``n_features`` slots, whose weights are regularized by ``l2_penalty``. Class
    weights are balanced so that rare grades are learned too. Null ratings are ignored; if a document has
    several ratings, the highest is used.
    """
    labels = ratings.select(
        col(id_column).alias("doc_id"), col(grade_column).cast("double").alias("label")
    )
    sample = sample_labelled_texts(
        select_id_and_text(docs, id_column, text_column), labels, sample_limits
    )

    @arrow_udf("array<struct<slot: int, value: float>>")
    def featurize(texts: pa.Array) -> pa.Array:
        arrays = []
        for chunk in iter_text_slices(texts):
            row, slot, value = _extract_features(chunk, n_features)
            pairs = pa.StructArray.from_arrays(
                [slot.astype(np.int32), value.astype(np.float32)], ["slot", "value"]
            )
            arrays.append(
                to_list_array(
                    pairs.take(np.argsort(row, kind="stable")), np.bincount(row)
                )
            )
        return pa.concat_arrays(arrays)

    table = (
        sample.select("draw", "label", featurize("text").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(n_features))
    return QualityModel(
        grades,
        *_fit_cumulative_link(
            table["features"].combine_chunks(), ranks, n_features, l2_penalty
        ),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``selected``.

    A document is selected if its tail probability is at least ``min_probability``. Null and empty texts are
    scored as texts without words, and identical texts get identical scores. A model trained on fewer than two
    grades cannot distinguish texts: it selects every document and predicts its only grade, or null if none.
    """
    limit_arrow_batch_size(docs)
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("double")
    def latent_score(texts: pa.Array) -> pa.Array:
        features = (
            _extract_features(chunk, len(weights.value))
            for chunk in iter_text_slices(texts)
        )
        return pa.array(
            np.concatenate(
                [
                    np.bincount(row, weights.value[slot] * value)
                    for row, slot, value in features
                ]
            )
        )

    score = latent_score(sanitize_text(text_column))
    grades = model.grades.tolist()
    probs_above = [
        1 / (1 + exp(threshold - score)) for threshold in model.thresholds.tolist()
    ]
    increments = (
        gap * prob
        for gap, prob in zip(np.diff(grades).tolist(), probs_above, strict=True)
    )
    expected = sum(increments, lit(grades[0] if grades else None).cast("double"))
    tail_prob = [lit(1.0), *probs_above, lit(0.0)][
        np.searchsorted(grades, min_grade) if probs_above else 0
    ]
    return docs.withColumns(
        {
            "expected_grade": expected,
            "tail_probability": tail_prob,
            "selected": tail_prob >= min_probability,
        }
    )


def _extract_features(
    texts: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed word, word shape, length and repetition features as sparse (row, slot, value) arrays."""
    n_rows = len(texts)
    words = index_words(pc.ascii_split_whitespace(texts))
    lines = index_words(pc.split_pattern(texts, "\n"))
    n_words = np.bincount(words.row, minlength=n_rows)
    data, offsets = get_string_buffers(words.spellings)
    shapes, shape_idx = np.unique(
        np.bitwise_or.reduceat(_CHAR_CLASS_BITS[data], offsets[:-1]),
        return_inverse=True,
    )

    word_row, word_idx, word_count = _count_items_per_row(words.row, words.spelling)
    shape_row, shape_idx, shape_count = _count_items_per_row(
        words.row, shape_idx[words.spelling]
    )
    line_row, _, _ = _count_items_per_row(lines.row, lines.spelling)
    doc_stats = (
        np.log2(1 + n_words),
        10 * np.bincount(word_row, minlength=n_rows) / np.maximum(n_words, 1),
        10
        * np.bincount(line_row, minlength=n_rows)
        / np.maximum(np.bincount(lines.row, minlength=n_rows), 1),
    )
    feature_groups = [
        (
            word_row,
            hash_strings(words.spellings)[word_idx],
            np.sqrt(word_count / n_words[word_row]),
        ),
        (shape_row, shapes[shape_idx], np.sqrt(shape_count / n_words[shape_row])),
        *(
            (np.arange(n_rows), stat.astype(np.uint64), np.full(n_rows, 0.5))
            for stat in doc_stats
        ),
    ]
    rows, keys, values = zip(*feature_groups, strict=True)
    hashes = np.concatenate(
        [chain(key, group_idx) for group_idx, key in enumerate(keys)]
    )
    return (
        np.concatenate(rows),
        (hashes % np.uint64(n_features)).astype(np.int64),
        np.concatenate(values),
    )


def _count_items_per_row(
    rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences of each distinct (row, item) pair."""
    pairs, counts = np.unique(rows << 32 | items, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _fit_cumulative_link(
    features: pa.Array, ranks: np.ndarray, n_features: int, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the penalized likelihood. Threshold gaps are fitted in log space to keep thresholds ordered."""
    sizes = list_sizes(features)
    offsets = np.cumsum(sizes) - sizes
    slot, value = (field.to_numpy() for field in features.flatten().flatten())
    active_slots, slot = np.unique(slot, return_inverse=True)
    grade_counts = np.bincount(ranks)
    sample_weights = (grade_counts.mean() / grade_counts)[ranks]
    n_thresholds = len(grade_counts) - 1

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:n_thresholds])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        edges = np.array([-np.inf, *compute_thresholds(params), np.inf])
        score = np.add.reduceat(weights[slot] * value, offsets)
        low = edges[ranks] - score
        high = edges[ranks + 1] - score
        loss = (
            np.logaddexp(0, -high)
            + np.logaddexp(0, low)
            - np.log(-np.expm1(low - high))
        )
        gap_term = np.exp(low - high) / -np.expm1(low - high)
        grad_low = sample_weights * (sigmoid(low) + gap_term)
        grad_high = -sample_weights * (sigmoid(-high) + gap_term)
        grad_edges = (
            np.bincount(ranks, grad_low)[1:] + np.bincount(ranks, grad_high)[:-1]
        )
        grad_gaps = np.cumsum(grad_edges[::-1])[::-1] * [
            1,
            *np.exp(params[1:n_thresholds]),
        ]
        grad_weights = l2_penalty * weights - np.bincount(
            slot, np.repeat(grad_low + grad_high, sizes) * value
        )
        return sample_weights @ loss + l2_penalty / 2 * (
            weights @ weights
        ), np.concatenate([grad_gaps, grad_weights])

    params = minimize(objective, np.zeros(n_thresholds + len(active_slots)))
    weights = np.zeros(n_features)
    weights[active_slots] = params[n_thresholds:]
    return compute_thresholds(params), weights
