"""Training data selection and an L-BFGS optimiser for the text classifiers."""

from collections import Counter, deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from chalkline.checkpoints import checkpoint_df
from chalkline.llm.frames import prefiltered_join
from chalkline.operators.frames import union_all

MAX_LABEL_VALUES = 32


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and total characters to sample per label value."""

    rows: int = 3000
    chars: int = 10_000_000


def get_labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct labelled ``text`` with its ``label``, the highest if the text or id has several.

    ``texts`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``. Null labels and labels
    without a document are ignored.
    """
    max_label = F.max("label").alias("label")
    doc_labels = checkpoint_df(labels.dropna().groupBy("doc_id").agg(max_label))
    return (
        prefiltered_join(texts, doc_labels, "doc_id", "inner")
        .groupBy("text")
        .agg(max_label)
    )


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample distinct, untruncated texts per label value. The sample does not depend on partitioning.

    ``texts`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``. Null labels and labels
    without a document are ignored. An id or a text with several labels takes the highest.
    """
    doc_labels = checkpoint_df(
        labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    label_values = [
        row.label
        for row in doc_labels.select("label")
        .distinct()
        .limit(MAX_LABEL_VALUES + 1)
        .collect()
    ]
    if len(label_values) > MAX_LABEL_VALUES:
        raise ValueError(
            f"labels have more than {MAX_LABEL_VALUES} values; round them to grades first"
        )
    strata = (
        doc_labels.filter(col("label") == value).orderBy(xxhash64("doc_id"))
        for value in label_values
    )
    sampled_labels = union_all(
        [doc_labels.limit(0), *(stratum.limit(limits.rows) for stratum in strata)]
    )
    sampled_texts = checkpoint_df(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("text"))
    )
    chars_by_label, excluded_hashes = Counter(), []
    for text_hash, label, num_chars in sorted(
        sampled_texts.select("draw", "label", length("text")).collect()
    ):
        if chars_by_label[label] + num_chars <= limits.chars:
            chars_by_label[label] += num_chars
        else:
            excluded_hashes.append(text_hash)
    return sampled_texts.filter(~col("draw").isin(excluded_hashes))


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise a smooth objective that returns (value, gradient), using L-BFGS with backtracking line search."""
    params, history = initial_params, deque(maxlen=8)
    value, gradient = objective(params)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        if not value - new_value > tolerance * abs(value):
            break
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta, step @ grad_delta))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for (step, grad_delta, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += (alpha - grad_delta @ direction / curvature) * step
    return direction
