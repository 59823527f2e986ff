"""Shared training utilities for text classifiers: bounded sampling, optimisation and calibration."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, sqrt, xxhash64

from roadpace.operators.lookup import broadcast_if_small
from roadpace.sources.scratch import ScratchSpace

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_VERY_LONG_SHARE = 0.02


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes for a classifier's training sample.

    The sample is the only text collected to the driver. Texts are never truncated. Very long
    texts are selected last so that they cannot use up the byte budget ahead of the others.
    """

    rows: int = 5_000
    text_bytes: int = 16 << 20


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Return a reproducible random sample of texts and their ``label``, joined on ``doc_id``.

    Labels are sampled in proportion to the square root of their frequency, which favours rare ones.
    Null ids, labels and texts are excluded, an id with multiple labels takes the maximum, and
    identical texts are deduplicated within each label.
    """
    labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    uniform = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = (
        labels.join(broadcast_if_small(labels.groupBy("label").count()), "label")
        .select("doc_id", "label", (uniform * sqrt("count")).alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(limits.rows)
    )
    sample = (
        documents.select("doc_id", "text")
        .filter(octet_length("text").between(1, limits.text_bytes))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
        .withColumn("key", xxhash64("text", "label"))
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        table = _collect_bounded_sample(
            scratch.materialize(sample, "training-sample"), limits
        )
    return table["text"].combine_chunks(), table["label"].to_numpy()


def _collect_bounded_sample(sample: DataFrame, limits: SampleLimits) -> pa.Table:
    """Collect the rows with the lowest ``draw``, enforcing size limits before fetching any text."""
    sizes = sample.select("draw", "key", octet_length("text").alias("size"))
    is_very_long = col("size") > limits.text_bytes * _VERY_LONG_SHARE
    sizes = sizes.orderBy(is_very_long, "draw", "key").limit(limits.rows).toArrow()
    within_budget = sizes.filter(
        np.cumsum(sizes["size"].to_numpy()) <= limits.text_bytes
    )
    keys = sample.sparkSession.createDataFrame(within_budget.select(["key"]))
    table = sample.join(broadcast(keys), "key", "left_semi").toArrow()
    return table.sort_by([("draw", "ascending"), ("key", "ascending")])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function element-wise."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimize(
    objective: Objective, initial_point: np.ndarray, max_iterations: int = 60
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(point + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        if not value - new_value > 1e-7 * (1 + abs(value)):
            break
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1.0)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ vector) / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector += (alpha - (gradient_delta @ vector) / (step @ gradient_delta)) * step
    return vector


def fit_platt_scaling(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit weights so that ``sigmoid(features @ weights)`` is the positive-class probability.

    Targets are smoothed as in Platt (1999), so the weights stay finite on separable data.
    """
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ weights
        value = np.sum(np.logaddexp(0, margins) - targets * margins)
        return value, features.T @ (sigmoid(margins) - targets)

    return minimize(loss, np.zeros(features.shape[1]))
