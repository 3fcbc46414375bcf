"""Helpers for sampling labelled documents and fitting small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, non-binary values and ids with conflicting labels."""
    valid_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_df = valid_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.where("label = highest").drop("highest")


def sample_labels(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample, by id hash, up to ``limit`` rows from :func:`get_consistent_labels` that have a matching document."""
    matched_df = labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total logistic loss and its gradient with respect to the margins."""
    return (np.logaddexp(0, margins) - labels * margins).sum(), sigmoid(
        margins
    ) - labels


def fit_map_weights(
    loss_fn: LossFunction,
    prior_mean: np.ndarray,
    prior_std: np.ndarray | float,
    max_steps: int = 200,
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights under a Gaussian prior using L-BFGS.

    ``loss_fn`` returns the loss and its gradient. Weights that the data does not constrain stay at the prior mean.
    """

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss_fn(prior_mean + prior_std * x)
        return value + x @ x / 2, prior_std * gradient + x

    x, history = np.zeros(len(prior_mean)), deque(maxlen=20)
    value, gradient = objective(x)
    for _ in range(max_steps):
        step = _lbfgs_direction(gradient, history)
        while (
            not (trial := objective(x + step))[0]
            <= value + 1e-4 * (gradient @ step) + 1e-12
        ):
            step /= 2
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if improvement < 1e-6 * (1 + abs(value)):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return prior_mean + prior_std * x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
