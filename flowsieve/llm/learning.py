"""Shared utilities for text classifiers: holdout folds, bounded sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, shiftrightunsigned, xxhash64

MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-9


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo `n_folds` equals `fold`; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return `doc_id` and `label` for ids whose 0/1 values in `column` all agree, ignoring nulls."""
    label = col(column).cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("most")
    )
    return label_ranges.filter("label = most").drop("most")


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest key hashes, independent of partitioning."""
    scaled_hash = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    # Pre-filter so that each task does not send its own `max_rows` rows to the final sort.
    oversample_fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(scaled_hash < oversample_fraction)
        .orderBy(scaled_hash)
        .limit(max_rows)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    sample_weight: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method and return its weights.

    Minimises the summed logistic loss plus `ridge` / 2 times the sum of squared weights.
    """

    def objective(weights: np.ndarray) -> float:
        logits = features @ weights
        losses = np.logaddexp(0, logits) - targets * logits
        return np.sum(sample_weight * losses) + ridge * (weights @ weights) / 2

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weight * (probabilities - targets)) + ridge * weights
        )
        hessian = (
            features.T * (sample_weight * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while objective(weights - step) > objective(weights):
            step /= 2
        weights -= step
        if step @ gradient < TOLERANCE:
            break
    return weights
