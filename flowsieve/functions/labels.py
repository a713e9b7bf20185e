"""Expressions for labels and predictions. The positive class is always anomaly (label 1)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from flowsieve.layout import DEFAULT_THRESHOLD, NORMAL_CLASS


def anomaly_label(class_column: str = "class_name") -> Column:
    """Return 0 for the normal class (exact match), 1 for any other, or null for a null class."""
    return (col(class_column) != NORMAL_CLASS).cast("int")


def predict(
    threshold: Column | float = DEFAULT_THRESHOLD, score: Column | None = None
) -> Column:
    """Return 1 if the score is >= `threshold`, else 0. Use the `score` column by default."""
    return ((col("score") if score is None else score) >= threshold).cast("int")


def label_counts() -> list[Column]:
    """Return aggregates that count `positives` (`label` = 1) and `negatives` (`label` = 0)."""
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def summed_label_counts() -> list[Column]:
    """Return aggregates that sum the existing `positives` and `negatives` columns."""
    return [expr("sum(positives) AS positives"), expr("sum(negatives) AS negatives")]


def confusion_counts() -> list[Column]:
    """Return the aggregates `tp`, `fp`, `tn` and `fn`, computed from `label` and `prediction`."""
    return [
        expr("count_if(prediction = 1 AND label = 1) AS tp"),
        expr("count_if(prediction = 1 AND label = 0) AS fp"),
        expr("count_if(prediction = 0 AND label = 0) AS tn"),
        expr("count_if(prediction = 0 AND label = 1) AS fn"),
    ]


def error_rate() -> Column:
    """Compute the misclassification rate from the `confusion_counts` columns."""
    return expr("try_divide(fp + fn, tp + fp + tn + fn)")


def accuracy() -> Column:
    """Compute accuracy from the `confusion_counts` columns."""
    return expr("try_divide(tp + tn, tp + fp + tn + fn)")


def f_measure() -> Column:
    """Compute F1, the harmonic mean of precision and recall, from `tp`, `fp` and `fn`."""
    return expr("try_divide(2 * tp, 2 * tp + fp + fn)")
