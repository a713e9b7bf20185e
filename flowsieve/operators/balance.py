"""Class balance of labelled rows, overall and within seeded train/test splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from flowsieve.functions.labels import label_counts
from flowsieve.functions.numbers import percent
from flowsieve.functions.sampling import is_train
from flowsieve.layout import TEST, TRAIN


def label_balance(df: DataFrame) -> DataFrame:
    """Return the count `n_records` and percentage `pct` per `label`, always as two rows."""
    return (
        df.agg(*label_counts())
        .selectExpr(
            "stack(2, 0, negatives, 1, positives) AS (label, n_records)",
            "positives + negatives AS total",
        )
        .select(
            "label", "n_records", percent(col("n_records"), col("total")).alias("pct")
        )
    )


def split_balance(df: DataFrame, key: str, seeds: Sequence[int]) -> DataFrame:
    """Compute the size and class balance of each seed's train and test sets in a single scan."""
    train_counts, stack_rows = [], []
    for run, seed in enumerate(seeds):
        for label, name in enumerate(("negatives", "positives")):
            in_train = is_train(key, seed) & (col("label") == label)
            train_counts.append(count_if(in_train).alias(f"{name}_{run}"))
        stack_rows.append(f"{seed}L, '{TRAIN}', negatives_{run}, positives_{run}")
        stack_rows.append(
            f"{seed}L, '{TEST}', negatives - negatives_{run}, positives - positives_{run}"
        )
    n_records = col("normal_records") + col("anomaly_records")
    return (
        df.agg(*label_counts(), *train_counts)
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
            " AS (seed, side, normal_records, anomaly_records)",
            "positives + negatives AS total_records",
        )
        .select(
            "seed",
            "side",
            "total_records",
            n_records.alias("n_records"),
            "normal_records",
            "anomaly_records",
            percent(col("normal_records"), n_records).alias("normal_pct"),
            percent(col("anomaly_records"), n_records).alias("anomaly_pct"),
        )
    )
