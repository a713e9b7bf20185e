"""Operators over each feature's sorted values: bin edges, equal-frequency bins and best splits.

They shuffle sketches or one row per distinct value, never the records themselves.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, percentile_approx

from flowsieve.functions.labels import summed_label_counts
from flowsieve.functions.numbers import constant_array, is_finite
from flowsieve.functions.statistics import weighted_gini_impurity
from flowsieve.layout import FEATURE_COLUMNS
from flowsieve.operators.estimates import SKETCH_ACCURACY, group_for_sketching
from flowsieve.operators.ordering import range_bucket_id, with_running_totals
from flowsieve.operators.points import explode_features, assemble_features
from flowsieve.workspace import materialize

N_BINS = 32

# Splits whose impurities differ by no more than this are treated as tied.
IMPURITY_TOLERANCE = 1e-12


def _cumulative_counts(value_counts: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Add running totals per feature in ascending value order, scanning the records once."""
    materialized = materialize(value_counts, "value-counts")
    bucketed = materialized.withColumn(
        "range_no", range_bucket_id(materialized, "feature_value")
    )
    return with_running_totals(bucketed, ["feature"], "feature_value", count_cols)


def compute_bin_edges(
    records: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, n_bins: int = N_BINS
) -> DataFrame:
    """Compute equal-frequency bin edges over each feature's finite values in a single scan.

    Edge k is the k / `n_bins` quantile, with a relative rank error of at most 0.001.
    """
    finite_values = explode_features(assemble_features(records, columns)).filter(
        is_finite("feature_value")
    )
    probabilities = constant_array((k / n_bins for k in range(1, n_bins)), "double")
    edges = percentile_approx("feature_value", probabilities, SKETCH_ACCURACY)
    return (
        group_for_sketching(finite_values, ["feature"])
        .agg(count("*").alias("n_values"), edges.alias("edges"))
        .selectExpr("feature", "n_values", "posexplode(edges) AS (position, edge)")
        .selectExpr("feature", "position + 1 AS edge_no", "n_values", "edge")
    )


def equal_frequency_counts(value_counts: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Aggregate each feature's value counts into at most `n_bins` bins, numbered by `bin_no`.

    Equal values share a bin. A feature with at most `n_bins` distinct values gets a bin per value.
    """
    counts = value_counts.selectExpr(
        "*", "positives + negatives AS n", "1L AS distinct"
    )
    bin_no = expr(
        f"if(total_distinct <= {n_bins}, running_distinct - 1,"
        f" (running_n - n) * {n_bins} DIV total_n) AS bin_no"
    )
    running_totals = _cumulative_counts(counts, ["n", "distinct"])
    return running_totals.groupBy("feature", bin_no).agg(*summed_label_counts())


def find_best_splits(value_counts: DataFrame) -> DataFrame:
    """Find the smallest split `threshold` per feature that minimizes weighted Gini impurity."""
    left_gini = weighted_gini_impurity(
        col("running_positives"), col("running_negatives")
    )
    right_gini = weighted_gini_impurity(col("right_positives"), col("right_negatives"))
    splits = (
        _cumulative_counts(value_counts, ["positives", "negatives"])
        .selectExpr(
            "*",
            "total_positives - running_positives AS right_positives",
            "total_negatives - running_negatives AS right_negatives",
        )
        .filter("right_positives + right_negatives > 0")
        .withColumn(
            "impurity",
            (left_gini + right_gini) / expr("total_positives + total_negatives"),
        )
    )
    min_impurities = splits.groupBy("feature").agg(F.min("impurity").alias("lowest"))
    best_split = expr(
        "min(struct(feature_value AS threshold, impurity,"
        " running_positives + running_negatives AS left_records,"
        " right_positives + right_negatives AS right_records,"
        " running_positives AS left_anomalies, right_positives AS right_anomalies)) AS cut"
    )
    return (
        splits.join(
            broadcast(min_impurities), "feature"
        )  # Broadcasts only one row per feature.
        .filter(col("impurity") <= col("lowest") + IMPURITY_TOLERANCE)
        .groupBy("feature")
        .agg(best_split)
        .select("feature", "cut.*")
    )
