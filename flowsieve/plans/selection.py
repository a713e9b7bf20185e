"""Plans for feature selection, drift detection, binning and split finding."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import binning, chi_squared, drift
from flowsieve.operators.points import feature_select_exprs, records_to_points
from flowsieve.operators.redelivery import deduplicate_messages
from flowsieve.plans.inputs import load_feed_points, load_history, load_messages
from flowsieve.regression.correlations import correlate_features
from flowsieve.sources.tables import CONNECTIONS
from flowsieve.workspace import compute_small_result


def _load_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chi_squared.value_counts(load_history(spark, folder))


def chi2_contingency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute observed and expected counts for every feature value and label."""
    return chi_squared.contingency_table(_load_value_counts(spark, folder))


def chi2_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's chi-squared statistic against the label, with degrees of freedom."""
    return chi_squared.compute_chi_squared(_load_value_counts(spark, folder)).drop(
        "n_records"
    )


def chi2_top_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 features with the lowest chi-squared p-values."""
    return chi_squared.top_features(chi2_statistics(spark, folder))


def chi2_fpr_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's p-value and flag those significant at a false-positive rate of 0.05."""
    return chi_squared.flag_significant_features(chi2_statistics(spark, folder))


def chi2_binned_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute chi-squared over 32 equal-frequency bins so continuous features are comparable."""
    bin_counts_df = compute_small_result(
        spark, lambda: binning.equal_frequency_counts(_load_value_counts(spark, folder))
    )
    return chi_squared.compute_chi_squared(bin_counts_df).selectExpr(
        "feature", "int(n_values) AS n_bins", "int(dof) AS dof", "statistic"
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of features."""
    return correlate_features(
        records_to_points(CONNECTIONS.read(spark, folder)), "record_id"
    )


def selected_features_on_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Select 30 features using historical data and project each feed message onto them."""
    feature_exprs = feature_select_exprs(
        chi_squared.select_features(load_history(spark, folder)), prefix="s"
    )
    return deduplicate_messages(
        load_feed_points(spark, folder).selectExpr("message_id", *feature_exprs)
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between historical data and the feed, to decide when to retrain."""
    history_df = load_history(spark, folder)
    feed_df = load_messages(spark, folder)
    return compute_small_result(
        spark, lambda: drift.measure_distribution_shift(history_df, feed_df)
    )


def feature_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's candidate split points: the 31 edges of 32 equal-frequency bins."""
    return binning.compute_bin_edges(CONNECTIONS.read(spark, folder))


def gini_best_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Find each feature's best split between normal and anomalous records by Gini impurity."""
    return compute_small_result(
        spark, lambda: binning.find_best_splits(_load_value_counts(spark, folder))
    )
