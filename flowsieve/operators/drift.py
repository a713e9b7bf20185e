"""Measure per-feature distribution drift between two datasets."""

from pyspark.sql import DataFrame

from flowsieve.operators import binning, chi_squared


def measure_distribution_shift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Run a chi-squared test of each feature, in equal-frequency bins, against the source dataset.

    With enough points any shift is significant, so the effect size `cramers_v` replaces the
    p-value: 0 for identical distributions, 1 if the feature alone separates the datasets.
    """
    combined = baseline.selectExpr("features", "0 AS label").union(
        current.selectExpr("features", "1")
    )
    bin_counts = binning.equal_frequency_counts(chi_squared.value_counts(combined))
    return chi_squared.compute_chi_squared(bin_counts).selectExpr(
        "feature",
        "int(n_values) AS n_bins",
        "statistic",
        "sqrt(try_divide(statistic, n_records)) AS cramers_v",
    )
