"""Feature selection using Pearson's chi-squared test of each feature against the label.

Each distinct value is a category, regardless of cardinality: the contingency tables stay
distributed, and only one row per feature is ever collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    expr,
    format_string,
    lit,
    row_number,
    struct,
    var_pop,
)

from flowsieve.functions.labels import label_counts, summed_label_counts
from flowsieve.functions.statistics import chi_squared_p_value
from flowsieve.layout import N_FEATURES
from flowsieve.operators.points import explode_features
from flowsieve.workspace import materialize

N_SELECTED = 30
FALSE_POSITIVE_RATE = 0.05

FREQUENCY_GROUP_SCHEMA = (
    "feature int, n bigint, n_values bigint, positives bigint, negatives bigint,"
    " squares decimal(38, 0), variance double"
)


def value_counts(points: DataFrame) -> DataFrame:
    """Count `positives` and `negatives` per `feature` and `feature_value`. Supports streaming.

    Map-side aggregation means that a frequent value shuffles only one row per task.
    """
    return (
        explode_features(points, "label")
        .groupBy("feature", "feature_value")
        .agg(*label_counts())
    )


def subset_value_counts(
    points: DataFrame, subset_filters: Sequence[Column]
) -> DataFrame:
    """Compute `value_counts` for several possibly overlapping subsets in a single scan.

    `subset` is the index of the condition in `subset_filters`.
    """
    if len(subset_filters) == 1:
        return value_counts(points.filter(subset_filters[0])).withColumn(
            "subset", lit(0)
        )
    subset_ids = range(len(subset_filters))
    flagged = points.withColumns(
        {f"in_{i}": subset_filters[i].cast("int") for i in subset_ids}
    )
    sums_sql = ", ".join(
        f"struct({i} AS subset, sum(in_{i} * label) AS positives, sum(in_{i}) AS size)"
        for i in subset_ids
    )
    return (
        explode_features(flagged, "label", *[f"in_{i}" for i in subset_ids])
        .groupBy("feature", "feature_value")
        .agg(expr(f"array({sums_sql}) AS sums"))
        .selectExpr("feature", "feature_value", "inline(sums)")
        .filter("size > 0")
        .selectExpr("* EXCEPT (size)", "size - positives AS negatives")
    )


def contingency_table(counts: DataFrame) -> DataFrame:
    """Return `observed` and `expected` per feature value and label present, including zeros."""
    counts = materialize(counts, "value-counts")
    [totals] = (
        counts.filter("feature = 0").agg(*summed_label_counts()).fillna(0).collect()
    )
    return (
        counts.selectExpr(
            "feature",
            "feature_value",
            f"stack(2, 0, negatives, {totals.negatives}D, 1, positives, {totals.positives}D)"
            " AS (label, observed, label_total)",
            "positives + negatives AS value_total",
        )
        .filter("label_total > 0")
        .selectExpr(
            "* EXCEPT (label_total, value_total)",
            f"try_divide(value_total * label_total, {sum(totals)}D) AS expected",
        )
    )


def compute_chi_squared(counts: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Compute `n_records`, `n_values`, `dof` and `statistic` per feature from its value counts."""
    return chi_squared_from_frequency_groups(
        _tiers(counts.withColumn("subset", lit(0))), n_features
    )


def chi_squared_from_frequency_groups(
    tiers: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Compute the same result as `compute_chi_squared` from frequency groups.

    `tiers` has one row per `feature` and `n`, aggregating the values that occur in n records. Each
    row has `n_values`, their `positives` and `negatives`, and the `variance` of their positives.
    """
    columns = ("feature", "n", "n_values", "positives", "negatives", "variance")
    single_subset = tiers.selectExpr("0 AS subset", *columns)
    return _chi_squared_by_subset(single_subset, 1, n_features).drop("subset")


def corrected_tiers(tiers: DataFrame, changed: DataFrame) -> DataFrame:
    """Incrementally update frequency groups by reassigning values whose counts have increased.

    `tiers` and the result follow `FREQUENCY_GROUP_SCHEMA`. `changed` has the updated `positives`
    and `negatives` of these values, with the increments in `added`. Squares are summed as exact
    integers, so repeated updates lose no precision.
    """
    previous_counts = "positives - added.positives, negatives - added.negatives"
    deltas = changed.selectExpr(
        "feature",
        f"stack(2, 1L, positives, negatives, -1L, {previous_counts}) AS (sign, p, q)",
    ).selectExpr(
        "feature",
        "p + q AS n",
        "sign AS n_values",
        "sign * p AS positives",
        "sign * q AS negatives",
        "CAST(p AS decimal(38, 0)) * (sign * p) AS squares",
    )
    variance_numerator = (
        "squares * n_values - CAST(positives AS decimal(38, 0)) * positives"
    )
    return (
        deltas.filter("n > 0")
        .unionByName(tiers.drop("variance"))
        .groupBy("feature", "n")
        .agg(
            *[
                F.sum(c).alias(c)
                for c in ("n_values", "positives", "negatives", "squares")
            ]
        )
        .filter("n_values > 0")
        .selectExpr(
            "*", f"double({variance_numerator}) / n_values / n_values AS variance"
        )
    )


def _tiers(counts: DataFrame) -> DataFrame:
    return counts.groupBy("subset", "feature", expr("positives + negatives AS n")).agg(
        count("*").alias("n_values"),
        *summed_label_counts(),
        var_pop("positives").alias("variance"),
    )


def _chi_squared_by_subset(
    tiers: DataFrame, n_subsets: int, n_features: int
) -> DataFrame:
    """Compute the chi-squared statistic per subset and feature.

    With binary labels, the statistic is the sum over values of (p - n*r)^2 / (n*r*(1-r)), where n
    is a value's record count, p its positive count, and r the overall positive rate. r is known
    only after the scan, so values with equal n are first aggregated into a frequency group with
    the mean and variance of p. N records have at most sqrt(2N) distinct n, few enough for a window
    function, and this form avoids catastrophic cancellation between large sums.
    """
    # Add an empty group per feature so that it gets a row even when there are no records.
    empty_groups = tiers.sparkSession.range(0, n_subsets * n_features, 1, 1).selectExpr(
        f"int(id DIV {n_features}) AS subset",
        f"int(id % {n_features}) AS feature",
        *[f"0L AS {name}" for name in ("n", "n_values", "positives", "negatives")],
        "0D AS variance",
    )
    window = "(PARTITION BY subset, feature)"
    positive_rate = (
        f"try_divide(sum(positives) OVER {window}, sum(n * n_values) OVER {window})"
    )
    term = "try_divide(n_values * (variance + pow(mean - n * r, 2)), n * r * (1 - r))"
    has_both_labels = "sum(positives) > 0 AND sum(negatives) > 0"
    return (
        tiers.unionByName(empty_groups)
        .selectExpr(
            "*", f"{positive_rate} AS r", "try_divide(positives, n_values) AS mean"
        )
        .groupBy("subset", "feature")
        .agg(
            expr("sum(n * n_values) AS n_records"),
            expr("sum(n_values) AS n_values"),
            expr(f"if({has_both_labels}, sum(n_values) - 1, 0) AS dof"),
            expr(f"sum({term}) AS statistic"),
        )
        .withColumn("statistic", expr("if(dof = 0, 0D, statistic)"))
    )


def with_p_values(tested: DataFrame) -> DataFrame:
    """Add `p_value` to the result of `compute_chi_squared`."""
    return tested.withColumn(
        "p_value", chi_squared_p_value(col("statistic"), col("dof"))
    )


def flag_significant_features(
    tested: DataFrame, alpha: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return each feature's `p_value`, marking it `selected` if the p-value is below `alpha`."""
    selected = (col("p_value") < alpha).alias("selected")
    return with_p_values(tested).select("feature", "p_value", selected)


def _rank_order() -> list[Column]:
    """Return the sort keys for ranking: p-value, then feature index.

    P-values are rounded to nine significant digits so that summation order cannot break a tie.
    """
    return [format_string("%.8e", "p_value").cast("double"), col("feature")]


def top_features(tested: DataFrame, n_selected: int = N_SELECTED) -> DataFrame:
    """Return the features with the lowest p-values, breaking ties by lower index.

    `feature_rank` is the 1-based rank in that order; `slot` is the 0-based position in index order.
    """
    return (
        with_p_values(tested)
        .orderBy(*_rank_order())
        .limit(n_selected)
        .select(
            "feature",
            row_number().over(Window.orderBy(*_rank_order())).alias("feature_rank"),
            (row_number().over(Window.orderBy("feature")) - 1).alias("slot"),
            "p_value",
        )
    )


def rank_features(
    points: DataFrame, subset_filters: Sequence[Column], n_features: int = N_FEATURES
) -> list[list[int]]:
    """Rank all features by ascending p-value for each subset of the points."""
    frequency_groups = _tiers(subset_value_counts(points, subset_filters))
    test_results = _chi_squared_by_subset(
        frequency_groups, len(subset_filters), n_features
    )
    sorted_features = array_sort(collect_list(struct(*_rank_order())))
    rankings = (
        with_p_values(test_results)
        .groupBy("subset")
        .agg(sorted_features.getField("feature"))
    )
    return [ranking for _, ranking in sorted(rankings.collect())]


def take_top_ranked(
    ranking: Sequence[int], n_selected: int = N_SELECTED
) -> tuple[int, ...]:
    """Return the top `n_selected` features of a ranking, sorted by index."""
    return tuple(sorted(ranking[:n_selected]))


def select_features(points: DataFrame, n_selected: int = N_SELECTED) -> tuple[int, ...]:
    """Select the `n_selected` features with the lowest p-values, sorted by index."""
    [ranking] = rank_features(points, [lit(True)])
    return take_top_ranked(ranking, n_selected)
