"""Approximate AUC, ROC and best thresholds by shuffling quantile sketches instead of scores.

Each label's scores are summarized as evenly spaced quantiles. Quantiles are actual scores selected
by rank, so the error bounds also hold for heavily tied or tightly clustered scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc_nulls_last,
    expr,
    get,
    percentile_approx,
    struct,
    when,
)

from flowsieve.functions.labels import f_measure, label_counts
from flowsieve.functions.numbers import constant_array, bisect_right
from flowsieve.operators.lookup import skew_safe_join

# Ranks are integers, so a sketch's rank error can reach 2 / accuracy. With these values, the
# quantiles approximate a label's score CDF to within 1/1000 + 2/4000 = 0.0015.
N_QUANTILES = 500
SKETCH_ACCURACY = 4000

# One task merges all sketches of a group, so input with more partitions than this is coalesced
# into fewer, longer tasks.
MAX_SKETCHES = 20_000


def _quantiles(label: int) -> Column:
    """Aggregate one label's scores into ascending midpoint quantiles, or null if there are none."""
    probabilities = constant_array(
        ((k + 0.5) / N_QUANTILES for k in range(N_QUANTILES)), "double"
    )
    scores = when(col("label") == label, col("score"))
    return percentile_approx(scores, probabilities, SKETCH_ACCURACY)


def group_for_sketching(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Coalesce and group by `keys` so that each group merges at most `MAX_SKETCHES` sketches."""
    return df.coalesce(MAX_SKETCHES).groupBy(*keys)


def _sketch_scores(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return group_for_sketching(scored, keys).agg(
        *label_counts(),
        _quantiles(1).alias("positive_scores"),
        _quantiles(0).alias("negative_scores"),
    )


def _share_sql(scores_col: str, condition: str) -> str:
    """Build SQL for the fraction of quantiles `s` in `scores_col` that satisfy `condition`."""
    return f"array_size(filter({scores_col}, s -> {condition})) / {N_QUANTILES}"


def estimate_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate `auc` per group to within 0.003 in one scan, with exact label counts."""
    below, at_or_below = (
        _share_sql("negative_scores", condition) for condition in ("s < p", "s <= p")
    )
    concordance = f"({below} + {at_or_below}) / 2"
    auc = f"aggregate(positive_scores, 0D, (total, p) -> total + {concordance}) / {N_QUANTILES} AS auc"
    return _sketch_scores(scored, keys).selectExpr(*keys, "positives", "negatives", auc)


def estimate_roc(
    scored: DataFrame, keys: Sequence[str], n_steps: int = 100
) -> DataFrame:
    """Estimate `tpr` at evenly spaced `fpr` for each group with both labels, in one scan.

    Every point lies within 0.0015 of the exact curve in both coordinates.
    """
    # The threshold at each FPR is a quantile of the negatives' scores. Rows tied at that score form
    # a linear segment, so interpolate between the rates for score > and score >= the threshold.
    quantile_offset = f"int(point_no * {N_QUANTILES} DIV {n_steps})"
    threshold = f"negative_scores[greatest({N_QUANTILES - 1} - {quantile_offset}, 0)]"
    segment_fraction = "(fpr - fpr_above) / (fpr_down_to - fpr_above)"
    return (
        _sketch_scores(scored, keys)
        .filter("positives > 0 AND negatives > 0")
        .selectExpr("*", f"explode(sequence(0, {n_steps})) AS point_no")
        .selectExpr("*", f"point_no / {n_steps} AS fpr", f"{threshold} AS cut")
        .selectExpr(
            "*",
            f"{_share_sql('negative_scores', 's > cut')} AS fpr_above",
            f"{_share_sql('negative_scores', 's >= cut')} AS fpr_down_to",
            f"{_share_sql('positive_scores', 's > cut')} AS tpr_above",
            f"{_share_sql('positive_scores', 's >= cut')} AS tpr_down_to",
        )
        .selectExpr(
            *keys,
            "point_no",
            "fpr",
            f"if(fpr = 1, 1D, tpr_above + (tpr_down_to - tpr_above) * {segment_fraction}) AS tpr",
        )
    )


def estimate_best_thresholds(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find a `threshold` with F1 within 0.005 of the maximum for each group that has positives.

    The candidates are quantiles of the positives' scores. Raising the optimal threshold to the next
    candidate adds no false positives and loses at most 0.002 of the positives, which reduces F1 by
    at most twice that, regardless of class imbalance. A second scan computes each candidate's exact
    `f_measure`.
    """
    n_candidates = 2 * N_QUANTILES + 1
    probabilities = constant_array(
        (k / (n_candidates - 1) for k in range(n_candidates)), "double"
    )
    quantiles = array_distinct(
        percentile_approx("score", probabilities, SKETCH_ACCURACY)
    )
    candidates = group_for_sketching(scored.filter("label = 1"), keys).agg(
        quantiles.alias("candidates")
    )
    insertion_index = bisect_right(col("candidates"), col("score"), n_candidates)
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(desc_nulls_last("threshold"))
    return (
        skew_safe_join(scored, candidates, keys)
        .groupBy(*keys, get("candidates", insertion_index - 1).alias("threshold"))
        .agg(*label_counts())
        .withColumns(
            {
                "n_rows": expr("sum(positives + negatives)").over(group_window),
                "tp": F.sum("positives").over(running_window),
                "fp": F.sum("negatives").over(running_window),
                "fn": F.sum("positives").over(group_window)
                - F.sum("positives").over(running_window),
            }
        )
        .filter(col("threshold").isNotNull())
        .groupBy(*keys, "n_rows")
        .agg(F.max(struct(f_measure().alias("f_measure"), "threshold")).alias("best"))
        .select(*keys, "n_rows", "best.threshold", "best.f_measure")
    )
