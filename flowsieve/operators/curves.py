"""Exact ROC, AUC and F-measure of scored rows, for any number of groups at once.

Scored rows have a `label` of 0 or 1, a `score`, and non-null grouping `keys` that identify their
curve. Rows with a score at or above a threshold are predicted positive. Tied scores are aggregated
into one row before range partitioning, so neither a large group nor a frequent score causes
partition skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, floor, struct, when

from flowsieve.functions.labels import f_measure, label_counts, summed_label_counts
from flowsieve.operators.ordering import range_bucket_id, with_running_totals
from flowsieve.workspace import materialize, staged_table

# Number of equal-width score bins over [0, 1], used to bound the F-measure when pruning.
N_THRESHOLD_BINS = 4096


def score_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct `score`."""
    return scored.groupBy(*keys, "score").agg(*label_counts())


def report_from_score_counts(
    scored: DataFrame, keys: Sequence[str], summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage `score_counts` in a single scan, apply `summarize` and materialize the result."""
    with staged_table(score_counts(scored, keys), "score-counts") as counts:
        return materialize(summarize(counts), "score-summary")


def threshold_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix `tp`, `fp`, `tn`, `fn` with each distinct score as `threshold`.

    `positives` and `negatives` count the rows with exactly that score. The input is scanned three
    times, so if scoring requires model inference, materialize `score_counts` and use
    `accumulate_score_counts` instead.
    """
    return _cumulative_confusion_counts(
        score_counts(scored, keys), keys, range_bucket_id(scored, "score")
    )


def accumulate_score_counts(stored_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `threshold_counts` from materialized `score_counts`."""
    return _cumulative_confusion_counts(
        stored_counts, keys, range_bucket_id(stored_counts, "score")
    )


def _cumulative_confusion_counts(
    counts: DataFrame, keys: Sequence[str], bucket_id: Column
) -> DataFrame:
    bucketed = counts.withColumn("range_no", bucket_id)
    totals = with_running_totals(
        bucketed, keys, "score", ["positives", "negatives"], descending=True
    )
    return totals.selectExpr(
        *keys,
        "score AS threshold",
        "positives",
        "negatives",
        "running_positives AS tp",
        "running_negatives AS fp",
        "total_negatives - running_negatives AS tn",
        "total_positives - running_positives AS fn",
    )


def roc_points(thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ROC point per row of `threshold_counts`, plus the origin of each curve."""
    point = "struct(threshold AS cut, tp AS hits, fp AS alarms)"
    origin = "struct(double(NULL) AS cut, 0L AS hits, 0L AS alarms)"
    is_max_threshold = "tp + fp = positives + negatives"
    return thresholds.selectExpr(
        "*", f"inline(if({is_max_threshold}, array({origin}, {point}), array({point})))"
    ).selectExpr(
        *keys,
        "hits + alarms AS flagged",
        "cut AS threshold",
        "try_divide(alarms, fp + tn) AS fpr",
        "try_divide(hits, tp + fn) AS tpr",
    )


def f_measure_points(thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F-measure for each row of `threshold_counts`."""
    return thresholds.selectExpr(
        *keys,
        "threshold",
        "tp",
        "fp",
        "fn",
        "tp / (tp + fp) AS precision_value",
        "try_divide(tp, tp + fn) AS recall_value",
    ).withColumn("f_measure", f_measure())


def summarize_curves(
    thresholds: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `threshold_counts` to one row per curve, including any `extra_aggs`.

    Returns `positives`, `negatives`, `auc`, and the `threshold` that maximizes `f_measure` with its
    `tp`, `fp` and `fn`. Ties go to the largest threshold.
    """
    best = F.max(struct(f_measure().alias("f_measure"), "threshold", "tp", "fp", "fn"))
    concordant_pairs = expr("sum(positives * (tn + negatives / 2D)) AS pairs")
    return (
        thresholds.groupBy(*keys)
        .agg(*summed_label_counts(), concordant_pairs, best.alias("best"), *extra_aggs)
        .select("*", _auc().alias("auc"), "best.*")
        .drop("pairs", "best")
    )


def find_best_thresholds(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the score `threshold` that maximizes F1 per group, taking the largest on ties."""
    return report_from_score_counts(
        scored, keys, lambda counts: best_thresholds_from_counts(counts, keys)
    )


def pruned_score_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a much smaller `score_counts` that preserves each group's best threshold.

    Expects few groups and scores in [0, 1]. A first scan bins the scores. The F1 of any threshold
    in a bin is at most that of flagging all of the bin's positives and none of its negatives. If
    another threshold exceeds this upper bound, the bin is collapsed to its minimum score.
    """
    binned = scored.withColumn("bin", floor(col("score") * N_THRESHOLD_BINS))
    partition_by = f"PARTITION BY {', '.join(keys)}"
    bin_stats = (
        binned.groupBy(*keys, "bin")
        .agg(*label_counts(), F.min("score").alias("lowest"))
        .selectExpr(
            "*",
            f"2D * sum(positives) OVER ({partition_by} ORDER BY bin DESC) AS gained",
            f"sum(positives + negatives) OVER ({partition_by} ORDER BY bin DESC)"
            f" + sum(positives) OVER ({partition_by}) AS spent",
        )
        .selectExpr("*", f"max(gained / spent) OVER ({partition_by}) AS to_beat")
    )
    pruned_bins = bin_stats.filter("try_divide(gained, spent - negatives) < to_beat")
    pruned_bins = pruned_bins.select(*keys, "bin", "lowest")
    pruned_bins = broadcast(
        scored.sparkSession.createDataFrame(pruned_bins.toArrow(), pruned_bins.schema)
    )
    joined = binned.join(pruned_bins, [*keys, "bin"], "left")
    return score_counts(joined.withColumn("score", coalesce("lowest", "score")), keys)


def best_thresholds_from_counts(
    stored_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the same result as `find_best_thresholds` from materialized `score_counts`."""
    summary = summarize_curves(accumulate_score_counts(stored_counts, keys), keys)
    return summary.select(*keys, "threshold", "f_measure", "tp", "fp", "fn")


def area_under_roc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `positives`, `negatives` and `auc` per group. `auc` is null unless both labels occur.

    AUC is the probability that a positive scores higher than a negative, with ties counting half.
    """
    return report_from_score_counts(
        scored, keys, lambda counts: auc_from_counts(counts, keys)
    )


def auc_from_counts(stored_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `area_under_roc` from materialized `score_counts`."""
    bucket_id = range_bucket_id(stored_counts, "score")
    bucketed = with_tied_pairs(stored_counts).withColumn("range_no", bucket_id)
    return auc_from_ranges(
        _merge_ranges(bucketed, [*keys, "range_no"], "score"), keys, "range_no"
    )


def confusion_counts_at(threshold: Column | float) -> list[Column]:
    """Return aggregate expressions for `tp`, `fp`, `tn` and `fn` over `score_counts`.

    A null threshold predicts every row as negative.
    """
    predicted_positive = (col("score") >= threshold).eqNullSafe(True)
    cells = {
        "tp": (predicted_positive, "positives"),
        "fp": (predicted_positive, "negatives"),
        "tn": (~predicted_positive, "negatives"),
        "fn": (~predicted_positive, "positives"),
    }
    return [
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in cells.items()
    ]


def with_tied_pairs(counts: DataFrame) -> DataFrame:
    """Add `pairs` to per-score counts, counting each tied positive-negative pair as half."""
    return counts.withColumn("pairs", expr("positives * (negatives / 2D)"))


def auc_from_ranges(ranges: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Compute `area_under_roc` from a bounded number of disjoint score ranges per group.

    Each range has its `positives`, its `negatives` and the number of concordant `pairs` within it.
    """
    merged = _merge_ranges(ranges, keys, order_by)
    return merged.select(*keys, "positives", "negatives", _auc().alias("auc"))


def _merge_ranges(ranges: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Merge each group's ranges, also pairing each positive with all negatives in lower ranges."""
    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return (
        ranges.selectExpr("*", f"sum(negatives) OVER ({window}) - negatives AS below")
        .groupBy(*keys)
        .agg(
            *summed_label_counts(),
            expr("sum(pairs + double(positives) * below) AS pairs"),
        )
    )


def _auc() -> Column:
    return expr("try_divide(pairs, double(positives) * negatives)")
