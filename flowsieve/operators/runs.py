"""Evaluate past runs from their scored rows: `run_id`, `side`, `record_id`, `label`, `score`.

Functions that take `counts` expect the materialized score counts per run and side, as supplied by
`curves.report_from_score_counts`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    expr,
    lit,
    row_number,
    spark_partition_id,
    stddev_samp,
    when,
)

from flowsieve.functions.labels import accuracy, confusion_counts, error_rate, predict
from flowsieve.layout import DEFAULT_THRESHOLD, TEST, TRAIN
from flowsieve.operators import curves
from flowsieve.operators.lookup import skew_safe_join
from flowsieve.operators.points import filter_by_side
from flowsieve.workspace import staged_table

RUN_KEYS = ("run_id",)
RUN_SIDE_KEYS = ("run_id", "side")

# False positive rate limits: fractions of normal traffic a team might be willing to review.
ALARM_BUDGETS = (0.001, 0.01, 0.05, 0.1)

# Description and SQL expression for each row of a run's result table, in output order.
_RESULT_ROWS = {
    "Training set record count": "train_rows",
    "Test set record count": "test_rows",
    "Training data NORMAL label count": "zeroifnull(train.negatives)",
    "Training data NORMAL label %": "100D * train.negatives / nullifzero(train_rows)",
    "Training data ANOMALY label count": "zeroifnull(train.positives)",
    "Training data ANOMALY label %": "100D * train.positives / nullifzero(train_rows)",
    "Training AUC": "train.auc",
    "Best model threshold": "train.threshold",
    "Test AUC": "test.auc",
}


def filter_valid_scores(score_log_df: DataFrame) -> DataFrame:
    """Filter to rows with a label of 0 or 1 and a score in [0, 1], casting the label to int."""
    valid_df = score_log_df.filter("label IN (0D, 1D) AND score BETWEEN 0 AND 1")
    return valid_df.withColumn("label", col("label").cast("int"))


def with_tuned_threshold(scored_df: DataFrame) -> DataFrame:
    """Add each run's best training `threshold`, or the default if it has no training rows."""
    with staged_table(
        curves.score_counts(filter_by_side(scored_df, TRAIN), RUN_KEYS), "score-counts"
    ) as counts:
        return _join_best_threshold(scored_df, counts)


def _join_best_threshold(df: DataFrame, train_counts_df: DataFrame) -> DataFrame:
    thresholds_df = curves.best_thresholds_from_counts(
        train_counts_df, RUN_KEYS
    ).select(*RUN_KEYS, "threshold")
    return skew_safe_join(df, thresholds_df, RUN_KEYS, "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )


def confusion_by_threshold(counts: DataFrame) -> DataFrame:
    """Compute the confusion matrix, error rate and accuracy per run and side.

    Each is reported at both the default and the tuned threshold.
    """
    thresholds_sql = f"stack(2, 'default', {DEFAULT_THRESHOLD}D, 'tuned', threshold) AS (cut, threshold)"
    return (
        _join_best_threshold(counts, filter_by_side(counts, TRAIN))
        .selectExpr("* EXCEPT (threshold)", thresholds_sql)
        .groupBy(*RUN_SIDE_KEYS, "cut", "threshold")
        .agg(*curves.confusion_counts_at(col("threshold")))
        .withColumns({"error": error_rate(), "accuracy": accuracy()})
    )


def thresholds_for_budgets(
    counts: DataFrame, budgets: Sequence[float] = ALARM_BUDGETS
) -> DataFrame:
    """Find each run's lowest threshold with a training false positive rate within each `budget`.

    Reports `fpr` and `tpr` at that threshold for each side. If even the highest score exceeds the
    budget, the threshold is null and flags nothing. Runs without normal training rows are
    excluded because their false positive rate is undefined.
    """
    thresholds_sql = ", ".join(
        f"struct({budget!r}D AS budget,"
        f" min(threshold) FILTER (WHERE fp / (fp + tn) <= {budget!r}D) AS threshold)"
        for budget in budgets
    )
    thresholds_df = (
        curves.accumulate_score_counts(filter_by_side(counts, TRAIN), RUN_KEYS)
        .filter("fp + tn > 0")
        .groupBy(*RUN_KEYS)
        .agg(expr(f"array({thresholds_sql}) AS cuts"))
    )
    keys = [*RUN_SIDE_KEYS, "budget", "threshold"]
    return (
        skew_safe_join(counts, thresholds_df, RUN_KEYS)
        .selectExpr("* EXCEPT (cuts)", "inline(cuts)")
        .groupBy(*keys)
        .agg(*curves.confusion_counts_at(col("threshold")))
        .selectExpr(
            *keys, "try_divide(fp, fp + tn) AS fpr", "try_divide(tp, tp + fn) AS tpr"
        )
    )


def build_result_tables(counts: DataFrame) -> DataFrame:
    """Build nine numbered rows per run: counts, class balance, AUCs and the best threshold."""
    metrics_sql = "struct(positives, negatives, auc, threshold)"
    rows_sql = ", ".join(
        f"{row_no}, '{description}', double({value_sql})"
        for row_no, (description, value_sql) in enumerate(_RESULT_ROWS.items(), start=1)
    )
    return (
        curves.summarize_curves(
            curves.accumulate_score_counts(counts, RUN_SIDE_KEYS), RUN_SIDE_KEYS
        )
        .groupBy(*RUN_KEYS)
        .agg(
            *[
                expr(f"max({metrics_sql}) FILTER (WHERE side = '{s}') AS {s}")
                for s in (TRAIN, TEST)
            ]
        )
        .selectExpr(
            "*",
            *[
                f"zeroifnull({s}.positives + {s}.negatives) AS {s}_rows"
                for s in (TRAIN, TEST)
            ],
        )
        .selectExpr(
            *RUN_KEYS,
            f"stack({len(_RESULT_ROWS)}, {rows_sql}) AS (row_no, description, result_value)",
        )
    )


def summarize_run_metrics(counts: DataFrame) -> DataFrame:
    """Compute the mean, stddev and range of accuracy and AUC across runs, for each side."""
    accuracy_df = (
        counts.groupBy(*RUN_SIDE_KEYS)
        .agg(*curves.confusion_counts_at(DEFAULT_THRESHOLD))
        .select("side", lit("accuracy").alias("metric"), accuracy().alias("value"))
    )
    auc_df = curves.auc_from_counts(counts, RUN_SIDE_KEYS).selectExpr(
        "side", "'auc' AS metric", "auc AS value"
    )
    return (
        accuracy_df.unionByName(auc_df)
        .filter(col("value").isNotNull())
        .groupBy("side", "metric")
        .agg(
            count("*").alias("n_runs"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("sd_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def count_errors_by_sensor(scored_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Count false negatives and false positives per run and sensor at the default threshold.

    Rows with an unknown record or sensor are grouped under a null sensor. Pre-aggregating by
    record avoids join skew: a null or very frequent record id becomes one row per run.
    """
    record_counts_df = (
        scored_df.withColumn("prediction", predict())
        .groupBy(*RUN_KEYS, "record_id")
        .agg(count("*").alias("n_rows"), *confusion_counts())
    )
    return (
        record_counts_df.join(
            records_df.select("record_id", "sensor_id"), "record_id", "left"
        )
        .groupBy(*RUN_KEYS, "sensor_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("fn").alias("missed"),
            F.sum("fp").alias("false_alarms"),
        )
        .withColumn("error", expr("(missed + false_alarms) / n_rows"))
    )


def get_top_misclassifications(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most confident distinct misclassifications per run and label.

    Spark applies a rank limit before the shuffle. The first ranking is per partition, so a
    misclassification logged many times is deduplicated before the partitions are combined.
    """
    label, score = col("label"), col("score")
    sort_key = when(label == 1, score).otherwise(-score).alias("confidence")
    misclassified_df = scored_df.filter(
        col("record_id").isNotNull() & (predict() != label)
    )
    local_window, global_window = (
        Window.partitionBy(*RUN_KEYS, "label", *extra_keys).orderBy(
            "confidence", "record_id"
        )
        for extra_keys in (["task"], [])
    )
    return (
        misclassified_df.select("*", sort_key, spark_partition_id().alias("task"))
        .withColumn("place", dense_rank().over(local_window))
        .filter(col("place") <= top_n)
        .select(*RUN_KEYS, "label", "record_id", "score", "confidence")
        .distinct()
        .withColumn("place", row_number().over(global_window))
        .filter(col("place") <= top_n)
        .select(*RUN_KEYS, "label", "place", "record_id", "score")
    )
