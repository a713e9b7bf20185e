"""Compute curves, thresholds and reports for past runs from the score log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.functions.labels import predict
from flowsieve.layout import TEST, TRAIN
from flowsieve.operators import curves, estimates, runs
from flowsieve.operators.points import filter_by_side
from flowsieve.operators.runs import RUN_KEYS, RUN_SIDE_KEYS
from flowsieve.plans.inputs import logged_scores
from flowsieve.sources import sinks
from flowsieve.sources.tables import CONNECTIONS
from flowsieve.workspace import materialize, resolve_output_folder


def _load_threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    return curves.threshold_counts(logged_scores(spark, folder), RUN_SIDE_KEYS)


def _summarize_scores(
    spark: SparkSession, folder: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return curves.report_from_score_counts(
        logged_scores(spark, folder), RUN_SIDE_KEYS, report
    )


def roc_curve(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Return the full ROC curve per run and side, and write it as CSV for plotting."""
    roc_df = materialize(
        curves.roc_points(_load_threshold_counts(spark, folder), RUN_SIDE_KEYS), "roc"
    )
    sinks.write_roc(
        roc_df, resolve_output_folder(spark, output, "curves") / "roc", RUN_SIDE_KEYS
    )
    return roc_df


def auc_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve per run and side."""
    return curves.area_under_roc(logged_scores(spark, folder), RUN_SIDE_KEYS)


def f_measure_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F-measure per run and side at every possible threshold."""
    return curves.f_measure_points(_load_threshold_counts(spark, folder), RUN_SIDE_KEYS)


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximizes F-measure on each run's training set."""
    return curves.find_best_thresholds(
        filter_by_side(logged_scores(spark, folder), TRAIN), RUN_KEYS
    )


def threshold_predictions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply each run's best threshold to all its rows, and write the prediction files."""
    predictions_df = runs.with_tuned_threshold(logged_scores(spark, folder))
    predictions_df = predictions_df.withColumn(
        "prediction", predict(col("threshold"))
    ).drop("score")
    output_path = (
        resolve_output_folder(spark, output, "run-predictions") / "predictions"
    )
    sinks.write_predictions(predictions_df, output_path, RUN_SIDE_KEYS)
    return predictions_df


def confusion_and_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix, error rate and accuracy per run and side.

    Each is reported at both 0.5 and the run's best threshold.
    """
    return _summarize_scores(spark, folder, runs.confusion_by_threshold)


def alarm_budget_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Select each run's thresholds by false positive budget and evaluate them on the test set."""
    return _summarize_scores(spark, folder, runs.thresholds_for_budgets)


def run_result_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each run's counts, class balance, threshold and AUCs, and write one CSV per run."""
    results_df = _summarize_scores(spark, folder, runs.build_result_tables)
    output_path = resolve_output_folder(spark, output, "run-results") / "results"
    sinks.write_result_tables(results_df, output_path, "run_id")
    return results_df


def run_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, stddev and range of accuracy and AUC across runs, for train and test."""
    return _summarize_scores(spark, folder, runs.summarize_run_metrics)


def errors_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's test set misclassifications by the sensor that captured the record."""
    test_df = filter_by_side(logged_scores(spark, folder), TEST)
    return runs.count_errors_by_sensor(test_df, CONNECTIONS.read(spark, folder))


def worst_mistakes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's most confident test false negatives and false positives, ten of each."""
    return runs.get_top_misclassifications(
        filter_by_side(logged_scores(spark, folder), TEST)
    )


def auc_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the AUC per run and side to within 0.003, in one scan and without ranking scores."""
    return estimates.estimate_auc(logged_scores(spark, folder), RUN_SIDE_KEYS)


def roc_reduced(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each ROC curve with 101 points, so it can be plotted regardless of input size."""
    return estimates.estimate_roc(logged_scores(spark, folder), RUN_SIDE_KEYS)


def best_threshold_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a near-optimal threshold per run without evaluating every distinct score."""
    return estimates.estimate_best_thresholds(
        filter_by_side(logged_scores(spark, folder), TRAIN), RUN_KEYS
    )
