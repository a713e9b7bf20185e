"""Logistic regression job: parse, split, select features, fit, threshold, tune and report."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsieve.errors import UntrainableDataError
from flowsieve.functions.sampling import DEFAULT_SEED, REPEAT_SEEDS, validate_seed, side
from flowsieve.jobs.ledger import SeedCheckpointStore
from flowsieve.jobs.timing import Stopwatch
from flowsieve.layout import N_FEATURES, TRAIN
from flowsieve.operators import curves
from flowsieve.operators.parsing import rejected_lines, select_valid_points
from flowsieve.operators.points import filter_by_side
from flowsieve.regression.model import (
    SETTINGS_SCHEMA,
    TUNING_GRID,
    LogisticModel,
    Settings,
)
from flowsieve.regression.scoring import classify
from flowsieve.regression.training import Run, best_thresholds_by_seed, train_runs
from flowsieve.sources import sinks
from flowsieve.sources.delivery import open_delivery, infer_feature_count
from flowsieve.sources.storage import StoragePath
from flowsieve.workspace import create_local_dataframe, staged_table

# Schema of the per-run metrics. The settings and cv_ columns describe the tuned model.
COLUMNS = (
    "seed bigint, valid_lines bigint, rejected_lines bigint, train_rows bigint, test_rows bigint,"
    " normal_rows bigint, normal_pct double, anomaly_rows bigint, anomaly_pct double,"
    " nonzero_weights int, coefficients string, intercept double, threshold double,"
    f" train_auc double, test_auc double, {SETTINGS_SCHEMA},"
    " cv_train_auc double, cv_test_auc double, duration_ms bigint"
)

# Maps each row label in the result file to its metric, in output order. Downstream consumers
# match these exact strings. Rows labeled "AOC" contain the area under the ROC curve.
_RESULT_ROWS = {
    "Random Seed": "seed",
    "Training set record count": "train_rows",
    "Test set record count": "test_rows",
    "Training data NORMAL label count": "normal_rows",
    "Training data NORMAL label %": "normal_pct",
    "Training data ANOMALY label count": "anomaly_rows",
    "Training data ANOMALY label %": "anomaly_pct",
    "Model coefficients": "coefficients",
    "Model intercept": "intercept",
    "Training AUC": "train_auc",
    "Best model threshold": "threshold",
    "Model test Error (AOC) for training data": "train_auc",
    "Model test Error (AOC) for test data": "test_auc",
    "CV tuned model parameter 'elasticNet'": "elastic_net",
    "CV tuned model parameter 'fitIntercept'": "fit_intercept",
    "CV tuned model parameter 'maxIter'": "max_iter",
    "CV tuned model parameter 'regParam'": "reg_param",
    "CV tuned model test accuracy (AOC) for training data": "cv_train_auc",
    "CV tuned model test accuracy (AOC) for test data": "cv_test_auc",
    "Model running time": "duration_ms",
}
_RESULT_FILE = "results.csv"


def run_regression_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    seed: int = DEFAULT_SEED,
    grid: Sequence[Settings] = TUNING_GRID,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Run the regression job once and return its metrics as a single row.

    Writes `quarantine`, the training `roc`, `predictions/side=<side>` and finally `results.csv`,
    which acts as the completion marker. A rerun overwrites all four only after training succeeds,
    so bad input leaves existing output intact.
    """
    validate_seed(seed)
    clock = Stopwatch()
    output = StoragePath(spark, output_folder)
    with open_delivery(spark, input_path, n_features + 1, keep_text=False) as lines:
        points = select_valid_points(lines)
        [run] = train_runs(points, "line_id", [seed], grid, n_features)
        (output / _RESULT_FILE).set_aside()
        n_rejected = _quarantine_invalid_lines(lines, output, n_features)
        metrics = write_run(points, "line_id", run, output, clock, n_rejected)
    return create_local_dataframe(spark, [metrics], COLUMNS)


def run_inferred_width_job(
    spark: SparkSession, input_path: str, output_folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run the regression job, inferring the feature count from the most common field count.

    Lines with any other field count are quarantined. `n_features` is prepended to the metrics row.
    """
    n_features = infer_feature_count(spark, input_path)
    if not n_features:
        raise UntrainableDataError(
            f"most lines of {input_path} hold no feature before their class"
        )
    metrics_df = run_regression_job(
        spark, input_path, output_folder, seed, n_features=n_features
    )
    return metrics_df.select(lit(n_features).alias("n_features"), "*")


def write_run(
    points: DataFrame,
    key: str,
    run: Run,
    output: StoragePath,
    clock: Stopwatch,
    n_rejected: int,
) -> dict:
    """Select the untuned model's threshold, write ROC, predictions and results; return metrics."""
    split_df = points.withColumn("side", side(key, run.seed))
    model = _write_roc_and_tune_threshold(
        filter_by_side(split_df, TRAIN), run.untuned.model, output
    )
    predictions_df = classify(split_df, model, ["side", "label"])
    sinks.write_predictions(
        predictions_df, output / "predictions", ["side"], replace_all=True
    )
    metrics = _build_metrics(run, model.threshold, n_rejected, clock.elapsed_ms())
    _write_results(metrics, output)
    return metrics


def run_multi_seed_regression_job(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    seeds: Sequence[int] = REPEAT_SEEDS,
    grid: Sequence[Settings] = TUNING_GRID,
    seeds_per_wave: int = 5,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Run the regression job for each seed and return one metrics row per seed.

    Each run writes `seed=<seed>/results.csv`. Rerunning with the same folder skips completed seeds.
    Seeds run in batches of `seeds_per_wave` that share scans and complete together. Larger batches
    reduce I/O; smaller batches lose less work if the job is interrupted.
    """
    output = StoragePath(spark, output_folder)
    checkpoints = SeedCheckpointStore(output, input_path, tuple(grid))
    if pending_seeds := checkpoints.unfinished(seeds):
        with open_delivery(spark, input_path, n_features + 1, keep_text=False) as lines:
            n_rejected = _quarantine_invalid_lines(lines, output, n_features)
            for start in range(0, len(pending_seeds), seeds_per_wave):
                seed_batch = pending_seeds[start : start + seeds_per_wave]
                _run_seed_batch(
                    select_valid_points(lines),
                    seed_batch,
                    grid,
                    n_features,
                    n_rejected,
                    checkpoints,
                )
    return create_local_dataframe(spark, map(checkpoints.figures, seeds), COLUMNS)


def _run_seed_batch(
    points: DataFrame,
    seeds: Sequence[int],
    grid: Sequence[Settings],
    n_features: int,
    n_rejected: int,
    checkpoints: SeedCheckpointStore,
) -> None:
    clock = Stopwatch()
    runs = train_runs(points, "line_id", seeds, grid, n_features)
    models = {run.seed: run.untuned.model for run in runs}
    thresholds = best_thresholds_by_seed(points, "line_id", models)
    for run in runs:
        metrics = _build_metrics(
            run, thresholds[run.seed], n_rejected, clock.elapsed_ms()
        )
        _write_results(metrics, checkpoints.folder(run.seed))
        checkpoints.finish(run.seed, metrics)


def _quarantine_invalid_lines(
    lines: DataFrame, output: StoragePath, n_features: int
) -> int:
    """Write invalid lines to the quarantine table and return their count."""
    return sinks.write_table(
        rejected_lines(lines, n_features + 1), output / "quarantine"
    ).count()


def _write_roc_and_tune_threshold(
    train_df: DataFrame, model: LogisticModel, output: StoragePath
) -> LogisticModel:
    """Write the ROC curve and select the best threshold, ranking the training scores only once."""
    scored_df = classify(train_df, model, ["side", "label"])
    with (
        staged_table(
            curves.score_counts(scored_df, ["side"]), "score-counts"
        ) as counts_df,
        staged_table(
            curves.accumulate_score_counts(counts_df, ["side"]), "thresholds"
        ) as thresholds_df,
    ):
        sinks.write_roc(curves.roc_points(thresholds_df, []), output / "roc")
        [summary] = curves.summarize_curves(thresholds_df, []).collect()
    return replace(model, threshold=summary.threshold)


def _build_metrics(
    run: Run, threshold: float, n_rejected: int, duration_ms: int
) -> dict:
    model = run.untuned.model
    return {
        "seed": run.seed,
        "valid_lines": run.train_rows + run.test_rows,
        "rejected_lines": n_rejected,
        "train_rows": run.train_rows,
        "test_rows": run.test_rows,
        "normal_rows": run.normal_rows,
        "normal_pct": 100 * run.normal_rows / run.train_rows,
        "anomaly_rows": run.anomaly_rows,
        "anomaly_pct": 100 * run.anomaly_rows / run.train_rows,
        "nonzero_weights": model.nonzero_weights,
        "coefficients": model.coefficients(),
        "intercept": model.intercept,
        "threshold": threshold,
        "train_auc": run.untuned.train_auc,
        "test_auc": run.untuned.test_auc,
        **asdict(run.tuned.settings),
        "cv_train_auc": run.tuned.train_auc,
        "cv_test_auc": run.tuned.test_auc,
        "duration_ms": duration_ms,
    }


def _write_results(metrics: dict, folder: StoragePath) -> None:
    rows = [(description, metrics[name]) for description, name in _RESULT_ROWS.items()]
    sinks.write_result_file(rows, folder / _RESULT_FILE)
