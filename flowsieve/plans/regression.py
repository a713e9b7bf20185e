"""Plans for fitting and tuning logistic regression and scoring with stored models."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsieve.functions.sampling import DEFAULT_SEED, side
from flowsieve.jobs.regression_job import (
    run_multi_seed_regression_job,
    run_regression_job,
)
from flowsieve.layout import TRAIN
from flowsieve.operators.parsing import select_valid_points
from flowsieve.operators.points import filter_by_side, records_to_points
from flowsieve.operators.redelivery import deduplicate_messages
from flowsieve.plans.inputs import (
    load_validated_lines,
    load_feed_points,
    load_history,
    get_or_restore_delivery,
    load_split_history,
    load_stored_models,
    temporary_delivery,
)
from flowsieve.regression import audit, margins, scoring, studies
from flowsieve.regression.fitting import fit_model
from flowsieve.regression.model import TUNED_SETTINGS, UNTUNED_SETTINGS
from flowsieve.regression.registry import ModelRegistry
from flowsieve.regression.training import train_tuned, train_untuned
from flowsieve.sources.sinks import write_predictions, write_table
from flowsieve.sources.tables import CONNECTIONS
from flowsieve.workspace import (
    resolve_output_folder,
    compute_small_result,
    create_local_dataframe,
    staged_table,
)


def logistic_regression_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the regression job, including tuning, on the archived lines and return a summary row."""
    with temporary_delivery(spark, folder) as input_path:
        output_dir = resolve_output_folder(spark, output, "regression-job")
        run_df = run_regression_job(spark, input_path, str(output_dir), seed)
    return run_df.drop("seed", "nonzero_weights", "duration_ms")


def logistic_regression_seed_runs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the regression job with ten seeds to measure the stability of its results.

    Rerunning with the same `output` folder skips completed seeds.
    """
    output_dir = resolve_output_folder(spark, output, "regression-runs")
    runs_df = run_multi_seed_regression_job(
        spark, get_or_restore_delivery(folder, output_dir), str(output_dir)
    )
    count_columns = ("rejected_lines", "normal_rows", "normal_pct", "anomaly_rows")
    return runs_df.drop(*count_columns, "coefficients", "intercept", "duration_ms")


def logistic_prediction_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the untuned model on raw lines and write train/test predictions at its best threshold."""
    output_dir = resolve_output_folder(spark, output, "line-predictions")
    split_df = select_valid_points(load_validated_lines(spark, folder)).withColumn(
        "side", side("line_id", seed)
    )
    with staged_table(split_df, "line-points") as points_df:
        model = train_untuned(filter_by_side(points_df, TRAIN))
        scored_df = scoring.classify(points_df, model, ["line_id", "label", "side"])
        scored_df = write_table(scored_df, output_dir / "scores")
    write_predictions(scored_df, output_dir / "predictions", ["side"], replace_all=True)
    threshold_col = lit(model.threshold).alias("threshold")
    return scored_df.select(
        "line_id", "label", "side", "score", threshold_col, "prediction"
    )


def fit_save_score_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit the tuned model on historical data, publish it, then reload it to score the feed."""
    output_dir = resolve_output_folder(spark, output, "feed-scores")
    registry = ModelRegistry(output_dir / "models")
    version = registry.publish(
        fit_model(load_history(spark, folder), TUNED_SETTINGS).model
    )
    scored_df = scoring.classify(
        load_feed_points(spark, folder), registry.load(version), ["message_id"]
    )
    return write_table(deduplicate_messages(scored_df), output_dir / "scores")


def logistic_fit_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the untuned model on all records and return its weights; feature -1 is the intercept."""
    return fit_model(load_history(spark, folder), UNTUNED_SETTINGS).model.weight_table(
        spark
    )


def logistic_ridge_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the tuned model on all records and return its weights and final objective value."""
    fit_result = fit_model(load_history(spark, folder), TUNED_SETTINGS)
    return fit_result.model.weight_table(spark).withColumn(
        "objective", lit(fit_result.objective)
    )


def logistic_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the untuned model's objective history, to check convergence in ten iterations."""
    fit_result = fit_model(load_history(spark, folder), UNTUNED_SETTINGS)
    rows = [
        (iteration, fit_result.n_points, value)
        for iteration, value in enumerate(fit_result.objectives)
    ]
    return create_local_dataframe(
        spark, rows, "iteration int, n_records bigint, objective double"
    )


def logistic_training_curve(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit the untuned model and return its training ROC curve and F-measure by threshold."""
    train_df = filter_by_side(load_split_history(spark, folder, seed), TRAIN)
    return studies.training_curve(train_df)


def logistic_penalty_path(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the regularization path: fit versus sparsity for each penalty in the tuning grid."""
    return studies.penalty_path(load_history(spark, folder))


def cv_grid_scores(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute validation AUC for all 54 hyperparameter combinations on each of three folds."""
    return studies.grid_scores(load_history(spark, folder), "record_id", seed)


def cv_best_model_predictions(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Tune on the training set, refit with the best hyperparameters, and score every record."""
    points_df = load_split_history(spark, folder, seed)
    settings, model = train_tuned(filter_by_side(points_df, TRAIN), "record_id", seed)
    scored_df = scoring.classify(points_df, model, ["record_id", "label", "side"])
    return scored_df.withColumns(
        {name: lit(value) for name, value in asdict(settings).items()}
    )


def cv_selection_within_folds(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure how much selecting features before cross-validation inflates validation AUC."""
    return studies.selection_bias(load_history(spark, folder), "record_id", seed)


def feature_count_sweep(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare AUC using the top 10, 20 and 30 features against using all 41."""
    return studies.auc_by_feature_count(load_history(spark, folder), "record_id", seed)


def weekly_refit_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest weekly retraining, scoring each week with a model fitted on all earlier records."""
    return studies.weekly_backtest(load_history(spark, folder), "captured_at")


def stored_logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and classify records with finite features using each stored model and its threshold."""
    models = load_stored_models(spark, folder)
    points_df = records_to_points(CONNECTIONS.read(spark, folder))
    return scoring.classify_all(points_df, models, ["record_id"])


def stored_logistic_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each stored model's accuracy, AUC and best threshold for model selection."""
    return audit.evaluate_models(
        load_history(spark, folder), load_stored_models(spark, folder)
    )


def feed_margin_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank feed messages for review by each stored model's log-odds, in descending order."""
    points_df = load_feed_points(spark, folder)
    models = load_stored_models(spark, folder)
    margin_arrays_df = deduplicate_messages(
        scoring.predict_margin_array(points_df, models, ["message_id"])
    )
    return margins.rank_by_margin(
        scoring.explode_predictions(margin_arrays_df).drop("prediction")
    )


def paired_auc_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test the statistical significance of the AUC difference for each pair of stored models."""
    points_df = load_history(spark, folder)
    models = load_stored_models(spark, folder)
    return compute_small_result(spark, lambda: margins.compare_aucs(points_df, models))
