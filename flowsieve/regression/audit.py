"""Evaluation of stored logistic regression models on labelled points."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from flowsieve.operators import curves
from flowsieve.regression.model import LogisticModel
from flowsieve.regression.scoring import classify_all
from flowsieve.workspace import create_local_dataframe

# Round scores to nine decimal places so floating-point summation order cannot break ties.
_ROUNDED_SCORE = "floor(score * 1e9 + 0.5D) / 1e9"

_MODEL_KEYS = ("model_id",)


def evaluate_models(
    points_df: DataFrame, models: Mapping[int, LogisticModel]
) -> DataFrame:
    """Compute each model's accuracy, AUC, best threshold and best F1 on the labelled points."""
    metadata_df = create_local_dataframe(
        points_df.sparkSession,
        [
            (model_id, model.nonzero_weights, model.threshold)
            for model_id, model in models.items()
        ],
        "model_id bigint, nonzero_weights int, own_threshold double",
    )
    scored_df = classify_all(points_df, models, ["label"]).withColumn(
        "score", expr(_ROUNDED_SCORE)
    )
    n_correct = expr(
        "sum(if(threshold >= own_threshold, positives, negatives)) AS n_right"
    )

    def summarize(counts_df: DataFrame) -> DataFrame:
        # Safe to broadcast: one short row per model is smaller than the weights in the query plan.
        thresholds_df = curves.accumulate_score_counts(counts_df, _MODEL_KEYS).join(
            broadcast(metadata_df), "model_id"
        )
        return curves.summarize_curves(thresholds_df, _MODEL_KEYS, n_correct)

    summary_df = curves.report_from_score_counts(scored_df, _MODEL_KEYS, summarize)
    return metadata_df.join(summary_df, "model_id", "left").selectExpr(
        "model_id",
        "nonzero_weights",
        "zeroifnull(positives + negatives) AS n_records",
        "n_right / (positives + negatives) AS accuracy",
        "auc",
        "threshold AS best_threshold",
        "f_measure AS best_f1",
    )
