"""Score points with logistic models using native expressions, without joins, shuffles or UDFs."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, struct

from flowsieve.functions.labels import predict
from flowsieve.regression.model import LogisticModel

_PREDICTIONS_TYPE = "array<struct<model_id: bigint, score: double, prediction: int>>"


def margin(model: LogisticModel) -> Column:
    """Return the model's log-odds of label 1 as a column named `margin`.

    Margins still distinguish points whose probabilities round to 0 or 1.
    """
    return expr(f"{_margin_sql(model)} AS margin")


def score(model: LogisticModel) -> Column:
    """Return the model's probability of label 1 as a column named `score`."""
    return expr(f"1 / (1 + exp(-({_margin_sql(model)}))) AS score")


def predict_margin_array(
    points: DataFrame, models: Mapping[int, LogisticModel], kept: Sequence[str]
) -> DataFrame:
    """Like `classify_to_array`, but return each model's `margin` instead of its score."""
    predictions = [
        struct(lit(model_id), margin(model), predict(model.threshold, score(model)))
        for model_id, model in models.items()
    ]
    margins_type = _PREDICTIONS_TYPE.replace("score", "margin")
    return points.select(
        *kept, array(*predictions).cast(margins_type).alias("verdicts")
    )


def classify(points: DataFrame, model: LogisticModel, kept: Sequence[str]) -> DataFrame:
    """Return the `kept` columns plus `score` and `prediction` for each point."""
    return points.select(*kept, *_prediction_columns(model))


def classify_all(
    points: DataFrame, models: Mapping[int, LogisticModel], kept: Sequence[str]
) -> DataFrame:
    """Return `model_id`, the `kept` columns, `score` and `prediction` for each model and point."""
    return explode_predictions(classify_to_array(points, models, kept))


def classify_to_array(
    points: DataFrame, models: Mapping[int, LogisticModel], kept: Sequence[str]
) -> DataFrame:
    """Return one row per point with the `kept` columns and all predictions in a `verdicts` array.

    These narrow rows are cheap to deduplicate before `explode_predictions` expands them.
    """
    predictions = [
        struct(lit(model_id), *_prediction_columns(model))
        for model_id, model in models.items()
    ]
    return points.select(
        *kept, array(*predictions).cast(_PREDICTIONS_TYPE).alias("verdicts")
    )


def explode_predictions(predictions_df: DataFrame) -> DataFrame:
    """Explode the output of `classify_to_array` into the format returned by `classify_all`."""
    # With a plain inline, Spark would score each point again to check whether the array is empty.
    return (
        predictions_df.selectExpr("* EXCEPT (verdicts)", "inline_outer(verdicts)")
        .filter("model_id IS NOT NULL")
        .selectExpr("model_id", "* EXCEPT (model_id)")
    )


def _margin_sql(model: LogisticModel) -> str:
    # Scale the terms down so the sum cannot overflow, which could produce inf - inf.
    # The scale factor is a power of two, so no precision is lost.
    scale = 2.0 ** math.frexp(1 + sum(abs(weight) for weight in model.weights))[1]
    terms = [f"{model.intercept / scale!r}D"]
    terms += [
        f"{weight / scale!r}D * features[{feature}]" for feature, weight in model.terms
    ]
    return f"{scale!r}D * ({' + '.join(terms)})"


def _prediction_columns(model: LogisticModel) -> list[Column]:
    """Return the `score` and `prediction` columns, to be selected in the same projection.

    Spark then computes the score once, in a separate generated method. That keeps every method
    small enough for JIT compilation; interpreted scoring is about 15 times slower.
    """
    probability = score(model)
    return [probability, predict(model.threshold, probability).alias("prediction")]
