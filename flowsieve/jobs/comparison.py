"""Compare the decision tree and both logistic regression models on the same train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowsieve.functions.labels import accuracy, confusion_counts
from flowsieve.functions.sampling import DEFAULT_SEED, side
from flowsieve.layout import TRAIN
from flowsieve.operators.chi_squared import select_features
from flowsieve.operators.points import filter_by_side
from flowsieve.regression.blocks import cache_point_blocks
from flowsieve.regression.fitting import FitRequest, fit_models
from flowsieve.regression.model import TUNED_SETTINGS, UNTUNED_SETTINGS
from flowsieve.regression.scoring import score
from flowsieve.regression.training import with_best_threshold
from flowsieve.trees.fitting import fit_tree
from flowsieve.trees.routing import classify


def compare_models(points: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return train and test confusion matrices and accuracy for 'tree', 'logistic' and 'tuned'.

    'logistic' is the untuned regression with its best threshold; 'tuned' uses the default threshold.
    """
    split_df = points.withColumn("side", side(key, seed))
    train_df = filter_by_side(split_df, TRAIN)
    tree = fit_tree(train_df, key, seed=seed)
    features = select_features(train_df)
    with cache_point_blocks(train_df) as blocks:
        requests = [
            FitRequest(settings, features=features)
            for settings in (UNTUNED_SETTINGS, TUNED_SETTINGS)
        ]
        untuned, tuned = fit_models(blocks, requests).values()
    models = {
        "logistic": with_best_threshold(train_df, untuned.model),
        "tuned": tuned.model,
    }

    predictions = {
        name: (score(m) >= m.threshold).cast("int") for name, m in models.items()
    }
    unpivot_expr = "stack(3, 'tree', prediction, 'logistic', logistic, 'tuned', tuned)"
    return (
        classify(split_df.withColumns(predictions), tree, ["side", "label", *models])
        .selectExpr("side", "label", f"{unpivot_expr} AS (model, prediction)")
        .groupBy("model", "side")
        .agg(*confusion_counts())
        .select(
            "model",
            "side",
            expr("sum(tp + fp + tn + fn) OVER (PARTITION BY model) AS total_records"),
            *("tp", "fp", "tn", "fn"),
            accuracy().alias("accuracy"),
        )
    )
