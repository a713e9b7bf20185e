"""Reports that evaluate or compare fits on the same labelled points, using a few shared scans."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flowsieve.functions.labels import f_measure
from flowsieve.functions.periods import week_start_date, week_number
from flowsieve.functions.sampling import DEFAULT_SEED, fold, is_train
from flowsieve.operators.chi_squared import (
    take_top_ranked,
    rank_features,
    select_features,
)
from flowsieve.operators.curves import accumulate_score_counts, score_counts
from flowsieve.regression.blocks import ALL_POINTS, Subset, cache_point_blocks
from flowsieve.regression.fitting import FitRequest, fit_model, fit_models
from flowsieve.regression.model import (
    MAX_ITERS,
    SETTINGS_SCHEMA,
    TUNED_SETTINGS,
    TUNING_GRID,
    UNTUNED_SETTINGS,
    Settings,
)
from flowsieve.regression.ranking import Curve, compute_aucs
from flowsieve.regression.scoring import classify_all
from flowsieve.regression.tuning import Folds, GridSearch, cross_validate
from flowsieve.workspace import materialize, create_local_dataframe

FEATURE_COUNTS = (10, 20, 30, 41)


def training_curve(train_df: DataFrame) -> DataFrame:
    """Select features, fit the untuned model, and return `fpr`, `tpr` and F1 per `threshold`."""
    model = fit_model(train_df, UNTUNED_SETTINGS, select_features(train_df)).model
    scored_df = classify_all(train_df, {0: model}, ["label"])
    counts_df = materialize(score_counts(scored_df, ["model_id"]), "score-counts")
    return (
        accumulate_score_counts(counts_df, ["model_id"])
        .withColumn("f_measure", f_measure())
        .selectExpr(
            "threshold", "fp / (fp + tn) AS fpr", "tp / (tp + fn) AS tpr", "f_measure"
        )
    )


def penalty_path(points: DataFrame) -> DataFrame:
    """Return the minimized objective, sparsity and AUC for each penalty in the tuning grid."""
    path = [s for s in TUNING_GRID if s.fit_intercept and s.max_iter == max(MAX_ITERS)]
    with cache_point_blocks(points) as blocks:
        fits = fit_models(blocks, [FitRequest(settings) for settings in path])
        aucs = compute_aucs(
            blocks, [Curve(fit.model, ALL_POINTS) for fit in fits.values()]
        )
    rows = [
        {
            **asdict(request.settings),
            "objective": fit.objective,
            "nonzero_weights": fit.model.nonzero_weights,
            "auc": aucs[Curve(fit.model, ALL_POINTS)],
        }
        for request, fit in fits.items()
    ]
    return create_local_dataframe(
        points.sparkSession,
        rows,
        "elastic_net double, reg_param double, objective double, nonzero_weights int, auc double",
    )


def grid_scores(
    points: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    grid: Sequence[Settings] = TUNING_GRID,
) -> DataFrame:
    """Return each grid candidate's per-fold and mean validation AUC, flagging the best one."""
    folds = Folds(seed)
    with cache_point_blocks(points, folds.of_all(key)) as blocks:
        [scores] = cross_validate(blocks, [GridSearch(folds, grid=tuple(grid))])
        fold_sizes = [blocks.count(folds.only(fold_id)) for fold_id in folds.numbers]
    best_settings = scores.best
    rows = [
        {
            **asdict(settings),
            "fold": fold_id,
            "total_records": sum(fold_sizes),
            "held_out": fold_sizes[fold_id],
            "auc": scores.auc(settings, fold_id),
            "mean_auc": scores.mean_auc(settings),
            "is_best": settings == best_settings,
        }
        for settings in grid
        for fold_id in folds.numbers
    ]
    return create_local_dataframe(
        points.sparkSession,
        rows,
        f"{SETTINGS_SCHEMA}, fold int, total_records bigint, held_out bigint, auc double,"
        " mean_auc double, is_best boolean",
    )


def selection_bias(points: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return validation AUC per fold, selecting features 'before' splitting and 'within' folds."""
    folds = Folds(seed)
    global_ranking, *fold_rankings = rank_features(
        points, [lit(True), *[fold(key, seed) != fold_id for fold_id in folds.numbers]]
    )
    requests = {
        (selection, fold_id): FitRequest(
            TUNED_SETTINGS, folds.without(fold_id), take_top_ranked(ranking)
        )
        for fold_id in folds.numbers
        for selection, ranking in (
            ("before", global_ranking),
            ("within", fold_rankings[fold_id]),
        )
    }
    with cache_point_blocks(points, folds.of_all(key)) as blocks:
        fits = fit_models(blocks, requests.values())
        validation_curves = {
            (selection, fold_id): Curve(fits[request].model, folds.only(fold_id))
            for (selection, fold_id), request in requests.items()
        }
        aucs = compute_aucs(blocks, validation_curves.values())
        rows = [
            {
                "selection": selection,
                "fold": fold_id,
                "features": _format_features(curve.model.features),
                "total_records": blocks.count(ALL_POINTS),
                "held_out": blocks.count(curve.subset),
                "auc": aucs[curve],
            }
            for (selection, fold_id), curve in validation_curves.items()
        ]
    return create_local_dataframe(
        points.sparkSession,
        rows,
        "selection string, fold int, features string, total_records bigint, held_out bigint,"
        " auc double",
    )


def auc_by_feature_count(
    points: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    counts: Sequence[int] = FEATURE_COUNTS,
) -> DataFrame:
    """Return the untuned model's train and test AUC on the top n features, for n in `counts`."""
    folds = Folds(seed)
    [ranking] = rank_features(points, [is_train(key, seed)])
    requests = [
        FitRequest(UNTUNED_SETTINGS, folds.train, take_top_ranked(ranking, n))
        for n in counts
    ]
    with cache_point_blocks(points, folds.after_split(key)) as blocks:
        models = [fit.model for fit in fit_models(blocks, requests).values()]
        splits = (folds.train, folds.test)
        aucs = compute_aucs(
            blocks, [Curve(model, split) for model in models for split in splits]
        )
        rows = [
            {
                "n_features": len(model.features),
                "features": _format_features(model.features),
                "total_records": blocks.count(ALL_POINTS),
                "nonzero_weights": model.nonzero_weights,
                "train_auc": aucs[Curve(model, folds.train)],
                "test_auc": aucs[Curve(model, folds.test)],
            }
            for model in models
        ]
    return create_local_dataframe(
        points.sparkSession,
        rows,
        "n_features int, features string, total_records bigint, nonzero_weights int,"
        " train_auc double, test_auc double",
    )


def weekly_backtest(
    points: DataFrame, time_col: str, settings: Settings = TUNED_SETTINGS
) -> DataFrame:
    """Run an expanding-window backtest: evaluate each UTC week after training on all prior weeks.

    A week is skipped unless its training data contains both labels.
    """
    timestamped_df = points.filter(col(time_col).isNotNull())
    with cache_point_blocks(timestamped_df, {"week": week_number(time_col)}) as blocks:
        weeks, requests = blocks.parts("week"), {}
        for i, week in enumerate(weeks):
            train_subset = Subset("week", tuple(weeks[:i]))
            if blocks.has_both_labels(train_subset):
                requests[week] = FitRequest(settings, train_subset)
        fits = fit_models(blocks, requests.values())
        test_curves = {
            week: Curve(fits[request].model, Subset("week", (week,)))
            for week, request in requests.items()
        }
        aucs = compute_aucs(blocks, test_curves.values())
        rows = [
            {
                "week_start": week_start_date(week),
                "train_rows": blocks.count(requests[week].subset),
                "test_rows": blocks.count(curve.subset),
                "test_auc": aucs[curve],
            }
            for week, curve in test_curves.items()
        ]
    return create_local_dataframe(
        points.sparkSession,
        rows,
        "week_start date, train_rows bigint, test_rows bigint, test_auc double",
    )


def _format_features(features: Sequence[int]) -> str:
    return ",".join(map(str, features))
