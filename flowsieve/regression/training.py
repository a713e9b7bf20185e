"""Training pipeline: train/test split, feature selection, fitting, thresholding and tuning."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowsieve.functions.sampling import DEFAULT_SEED, is_train
from flowsieve.layout import N_FEATURES
from flowsieve.operators import curves
from flowsieve.operators.chi_squared import (
    take_top_ranked,
    rank_features,
    select_features,
)
from flowsieve.regression.blocks import cache_point_blocks
from flowsieve.regression.fitting import FitRequest, fit_model, fit_models
from flowsieve.regression.model import (
    TUNING_GRID,
    UNTUNED_SETTINGS,
    LogisticModel,
    Settings,
)
from flowsieve.regression.ranking import Curve, compute_aucs
from flowsieve.regression.scoring import classify_all
from flowsieve.regression.tuning import Folds, GridSearch, cross_validate_with_pruning
from flowsieve.workspace import staged_table


class TunedModel(NamedTuple):
    """The best settings from a grid search and the model refitted with them."""

    settings: Settings
    model: LogisticModel


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its settings and its train and test AUC."""

    settings: Settings
    model: LogisticModel
    train_auc: float
    test_auc: float | None


@dataclass(frozen=True)
class Run:
    """Training results for one seed. The label counts refer to the training set."""

    seed: int
    normal_rows: int
    anomaly_rows: int
    test_rows: int
    untuned: TrainingResult
    tuned: TrainingResult

    @property
    def train_rows(self) -> int:
        """The number of rows in the training set."""
        return self.normal_rows + self.anomaly_rows


def with_best_threshold(train_df: DataFrame, model: LogisticModel) -> LogisticModel:
    """Return a copy of the model with the threshold that maximizes F1 on the training set."""
    [threshold] = _best_thresholds(
        classify_all(train_df, {0: model}, ["label"])
    ).values()
    return replace(model, threshold=threshold)


def train_untuned(train_df: DataFrame) -> LogisticModel:
    """Select features, fit with the untuned settings, and choose the threshold."""
    return with_best_threshold(
        train_df, fit_model(train_df, UNTUNED_SETTINGS, select_features(train_df)).model
    )


def train_tuned(
    train_df: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    grid: Sequence[Settings] = TUNING_GRID,
) -> TunedModel:
    """Select features, find the best settings by cross-validation, and refit with them."""
    search = GridSearch(Folds(seed), select_features(train_df), tuple(grid))
    with cache_point_blocks(train_df, search.folds.of_all(key)) as blocks:
        [scores] = cross_validate_with_pruning(blocks, [search])
        [fit] = fit_models(blocks, [scores.refit]).values()
    return TunedModel(scores.best, fit.model)


def train_runs(
    points: DataFrame,
    key: str,
    seeds: Sequence[int],
    grid: Sequence[Settings] = TUNING_GRID,
    n_features: int = N_FEATURES,
) -> list[Run]:
    """For each seed, split the points, then train and evaluate an untuned and a tuned model.

    Each step is batched across all seeds, so extra seeds add no scans. Both models keep the
    default threshold.
    """
    rankings = rank_features(
        points, [is_train(key, seed) for seed in seeds], n_features
    )
    searches = [
        GridSearch(Folds(seed), take_top_ranked(ranking), tuple(grid))
        for seed, ranking in zip(seeds, rankings)
    ]
    with cache_point_blocks(
        points, ChainMap(*[s.folds.after_split(key) for s in searches])
    ) as blocks:
        final_requests = {
            search.folds: [
                FitRequest(UNTUNED_SETTINGS, search.folds.train, search.features),
                scores.refit,
            ]
            for search, scores in zip(
                searches, cross_validate_with_pruning(blocks, searches)
            )
        }
        fits = fit_models(
            blocks, [request for pair in final_requests.values() for request in pair]
        )
        eval_curves = {
            request: [
                Curve(fits[request].model, split) for split in (folds.train, folds.test)
            ]
            for folds, pair in final_requests.items()
            for request in pair
        }
        aucs = compute_aucs(
            blocks, [curve for pair in eval_curves.values() for curve in pair]
        )

    def build_result(request: FitRequest) -> TrainingResult:
        train_curve, test_curve = eval_curves[request]
        return TrainingResult(
            request.settings, train_curve.model, aucs[train_curve], aucs[test_curve]
        )

    return [
        Run(
            folds.seed,
            normal_rows=blocks.moments(folds.train).negatives,
            anomaly_rows=blocks.moments(folds.train).positives,
            test_rows=blocks.count(folds.test),
            untuned=build_result(untuned),
            tuned=build_result(tuned),
        )
        for folds, (untuned, tuned) in final_requests.items()
    ]


def best_thresholds_by_seed(
    points: DataFrame, key: str, models: Mapping[int, LogisticModel]
) -> dict[int, float]:
    """Return the threshold that maximizes F1 for each seed's model on that seed's training set."""
    scored_df = classify_all(points, models, [key, "label"])
    return _best_thresholds(scored_df.filter(is_train(key, seed=col("model_id"))))


def _best_thresholds(scored_df: DataFrame) -> dict[int, float]:
    """Find the threshold that maximizes F1 for each of a small number of models, in two scans."""
    keys = ["model_id"]
    with staged_table(
        curves.pruned_score_counts(scored_df, keys), "score-counts"
    ) as counts_df:
        summary_df = curves.summarize_curves(
            curves.accumulate_score_counts(counts_df, keys), keys
        )
        return dict(summary_df.select(*keys, "threshold").collect())
