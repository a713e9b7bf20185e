"""Grid search by cross-validated AUC. Any number of searches share the same scans."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean, median

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from flowsieve.functions.sampling import N_FOLDS, fold, assign_train_fold
from flowsieve.layout import ALL_FEATURES
from flowsieve.regression.blocks import PointBlocks, Subset
from flowsieve.regression.fitting import FitRequest, fit_models, require_both_labels
from flowsieve.regression.model import TUNING_GRID, LogisticModel, Settings
from flowsieve.regression.ranking import Curve, compute_auc_bounds, compute_aucs

_log = logging.getLogger(__name__)

_TEST_PART = -1

HeldOutCurves = Mapping[tuple[Settings, int], Curve]


@dataclass(frozen=True)
class Folds:
    """A seeded split of the points into zero-indexed folds and an optional test set."""

    seed: int
    n_folds: int = N_FOLDS

    def of_all(self, key: str) -> dict[str, Column]:
        """Assign every point to a fold, for use with `cache_point_blocks`."""
        return {self._division: fold(key, self.seed, self.n_folds)}

    def after_split(self, key: str) -> dict[str, Column]:
        """Hold out the test set and assign the rest to folds, for use with `cache_point_blocks`."""
        fold_id = assign_train_fold(key, self.seed, self.n_folds)
        return {self._division: coalesce(fold_id, lit(_TEST_PART))}

    @property
    def numbers(self) -> range:
        """The fold IDs."""
        return range(self.n_folds)

    @property
    def train(self) -> Subset:
        """The training set, made up of all folds."""
        return Subset(self._division, tuple(self.numbers))

    @property
    def test(self) -> Subset:
        """The test set held out by `after_split`."""
        return self.only(_TEST_PART)

    def only(self, fold_id: int) -> Subset:
        """Return the subset containing only the given fold."""
        return Subset(self._division, (fold_id,))

    def without(self, fold_id: int) -> Subset:
        """Return the subset containing every fold except the given one."""
        return Subset(
            self._division, tuple(other for other in self.numbers if other != fold_id)
        )

    @property
    def _division(self) -> str:
        return f"{self.n_folds} folds by seed {self.seed}"


@dataclass(frozen=True)
class GridSearch:
    """Candidate settings to compare on the same folds and features."""

    folds: Folds
    features: tuple[int, ...] = ALL_FEATURES
    grid: tuple[Settings, ...] = TUNING_GRID

    def requests(self, blocks: PointBlocks) -> dict[tuple[Settings, int], FitRequest]:
        """Build a fit request for each candidate and held-out fold.

        A fold that contains all the points of one label cannot be held out and is skipped.
        """
        require_both_labels(blocks, self.folds.train)
        return {
            (settings, fold_id): FitRequest(
                settings, self.folds.without(fold_id), self.features
            )
            for fold_id in self.folds.numbers
            if blocks.has_both_labels(self.folds.without(fold_id))
            for settings in self.grid
        }


@dataclass(frozen=True)
class GridScores:
    """Grid search results: the `held_out` curve per candidate and fold, and the curves' `aucs`."""

    search: GridSearch
    held_out: HeldOutCurves
    aucs: Mapping[Curve, float | None]

    def auc(self, settings: Settings, fold_id: int) -> float | None:
        """Return the AUC on one fold, or None if it or its training data lacks either label."""
        curve = self.held_out.get((settings, fold_id))
        return None if curve is None else self.aucs[curve]

    def mean_auc(self, settings: Settings) -> float | None:
        """Return the mean AUC over the folds where it is defined."""
        fold_aucs = (
            self.auc(settings, fold_id) for fold_id in self.search.folds.numbers
        )
        aucs = [auc for auc in fold_aucs if auc is not None]
        return fmean(aucs) if aucs else None

    @property
    def best(self) -> Settings:
        """The settings with the highest mean AUC.

        Candidates that differ only in `max_iter` tie exactly if they all converge. Ties are broken
        by lowest `max_iter`, then by grid order.
        """
        return max(
            self.search.grid, key=lambda s: (self.mean_auc(s) or 0.0, -s.max_iter)
        )

    @property
    def refit(self) -> FitRequest:
        """The request to refit the best settings on all folds, warm-started from fold models."""
        best = self.best
        models = [
            curve.model
            for (settings, _), curve in self.held_out.items()
            if settings == best
        ]
        warm_start = _median_model(models) if models else None
        return FitRequest(
            best, self.search.folds.train, self.search.features, warm_start
        )


def cross_validate(
    blocks: PointBlocks, searches: Collection[GridSearch]
) -> list[GridScores]:
    """Run k-fold cross-validation for every candidate in every search, scoring by AUC."""
    return _score_folds(blocks, _fit_folds(blocks, searches))


def cross_validate_with_pruning(
    blocks: PointBlocks, searches: Collection[GridSearch]
) -> list[GridScores]:
    """Find the same best settings as `cross_validate`, scoring only candidates that could be best.

    A single shuffle-free scan computes lower and upper bounds on every AUC. A candidate is pruned
    if its upper bound is below another's lower bound.
    """
    fitted = _fit_folds(blocks, searches)
    lower, upper = compute_auc_bounds(
        blocks, [c for _, held_out in fitted for c in held_out.values()]
    )
    pruned_searches = []
    for search, held_out in fitted:
        lower_scores, upper_scores = (
            GridScores(search, held_out, aucs) for aucs in (lower, upper)
        )
        best_lower_bound = lower_scores.mean_auc(lower_scores.best) or 0.0
        grid = tuple(
            s
            for s in search.grid
            if (upper_scores.mean_auc(s) or 0.0) >= best_lower_bound
        )
        candidate_curves = {
            key: curve for key, curve in held_out.items() if key[0] in grid
        }
        pruned_searches.append((replace(search, grid=grid), candidate_curves))
    return _score_folds(blocks, pruned_searches)


def _fit_folds(
    blocks: PointBlocks, searches: Collection[GridSearch]
) -> list[tuple[GridSearch, HeldOutCurves]]:
    requests = {search: search.requests(blocks) for search in searches}
    fits = fit_models(
        blocks, [request for group in requests.values() for request in group.values()]
    )

    def build_held_out_curves(search: GridSearch) -> HeldOutCurves:
        return {
            (settings, fold_id): Curve(fits[request].model, search.folds.only(fold_id))
            for (settings, fold_id), request in requests[search].items()
        }

    return [(search, build_held_out_curves(search)) for search in searches]


def _score_folds(
    blocks: PointBlocks, fitted: Sequence[tuple[GridSearch, HeldOutCurves]]
) -> list[GridScores]:
    aucs = compute_aucs(
        blocks, [curve for _, held_out in fitted for curve in held_out.values()]
    )
    results = [GridScores(search, held_out, aucs) for search, held_out in fitted]
    for scores in results:
        if scores.mean_auc(scores.best) is None:
            _log.warning(
                "no fold has an AUC, so %s is chosen without evidence", scores.best
            )
    return results


def _median_model(models: Sequence[LogisticModel]) -> LogisticModel:
    """Return a model with the median of each coefficient.

    This is a safer warm start than a single fold's model, which may have missed an outlier.
    """
    intercept, *weights = map(median, zip(*[(m.intercept, *m.weights) for m in models]))
    return LogisticModel(intercept, models[0].features, tuple(weights))
