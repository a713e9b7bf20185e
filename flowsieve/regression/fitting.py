"""Fit many logistic regression models together, advancing each by one iteration per scan.

Hyperparameter tuning requires 162 fits per seed. Fitting them one at a time, as MLlib would, takes
thousands of scans; batching them takes about eight. The objective function is the same as MLlib's,
so both converge to the same model.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from flowsieve.errors import UntrainableDataError
from flowsieve.layout import ALL_FEATURES
from flowsieve.regression.blocks import (
    ALL_POINTS,
    PointBlocks,
    Subset,
    cache_point_blocks,
)
from flowsieve.regression.loss import TrialGroup, sum_losses
from flowsieve.regression.model import LogisticModel, Settings
from flowsieve.regression.moments import Moments, Scaling
from flowsieve.regression.newton import LossTerms, NewtonSearch

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitRequest:
    """The hyperparameters, training subset and features of a model to fit.

    Weights start at zero by default. A warm `start` fitted on many similar points halves the scans.
    """

    settings: Settings
    subset: Subset = ALL_POINTS
    features: tuple[int, ...] = ALL_FEATURES
    start: LogisticModel | None = None


@dataclass(frozen=True)
class Fit:
    """A fitted model and its objective history: the initial value, then one per iteration."""

    model: LogisticModel
    objectives: tuple[float, ...]
    n_points: int

    @property
    def objective(self) -> float:
        """The final objective value."""
        return self.objectives[-1]


def fit_model(
    points: DataFrame, settings: Settings, features: Sequence[int] = ALL_FEATURES
) -> Fit:
    """Fit one model on all the labelled points."""
    request = FitRequest(settings, features=tuple(features))
    with cache_point_blocks(points) as blocks:
        return fit_models(blocks, [request])[request]


def fit_models(
    blocks: PointBlocks, requests: Collection[FitRequest]
) -> dict[FitRequest, Fit]:
    """Fit a model per request. Raises `UntrainableDataError` if any subset is missing a class.

    Requests that differ only in `max_iter` share one optimizer run.
    """
    for subset in dict.fromkeys(request.subset for request in requests):
        require_both_labels(blocks, subset)
    max_iter = max((request.settings.max_iter for request in requests), default=0)
    canonical_requests = {
        request: replace(request, settings=replace(request.settings, max_iter=max_iter))
        for request in requests
    }
    problems = {
        request: _OptimizationProblem(request, blocks.moments(request.subset))
        for request in dict.fromkeys(canonical_requests.values())
    }
    while unsolved := [
        problem for problem in problems.values() if not problem.is_solved
    ]:
        _log.info("scanning for %d of %d regressions", len(unsolved), len(problems))
        _run_iteration(blocks, unsolved)
    return {
        request: problems[canonical_requests[request]].fit_after(
            request.settings.max_iter
        )
        for request in requests
    }


def require_both_labels(blocks: PointBlocks, subset: Subset) -> None:
    """Raise `UntrainableDataError` unless the subset contains both classes."""
    if not blocks.has_both_labels(subset):
        moments = blocks.moments(subset)
        negatives, positives = (
            (moments.negatives, moments.positives) if moments else (0, 0)
        )
        raise UntrainableDataError(
            "logistic regression needs both labels, but the training records hold"
            f" {negatives} normal and {positives} anomalous ones"
        )


class _OptimizationProblem:
    """Wraps one request's optimizer, converting to and from the standardized space used by scans."""

    def __init__(self, request: FitRequest, moments: Moments):
        self.request = request
        self.scaling = Scaling.of(moments, request.features)
        self._count = moments.count
        settings = request.settings
        n_features = len(self.scaling.features)
        if settings.fit_intercept:
            self._to_standard = np.eye(n_features + 1)
            trainable = slice(None)
        else:
            # The standardized intercept is constrained to cancel out the mean centring.
            centring = self.scaling.mean / self.scaling.spread
            self._to_standard = np.vstack([centring, np.eye(n_features)])
            trainable = slice(1, None)
        initial_model = request.start or LogisticModel(
            math.log(moments.positives / moments.negatives)
        )
        penalty = np.r_[0.0, np.full(n_features, settings.reg_param)][trainable]
        self._search = NewtonSearch(
            self.scaling.coefficients(initial_model)[trainable],
            l1=settings.elastic_net * penalty,
            l2=(1 - settings.elastic_net) * penalty,
            max_iter=settings.max_iter,
        )
        if not initial_model.terms:
            self.observe(
                _intercept_only_loss(moments, self.scaling, log_odds=self.trial[0])
            )

    @property
    def is_solved(self) -> bool:
        """Whether the optimizer has converged or reached `max_iter`."""
        return self._search.trial is None

    @property
    def trial(self) -> np.ndarray:
        """The coefficients to evaluate next."""
        return self._to_standard @ self._search.trial

    def observe(self, total_loss: LossTerms) -> None:
        """Update the optimizer with the loss at `trial`, summed over the points."""
        self._search.observe(total_loss.in_basis(self._to_standard) / self._count)

    def fit_after(self, max_iter: int) -> Fit:
        """Return the fit after at most `max_iter` iterations."""
        objectives = self._search.objectives[: max_iter + 1]
        coefficients = self._to_standard @ self._search.path[len(objectives) - 1]
        model = self.scaling.model(coefficients, self.request.features)
        if not self.request.settings.fit_intercept:
            model = replace(model, intercept=0.0)
        return Fit(model, tuple(objectives), self._count)


def _run_iteration(
    blocks: PointBlocks, problems: Sequence[_OptimizationProblem]
) -> None:
    """Run one iteration of each problem, batching those with the same subset and features."""
    groups = defaultdict(list)
    for problem in problems:
        groups[problem.request.subset, problem.request.features].append(problem)
    trial_groups = [
        TrialGroup(
            subset, group[0].scaling, np.array([problem.trial for problem in group])
        )
        for (subset, _), group in groups.items()
    ]
    for group, losses in zip(groups.values(), sum_losses(blocks, trial_groups)):
        for problem, loss in zip(group, losses):
            problem.observe(loss)


def _intercept_only_loss(
    moments: Moments, scaling: Scaling, log_odds: float
) -> LossTerms:
    """Compute the loss terms of an intercept-only model from the moments, without a scan."""
    prob = 1 / (1 + math.exp(-log_odds))
    loss = -moments.positives * math.log(prob) - moments.negatives * math.log1p(-prob)
    stddev = scaling.spread / moments.unit[scaling.features]
    label_scatter = moments.scatter[scaling.features, -1] / stddev
    gradient = np.r_[moments.count * prob - moments.positives, -label_scatter]
    gram_matrix = np.zeros((len(gradient), len(gradient)))
    gram_matrix[0, 0] = moments.count
    gram_matrix[1:, 1:] = moments.scatter[np.ix_(scaling.features, scaling.features)]
    gram_matrix[1:, 1:] /= np.outer(stddev, stddev)
    return LossTerms(loss, gradient, prob * (1 - prob) * gram_matrix)
