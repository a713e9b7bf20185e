"""Train a ridge logistic model incrementally, without storing or re-reading earlier batches.

Each processed batch's loss is retained as a quadratic approximation around the resulting model.
A new batch is fitted against its own exact loss plus those approximations, so the model stays
close to a full refit while the state has a fixed size.
"""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from flowsieve.layout import ALL_FEATURES, N_FEATURES
from flowsieve.regression.blocks import ALL_POINTS, cache_point_blocks
from flowsieve.regression.loss import TrialGroup, sum_losses
from flowsieve.regression.model import TUNED_SETTINGS, LogisticModel
from flowsieve.regression.moments import Moments, Scaling
from flowsieve.regression.newton import LossTerms, NewtonSearch


@dataclass(frozen=True)
class LearnerState:
    """The state carried between batches.

    `loss` is the cumulative loss of all points seen so far, evaluated at `coefficients`. Both are
    in the standardized space defined by the `moments` of those points.
    """

    moments: Moments
    coefficients: np.ndarray
    loss: LossTerms

    @classmethod
    def untaught(cls) -> Self:
        """Return the initial state, with no points seen and all weights 0."""
        n_dims = N_FEATURES + 1
        empty_moments = Moments(
            0, 0, np.zeros(n_dims), np.zeros((n_dims, n_dims)), np.zeros(n_dims)
        )
        return cls(
            empty_moments, np.zeros(1), LossTerms(0.0, np.zeros(1), np.zeros((1, 1)))
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a state produced by `to_json`."""

        def decode_arrays(fields: dict) -> dict:
            return {
                k: np.array(v) if isinstance(v, list) else v for k, v in fields.items()
            }

        state = json.loads(text, object_hook=decode_arrays)
        return cls(
            Moments(**state["moments"]),
            state["coefficients"],
            LossTerms(**state["loss"]),
        )

    def to_json(self) -> str:
        """Serialize the state to JSON without loss of precision."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @property
    def n_points(self) -> int:
        """The number of training points seen so far."""
        return self.moments.count

    @property
    def scaling(self) -> Scaling:
        """The standardization used by `coefficients` and `loss`."""
        return Scaling.of(self.moments, ALL_FEATURES)

    @property
    def model(self) -> LogisticModel:
        """The current model, on raw features."""
        return self.scaling.model(self.coefficients, ALL_FEATURES)


def update_learner(
    learner: LearnerState,
    points: DataFrame,
    reg_param: float = TUNED_SETTINGS.reg_param,
) -> LearnerState:
    """Return the state after training on a labelled batch, which may be empty or single-class."""
    with cache_point_blocks(points) as blocks:
        batch_moments = blocks.moments(ALL_POINTS)
        if batch_moments is None:
            return learner
        moments = learner.moments + batch_moments
        scaling = Scaling.of(moments, ALL_FEATURES)
        warm_start = scaling.coefficients(learner.model)
        prior_loss = learner.loss.in_basis(
            _change_of_basis_matrix(scaling, learner.scaling)
        )

        # An intercept penalty that decays with the count keeps it finite on single-class data.
        l2 = np.r_[1 / moments.count, np.full(len(scaling.features), reg_param)]
        optimizer = NewtonSearch(
            warm_start, np.zeros_like(l2), l2, TUNED_SETTINGS.max_iter
        )
        while (trial := optimizer.trial) is not None:
            [[batch_loss]] = sum_losses(
                blocks, [TrialGroup(ALL_POINTS, scaling, trial[None])]
            )
            loss = batch_loss + prior_loss.extrapolated(trial - warm_start)
            optimizer.observe(loss / moments.count)
            if optimizer.path[-1] is trial:
                learner = LearnerState(moments, trial, loss)
    return learner


def _change_of_basis_matrix(source: Scaling, target: Scaling) -> np.ndarray:
    """Return the matrix that converts coefficients from the `source` to the `target` scaling."""
    unit_vectors = np.eye(len(source.features) + 1)
    return np.column_stack(
        [target.coefficients(source.model(u, ALL_FEATURES)) for u in unit_vectors]
    )
