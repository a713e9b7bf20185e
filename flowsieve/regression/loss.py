"""Aggregate the log loss, gradient and Hessian of any number of models in a single scan.

The Hessians dominate the cost. During tuning, the pairwise feature products they are built from
are shared across models, folds and seeds, and points where a feature is zero are skipped.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from flowsieve.regression.blocks import Block, Partials, PointBlocks, Subset
from flowsieve.regression.moments import Scaling
from flowsieve.regression.newton import LossTerms

# With fewer models per subset than this, sharing feature products costs more than it saves.
MIN_BATCHED_TRIALS = 3

# A feature with a mean within this many standard deviations of 0 can be centred after aggregation.
_MAX_MEAN_STDDEV_RATIO = 16

# A feature whose standard deviation is within this factor of 1 can be scaled after aggregation.
_MAX_UNSCALED_STDDEV = 2.0**64

# Above this fraction of nonzero values, skipping a feature's zeros is not worth the overhead.
_DENSITY_THRESHOLD = 0.45


@dataclass(frozen=True)
class TrialGroup:
    """Models to evaluate on one subset with the same scaling, one per row of `coefficients`."""

    subset: Subset
    scaling: Scaling
    coefficients: np.ndarray


def sum_losses(
    blocks: PointBlocks, groups: Sequence[TrialGroup]
) -> list[list[LossTerms]]:
    """Sum each trial's loss terms over its group's subset, which must not be empty."""
    unbatched, batchable = {}, defaultdict(dict)
    for group_idx, group in enumerate(groups):
        if len(group.coefficients) < MIN_BATCHED_TRIALS:
            unbatched[group_idx] = group
        else:
            batchable[_find_ill_scaled_features(group.scaling)][group_idx] = group
    batches = [
        _TrialBatch(batch_groups, ill_scaled)
        for ill_scaled, batch_groups in batchable.items()
    ]

    def compute_block_losses(block: Block) -> Partials:
        for group_idx, group in unbatched.items():
            features, labels = block.select(group.subset)
            if len(labels):
                standardized = group.scaling.standardize(features)
                yield (group_idx,), _block_sums(
                    standardized, labels, group.coefficients
                ).ravel()
        for batch in batches:
            yield from batch.measure(block)

    sums = blocks.aggregate(compute_block_losses)
    losses = {
        i: _unpack_loss_terms(sums[(i,)], *group.coefficients.shape)
        for i, group in unbatched.items()
    }
    for batch in batches:
        losses |= batch.loss_terms(sums[batch.key])
    return [losses[group_idx] for group_idx in range(len(groups))]


def _find_ill_scaled_features(scaling: Scaling) -> tuple[tuple[int, float, float], ...]:
    """Return (feature, mean, stddev) for features whose raw products lose precision or overflow."""
    return tuple(
        (feature, mean, stddev)
        for feature, mean, stddev in zip(scaling.features, scaling.mean, scaling.spread)
        if not max(abs(mean) / _MAX_MEAN_STDDEV_RATIO, 1 / _MAX_UNSCALED_STDDEV)
        <= stddev
        <= _MAX_UNSCALED_STDDEV
    )


class _TrialBatch:
    """Trial groups aggregated together on raw features; only `ill_scaled` ones are standardized."""

    def __init__(
        self,
        groups: Mapping[int, TrialGroup],
        ill_scaled: Sequence[tuple[int, float, float]],
    ):
        self.key = (min(groups),)
        features = np.unique(
            np.concatenate([group.scaling.features for group in groups.values()])
        )
        offset = np.zeros(len(features))
        scale = np.ones(len(features))
        for feature, mean, stddev in ill_scaled:
            offset[features == feature], scale[features == feature] = mean, stddev
        self._shared = Scaling(features, offset, scale)
        self._groups = groups
        self._coefficients = [
            group.coefficients @ self._basis(group).T for group in groups.values()
        ]

    def measure(self, block: Block) -> Partials:
        """Yield a block's partial sums, one column per trial: loss, gradient, flattened Hessian."""
        # Values beyond the limit always have zero weight, but their products must stay finite.
        limit = _MAX_UNSCALED_STDDEV**2
        features = self._shared.standardize(block.features).clip(-limit, limit)
        features *= _label_signs(block.labels)
        points = np.ascontiguousarray(features.T)
        n_coefs = len(features)
        end_offsets = np.cumsum(
            [len(coefficients) for coefficients in self._coefficients]
        )
        sums = np.empty((1 + n_coefs + n_coefs**2, end_offsets[-1]))
        hessian_weights = np.zeros((len(points), end_offsets[-1]))
        for group, coefficients, end in zip(
            self._groups.values(), self._coefficients, end_offsets
        ):
            rows = np.flatnonzero(block.holds(group.subset))
            group_points = points.take(rows, axis=0)
            columns = slice(end - len(coefficients), end)
            losses, derivatives, odds, max_prob = _softplus(
                coefficients @ group_points.T
            )
            sums[0, columns], sums[1 : 1 + n_coefs, columns] = (
                losses,
                (derivatives @ group_points).T,
            )
            hessian_weights[rows, columns] = (odds * max_prob * max_prob).T
        _sum_weighted_products(
            features,
            hessian_weights,
            out=sums[1 + n_coefs :].reshape(n_coefs, n_coefs, -1),
        )
        yield self.key, sums.ravel()

    def loss_terms(self, sums: np.ndarray) -> dict[int, list[LossTerms]]:
        """Unpack the sums from `measure` into loss terms per group, in each group's own basis."""
        n_trials = sum(map(len, self._coefficients))
        n_coefs = 1 + len(self._shared.features)
        terms = iter(
            _unpack_loss_terms(sums.reshape(-1, n_trials).T.copy(), n_trials, n_coefs)
        )
        bases = {
            group_idx: self._basis(group) for group_idx, group in self._groups.items()
        }
        return {
            group_idx: [
                next(terms).in_basis(bases[group_idx]) for _ in group.coefficients
            ]
            for group_idx, group in self._groups.items()
        }

    def _basis(self, group: TrialGroup) -> np.ndarray:
        """Return the change-of-basis matrix from a group's coefficients to the shared basis."""
        scaling, shared = group.scaling, self._shared
        indices = np.searchsorted(shared.features, scaling.features)
        basis = np.zeros((1 + len(shared.features), 1 + len(indices)))
        basis[0] = np.r_[1, (shared.mean[indices] - scaling.mean) / scaling.spread]
        basis[1 + indices, 1 + np.arange(len(indices))] = (
            shared.spread[indices] / scaling.spread
        )
        return basis


def _sum_weighted_products(
    features: np.ndarray, weights: np.ndarray, out: np.ndarray
) -> None:
    """Write to `out` a weighted Gram matrix of the rows of `features` per column of `weights`."""
    is_nonzero = features != 0
    n_nonzero = is_nonzero.sum(axis=1)
    order = np.argsort(n_nonzero, kind="stable")
    sorted_features = features[order]
    n_sparse = (n_nonzero <= _DENSITY_THRESHOLD * len(weights)).sum()
    # For pairs with a sparse feature, sum only over the points where the sparser one is nonzero.
    for rank, sparse_idx in enumerate(order[:n_sparse]):
        rows = np.flatnonzero(is_nonzero[sparse_idx])
        other_idx = order[rank:]
        factors = sorted_features[rank:].take(rows, axis=1)
        out[sparse_idx, other_idx] = out[other_idx, sparse_idx] = (
            factors * factors[0] @ weights.take(rows, axis=0)
        )
    i, j = (order[n_sparse + ranks] for ranks in np.triu_indices(len(order) - n_sparse))
    out[i, j] = out[j, i] = features[i] * features[j] @ weights


def _block_sums(
    standardized: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return a block's partial sums, one row per trial: loss, gradient, flattened Hessian."""
    signs = _label_signs(labels)
    losses, derivatives, odds, max_prob = _softplus(coefficients @ standardized * signs)
    hessians = []
    for sqrt_weights in np.sqrt(odds) * max_prob:
        weighted = standardized * sqrt_weights
        hessians.append((weighted @ weighted.T).ravel())
    return np.column_stack([losses, (derivatives * signs) @ standardized.T, hessians])


def _label_signs(labels: np.ndarray) -> np.ndarray:
    """Return -1 for label 1 and +1 for label 0, so the loss is log(1 + e^(sign * margin))."""
    return np.where(labels, -1.0, 1.0)


def _softplus(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the softplus loss summed per row, followed by three element-wise arrays.

    These are the derivative, the odds of the less likely class and the larger class probability.
    """
    odds = np.exp(-np.abs(margins))
    max_prob = 1 / (1 + odds)
    losses = np.maximum(margins, 0).sum(axis=1) - np.log(max_prob).sum(axis=1)
    return losses, np.maximum(odds, margins > 0) * max_prob, odds, max_prob


def _unpack_loss_terms(
    sums: np.ndarray, n_trials: int, n_coefs: int
) -> list[LossTerms]:
    losses, gradients, hessians = np.split(
        sums.reshape(n_trials, -1), [1, 1 + n_coefs], axis=1
    )
    return list(
        map(
            LossTerms, losses.ravel(), gradients, hessians.reshape(-1, n_coefs, n_coefs)
        )
    )
