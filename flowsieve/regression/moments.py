"""Means and covariances of labelled points, and the feature standardization derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from flowsieve.regression.model import LogisticModel

# Values with a binary exponent within +/- this limit can be squared and summed without rescaling.
_MAX_UNSCALED_EXPONENT = 300


@dataclass(frozen=True)
class Moments:
    """The `mean` and `scatter` matrix (centred sums of products) of the features, then the label.

    In `scatter`, each feature is divided by its scale factor, `unit`. This is 1, or a power of two
    near the feature's largest magnitude if squaring would overflow or underflow a double.
    """

    count: int
    positives: int
    mean: np.ndarray
    scatter: np.ndarray
    unit: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the moments of one or more points. `features` has one row per feature."""
        values = np.vstack([features, labels])
        _, exponents = np.frexp(
            np.abs(values).max(axis=1, initial=np.finfo(float).tiny)
        )
        scale = np.where(
            np.abs(exponents) > _MAX_UNSCALED_EXPONENT, np.ldexp(0.5, exponents), 1.0
        )
        values /= scale[:, None]
        # Shift by the first point so that a constant feature has a scatter of exactly 0.
        shift = values[:, 0].copy()
        values -= shift[:, None]
        shifted_mean = values.mean(axis=1)
        values -= shifted_mean[:, None]
        mean = (shift + shifted_mean) * scale
        return cls(len(labels), int(labels.sum()), mean, values @ values.T, scale)

    @classmethod
    def from_numbers(cls, values: np.ndarray) -> Self:
        """Deserialize moments from an array produced by `to_numbers`."""
        count, positives, n_dims = map(int, values[:3])
        mean, scale, scatter = np.split(values[3:], [n_dims, 2 * n_dims])
        return cls(count, positives, mean, scatter.reshape(n_dims, n_dims), scale)

    def to_numbers(self) -> np.ndarray:
        """Serialize all fields to a flat array that can be stored in a DataFrame column."""
        header = self.count, self.positives, len(self.mean)
        return np.r_[header, self.mean, self.unit, self.scatter.ravel()]

    @property
    def negatives(self) -> int:
        """The number of points with label 0."""
        return self.count - self.positives

    @property
    def correlations(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN where either variable is constant."""
        norms = np.sqrt(np.diag(self.scatter))
        norms = np.where(norms > 0, norms, np.nan)
        return np.clip(self.scatter / np.outer(norms, norms), -1, 1)

    def of_margin(self, model: LogisticModel) -> tuple[float, float]:
        """Return the mean and standard deviation of a model's log-odds, excluding the intercept."""
        weights = np.zeros(len(self.mean))
        weights[list(model.features)] = model.weights
        sum_of_squares = (weights * self.unit) @ self.scatter @ (weights * self.unit)
        return weights @ self.mean, np.sqrt(max(sum_of_squares, 0) / self.count)

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        scale = np.maximum(self.unit, other.unit)
        delta = other.mean / scale - self.mean / scale
        within = sum(
            m.scatter * np.outer(m.unit / scale, m.unit / scale) for m in (self, other)
        )
        between = np.outer(delta, delta) * (self.count * other.count / count)
        mean = (self.mean / scale + delta * (other.count / count)) * scale
        return Moments(
            count, self.positives + other.positives, mean, within + between, scale
        )


@dataclass(frozen=True)
class Scaling:
    """Z-score standardization with a leading intercept term. `spread` is the standard deviation."""

    features: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, moments: Moments, features: Sequence[int]) -> Self:
        """Build the scaling for `features`, dropping constant ones, which cannot get a weight."""
        stddev = (
            np.sqrt(np.diag(moments.scatter) / max(moments.count - 1, 1)) * moments.unit
        )
        non_constant = np.array(
            [f for f in features if 0 < stddev[f] < np.inf], dtype=int
        )
        return cls(non_constant, moments.mean[non_constant], stddev[non_constant])

    def standardize(self, features: np.ndarray) -> np.ndarray:
        """Standardize a matrix with one row per raw feature, and prepend a row of ones."""
        standardized = features[np.r_[0, self.features]]
        standardized[0] = 1
        standardized[1:] -= self.mean[:, None]
        standardized[1:] *= 1 / self.spread[:, None]
        return standardized

    def model(self, coefficients: np.ndarray, features: Sequence[int]) -> LogisticModel:
        """Convert standardized coefficients to an equivalent raw-scale model over `features`."""
        weights = coefficients[1:] / self.spread
        intercept = float(coefficients[0] - weights @ self.mean)
        nonzero = {
            f: weight for f, weight in zip(self.features, weights.tolist()) if weight
        }
        return LogisticModel(
            intercept, tuple(features), tuple(nonzero.get(f, 0.0) for f in features)
        )

    def coefficients(self, model: LogisticModel) -> np.ndarray:
        """Convert a raw-scale model to standardized coefficients; the inverse of `model`."""
        terms = dict(model.terms)
        weights = np.array([terms.get(feature, 0.0) for feature in self.features])
        return np.r_[model.intercept + weights @ self.mean, weights * self.spread]
