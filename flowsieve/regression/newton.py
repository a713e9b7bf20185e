"""An optimizer that computes the next trial coefficients from the loss terms summed by a scan.

Implements the proximal Newton method (Lee, Sun and Saunders, 2014). It needs about six scans where
quasi-Newton methods need forty, and only operates on matrices of at most 42 x 42.
"""

from dataclasses import dataclass

import numpy as np

# The optimizer has converged when a full step's predicted objective decrease is below this.
TOLERANCE = 1e-10

_SUFFICIENT_DECREASE = 1e-4

# Added to the Hessian's diagonal so that duplicate features do not make it singular. The relative
# term only needs to exceed rounding error; a larger one slows convergence on features far from 0.
_ABSOLUTE_DAMPING = 1e-10
_RELATIVE_DAMPING = 1e-14


@dataclass(frozen=True)
class LossTerms:
    """The value, gradient and Hessian of a smooth loss at one point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def __add__(self, other: "LossTerms") -> "LossTerms":
        return LossTerms(
            self.value + other.value,
            self.gradient + other.gradient,
            self.hessian + other.hessian,
        )

    def __truediv__(self, count: int) -> "LossTerms":
        return LossTerms(
            self.value / count, self.gradient / count, self.hessian / count
        )

    def in_basis(self, basis: np.ndarray) -> "LossTerms":
        """Return the terms with respect to x, where the current coordinates are `basis @ x`."""
        return LossTerms(
            self.value, self.gradient @ basis, basis.T @ self.hessian @ basis
        )

    def extrapolated(self, step: np.ndarray) -> "LossTerms":
        """Return the second-order Taylor approximation of the terms after `step`."""
        gradient_delta = self.hessian @ step
        value = self.value + (self.gradient + gradient_delta / 2) @ step
        return LossTerms(value, self.gradient + gradient_delta, self.hessian)


class NewtonSearch:
    """Minimises loss(x) + sum(l1 * |x|) + sum(l2 * x^2) / 2, one loss evaluation at a time.

    The caller evaluates the loss at `trial` and passes it to `observe`, until `trial` is None.
    This lets many optimizers share one scan. `path` and `objectives` record the initial point
    and every accepted iterate; the objective values are non-increasing.
    """

    def __init__(
        self, start: np.ndarray, l1: np.ndarray, l2: np.ndarray, max_iter: int
    ):
        self.trial: np.ndarray | None = start
        self.path: list[np.ndarray] = []
        self.objectives: list[float] = []
        self._l1 = l1
        self._l2 = l2
        self._max_iter = max_iter
        self._promised = 0.0

    def observe(self, loss: LossTerms) -> None:
        """Accept the trial and compute the next Newton step, or backtrack by halving the step."""
        trial = self.trial
        objective = float(
            loss.value + self._l1 @ np.abs(trial) + self._l2 @ trial**2 / 2
        )
        min_decrease = _SUFFICIENT_DECREASE * self._promised
        if not self.path or objective <= self.objectives[-1] - min_decrease:
            self.path.append(trial)
            self.objectives.append(objective)
            self.trial, self._promised = self._full_step(trial, loss)
        else:
            self.trial, self._promised = (self.path[-1] + trial) / 2, self._promised / 2
        if not self._promised > TOLERANCE or len(self.path) > self._max_iter:
            self.trial = None

    def _full_step(self, x: np.ndarray, loss: LossTerms) -> tuple[np.ndarray, float]:
        gradient = loss.gradient + self._l2 * x
        damping = _ABSOLUTE_DAMPING + _RELATIVE_DAMPING * np.diag(loss.hessian)
        hessian = loss.hessian + np.diag(self._l2 + damping)
        x_new = minimize_quadratic(hessian, hessian @ x - gradient, self._l1, x)
        predicted_decrease = gradient @ (x - x_new) + self._l1 @ (
            np.abs(x) - np.abs(x_new)
        )
        return x_new, predicted_decrease


def minimize_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the x minimising x @ hessian @ x / 2 - linear_term @ x + l1 @ |x|, with exact zeros.

    Uses an active-set method. With the signs of x fixed, the problem is a linear system.
    Coordinates enter or leave the active set one at a time until the signs match the solution.
    """
    x, signs = start.copy(), np.sign(start)
    for _ in range(20 * len(x)):
        active = (signs != 0) | (l1 == 0)
        x_new = np.zeros_like(x)
        x_new[active] = np.linalg.solve(
            hessian[active][:, active], (linear_term - l1 * signs)[active]
        )
        sign_changes = np.flatnonzero((l1 > 0) & (x_new * signs < 0))
        if len(sign_changes):
            step_sizes = x[sign_changes] / (x[sign_changes] - x_new[sign_changes])
            x += step_sizes.min() * (x_new - x)
            leaving_idx = sign_changes[step_sizes.argmin()]
            x[leaving_idx] = signs[leaving_idx] = 0.0
            continue
        x = x_new
        residual = np.where(active, 0.0, linear_term - hessian @ x)
        entering_idx = np.argmax(np.abs(residual) - l1)
        if abs(residual[entering_idx]) <= l1[entering_idx] * (1 + 1e-12):
            break
        signs[entering_idx] = np.sign(residual[entering_idx])
    return x
