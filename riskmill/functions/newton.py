"""Damped Newton solver for multiple regularised problems that share each pass over the data.

Spark aggregates each problem's loss, gradient and Hessian; only those small aggregates are handled
here. Converging to ten digits takes about six passes, where quasi-Newton solvers need dozens.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_PASSES = 100
MAX_SWEEPS = 10_000


class NotConvergedError(ArithmeticError):
    """Raised when a fit does not converge within the iteration limit."""


class LossExpansion(NamedTuple):
    """The total loss, gradient and Hessian at given weights, excluding the penalty.

    ``slack`` bounds the approximation error at the optimum when the loss is a smoothed surrogate.
    """

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    slack: float = 0.0


@dataclass
class NewtonSolver:
    """Solver state for one problem. The last weight is the intercept and is not penalised."""

    weights: np.ndarray
    ridge: float = 0.0
    lasso: float = 0.0
    objective: float = np.inf
    slack: float = 0.0
    accepted: np.ndarray | None = None

    def penalty(self, weights: np.ndarray) -> float:
        """Return the sum of the ridge and lasso penalties."""
        coeffs = weights[:-1]
        return self.ridge * coeffs @ coeffs / 2 + self.lasso * np.abs(coeffs).sum()

    def advance(self, expansion: LossExpansion, tolerance: float) -> bool:
        """Take a Newton step, or backtrack halfway if the objective increased.

        Return True once converged.
        """
        objective = expansion.loss + self.penalty(self.weights)
        if objective > self.objective * (1 + 1e-13):
            self.weights = (self.weights + self.accepted) / 2
            return False
        self.accepted, self.objective, self.slack = (
            self.weights,
            objective,
            expansion.slack,
        )
        self.weights = self._newton_target(expansion)
        step = self.weights - self.accepted
        loss_delta = step @ (expansion.gradient + expansion.hessian @ step / 2)
        predicted_objective = expansion.loss + loss_delta + self.penalty(self.weights)
        converged = objective - predicted_objective <= tolerance * max(objective, 1)
        if converged:
            self.objective = predicted_objective
        return converged

    def _newton_target(self, expansion: LossExpansion) -> np.ndarray:
        penalty_mask = np.append(np.ones(len(self.weights) - 1), 0)
        # Slight damping keeps the system solvable with constant or duplicate features, without
        # changing the optimum.
        hessian = expansion.hessian + np.diag(
            1e-10 * (1 + expansion.hessian.diagonal())
        )
        ridge_hessian = hessian + np.diag(self.ridge * penalty_mask)
        rhs = hessian @ self.weights - expansion.gradient
        if self.lasso:
            return _solve_lasso(
                ridge_hessian, rhs, self.lasso * penalty_mask, self.weights.copy()
            )
        return np.linalg.solve(ridge_hessian, rhs)


def init_weights(num_features: int, event_rate: float) -> np.ndarray:
    """Initialise log-loss weights: zero coefficients and an intercept matching the event rate."""
    intercept = np.log(event_rate / (1 - event_rate)) if 0 < event_rate < 1 else 0.0
    return np.append(np.zeros(num_features), intercept)


def minimise[Key](
    solvers: Mapping[Key, NewtonSolver],
    evaluate_loss: Callable[[dict[Key, np.ndarray]], Mapping[Key, LossExpansion]],
    tolerance: float = 1e-10,
) -> None:
    """Run all solvers to convergence, calling ``evaluate_loss`` once per pass for active ones."""
    active = dict(solvers)
    for _ in range(MAX_PASSES):
        if active:
            expansions = evaluate_loss(
                {key: solver.weights for key, solver in active.items()}
            )
            active = {
                k: s
                for k, s in active.items()
                if not s.advance(expansions[k], tolerance)
            }
    if active:
        raise NotConvergedError(
            f"Fits {list(active)} did not converge in {MAX_PASSES} passes."
        )


def _solve_lasso(
    hessian: np.ndarray, rhs: np.ndarray, l1: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Minimise x'Hx/2 - rhs'x + l1'|x|.

    Run coordinate descent until the signs are correct, then solve exactly on the active set.
    """
    for _ in range(MAX_SWEEPS):
        for i, row in enumerate(hessian):
            partial_residual = rhs[i] - row @ x + row[i] * x[i]
            x[i] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - l1[i], 0)
                / row[i]
            )
        active, exact = x != 0, np.zeros_like(x)
        exact[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (rhs - l1 * np.sign(x))[active]
        )
        for candidate in (exact, x):
            residual = rhs - hessian @ candidate
            kkt_violation = np.where(
                candidate != 0,
                abs(residual - l1 * np.sign(candidate)),
                abs(residual) - l1,
            )
            if kkt_violation.max() <= 1e-10 * max(np.abs(rhs).max(), 1):
                return candidate
    raise NotConvergedError(f"A lasso step did not converge in {MAX_SWEEPS} sweeps.")
