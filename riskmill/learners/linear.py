"""Logistic regression and linear-model fitting routines shared with the SVM."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from riskmill.functions.arrays import expit
from riskmill.functions.newton import (
    NewtonSolver,
    LossExpansion,
    minimise,
    init_weights,
)
from riskmill.functions.scalar import number, sigmoid
from riskmill.learners.base import Learner, Model, Trial
from riskmill.learners.blocks import Block, Sums
from riskmill.learners.training_set import Subset, TrainingSet

# Rows with lower curvature are omitted from the Hessian. This affects the steps, not the optimum.
NEGLIGIBLE_CURVATURE = 1e-9


class Loss(NamedTuple):
    """Softplus loss summed over a subset: class weight * softness * ln(1 + exp(v / softness)).

    The margin violation v is ``target_margin`` minus the row's margin signed by its label.
    The defaults give log loss. A target of 1 approaches hinge loss as ``softness`` goes to 0.
    ``embed`` is an optional feature map applied before the linear model. If ``basis`` is set,
    the weights apply to the linear combinations of mapped features defined by its columns.
    """

    subset: Subset
    embed: Callable[[np.ndarray], np.ndarray] | None = None
    basis: np.ndarray | None = None
    target_margin: float = 0.0
    softness: float = 1.0
    class_weights: tuple[float, float] = (1.0, 1.0)

    def expand(
        self, block: Block, design: np.ndarray, weights: np.ndarray
    ) -> LossExpansion:
        """Compute the loss, gradient and Hessian over the subset's rows in a block.

        ``design`` is the transposed design matrix: one row per term, then a row of ones for the
        intercept. It covers the whole block so that all subsets can share it.
        """
        row_idx = np.flatnonzero(self.subset.mask(block))
        num_weights = len(weights)
        if not len(row_idx):
            return LossExpansion(
                0.0, np.zeros(num_weights), np.zeros((num_weights, num_weights))
            )
        basis = self._basis_with_intercept(len(design))
        labels = block["label"][row_idx]
        signs = 2.0 * labels - 1
        sample_weights = np.take(self.class_weights, labels)
        violation = self.target_margin - signs * (basis @ weights @ design)[row_idx]
        hinge = np.maximum(violation, 0)
        slope = expit(violation / self.softness)
        smoothing = self.softness * np.log1p(np.exp(-np.abs(violation) / self.softness))
        curvature = sample_weights * slope * (1 - slope) / self.softness
        hessian_mask = curvature > NEGLIGIBLE_CURVATURE
        scaled_design = design.T.take(row_idx[hessian_mask], axis=0).T
        scaled_design *= np.sqrt(curvature[hessian_mask])
        margin_gradients = np.zeros(design.shape[1])
        margin_gradients[row_idx] = -(sample_weights * slope * signs)
        return LossExpansion(
            loss=sample_weights @ (hinge + smoothing),
            gradient=design @ margin_gradients @ basis,
            hessian=basis.T @ (scaled_design @ scaled_design.T) @ basis,
            slack=sample_weights @ (hinge - slope * violation),
        )

    def _basis_with_intercept(self, num_terms: int) -> np.ndarray:
        if self.basis is None:
            return np.eye(num_terms)
        basis = np.pad(self.basis, (0, 1))
        basis[-1, -1] = 1
        return basis


def minimise_losses(
    training: TrainingSet,
    losses: Sequence[Loss],
    solvers: Sequence[NewtonSolver],
    **options: float,
) -> None:
    """Minimise each loss with its solver. All solvers share each pass over the data."""

    def evaluate_losses(
        weights_by_id: dict[int, np.ndarray],
    ) -> dict[int, LossExpansion]:
        def evaluate_block(block: Block) -> Sums:
            @cache
            def build_design_matrix(embed: Callable | None) -> np.ndarray:
                terms = embed(block["features"]) if embed else block["features"]
                terms = terms.reshape(len(terms), -1)
                # Use row-major order so that selecting rows copies contiguous memory.
                matrix = np.empty((len(terms), terms.shape[1] + 1))
                matrix[:, :-1], matrix[:, -1] = terms, 1
                return matrix.T

            sums = []
            for loss_id, weights in weights_by_id.items():
                sums += losses[loss_id].expand(
                    block, build_design_matrix(losses[loss_id].embed), weights
                )
            return sums

        totals = training.blocks.total(evaluate_block)
        stride = len(LossExpansion._fields)
        return {
            loss_id: LossExpansion(*totals[i * stride : (i + 1) * stride])
            for i, loss_id in enumerate(weights_by_id)
        }

    minimise(dict(enumerate(solvers)), evaluate_losses, **options)


def linear_sql(weights: Sequence[float], intercept: float) -> str:
    """Return a SQL expression for the intercept plus the weighted sum of ``features``."""
    terms = (f"{number(w)} * features[{i}]" for i, w in enumerate(weights) if w)
    return " + ".join([number(intercept), *terms])


@dataclass(frozen=True, eq=False)
class LogisticModel(Model):
    """A logistic regression model. Fitting also records the final objective and summed log loss."""

    weights: np.ndarray
    intercept: float
    objective: float | None = None
    summed_loss: float | None = None

    def probability(self, features: np.ndarray) -> np.ndarray:
        return expit(features @ self.weights + self.intercept)

    def sql(self) -> str:
        return sigmoid(linear_sql(self.weights, self.intercept))


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression that minimises summed log loss plus a penalty divided by ``c_value``.

    The ``l2`` penalty is half the sum of squared weights; ``l1`` is the sum of absolute weights.
    """

    c_value: float = 1.0
    penalty: str = "l2"

    @classmethod
    def fit_many(
        cls, training: TrainingSet, trials: Sequence[Trial]
    ) -> list[LogisticModel]:
        event_rate = training.positives / max(training.size, 1)
        initial_weights = init_weights(len(training.feature_names), event_rate)
        solvers = [learner.descent_from(initial_weights) for learner, _ in trials]
        minimise_losses(training, [Loss(subset) for _, subset in trials], solvers)
        return [
            LogisticModel(
                weights=solver.weights[:-1],
                intercept=float(solver.weights[-1]),
                objective=float(solver.objective),
                summed_loss=float(solver.objective - solver.penalty(solver.weights)),
            )
            for solver in solvers
        ]

    def descent_from(self, initial_weights: np.ndarray) -> NewtonSolver:
        """Create a Newton solver with this learner's regularisation."""
        penalty_arg = {"l2": "ridge", "l1": "lasso"}[self.penalty]
        return NewtonSolver(initial_weights, **{penalty_arg: 1 / self.c_value})
