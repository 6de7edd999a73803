"""Support-vector classification with a linear or RBF kernel, solved in the primal."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame

from riskmill.functions.newton import NewtonSolver, NotConvergedError
from riskmill.learners.base import Learner, Model, Trial
from riskmill.learners.linear import Loss, linear_sql, minimise_losses
from riskmill.learners.training_set import Subset, TrainingSet
from riskmill.operators.calibration import Platt
from riskmill.operators.frames import with_columns, with_column_from_features
from riskmill.operators.splitting import bottom_k_sample

SOFTNESS_STEPS = tuple(0.8 / 4**step for step in range(8))
MAX_DUALITY_GAP = 0.004


@dataclass(frozen=True, eq=False)
class RadialMap:
    """A feature map whose dot products approximate the RBF kernel, exp(-gamma * squared distance).

    Uses the Nystroem method (Williams and Seeger, 2001) to avoid building the full kernel matrix,
    which grows quadratically with the number of rows.
    """

    gamma: float
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def fit(
        cls, training: TrainingSet, gamma: float | None, num_landmarks: int
    ) -> "RadialMap":
        """Fit the map on randomly sampled landmarks. ``gamma`` defaults to 1 / total variance."""
        gamma = gamma or 1 / _total_variance(training)
        sample_df = bottom_k_sample(training.rows, "draw", num_landmarks, training.size)
        landmarks = np.array(
            [row.features for row in sample_df.select("features").collect()]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        nonzero = eigenvalues > 1e-8
        return cls(
            gamma, landmarks, eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self.similarities(features) @ self.whitening

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Compute the RBF kernel between each row and each landmark."""
        return _rbf_kernel(features, self.landmarks, self.gamma)


@dataclass(frozen=True, eq=False)
class SupportVectorModel(Model):
    """A fitted SVM with Platt-scaled probabilities. A positive margin predicts label 1."""

    weights: np.ndarray
    intercept: float
    radial: RadialMap | None = None
    platt: Platt = Platt(0.0, 1.0)

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Compute the decision function for each row of the feature matrix."""
        if not self.radial:
            return features @ self.weights + self.intercept
        landmark_weights = self.radial.whitening @ self.weights
        return self.radial.similarities(features) @ landmark_weights + self.intercept

    def probability(self, features: np.ndarray) -> np.ndarray:
        return self.platt(self.margin(features))

    def sql(self) -> str | None:
        if self.radial:
            return None
        return self.platt.sql(f"({linear_sql(self.weights, self.intercept)})")

    def score_with_margin(self, df: DataFrame) -> DataFrame:
        """Add the ``margin`` and ``probability`` columns."""
        if self.radial:
            df = with_column_from_features(df, "margin", "double", self.margin)
        else:
            df = with_columns(df, margin=linear_sql(self.weights, self.intercept))
        return with_columns(df, probability=self.platt.sql("margin"))


@dataclass(frozen=True)
class SupportVector(Learner):
    """An SVM that minimises ``c_value`` * class-balanced hinge loss + 0.5 * ||weights||^2.

    The hinge loss is smoothed so that Newton's method applies (Chapelle, 2007). Smoothing is
    reduced until the relative duality gap shows that the true objective is within
    ``MAX_DUALITY_GAP`` of its minimum. The RBF kernel is approximated from ``landmarks``
    randomly sampled rows.
    """

    c_value: float = 1.0
    kernel: str = "rbf"
    gamma: float | None = None
    landmarks: int = 200

    @classmethod
    def fit_many(
        cls, training: TrainingSet, trials: Sequence[Trial]
    ) -> list[SupportVectorModel]:
        learners, subsets = zip(*trials)
        map_builders = {
            "linear": lambda *_: None,
            "rbf": cache(partial(RadialMap.fit, training)),
        }
        radial_maps = [
            map_builders[svm.kernel](svm.gamma, svm.landmarks) for svm in learners
        ]
        losses = list(
            map(_balanced_hinge, subsets, training.class_sizes(subsets), radial_maps)
        )
        solvers = []
        for learner, radial in zip(learners, radial_maps):
            num_features = (
                radial.whitening.shape[1] if radial else len(training.feature_names)
            )
            solvers.append(
                NewtonSolver(np.zeros(num_features + 1), ridge=1 / learner.c_value)
            )
        _minimise_hinges(training, losses, solvers)
        models = [
            SupportVectorModel(solver.weights[:-1], float(solver.weights[-1]), radial)
            for solver, radial in zip(solvers, radial_maps)
        ]
        platt_solvers = [NewtonSolver(np.zeros(2), ridge=1.0) for _ in models]
        minimise_losses(
            training,
            [Loss(s, m.margin) for s, m in zip(subsets, models)],
            platt_solvers,
        )
        return [
            replace(model, platt=Platt(*reversed(solver.weights.tolist())))
            for model, solver in zip(models, platt_solvers)
        ]


def _balanced_hinge(
    subset: Subset, class_sizes: np.ndarray, radial: RadialMap | None
) -> Loss:
    class_weights = tuple(class_sizes.sum() / (2 * np.maximum(class_sizes, 1)))
    loss = Loss(subset, target_margin=1.0, class_weights=class_weights)
    return (
        loss._replace(embed=radial.similarities, basis=radial.whitening)
        if radial
        else loss
    )


def _minimise_hinges(
    training: TrainingSet, losses: list[Loss], solvers: list[NewtonSolver]
) -> None:
    unconverged = list(zip(losses, solvers))
    for softness in SOFTNESS_STEPS:
        for _, solver in unconverged:
            solver.objective = np.inf
        smoothed = [loss._replace(softness=softness) for loss, _ in unconverged]
        minimise_losses(
            training, smoothed, [solver for _, solver in unconverged], tolerance=1e-4
        )
        unconverged = [
            (loss, solver)
            for loss, solver in unconverged
            if solver.slack > MAX_DUALITY_GAP * max(solver.objective, 1)
        ]
    if unconverged:
        raise NotConvergedError("A support-vector fit did not close its duality gap.")


def _total_variance(training: TrainingSet) -> float:
    sums, sums_of_squares = training.blocks.total(
        lambda block: [
            block["features"].sum(axis=0),
            np.square(block["features"]).sum(axis=0),
        ]
    )
    variance = float(
        np.sum(sums_of_squares / training.size - (sums / training.size) ** 2)
    )
    return variance if variance > 0 else 1.0


def _rbf_kernel(
    features: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    exponents = features @ (2 * gamma * landmarks).T
    exponents -= gamma * np.square(features).sum(axis=1)[:, None]
    exponents -= gamma * np.square(landmarks).sum(axis=1)
    return np.exp(exponents, out=exponents)
