"""Gaussian naive Bayes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from riskmill.functions.arrays import expit
from riskmill.functions.scalar import number, sigmoid
from riskmill.learners.base import Learner, Model, Trial
from riskmill.learners.training_set import TrainingSet
from riskmill.operators.frames import explode_array, aggregate_by


@dataclass(frozen=True, eq=False)
class NaiveBayesModel(Model):
    """A fitted Gaussian naive Bayes model; ``means`` and ``variances`` have one row per class.

    Sums per-feature log-odds instead of computing densities, which could underflow.
    """

    prior_log_odds: float
    means: np.ndarray
    variances: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        quadratic_terms = np.square(features[:, None, :] - self.means) / (
            2 * self.variances
        )
        return expit(
            self._offset() + (quadratic_terms[:, 0] - quadratic_terms[:, 1]).sum(axis=1)
        )

    def sql(self) -> str:
        def build_quadratic_term(label: int, i: int) -> str:
            deviation = f"(features[{i}] - {number(self.means[label, i])})"
            return (
                f"{deviation} * {deviation} * {number(0.5 / self.variances[label, i])}"
            )

        terms = (
            f"({build_quadratic_term(0, i)} - {build_quadratic_term(1, i)})"
            for i in range(self.means.shape[1])
        )
        return sigmoid(" + ".join([number(self._offset()), *terms]))

    def _offset(self) -> float:
        return (
            self.prior_log_odds
            + np.log(self.variances[0] / self.variances[1]).sum() / 2
        )


@dataclass(frozen=True)
class NaiveBayes(Learner):
    """Gaussian naive Bayes learner that fits in a single aggregation.

    Adds ``smoothing`` times the largest feature variance to every variance.
    """

    smoothing: float = 1e-9

    @classmethod
    def fit_many(
        cls, training: TrainingSet, trials: Sequence[Trial]
    ) -> list[NaiveBayesModel]:
        subsets = list(dict.fromkeys(subset for _, subset in trials))
        conditions = ", ".join(subset.condition() for subset in subsets)
        membership_df = training.rows.selectExpr(
            "label",
            "features",
            f"posexplode(array({conditions})) AS (subset_no, inside)",
        )
        stats_df = aggregate_by(
            explode_array(
                membership_df.filter("inside"), "features", ["subset_no", "label"]
            ),
            ["subset_no", "label", "place"],
            size="count(*)",
            mean="avg(value)",
            variance="var_pop(value)",
        )
        moments = np.zeros((len(subsets), 3, 2, len(training.feature_names)))
        for subset_idx, label, feature_idx, *stats in stats_df.collect():
            moments[subset_idx, :, label, feature_idx] = stats
        return [
            learner.from_moments(*moments[subsets.index(subset)])
            for learner, subset in trials
        ]

    def from_moments(
        self, counts: np.ndarray, means: np.ndarray, variances: np.ndarray
    ) -> NaiveBayesModel:
        """Build a model from counts, means and population variances by class and feature."""
        priors = counts / np.maximum(counts.sum(axis=0), 1)
        between_class_variance = priors.prod(axis=0) * (means[1] - means[0]) ** 2
        total_variance = (priors * variances).sum(axis=0) + between_class_variance
        epsilon = self.smoothing * (total_variance.max(initial=0) or 1)
        log_negatives, log_positives = np.log(
            counts.max(axis=1, initial=np.finfo(float).tiny)
        )
        return NaiveBayesModel(
            float(log_positives - log_negatives), means, variances + epsilon
        )
