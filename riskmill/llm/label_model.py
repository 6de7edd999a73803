"""Weak supervision from noisy labeler votes (Dawid and Skene, 1979; Ratner et al., 2016).

A vote on a span is 1 (positive), -1 (negative) or 0 (abstain). Both fit functions take aggregated
input: the distinct rows and their counts in the corpus.
"""

from typing import NamedTuple

import numpy as np

PRIOR_ACCURACY = 0.85
PRIOR_SPAN_COUNT = 50
# Weak enough that a feature seen only once can still outweigh the intercept.
RIDGE_PENALTY = 0.01
TOLERANCE = 1e-6
MAX_STEPS = 1_000_000


class LabelModel(NamedTuple):
    """The positive class prior for spans, and each labeler's accuracy when it does not abstain."""

    true_share: float
    accuracy: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each row's span is positive."""
        return _sigmoid(_logit(self.true_share) + votes @ _logit(self.accuracy))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, assumed_share: float
) -> LabelModel:
    """Estimate labeler accuracies from their agreement, using expectation-maximisation.

    The priors ``assumed_share`` and ``PRIOR_ACCURACY`` have a pseudo-count of ``PRIOR_SPAN_COUNT``,
    which stabilises estimates on small corpora. Accuracies are clipped to at least 0.5 to prevent
    label switching.
    """
    model = LabelModel(assumed_share, np.full(votes.shape[1], PRIOR_ACCURACY))
    num_votes = counts @ np.abs(votes)
    for _ in range(MAX_STEPS):
        positives = counts * model.posterior(votes)
        correct = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        rate = (positives.sum() + PRIOR_SPAN_COUNT * assumed_share) / (
            counts.sum() + PRIOR_SPAN_COUNT
        )
        accuracy = (correct + PRIOR_SPAN_COUNT * PRIOR_ACCURACY) / (
            num_votes + PRIOR_SPAN_COUNT
        )
        previous = model
        model = LabelModel(rate, np.maximum(accuracy, 0.5))
        if np.abs(np.hstack(model) - np.hstack(previous)).max() < TOLERANCE:
            return model
    raise ArithmeticError("The labelers' accuracies did not settle.")


def fit_classifier(
    features: np.ndarray, counts: np.ndarray, soft_labels: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression to soft labels in [0, 1]; return the intercept and weights."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (probs - soft_labels)) + RIDGE_PENALTY * weights
        hessian = design.T * (counts * probs * (1 - probs)) @ design
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient)
        max_margin_change = np.abs(design @ step).max(initial=0)
        weights -= step / max(1, max_margin_change)
        if max_margin_change < TOLERANCE:
            return weights
    raise ArithmeticError("The span classifier did not converge.")


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
