"""Tests that linear fits on multiple subsets share one design matrix per block."""

import numpy as np

from riskmill.learners.linear import Loss
from riskmill.learners.training_set import Subset


def test_shared_design_matrix_gives_per_subset_loss_gradient_and_hessian():
    rng = np.random.default_rng(1)
    design = np.vstack([rng.normal(size=(3, 50)), np.ones(50)])
    weights = rng.normal(size=4)
    block = {
        "label": rng.integers(0, 2, 50),
        "source_folds": 1 << np.arange(50) % 5,
        "draw": rng.random(50),
    }
    for subset in (Subset(), Subset().without(2), Subset(draw_limit=0.0)):
        subset_design = design[:, subset.mask(block)]
        labels = block["label"][subset.mask(block)]
        p = 1 / (1 + np.exp(-weights @ subset_design))
        actual = Loss(subset).expand(block, design, weights)
        np.testing.assert_allclose(
            actual.loss, -np.log(np.where(labels, p, 1 - p)).sum()
        )
        np.testing.assert_allclose(actual.gradient, subset_design @ (p - labels))
        np.testing.assert_allclose(
            actual.hessian, subset_design * p * (1 - p) @ subset_design.T
        )
