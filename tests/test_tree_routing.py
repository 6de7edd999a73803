"""Tests for batched tree traversal using bitsets."""

import numpy as np
import pytest

from riskmill.functions import arrays
from riskmill.learners import trees


@pytest.mark.parametrize(
    "depth, min_cover, steps", [(3, 0, 0), (5, 200, 0), (9, 100, 2)]
)
def test_upper_levels_avoid_per_row_lookups(monkeypatch, depth, min_cover, steps):
    rng = np.random.default_rng(depth)
    split_shape = (6, 2**depth - 1)
    recorded_steps = []
    ensemble = trees.build_complete_trees(
        feature=rng.integers(0, 4, split_shape),
        cut=rng.choice([-1, -0.5, 0, 0.5, 1, np.inf], split_shape),
        gain=np.ones(split_shape),
        value=rng.normal(size=(6, 2**depth)),
        cover=rng.integers(0, 100, (6, 2**depth)),
    ).pruned(depth, min_cover)
    features = rng.choice(
        [-np.inf, -1, -0.7, 0, 0.2, 0.5, 2, np.inf, np.nan], (3001, 4)
    )
    nodes = ensemble.feature, ensemble.cut, ensemble.children
    expected = arrays.descend(features, *nodes, ensemble.roots, depth)

    def spy_descend(*args):
        recorded_steps.append(args[-1])
        return arrays.descend(*args)

    monkeypatch.setattr(trees, "descend", spy_descend)
    np.testing.assert_array_equal(list(ensemble.leaves(features)), list(expected))
    assert recorded_steps == [steps]
