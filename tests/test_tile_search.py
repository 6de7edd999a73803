"""Tests for the pruning filters that let tile search skip most exact distance computations."""

import numpy as np
import pytest

from riskmill.functions import geometry
from tests.support import brute_force_neighbours


@pytest.mark.parametrize("power", [1, 2])
@pytest.mark.parametrize("axes", [1, 7, 140])
def test_batched_search_matches_brute_force(monkeypatch, power, axes):
    monkeypatch.setattr(geometry, "QUERIES_PER_STEP", 32)
    monkeypatch.setattr(geometry, "PAIRS_PER_SCAN", 5_000)
    vectors = np.random.default_rng(axes).standard_t(2, (3_080, axes)).round(1)
    points, queries = vectors[:3_000], vectors[2_990:]
    actual = geometry.Tile(points, power).nearest(queries, 5)
    _, distances = brute_force_neighbours(queries, points, 5, power)
    np.testing.assert_allclose(actual.distance, distances.ravel(), atol=1e-12)


def test_manhattan_search_computes_few_distances_outside_query_leaf(monkeypatch):
    original_approx = geometry._rough_lengths
    original_exact = geometry._lengths
    distance_counts = []

    def spy_approx_distances(queries, points, power):
        distance_counts.append(len(queries) * len(points))
        return original_approx(queries, points, power)

    def spy_exact_distances(offsets, power):
        distance_counts.append(len(offsets))
        return original_exact(offsets, power)

    monkeypatch.setattr(geometry, "_rough_lengths", spy_approx_distances)
    monkeypatch.setattr(geometry, "_lengths", spy_exact_distances)
    vectors = np.random.default_rng(1).normal(size=(21_000, 7))
    geometry.Tile(vectors[:20_000], 1).nearest(vectors[20_000:], 5)
    assert sum(distance_counts) / 1_000 < 2 * geometry.POINTS_PER_LEAF
