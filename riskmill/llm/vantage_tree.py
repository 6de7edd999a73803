"""A vantage-point tree (Yianilos, 1993) over one shard of vectors, queried one block at a time.

For unit vectors the Euclidean distance is sqrt(2 - 2 cosine), so it ranks neighbours in the same
order as cosine similarity and satisfies the triangle inequality.
"""

from typing import NamedTuple

import numpy as np

# Floating-point tolerances, so that neither pruning check discards a true neighbour or a tie.
_COSINE_MARGIN = 1e-12
_DISTANCE_MARGIN = 1e-6


class _Split(NamedTuple):
    vantage: np.ndarray
    radius: float
    inner: "_Split | np.ndarray"
    outer: "_Split | np.ndarray"


class Vectors:
    """Finite, non-zero vectors with their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        # Scaling by a power of two is exact, and keeps the norm from overflowing or underflowing.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.units = self.values / self.norms[:, None]


class VantageTree:
    """A tree in which each node splits its points at the median distance to a vantage point."""

    def __init__(self, points: Vectors, leaf_size: int):
        self.points = points
        self._leaf_size = leaf_size
        self._root = self._grow(np.argsort(points.ids))

    def search(self, queries: Vectors, k: int, relaxation: float) -> "Nearest":
        """Find the k nearest neighbours of each query, excluding its own id.

        The far subtree of a split is pruned when ``relaxation`` times the lower bound on its
        distance exceeds the distance to the query's current k-th neighbour.
        """
        nearest = Nearest(queries, self.points, k)

        def visit(
            node: _Split | np.ndarray, query_indices: np.ndarray, is_first_descent: bool
        ) -> None:
            if not len(query_indices):
                return
            if not isinstance(node, _Split):
                nearest.offer(query_indices, node)
                return
            offset = (
                _cosine_to_euclidean(queries.units[query_indices] @ node.vantage)
                - node.radius
            )
            subtrees = (
                (node.inner, offset, offset <= 0),
                (node.outer, -offset, offset > 0),
            )
            if is_first_descent:
                for child, _, is_near in subtrees:
                    visit(child, query_indices[is_near], True)
            for child, lower_bound, is_near in subtrees:
                in_range = (
                    lower_bound - _DISTANCE_MARGIN
                ) * relaxation <= nearest.reach(query_indices)
                visit(
                    child,
                    query_indices[in_range & ~(is_near & is_first_descent)],
                    False,
                )

        visit(self._root, np.arange(len(queries.ids)), True)
        return nearest

    def _grow(self, indices: np.ndarray) -> _Split | np.ndarray:
        if len(indices) <= self._leaf_size:
            return indices
        # The last point is the farthest from the parent's vantage point, so it lies near the edge
        # of the data.
        vantage = self.points.units[indices[-1]]
        distances = _cosine_to_euclidean(self.points.units[indices] @ vantage)
        order = np.argsort(distances, kind="stable")
        mid = len(indices) // 2
        inner = self._grow(indices[order[:mid]])
        outer = self._grow(indices[order[mid:]])
        return _Split(vantage, distances[order[mid]], inner, outer)


class Nearest:
    """The running top-k neighbours of each query, ranked by cosine similarity, then smaller id."""

    def __init__(self, queries: Vectors, points: Vectors, k: int):
        self._queries = queries
        self._points = points
        self._k = k
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.comparisons = 0

    def reach(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the distance to its current k-th neighbour."""
        return _cosine_to_euclidean(self.scores[query_indices, -1])

    def offer(self, query_indices: np.ndarray, leaf: np.ndarray) -> None:
        """Score the given queries against all points in a leaf and update their top k."""
        queries, points = self._queries, self._points
        self.comparisons += len(query_indices) * len(leaf)
        approx_scores = queries.units[query_indices] @ points.units[leaf].T
        approx_scores[queries.ids[query_indices, None] == points.ids[leaf]] = -np.inf
        has_candidate = (
            approx_scores.max(axis=1) >= self.scores[query_indices, -1] - _COSINE_MARGIN
        )
        query_indices = query_indices[has_candidate]
        approx_scores = approx_scores[has_candidate]
        cutoff = np.partition(
            np.hstack([self.scores[query_indices], approx_scores]), -self._k
        )[:, -self._k, None]
        row, column = np.nonzero(
            (approx_scores >= cutoff - _COSINE_MARGIN) & np.isfinite(approx_scores)
        )

        # Rounding in a matrix product varies by cell; rescore so duplicate vectors tie exactly.
        query, point = query_indices[row], leaf[column]
        dot = sum(
            a[query] * b[point] for a, b in zip(queries.values.T, points.values.T)
        )
        exact_scores = dot / (queries.norms[query] * points.norms[point])

        query_rows = np.concatenate(
            [np.repeat(np.arange(len(query_indices)), self._k), row]
        )
        scores = np.concatenate([self.scores[query_indices].ravel(), exact_scores])
        ids = np.concatenate([self.ids[query_indices].ravel(), points.ids[point]])
        order = np.lexsort((ids, -scores, query_rows))
        group_starts = np.searchsorted(query_rows[order], np.arange(len(query_indices)))
        top_k = order[group_starts[:, None] + np.arange(self._k)]
        self.scores[query_indices], self.ids[query_indices] = scores[top_k], ids[top_k]


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
