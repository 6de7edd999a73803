"""Bounding boxes and distances for nearest-neighbour search within a single tile.

``power`` is 1 for Manhattan and 2 for Euclidean distance. To avoid computing roots, comparisons use
the reduced distance (``rdist``): the distance raised to that power. ``reach`` is the search radius,
expressed as a reduced distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

from riskmill.functions.arrays import descend

POINTS_PER_LEAF = 384
QUERIES_PER_STEP = 32_768

# Exact search scans subtrees of this size by brute force, which is cheaper than pruning individual
# leaves. Queries are batched so that each scan fits in the CPU cache.
POINTS_PER_SCAN = 1024
PAIRS_PER_SCAN = 1 << 18

# The first pass of an exact search probes the boxes within this fraction of a query's ``reach``.
INITIAL_PROBE_FRACTION = 0.125


@dataclass(frozen=True, eq=False)
class BoxTree:
    """A k-d tree with a bounding box per node. A node's points are ``order[start:stop]``."""

    axis: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    low: np.ndarray
    high: np.ndarray
    spans: list[tuple[int, int]]
    order: np.ndarray
    depth: int

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> "BoxTree":
        """Split nodes at the mean of their highest-variance axis until they fit ``leaf_size``."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        depths = [0]
        nodes = []
        for node, (start, stop) in enumerate(spans):
            node_points = points[order[start:stop]]
            axis = 0
            threshold = np.inf
            children = (node, node)
            if len(node_points) > leaf_size:
                split_axis = node_points.var(axis=0).argmax()
                goes_right = node_points[:, split_axis] > (
                    mean := node_points[:, split_axis].mean()
                )
                if 0 < goes_right.sum() < len(node_points):
                    axis = split_axis
                    threshold = mean
                    children = (len(spans), len(spans) + 1)
                    order[start:stop] = order[start:stop][
                        goes_right.argsort(kind="stable")
                    ]
                    spans += [
                        (start, stop - goes_right.sum()),
                        (stop - goes_right.sum(), stop),
                    ]
                    depths += [depths[node] + 1] * 2
            nodes.append(
                (
                    axis,
                    threshold,
                    children,
                    node_points.min(axis=0),
                    node_points.max(axis=0),
                )
            )
        return cls(*map(np.array, zip(*nodes)), spans, order, depths[-1])

    def with_leaf_boxes(
        self, boxes: list[tuple[int, list[float], list[float]]]
    ) -> "BoxTree":
        """Return a copy with the given ``(leaf, low, high)`` boxes propagated up to the root."""
        low, high = self.low.copy(), self.high.copy()
        for leaf, leaf_low, leaf_high in boxes:
            low[leaf], high[leaf] = leaf_low, leaf_high
        for node, children in reversed(list(enumerate(self.children))):
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return replace(self, low=low, high=high)

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf that each query falls in."""
        return next(
            descend(queries, self.axis, self.cut, self.children, [0], self.depth)
        )

    def within(self, queries: np.ndarray, reach: np.ndarray, power: int) -> np.ndarray:
        """Return a 2 x N array of (query, leaf) indices for leaf boxes within the search radius."""
        visits = self.visits(queries, reach, power)
        pairs = ([rows, np.full(len(rows), leaf)] for leaf, rows, *_ in visits)
        return np.hstack([np.empty((2, 0), int), *pairs])

    def visits(
        self, queries: np.ndarray, reach: np.ndarray, power: int, leaf_size: int = 0
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(leaf, query indices, projections, reduced distances)`` for each leaf in range.

        A projection is the point of the leaf's box closest to a query; the array has one row per
        axis. A node with at most ``leaf_size`` points is treated as a leaf.
        """
        stack = [(0, np.arange(len(queries)), np.ascontiguousarray(queries.T), reach)]
        while stack and len(queries):
            node, rows, columns, reach = stack.pop()
            projections = columns.clip(
                self.low[node, :, None], self.high[node, :, None]
            )
            offsets = columns - projections
            box_rdist = (np.abs if power == 1 else np.square)(offsets, out=offsets).sum(
                axis=0
            )
            (in_range,) = (box_rdist <= reach).nonzero()
            if not len(in_range):
                continue
            start, stop = self.spans[node]
            if stop - start <= leaf_size or self.children[node, 0] == node:
                yield node, rows.take(in_range), projections.take(
                    in_range, axis=1
                ), box_rdist.take(in_range)
            else:
                active_queries = (
                    rows.take(in_range),
                    columns.take(in_range, axis=1),
                    reach.take(in_range),
                )
                stack += [(child, *active_queries) for child in self.children[node]]


class NeighbourMatches(NamedTuple):
    """Query-point index pairs, sorted by query and then by 1-based ``rank``."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray
    rank: np.ndarray


class _Pairs(NamedTuple):
    """Query-point index pairs, with their reduced distance in ``length``."""

    query: np.ndarray = np.empty(0, int)
    point: np.ndarray = np.empty(0, int)
    length: np.ndarray = np.empty(0)

    @classmethod
    def joined(cls, parts: list["_Pairs"]) -> "_Pairs":
        return cls(*map(np.concatenate, zip(cls(), *parts)))

    def pick(self, mask: np.ndarray) -> "_Pairs":
        return _Pairs(*(column[mask] for column in self))

    def tightened(self, reach: np.ndarray, k: int) -> np.ndarray:
        """Shrink each query's radius to just above its k-th smallest distance, if it has one."""
        # Non-negative floats sort by bit pattern, so one integer key sorts by query and distance.
        bounds = np.nextafter(np.float32(self.length), np.float32(np.inf))
        sorted_keys = np.sort(self.query << 32 | bounds.view(np.int32))
        counts = np.bincount(self.query, minlength=len(reach))
        rows_with_k = np.flatnonzero(counts >= k)
        reach = reach.copy()
        kth = (
            sorted_keys[(counts.cumsum() - counts)[rows_with_k] + k - 1]
            .astype(np.int32)
            .view(np.float32)
        )
        reach[rows_with_k] = np.minimum(reach[rows_with_k], kth)
        return reach


@dataclass(frozen=True, eq=False)
class Tile:
    """The partition of points searched by one task.

    Only leaves whose box lies within ``probe_share`` times a query's search radius (as a true
    distance, not a reduced one) are searched. A value of 1 makes the search exact.
    """

    points: np.ndarray
    power: int
    probe_share: float = 1.0

    def nearest(
        self, queries: np.ndarray, k: int, reach: np.ndarray | float = np.inf
    ) -> NeighbourMatches:
        """Find each query's k nearest neighbours within ``reach``; ties go to the lower index."""
        results = [
            NeighbourMatches(*(np.empty(0, dtype) for dtype in (int, int, float, int)))
        ]
        if not len(self.points) or not len(queries):
            return results[0]
        reach = np.full(len(queries), reach)
        is_unbounded = np.isinf(reach)
        reach = self._bounded(queries, reach, k)
        # Nearby queries visit the same leaves, so batch them together.
        spatial_order = np.array(self._tree.spans)[
            self._tree.home(queries), 0
        ].argsort()
        for start in range(0, len(queries), QUERIES_PER_STEP):
            batch = spatial_order[start : start + QUERIES_PER_STEP]
            pairs = self._candidates(
                queries[batch], reach[batch], is_unbounded[batch], k
            )
            in_range = (
                pairs.length
                <= pairs.tightened(np.full(len(batch), np.inf), k)[pairs.query]
            )
            rows, points, rdist = pairs.pick(in_range)
            distances = rdist ** (1 / self.power)
            order = np.lexsort(
                (points, distances, rows.astype(np.min_scalar_type(len(batch))))
            )
            ranks = np.arange(len(order)) - rows[order].searchsorted(rows[order]) + 1
            top_k = order[ranks <= k]
            ranks = ranks[ranks <= k]
            results.append(
                NeighbourMatches(
                    batch[rows[top_k]], points[top_k], distances[top_k], ranks
                )
            )
        matches = NeighbourMatches(*map(np.concatenate, zip(*results)))
        order = matches.query.argsort(kind="stable")
        return NeighbourMatches(*(column[order] for column in matches))

    @cached_property
    def _tree(self) -> BoxTree:
        return BoxTree.fit(self.points, POINTS_PER_LEAF)

    def _candidates(
        self, queries: np.ndarray, reach: np.ndarray, is_unbounded: np.ndarray, k: int
    ) -> _Pairs:
        """Return candidate pairs, a superset of the final matches.

        An unbounded query falls back to exact search if probing finds fewer than k points.
        """
        if self.probe_share >= 1:
            return self._exact_candidates(queries, reach, k)
        pairs = self._probed_pairs(queries, reach)
        needs_fallback = is_unbounded & (
            np.bincount(pairs.query, minlength=len(queries)) < k
        )
        exact_pairs = self._exact_candidates(
            queries[needs_fallback], reach[needs_fallback], k
        )
        exact_pairs = exact_pairs._replace(
            query=np.flatnonzero(needs_fallback)[exact_pairs.query]
        )
        return _Pairs.joined([pairs.pick(~needs_fallback[pairs.query]), exact_pairs])

    def _probed_pairs(self, queries: np.ndarray, reach: np.ndarray) -> _Pairs:
        """Find pairs within ``reach``, up to rounding error, in leaves within ``probe_share``."""
        tree, power, parts = self._tree, self.power, []
        for leaf, rows, *_ in tree.visits(
            queries, reach * self.probe_share**power, power
        ):
            members = tree.order[slice(*tree.spans[leaf])]
            approx_rdist, error_bound = _rough_lengths(
                queries[rows], self.points[members], power
            )
            hits = _sparse_flatnonzero(
                approx_rdist <= (reach[rows] + error_bound).astype(np.float32)[:, None]
            )
            query_idx = rows[hits // len(members)]
            point_idx = members[hits % len(members)]
            offsets = queries.take(query_idx, axis=0) - self.points.take(
                point_idx, axis=0
            )
            parts.append(_Pairs(query_idx, point_idx, _lengths(offsets, power)))
        return _Pairs.joined(parts)

    def _exact_candidates(
        self, queries: np.ndarray, reach: np.ndarray, k: int
    ) -> _Pairs:
        """Search the closest boxes first, then use the tightened radius to prune the rest."""
        visits = partial(
            self._tree.visits, queries, power=self.power, leaf_size=POINTS_PER_SCAN
        )
        initial_reach = reach * INITIAL_PROBE_FRACTION
        initial_pairs = self._pairs_within(queries, reach, visits(initial_reach))
        reach = initial_pairs.tightened(reach, k)
        remaining_visits = (
            (leaf, rows[unvisited], projections[:, unvisited], box_rdist[unvisited])
            for leaf, rows, projections, box_rdist in visits(reach)
            if (unvisited := box_rdist > initial_reach[rows]).any()
        )
        return _Pairs.joined(
            [initial_pairs, self._pairs_within(queries, reach, remaining_visits)]
        )

    def _pairs_within(
        self, queries: np.ndarray, reach: np.ndarray, visits: Iterator
    ) -> _Pairs:
        """Scan the leaves in ``visits`` and return the pairs within the search radius."""
        tree, parts = self._tree, []
        for leaf, rows, projections, box_rdist in visits:
            members = tree.order[slice(*tree.spans[leaf])]
            points = self.points.take(members, axis=0)
            origin = tree.low[leaf]
            if self.power == 1:
                extents = tree.high[leaf] - origin
                remaining_reach = reach[rows] * (1 + 1e-12) - box_rdist
                hit_batches = _find_manhattan_candidates(
                    projections - origin[:, None],
                    points - origin,
                    extents,
                    remaining_reach,
                )
            else:
                hit_batches = _find_euclidean_candidates(
                    queries.take(rows, 0) - origin, points - origin, reach[rows]
                )
            for hits in hit_batches:
                query_idx = hits // len(members)
                query_idx, point_idx = rows.take(query_idx), hits - query_idx * len(
                    members
                )
                rdist = _lengths(
                    queries.take(query_idx, 0) - points.take(point_idx, 0), self.power
                )
                parts.append(
                    _Pairs(query_idx, members.take(point_idx), rdist).pick(
                        rdist <= reach[query_idx]
                    )
                )
        return _Pairs.joined(parts)

    def _bounded(self, queries: np.ndarray, reach: np.ndarray, k: int) -> np.ndarray:
        """Bound each infinite radius by the k-th nearest of the points around the query's leaf."""
        if len(self.points) < k:
            return reach
        reach, unbounded = reach.copy(), np.flatnonzero(np.isinf(reach))
        window_size = min(max(POINTS_PER_LEAF, k), len(self.points))
        for leaf, rows in _group_by_leaf(
            unbounded, self._tree.home(queries[unbounded])
        ):
            start = min(self._tree.spans[leaf][0], len(self.points) - window_size)
            nearby_points = self.points[self._tree.order[start : start + window_size]]
            approx_rdist, error_bound = _rough_lengths(
                queries[rows], nearby_points, self.power
            )
            reach[rows] = (
                np.partition(approx_rdist, k - 1, axis=1)[:, k - 1] + error_bound
            )
        return reach


def _group_by_leaf(rows: np.ndarray, leaves: np.ndarray) -> zip:
    order = leaves.argsort()
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return zip(unique_leaves, np.split(rows[order], starts[1:]))


def _lengths(offsets: np.ndarray, power: int) -> np.ndarray:
    return (np.abs(offsets) if power == 1 else np.square(offsets)).sum(axis=1)


def _find_manhattan_candidates(
    projections: np.ndarray, points: np.ndarray, extents: np.ndarray, reach: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield flat indices for a superset of the projection-point pairs within Manhattan ``reach``.

    Both inputs lie in the box from the origin to ``extents`` and are quantised so that any distance
    fits in a byte. A projection's distances to all points are then a sum of lookup table rows.
    """
    axes = np.flatnonzero(extents) if extents.any() else np.zeros(1, int)
    dtype = np.min_scalar_type(2 * len(axes))
    cell_size = max(
        extents.sum() / max(255 - len(axes), len(axes)), np.finfo(float).tiny
    )
    projections = projections[axes] / cell_size
    points = points.T[axes] / cell_size
    query_codes = np.rint(projections)
    point_codes = np.rint(points)
    error_bound = (
        np.abs(projections - query_codes).sum(axis=0)
        + np.abs(points - point_codes).sum(0).max()
    )
    thresholds = np.minimum(
        reach / cell_size + error_bound + 1e-3, np.iinfo(dtype).max
    ).astype(dtype)
    lookup_tables = [
        np.abs(np.arange(int(codes.max()) + 1, dtype=np.int16)[:, None] - codes).astype(
            dtype
        )
        for codes in point_codes.astype(np.int16)
    ]
    query_codes = query_codes.astype(np.intp)
    num_points = points.shape[1]
    for batch in _iter_query_slices(len(thresholds), num_points):
        distances = lookup_tables[0].take(query_codes[0, batch], axis=0)
        for table, codes in zip(lookup_tables[1:], query_codes[1:, batch]):
            distances += table.take(codes, axis=0)
        yield _sparse_flatnonzero(
            distances <= thresholds[batch, None]
        ) + batch.start * num_points


def _find_euclidean_candidates(
    queries: np.ndarray, points: np.ndarray, reach: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield flat indices for a superset of the query-point pairs within Euclidean ``reach``."""
    query_sq_norms = np.vecdot(queries, queries)
    point_sq_norms = np.vecdot(points, points)
    thresholds = (
        reach
        - query_sq_norms
        + _rounding_error_bound(query_sq_norms, point_sq_norms, queries.shape[1])
    )
    thresholds = np.nextafter(np.float32(thresholds), np.float32(np.inf))
    axes = np.flatnonzero(points.any(axis=0))
    left = np.vstack([queries.T[axes], np.ones(len(queries))], dtype=np.float32).T
    right = np.vstack([-2 * points.T[axes], point_sq_norms], dtype=np.float32)
    for batch in _iter_query_slices(len(queries), len(points)):
        yield _sparse_flatnonzero(
            left[batch] @ right <= thresholds[batch, None]
        ) + batch.start * len(points)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask, skipping false values eight at a time."""
    packed = np.packbits(mask)
    (byte_idx,) = (packed != 0).nonzero()
    (bit_idx,) = np.unpackbits(packed.take(byte_idx)).view(bool).nonzero()
    return byte_idx.take(bit_idx >> 3) << 3 | bit_idx & 7


def _iter_query_slices(queries: int, points: int) -> Iterator[slice]:
    batch_size = max(PAIRS_PER_SCAN // points, 1)
    return (slice(start, start + batch_size) for start in range(0, queries, batch_size))


def _rough_lengths(
    queries: np.ndarray, points: np.ndarray, power: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise reduced distances in float32 and a rounding error bound for each query."""
    queries = np.float32(queries - points[0])
    points = np.float32(points - points[0])
    query_rdist = _lengths(queries, power)
    point_rdist = _lengths(points, power)
    if power == 2:
        approx_rdist = queries @ (-2 * points.T)
        approx_rdist += point_rdist
        approx_rdist += query_rdist[:, None]
    else:
        # |q - p| = q + p - 2 min(q, p). Axes that are constant across points need no pairwise term.
        is_varying = points.any(axis=0)
        approx_rdist = np.zeros((len(queries), len(points)), np.float32)
        for query_axis, point_axis in zip(queries.T[is_varying], points.T[is_varying]):
            approx_rdist += np.minimum(query_axis[:, None], point_axis)
        approx_rdist *= -2
        approx_rdist += points.sum(axis=1)
        approx_rdist += np.where(is_varying, queries, np.abs(queries)).sum(axis=1)[
            :, None
        ]
    return approx_rdist, _rounding_error_bound(
        query_rdist, point_rdist, queries.shape[1]
    )


def _rounding_error_bound(
    query_rdist: np.ndarray, point_rdist: np.ndarray, num_axes: int
) -> np.ndarray:
    relative_error = np.finfo(np.float32).eps * 4 * (num_axes + 2)
    return (
        relative_error * (query_rdist + point_rdist.max()) + np.finfo(np.float32).tiny
    )
