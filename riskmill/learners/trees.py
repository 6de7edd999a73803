"""Array-based representation of fitted decision trees, and a boosted model built on it."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from riskmill.functions.arrays import (
    choose_bit_set_levels,
    route_to_leaves,
    descend,
    expit,
    expand_top_levels,
)
from riskmill.functions.scalar import number, sigmoid
from riskmill.learners.base import Model

# Larger ensembles take longer to compile as SQL than to evaluate in batches with numpy.
MAX_TREES_AS_SQL = 64
MAX_NODES_AS_SQL = 1000


@dataclass(frozen=True, eq=False)
class Trees:
    """A tree ensemble stored as flat arrays, indexed by a global node index.

    A row is routed to a node's left child if its ``feature`` is at most the threshold ``cut``.
    A leaf points to itself in ``children`` and predicts ``value``. ``cover`` is the number of
    training rows that reached a node and ``gain`` is its split gain.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate ensembles in order, offsetting their node indices."""
        offsets = np.cumsum([0, *(len(part.cut) for part in parts)]).tolist()
        arrays = [
            vars(
                replace(
                    part, roots=part.roots + offset, children=part.children + offset
                )
            )
            for part, offset in zip(parts, offsets)
        ]
        return cls(
            **{
                name: np.concatenate([part[name] for part in arrays])
                for name in arrays[0]
            }
        )

    def first(self, count: int) -> "Trees":
        """Return the first ``count`` trees without copying the node arrays."""
        return replace(self, roots=self.roots[:count])

    def is_leaf(self, node: int | np.ndarray) -> bool | np.ndarray:
        """Return whether a node is a leaf, element-wise for an array of nodes."""
        return self.children[node, 0] == node

    def levels(
        self, depth: float = np.inf, min_cover: float = -np.inf
    ) -> list[np.ndarray]:
        """List nodes by level down to ``depth``, expanding only those that meet ``min_cover``."""
        levels = [self.roots]
        while len(levels) <= depth:
            parents = levels[-1][
                ~self.is_leaf(levels[-1]) & (self.cover[levels[-1]] >= min_cover)
            ]
            if not len(parents):
                break
            levels.append(self.children[parents].ravel())
        return levels

    def pruned(self, depth: int, min_cover: float) -> "Trees":
        """Prune to the nodes returned by ``levels``; nodes left without children become leaves."""
        *upper_levels, last_level = self.levels(depth, min_cover)
        retained = np.concatenate([*upper_levels, last_level])
        is_split = ~self.is_leaf(retained) & (self.cover[retained] >= min_cover)
        is_split[-len(last_level) :] = False
        new_indices = np.arange(len(retained), dtype=np.int32)
        children = np.column_stack([new_indices, new_indices])
        children[is_split] = new_indices[len(self.roots) :].reshape(-1, 2)
        return Trees(
            roots=new_indices[: len(self.roots)],
            feature=self.feature[retained],
            cut=self.cut[retained],
            children=children,
            value=self.value[retained],
            cover=self.cover[retained],
            gain=self.gain[retained],
        )

    def pruned_values(self, depth: int, min_cover: float) -> np.ndarray:
        """Return node values that make the full trees predict the same as the ``pruned`` ones."""
        values = self.value.copy()
        for level, nodes in enumerate(self.levels()):
            collapsed = (
                nodes if level >= depth else nodes[self.cover[nodes] < min_cover]
            )
            values[self.children[collapsed]] = values[collapsed, None]
        return values

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the leaf index of every row in the feature matrix."""
        depth = len(self.levels()) - 1
        top_levels = choose_bit_set_levels(depth, len(features))
        starts = self._reached(features, top_levels) if top_levels else self.roots
        return descend(
            features, self.feature, self.cut, self.children, starts, depth - top_levels
        )

    def _reached(self, features: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        """For each tree, yield every row's node at ``depth``, evaluating identical splits once."""
        internal, frontier = expand_top_levels(self.children, self.roots, depth)
        cuts, cut_ids = np.unique(self.cut[internal], return_inverse=True)
        keys = self.feature[internal].astype(np.intp) * len(cuts) + cut_ids.reshape(
            internal.shape
        )
        splits, split_ids = np.unique(keys, return_inverse=True)
        columns, (col_ids, cut_ids) = np.ascontiguousarray(features.T), np.divmod(
            splits, len(cuts)
        )
        masks = np.array(
            [np.packbits(columns[i] > cut) for i, cut in zip(col_ids, cuts[cut_ids])]
        )
        for tree_splits, nodes in zip(split_ids.reshape(internal.shape), frontier):
            yield nodes.take(route_to_leaves(masks, tree_splits, len(features))[0])

    def total(self, features: np.ndarray) -> np.ndarray:
        """Sum the leaf values across trees for each row of the feature matrix."""
        total = np.zeros(len(features))
        for leaves in self.leaves(features):
            total += self.value.take(leaves)
        return total

    def expected_total(self) -> float:
        """Sum the trees' expected leaf values, weighting each split's children by cover."""
        total, probs = 0.0, np.ones(len(self.roots))
        for nodes in self.levels():
            is_leaf = self.is_leaf(nodes)
            total += probs[is_leaf] @ self.value[nodes[is_leaf]]
            weights = normalise_to_proportions(
                self.cover[self.children[nodes[~is_leaf]]].astype(float)
            )
            probs = (probs[~is_leaf, None] * weights).ravel()
        return float(total)

    def sql(self, node: int) -> str:
        """Compile the subtree rooted at ``node`` to a SQL expression over ``features``."""
        if self.is_leaf(node):
            return number(self.value[node])
        left, right = map(self.sql, self.children[node])
        return f"IF(features[{self.feature[node]}] <= {number(self.cut[node])}, {left}, {right})"

    def gains(self, num_features: int) -> np.ndarray:
        """Return the total split gain per feature, with one row per tree."""
        gains = np.zeros((len(self.roots), num_features))
        tree_ids = np.arange(len(self.roots))
        for nodes in self.levels():
            mask = ~self.is_leaf(nodes)
            np.add.at(
                gains,
                (tree_ids[mask], self.feature[nodes[mask]]),
                self.gain[nodes[mask]],
            )
            tree_ids = tree_ids[mask].repeat(2)
        return gains


@dataclass(frozen=True, eq=False)
class BoostedModel(Model):
    """A boosted tree model whose log-odds are an intercept plus one leaf value per tree."""

    intercept: float
    trees: Trees

    def probability(self, features: np.ndarray) -> np.ndarray:
        return expit(self.intercept + self.trees.total(features))

    def sql(self) -> str | None:
        trees = self.trees
        if (
            len(trees.roots) > MAX_TREES_AS_SQL
            or sum(map(len, trees.levels())) > MAX_NODES_AS_SQL
        ):
            return None
        return sigmoid(
            " + ".join([number(self.intercept), *map(trees.sql, trees.roots)])
        )

    def importances(self, num_features: int) -> np.ndarray:
        return normalise_to_proportions(self.trees.gains(num_features).sum(axis=0))


def normalise_to_proportions(values: np.ndarray) -> np.ndarray:
    """Scale the last axis to sum to 1, unless it is all zeros."""
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)


def build_complete_trees(
    feature: np.ndarray,
    cut: np.ndarray,
    gain: np.ndarray,
    value: np.ndarray,
    cover: np.ndarray,
) -> Trees:
    """Build equal-depth trees from level-order split arrays and leaf arrays, one row per tree."""
    num_trees, num_leaves = value.shape
    ids = np.arange(2 * num_leaves - 1)
    children = np.where(
        ids[:, None] < num_leaves - 1, 2 * ids[:, None] + [1, 2], ids[:, None]
    )
    roots = np.arange(num_trees) * len(ids)
    depth = num_leaves.bit_length() - 1
    cover_by_level = [
        cover.reshape(num_trees, 2**d, num_leaves >> d).sum(axis=2)
        for d in range(depth + 1)
    ]

    def pad_and_flatten(split_values: np.ndarray) -> np.ndarray:
        return np.pad(split_values, [(0, 0), (0, num_leaves)]).ravel()

    return Trees(
        roots=roots,
        feature=pad_and_flatten(feature).astype(np.int16),
        cut=pad_and_flatten(cut),
        children=(roots[:, None, None] + children).reshape(-1, 2).astype(np.int32),
        value=np.pad(value, [(0, 0), (num_leaves - 1, 0)]).ravel(),
        cover=np.hstack(cover_by_level).ravel(),
        gain=pad_and_flatten(gain),
    )
