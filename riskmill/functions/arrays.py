"""Conversions between Arrow columns and NumPy arrays, for code that runs inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The number of bit sets doubles with each tree level, and each call has a fixed overhead. Within
# these limits, bit sets are faster than per-row node lookups.
MAX_BIT_SET_LEVELS = 7
MIN_BIT_SET_ROWS = 1024


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to matrix rows; null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def expit(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 1 / (1 + np.exp(np.minimum(-margins, 700)))


def descend(
    matrix: np.ndarray,
    split_axes: np.ndarray,
    thresholds: np.ndarray,
    children: np.ndarray,
    roots: Iterable[int | np.ndarray],
    depth: int,
) -> Iterator[np.ndarray]:
    """Traverse a binary tree from each root and yield the node reached by each matrix row.

    A row goes to the left child if its value on the split axis is at most the node's threshold.
    Leaves point to themselves. A root can also be an array of per-row start nodes.
    """
    rows = np.arange(len(matrix))
    columns = np.ascontiguousarray(matrix.T)
    column_offsets = split_axes.astype(np.intp) * len(rows)
    children = children.astype(np.intp)
    for root in roots:
        node = np.full(len(rows), root, np.intp)
        for _ in range(depth):
            goes_right = columns.take(
                column_offsets.take(node) + rows
            ) > thresholds.take(node)
            node = children.take(2 * node + goes_right)
        yield node


def choose_bit_set_levels(depth: int, num_rows: int) -> int:
    """Return the number of top tree levels worth traversing with ``route_to_leaves``."""
    return min(depth, MAX_BIT_SET_LEVELS) if num_rows >= MIN_BIT_SET_ROWS else 0


def expand_top_levels(
    children: np.ndarray, roots: np.ndarray, num_levels: int
) -> list[np.ndarray]:
    """Expand the top levels of each tree into a complete binary tree.

    Return the internal nodes (in level order) and the leaves, each with one row per tree.
    """
    nodes = [roots[:, None]]
    for level in range(num_levels):
        nodes.append(children[nodes[-1]].reshape(len(roots), 2 << level))
    return np.hsplit(np.hstack(nodes), [2**num_levels - 1])


def route_to_leaves(
    right_masks: np.ndarray, splits: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's leaf index in a complete tree, and each leaf's rows as a bit set.

    For each node in level order, ``splits`` indexes the bit set in ``right_masks`` that marks the
    rows routed to the right child.
    """
    leaves = np.zeros(num_rows, np.min_scalar_type(len(splits)))
    node_masks = np.full((1, (num_rows + 7) // 8), 0xFF, np.uint8)
    for level in range(len(splits).bit_length()):
        child_masks = np.empty((2 * len(node_masks), node_masks.shape[1]), np.uint8)
        split_masks = right_masks.take(
            splits[2**level - 1 : 2 ** (level + 1) - 1], axis=0
        )
        goes_right = np.bitwise_and(node_masks, split_masks, child_masks[1::2])
        np.bitwise_xor(node_masks, goes_right, child_masks[::2])
        leaves += leaves + np.unpackbits(
            np.bitwise_or.reduce(goes_right), count=num_rows
        )
        node_masks = child_masks
    return leaves, node_masks


def hash_keys(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash salted keys to deterministic pseudorandom 64-bit values (SplitMix64 finaliser)."""
    offset = np.array(salt, np.uint64, ndmin=1) * np.uint64(0x9E3779B97F4A7C15)
    hashes = keys.view(np.uint64) + offset
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
