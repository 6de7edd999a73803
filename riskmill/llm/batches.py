"""Index arithmetic for splitting Arrow batches into chunks of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most ``limit``; oversized elements are yielded alone."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Apply ``slice_by_weight`` using byte lengths as weights. Texts must be non-null."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + 1, max_bytes)
