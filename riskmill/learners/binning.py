"""Feature binning and candidate split thresholds for decision trees."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from riskmill.learners.blocks import Block
from riskmill.operators.frames import with_columns, explode_array
from riskmill.operators.quantiles import build_value_histogram

BINS_PER_FEATURE = 32

# Limits on cell count times feature count per grid, which is the cost of aggregating it by bin.
MAX_GRID_TERMS = 2048
ROWS_PER_GRID_TERM = 16


@dataclass(frozen=True, eq=False)
class Bins:
    """The bins of all features, flattened. A split at a bin sends it and all lower bins left.

    A feature's last bin has an infinite threshold (``cut``), so a split there sends every row left.
    Constant features have no bins.
    """

    feature: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, max_bins: int = BINS_PER_FEATURE) -> "Bins":
        """Choose thresholds near each feature's global quantiles, midway between two values."""
        histogram_df = build_value_histogram(explode_array(rows, "features"), ["place"])
        histogram_df = with_columns(
            histogram_df,
            cut="(high + lead(low) OVER (PARTITION BY place ORDER BY cell)) / 2",
            has_few_values=f"count(*) OVER (PARTITION BY place) <= {max_bins}",
            holds_quantile=f"below * {max_bins} DIV n < (below + size) * {max_bins} DIV n",
        )
        thresholds_df = histogram_df.filter(
            "cut IS NOT NULL AND (has_few_values OR holds_quantile)"
        )
        thresholds = [
            tuple(row) for row in thresholds_df.select("place", "cut").collect()
        ]
        last_bins = {(feature, np.inf) for feature, _ in thresholds} or {(0, np.inf)}
        return cls(*map(np.array, zip(*sorted([*thresholds, *last_bins]))))

    def __len__(self) -> int:
        return len(self.cut)

    @cached_property
    def firsts(self) -> np.ndarray:
        """The index of the first bin of each binned feature."""
        return np.unique(self.feature, return_index=True)[1]

    @cached_property
    def widest(self) -> int:
        """The maximum number of bins in any feature."""
        return int(np.bincount(self.feature).max())

    @cached_property
    def line(self) -> np.ndarray:
        """For each bin, the row index of its feature in a block's ``codes`` matrix."""
        return np.unique(self.feature, return_inverse=True)[1]

    def encode(self, block: Block) -> Block:
        """Replace ``features`` with ``codes``: bin indices, with one row per binned feature."""
        codes = np.zeros((len(self.firsts), len(block["label"])), np.uint16)
        for feature_row, feature in enumerate(
            np.unique(self.feature[np.isfinite(self.cut)])
        ):
            bin_ids = np.flatnonzero(self.feature == feature)
            codes[feature_row] = bin_ids[0] + self.cut[bin_ids].searchsorted(
                block["features"][:, feature]
            )
        other_columns = {name: block[name] for name in block if name != "features"}
        return other_columns | {"codes": codes}

    def sides(self, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right sums of every split, given per-bin sums on the last axis."""
        cumsum = histogram.cumsum(axis=-1)
        ends = cumsum[..., np.append(self.firsts[1:], len(self)) - 1]
        starts = np.concatenate([np.zeros_like(ends[..., :1]), ends[..., :-1]], axis=-1)
        return (
            cumsum - starts.take(self.line, axis=-1),
            ends.take(self.line, axis=-1) - cumsum,
        )


class FeatureGrids:
    """Small feature groups, each a joint histogram (grid) with one cell per bin combination.

    Updating one cell per grid for each row costs a third as much as updating one bin per feature.
    Per-bin sums are recovered by summing each bin's cells.
    """

    def __init__(self, bins: Bins, rows: int):
        self.bins = bins
        self._widths = np.bincount(bins.line)
        max_terms = min(MAX_GRID_TERMS, rows // ROWS_PER_GRID_TERM)
        self._groups = []
        for feature_row in np.argsort(-self._widths, kind="stable"):
            for group in self._groups:
                if (
                    math.prod(self._widths[[*group, feature_row]]) * (len(group) + 1)
                    <= max_terms
                ):
                    group.append(feature_row)
                    break
            else:
                self._groups.append([feature_row])
        self._starts = np.cumsum(
            [0, *(math.prod(self._widths[group]) for group in self._groups)]
        )
        terms = [
            (
                bins.firsts[feature_row] + bin_offsets.ravel(),
                start + np.arange(bin_offsets.size),
            )
            for group, start in zip(self._groups, self._starts)
            for feature_row, bin_offsets in zip(group, np.indices(self._widths[group]))
        ]
        term_bins, term_cells = np.hstack(terms)
        order = term_bins.argsort(kind="stable")
        self._cells_by_bin = term_cells[order]
        self._bin_starts = term_bins[order].searchsorted(np.arange(len(bins)))

    def __len__(self) -> int:
        return int(self._starts[-1])

    def encode(self, block: Block) -> Block:
        """Encode a block's ``features`` as ``cells``: cell indices, with one row per grid.

        Transferring a block to a task costs more than aggregating it, so the result has only the
        required columns, in the smallest possible dtypes.
        """
        bins = self.bins
        codes = self.bins.encode(block)["codes"]
        bin_offsets = codes - bins.firsts[:, None]
        cells = [
            start + np.ravel_multi_index(bin_offsets[group], self._widths[group])
            for group, start in zip(self._groups, self._starts)
        ]
        folds = block["source_folds"].astype(np.uint64)
        return {
            "label": block["label"].astype(np.uint8),
            "draw": block["draw"],
            "is_synthetic": block["is_synthetic"],
            "source_folds": folds.astype(np.min_scalar_type(folds.max(initial=0))),
            "cells": np.array(cells, np.min_scalar_type(len(self))),
        }

    def with_sides(self, block: Block, splits: np.ndarray) -> Block:
        """Add ``beyond`` to an encoded block: per bin, a bitmask of the rows its split sends right.

        Only the bitmasks for the given ``splits`` are initialised.
        """
        bins, splits = self.bins, np.unique(splits)
        right_masks = np.empty(
            (len(bins), math.ceil(len(block["label"]) / 8)), np.uint8
        )
        for group, start, cells in zip(
            self._groups, self._starts.tolist(), block["cells"]
        ):
            cells = cells - start
            stride = int(math.prod(self._widths[group]))
            for feature_row in group:
                stride //= int(self._widths[feature_row])
                for split in splits[bins.line[splits] == feature_row].tolist():
                    last_left_cell = (
                        split - int(bins.firsts[feature_row]) + 1
                    ) * stride - 1
                    right_masks[split] = np.packbits(cells > last_left_cell)
                if feature_row != group[-1]:
                    cells -= cells // stride * stride
        return block | {"beyond": right_masks}

    def by_bin(self, cell_sums: np.ndarray) -> np.ndarray:
        """Aggregate per-cell sums into per-bin sums along the last axis."""
        return np.add.reduceat(
            cell_sums.take(self._cells_by_bin, axis=-1), self._bin_starts, axis=-1
        )
