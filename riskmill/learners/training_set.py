"""Preprocessed, labelled training data, with cached representations and subset filters."""

import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.cohort import SEED
from riskmill.functions.arrays import to_matrix
from riskmill.functions.scalar import number, random_bits, random_fraction
from riskmill.learners.binning import BINS_PER_FEATURE, Bins, FeatureGrids
from riskmill.learners.blocks import Block, Blocks
from riskmill.operators.frames import with_columns, project, aggregate_by
from riskmill.operators.quantiles import compute_order_statistics
from riskmill.operators.splitting import NUM_FOLDS
from riskmill.runtime import run_concurrently, materialize, get_parallelism

MIN_ROWS_PER_TASK = 12_000
MAX_ROWS_PER_TASK = 1_000_000

# Histograms are built per block, so a block needs this many rows to amortise their cost.
ROWS_PER_HISTOGRAM = 65_536


@dataclass(frozen=True)
class Subset:
    """A subset of a training set, defined by a filter to avoid copying rows."""

    excluded_folds: int = 0
    draw_limit: float = 1.0
    real_only: bool = False

    def without(self, fold: int) -> "Subset":
        """Exclude a fold and all synthetic rows derived from it."""
        return replace(self, excluded_folds=self.excluded_folds | 1 << fold)

    def only(self, fold: int) -> "Subset":
        """Keep only the real rows of the given fold."""
        return replace(
            self, excluded_folds=self.excluded_folds | ~(1 << fold), real_only=True
        )

    def real(self) -> "Subset":
        """Exclude synthetic rows."""
        return replace(self, real_only=True)

    def has_fold(self, fold: int) -> bool:
        """Return whether the subset includes the fold."""
        return not self.excluded_folds >> fold & 1

    def condition(self) -> str:
        """Return the filter as a SQL predicate on ``TrainingSet.rows``."""
        predicate = f"(source_folds & {self.excluded_folds}) = 0 AND draw < {number(self.draw_limit)}"
        return f"{predicate} AND NOT is_synthetic" if self.real_only else predicate

    def mask(self, block: Block) -> np.ndarray:
        """Return a boolean mask selecting the block's rows that belong to the subset."""
        folds = block["source_folds"]
        in_subset = (folds & np.int64(self.excluded_folds).astype(folds.dtype)) == 0
        in_subset &= block["draw"] < self.draw_limit
        return in_subset & ~block["is_synthetic"] if self.real_only else in_subset


class TrainingSet:
    """Training data for learners. Use it as a context manager so that its caches are released.

    ``rows`` must contain ``row_id``, a 0/1 ``label`` and null-free ``features``, named by
    ``feature_names``. Cross-validation also requires ``fold_no``. Oversampled sets instead have
    ``is_synthetic`` and ``source_folds``, a bitmask of the folds each row was derived from.
    Trees consider at most ``bins_per_feature`` split thresholds per feature.
    """

    def __init__(
        self,
        rows: DataFrame,
        feature_names: Sequence[str],
        folds: int = NUM_FOLDS,
        bins_per_feature: int = BINS_PER_FEATURE,
    ):
        self.spark = rows.sparkSession
        self.feature_names = list(feature_names)
        self.bins_per_feature = bins_per_feature
        self.folds = range(folds)
        fold_mask_expr = "shiftleft(1L, fold_no)" if "fold_no" in rows.columns else "0L"
        defaults = {"is_synthetic": "false", "source_folds": fold_mask_expr}
        missing_cols = {
            name: sql for name, sql in defaults.items() if name not in rows.columns
        }
        random_expr = random_fraction(SEED, "training", "is_synthetic", "row_id")
        with_defaults_df = with_columns(rows, **missing_cols)
        self.rows = project(
            with_defaults_df, "row_id", "label", "features", *defaults, draw=random_expr
        )
        counts = aggregate_by(
            self.rows, total="count(*)", positives="count_if(label = 1)"
        ).first()
        self.size, self.positives = counts
        self._cached: dict[str, object] = {}
        self._locks: dict[str, threading.Lock] = {}

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *exc_info) -> None:
        for cached in self._cached.values():
            if isinstance(cached, Blocks):
                cached.release()
            elif isinstance(cached, TrainingSet):
                cached.__exit__(*exc_info)

    @property
    def has_both_classes(self) -> bool:
        """Whether the data contains both positive and negative labels."""
        return 0 < self.positives < self.size

    @property
    def partitions(self) -> int:
        """The partition count, balancing cluster utilisation against per-task overhead."""
        parallel_tasks = min(
            get_parallelism(self.spark), self.size // MIN_ROWS_PER_TASK
        )
        return max(1, parallel_tasks, math.ceil(self.size / MAX_ROWS_PER_TASK))

    @property
    def spare_lanes(self) -> int:
        """The number of passes over the data that the cluster can run concurrently."""
        return max(1, get_parallelism(self.spark) // self.partitions)

    @property
    def shuffled(self) -> DataFrame:
        """The rows evenly repartitioned, in a deterministic order independent of storage layout."""
        return self.rows.repartition(self.partitions, "draw").sortWithinPartitions(
            "draw", "row_id"
        )

    @property
    def blocks(self) -> Blocks:
        """Blocks with one array per column of ``rows``."""
        if not self.size:
            raise ValueError("There are no rows to train on.")
        return self._once(
            "blocks", lambda: Blocks.pack(self.shuffled, self.partitions, _to_block)
        )

    @property
    def bins(self) -> Bins:
        """Candidate split thresholds for decision trees, computed concurrently with ``blocks``."""
        jobs = (lambda: Bins.fit(self.rows, self.bins_per_feature), lambda: self.blocks)
        return self._once("bins", lambda: run_concurrently(self.spark, *jobs)[0])

    @property
    def binned_blocks(self) -> Blocks:
        """``blocks`` with features encoded as bin indices."""
        return self._once(
            "binned", lambda: self.blocks.map(self.bins.encode, ROWS_PER_HISTOGRAM)
        )

    @property
    def grids(self) -> FeatureGrids:
        """Grids that each combine the ``bins`` of several features."""
        return self._once("grids", lambda: FeatureGrids(self.bins, self.size))

    @property
    def gridded_blocks(self) -> Blocks:
        """``blocks`` with features encoded as cell indices in ``grids``."""
        return self._once(
            "gridded", lambda: self.blocks.map(self.grids.encode, ROWS_PER_HISTOGRAM)
        )

    def sample(self, max_rows: int | None) -> "TrainingSet":
        """Return a stratified sample of at most ``max_rows`` rows, or all rows if it is None.

        Rows with the lowest ID hashes in each class are selected, so the sample is deterministic.
        """
        if max_rows is None or self.size <= max_rows:
            return self

        def build_sample() -> TrainingSet:
            hash_expr = random_bits(SEED, "sample", "is_synthetic", "row_id")
            quota_expr = f"n * CAST({max_rows} AS decimal(19)) DIV {self.size}"
            cutoffs = compute_order_statistics(
                project(self.rows, "label", value=hash_expr), ["label"], [quota_expr]
            )
            predicates = [
                f"label = {label} AND {hash_expr} <= {cutoff}L"
                for (label,), (_, (cutoff,)) in cutoffs.items()
                if cutoff is not None
            ]
            sample_df = materialize(
                self.rows.filter(" OR ".join(predicates) or "false")
            )
            return TrainingSet(
                sample_df, self.feature_names, len(self.folds), self.bins_per_feature
            )

        return self._once(f"sample of {max_rows}", build_sample)

    def class_sizes(self, subsets: Sequence[Subset]) -> list[np.ndarray]:
        """Count the rows with label 0 and label 1 in each subset."""
        return self.blocks.total(
            lambda block: [
                np.bincount(block["label"][s.mask(block)], minlength=2) for s in subsets
            ]
        )

    def nested_samples(self, fractions: Sequence[float]) -> list[Subset]:
        """Return a random subset per sampling fraction. Larger subsets contain the smaller ones."""
        edges = np.linspace(0, 1, 2**16 + 1)
        (counts,) = self.blocks.total(
            lambda block: [np.histogram(block["draw"], edges)[0]]
        )
        cutoff_bins = counts.cumsum().searchsorted(np.array(fractions) * self.size)
        return [Subset(draw_limit=float(edges[bin_idx + 1])) for bin_idx in cutoff_bins]

    def _once(self, cache_key: str, build: Callable):
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._cached:
                self._cached[cache_key] = build()
            return self._cached[cache_key]


def _to_block(batch: pa.RecordBatch) -> Block:
    scalars = batch.drop_columns("features")
    block = {
        name: scalars[name].to_numpy(zero_copy_only=False)
        for name in scalars.column_names
    }
    return block | {"features": to_matrix(batch["features"])}
