"""Histogram-based gradient-boosted trees with log loss and Newton leaf values.

Trees are built sequentially. Spark ML's booster does the same, but has no leaf regularisation and
rescans the data for every model. Here all candidates and folds of a search share each pass. A
training set small enough to broadcast needs no distributed passes: each model is then trained in
its own task, with the same result.

Below the root, histograms are built only for the smaller child of each node. Its sibling's are
derived by subtraction from the parent's.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import batched
from typing import NamedTuple

import numpy as np

from riskmill.cohort import SEED
from riskmill.functions.arrays import route_to_leaves, expit, hash_keys
from riskmill.learners.base import Learner, Trial, fit_on_samples
from riskmill.learners.binning import Bins, FeatureGrids
from riskmill.learners.blocks import Block, Blocks, Sums
from riskmill.learners.training_set import Subset, TrainingSet
from riskmill.learners.trees import BoostedModel, build_complete_trees
from riskmill.runtime import concurrent_map

BROADCAST_ROWS = 131_072
LARGE_MODEL_LEAVES = 10_000
RUNS_PER_PASS = 60
TREES_PER_CACHE = 5
TREES_PER_CHECKPOINT = 25
MAX_CELLS_TO_COLLECT = 32_768


@dataclass(frozen=True)
class Boosting(Learner):
    """Boosted trees, optionally regularised by subsampling and an L2 penalty on leaf values.

    Each tree trains on a random ``row_share`` of the rows and each split considers a random
    ``feature_share`` of the features. ``min_leaf_weight`` is the minimum sum of Hessians,
    p * (1 - p), per leaf. With ``max_training_rows`` the model trains on ``TrainingSet.sample``.
    """

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    leaf_penalty: float = 0.0
    min_leaf_weight: float = 1.0
    max_training_rows: int | None = None
    seed: int = SEED

    @classmethod
    def fit_many(
        cls, training: TrainingSet, trials: Sequence[Trial]
    ) -> list[BoostedModel]:
        return fit_on_samples(training, trials, _fit_trials)

    @property
    def is_bulky(self) -> bool:
        return self.trees * 2**self.depth >= LARGE_MODEL_LEAVES

    @property
    def takes_many_passes(self) -> bool:
        return True

    def drawn_features(self, tree_no: int, level: int, features: int) -> np.ndarray:
        """Return a mask of the features sampled as split candidates for each node of a level."""
        sort_keys = np.random.default_rng([self.seed, tree_no, level]).random(
            (2**level, features)
        )
        return sort_keys.argsort(axis=1) < max(1, round(self.feature_share * features))


class _LevelSplits(NamedTuple):
    """The splits and gains of a level's nodes, with their children's leaf values and row counts."""

    split: np.ndarray
    gain: np.ndarray
    leaf_value: np.ndarray
    leaf_cover: np.ndarray


class _SplitResult(NamedTuple):
    """A level's splits, its node histograms and the side of each node's smaller child."""

    level: _LevelSplits
    histograms: Sums
    smaller: np.ndarray


class _SubsetRows:
    """The rows of a block that belong to a subset, shared by all models trained on that subset."""

    def __init__(self, block: Block, grids: FeatureGrids, subset: Subset):
        self.block = block
        self.grids = grids
        self.places = np.flatnonzero(subset.mask(block))

    def histograms(
        self, step: "_Step", tree_no: int, level: int, margins: np.ndarray
    ) -> Sums:
        """Build gradient and count histograms of the sampled rows for the root or smaller children.

        Each row's residual and Hessian are packed into the real and imaginary parts of a complex
        number, so one scatter-add accumulates both. ``margins`` holds the rows' saved margins.
        """
        block, learner = self.block, step.learner
        subset_indices = np.arange(len(self.places))
        row_indices = self.places
        parents = None
        if level:
            parents, in_smaller_child = _route_to_smaller_children(
                block, step.splits[-1], step.smaller
            )
            subset_indices = np.flatnonzero(_take_rows(in_smaller_child, row_indices))
            row_indices = self._places_of(subset_indices)
        if learner.row_share < 1:
            hashes = hash_keys(
                _take_rows(block["draw"], row_indices), learner.seed << 32 | tree_no
            )
            sampled_indices = np.flatnonzero(
                hashes < np.uint64(learner.row_share * 2**64)
            )
            subset_indices = (
                subset_indices.take(sampled_indices) if level else sampled_indices
            )
            row_indices = self._places_of(subset_indices)
        probability = expit(
            step.advanced(_take_rows(margins, subset_indices), block, row_indices)
        )
        grad_stats = np.empty(len(row_indices), complex)
        np.subtract(
            _take_rows(block["label"], row_indices), probability, out=grad_stats.real
        )
        np.maximum(
            probability * (1 - probability), np.finfo(float).tiny, out=grad_stats.imag
        )

        node_offsets = (
            _take_rows(parents, row_indices) * np.intp(len(self.grids))
            if level
            else np.intp(0)
        )
        sums = np.zeros((max(2**level // 2, 1), len(self.grids)), complex)
        counts = np.zeros(sums.size, np.intp)
        cells = np.empty(len(row_indices), np.intp)
        for grid_cells in block["cells"]:
            np.add(node_offsets, _take_rows(grid_cells, row_indices), out=cells)
            np.add.at(sums.ravel(), cells, grad_stats)
            counts += np.bincount(cells, minlength=len(counts))
        return [self.grids.by_bin(sums), self.grids.by_bin(counts.reshape(sums.shape))]

    def saved_margins(self, name: str, intercept: float) -> np.ndarray:
        """Return the margins saved in the block for these rows, defaulting to the intercept."""
        return (
            self.block[name]
            if name in self.block
            else np.full(len(self.places), intercept)
        )

    def _places_of(self, indices: np.ndarray) -> np.ndarray:
        return (
            indices
            if len(self.places) == len(self.block["label"])
            else self.places.take(indices)
        )


class _Step(NamedTuple):
    """The state of one model needed for a single pass over the data.

    Each tree is stored as its split bin indices in level order. ``splits`` holds the completed
    trees not yet included in the saved margins, one per row of ``leaf_values``, followed by the
    tree in progress. ``smaller`` comes from that tree's latest ``_SplitResult``.
    """

    learner: Boosting
    subset: Subset
    intercept: float
    splits: np.ndarray
    leaf_values: np.ndarray
    smaller: np.ndarray | None

    def advanced(
        self, margins: np.ndarray, block: Block, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the given rows' saved margins, updated to include all completed trees."""
        for splits, values in zip(
            self.splits, self.leaf_values if len(row_indices) else ()
        ):
            margins = margins + values.take(
                _take_rows(_assign_leaves(block, splits)[0], row_indices)
            )
        return margins


class _BoostingRun:
    """The mutable training state of one boosted model."""

    def __init__(
        self, learner: Boosting, subset: Subset, class_counts: np.ndarray, bins: Bins
    ):
        self.learner = learner
        self.subset = subset
        self.bins = bins
        log_negatives, log_positives = np.log(np.maximum(class_counts, 1e-6))
        self.intercept = float(log_positives - log_negatives)
        split_shape = (learner.trees, 2**learner.depth - 1)
        leaf_shape = (learner.trees, 2**learner.depth)
        self.grown = _LevelSplits(
            np.zeros(split_shape, np.uint16),
            np.zeros(split_shape),
            np.zeros(leaf_shape),
            np.zeros(leaf_shape),
        )
        self.above: _SplitResult | None = None

    def step(self, tree_no: int, saved_at: int) -> _Step:
        """Return the state for a pass, given margins last saved before tree ``saved_at``."""
        splits = self.grown.split
        values = self.grown.leaf_value
        pending_trees = splits[saved_at : tree_no + 1], values[saved_at:tree_no]
        smaller = self.above and self.above.smaller
        return _Step(self.learner, self.subset, self.intercept, *pending_trees, smaller)

    def grow(self, tree_no: int, level: int, counted: Sums) -> None:
        """Split the nodes of a level, given the histograms of the root or the smaller children."""
        if level:
            derive_siblings = partial(_derive_sibling_histograms, self.above.smaller)
            counted = list(map(derive_siblings, counted, self.above.histograms))
        self.above = _find_best_splits(
            *counted, self.bins, self.learner, tree_no, level
        )
        level_splits = self.above.level
        self.grown.split[tree_no, _level_slice(level)] = level_splits.split
        self.grown.gain[tree_no, _level_slice(level)] = level_splits.gain
        if level == self.learner.depth - 1:
            self.grown.leaf_value[tree_no] = level_splits.leaf_value
            self.grown.leaf_cover[tree_no] = level_splits.leaf_cover

    def model(self) -> BoostedModel:
        """Build the fitted model, converting bin indices back to split thresholds."""
        split, gain, value, cover = self.grown
        trees = build_complete_trees(
            self.bins.feature[split], self.bins.cut[split], gain, value, cover
        )
        return BoostedModel(self.intercept, trees)


def _fit_trials(training: TrainingSet, trials: Sequence[Trial]) -> list[BoostedModel]:
    """Fit all trials, sharing one run between those that differ only in their number of trees."""
    keys = [(replace(learner, trees=0), subset) for learner, subset in trials]
    longest_by_key = dict(
        sorted(zip(keys, trials), key=lambda entry: entry[1].learner.trees)
    )
    runs = sorted(longest_by_key.values(), key=lambda trial: -trial.learner.depth)
    if training.size <= BROADCAST_ROWS:
        models = training.blocks.side_by_side(
            partial(_boost_in_task, training.grids), runs
        )
    else:
        batches = batched(runs, RUNS_PER_PASS)
        models = sum(
            concurrent_map(
                training.spark, partial(_boost_distributed, training), batches
            ),
            [],
        )
    models_by_run = dict(zip(runs, models))
    return [
        replace(
            model := models_by_run[longest_by_key[key]],
            trees=model.trees.first(learner.trees),
        )
        for key, (learner, _) in zip(keys, trials)
    ]


def _boost_in_task(grids: FeatureGrids, block: Block, trial: Trial) -> BoostedModel:
    learner = trial.learner
    mask = trial.subset.mask(block)
    block = grids.encode({name: column[mask] for name, column in block.items()})
    block = grids.with_sides(block, np.arange(len(grids.bins)))
    rows = _SubsetRows(block, grids, trial.subset)
    run = _BoostingRun(*trial, np.bincount(block["label"], minlength=2), grids.bins)
    margins = np.full(len(rows.places), run.intercept)
    for tree_no in range(learner.trees):
        for level in range(learner.depth):
            step = run.step(tree_no, saved_at=tree_no)
            run.grow(tree_no, level, rows.histograms(step, tree_no, level, margins))
        margins = run.step(tree_no + 1, saved_at=tree_no).advanced(
            margins, block, rows.places
        )
    return run.model()


def _boost_distributed(
    training: TrainingSet, trials: Sequence[Trial]
) -> list[BoostedModel]:
    """Train with one distributed pass per level of each tree, shared by all active models."""
    counts = training.class_sizes([subset for _, subset in trials])
    runs = [
        _BoostingRun(*trial, class_counts, training.bins)
        for trial, class_counts in zip(trials, counts)
    ]
    shared_blocks = blocks = training.gridded_blocks
    grids, saved_at = training.grids, 0
    try:
        for tree_no in range(max(run.learner.trees for run in runs)):
            active = {
                f"margins_{i}": r
                for i, r in enumerate(runs)
                if tree_no < r.learner.trees
            }
            checkpoint = tree_no % TREES_PER_CHECKPOINT == 0
            if tree_no and (checkpoint or tree_no - saved_at == TREES_PER_CACHE):
                steps = {
                    name: run.step(tree_no, saved_at) for name, run in active.items()
                }
                new_blocks = blocks.map(
                    partial(_with_margins, steps, grids), checkpoint=checkpoint
                )
                old_blocks, blocks, saved_at = blocks, new_blocks, tree_no
                if old_blocks is not shared_blocks:
                    old_blocks.release()
            for level in range(max(run.learner.depth for run in active.values())):
                active = {
                    name: run
                    for name, run in active.items()
                    if level < run.learner.depth
                }
                steps = {
                    name: run.step(tree_no, saved_at) for name, run in active.items()
                }
                histograms = _count_level(blocks, steps, grids, tree_no, level)
                for run, run_histograms in zip(active.values(), batched(histograms, 2)):
                    run.grow(tree_no, level, run_histograms)
    finally:
        if blocks is not shared_blocks:
            blocks.release()
    return [run.model() for run in runs]


def _with_split_masks(
    steps: dict[str, _Step], grids: FeatureGrids, block: Block
) -> Block:
    return grids.with_sides(
        block, np.concatenate([step.splits.ravel() for step in steps.values()])
    )


def _with_margins(steps: dict[str, _Step], grids: FeatureGrids, block: Block) -> Block:
    block_with_masks = _with_split_masks(steps, grids, block)
    get_subset_rows = cache(partial(_SubsetRows, block_with_masks, grids))
    margins = {}
    for name, step in steps.items():
        rows = get_subset_rows(step.subset)
        margins[name] = step.advanced(
            rows.saved_margins(name, step.intercept), block_with_masks, rows.places
        )
    return block | margins


def _count_level(
    blocks: Blocks,
    steps: dict[str, _Step],
    grids: FeatureGrids,
    tree_no: int,
    level: int,
) -> Sums:
    """Build a level's histograms in one pass, merging small ones on the driver to save a stage."""

    def build_histograms(block: Block) -> Sums:
        get_subset_rows = cache(
            partial(_SubsetRows, _with_split_masks(steps, grids, block), grids)
        )
        sums = []
        for name, step in steps.items():
            rows = get_subset_rows(step.subset)
            sums += rows.histograms(
                step, tree_no, level, rows.saved_margins(name, step.intercept)
            )
        return sums

    if len(steps) * 2**level * len(grids.bins) <= MAX_CELLS_TO_COLLECT:
        return blocks.total(build_histograms)
    return blocks.total(build_histograms, list)


def _derive_sibling_histograms(
    smaller: np.ndarray, counted: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Return all child histograms, deriving each larger child's as parent minus smaller child."""
    children = (parents - counted).repeat(2, axis=0)
    children[2 * np.arange(len(parents)) + smaller] = counted
    return children


def _find_best_splits(
    grad_stats: np.ndarray,
    counts: np.ndarray,
    bins: Bins,
    learner: Boosting,
    tree_no: int,
    level: int,
) -> _SplitResult:
    """Find each node's best split, using the last bin (a no-op) if none has positive gain."""

    def newton_step(sums: np.ndarray) -> np.ndarray:
        return sums.real / np.maximum(sums.imag + learner.leaf_penalty, 1e-12)

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums.real * newton_step(sums)

    nodes, (left, right) = np.arange(len(grad_stats)), bins.sides(grad_stats)
    gains = score_leaf(left) + score_leaf(right) - score_leaf(left[:, -1:])
    gains *= np.minimum(left.imag, right.imag) >= learner.min_leaf_weight
    if learner.feature_share < 1:
        gains *= learner.drawn_features(tree_no, level, len(bins.firsts))[:, bins.line]
    # Break floating-point near-ties by bin order, so the result is independent of summation order.
    best = (gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
    split = np.where(gains[nodes, best] > 1e-9, best, len(bins) - 1)

    def get_child_sums(sides: Sequence[np.ndarray]) -> np.ndarray:
        return np.column_stack([side[nodes, split] for side in sides]).ravel()

    values = learner.learning_rate * newton_step(get_child_sums((left, right)))
    cover = get_child_sums(bins.sides(counts))
    level_splits = _LevelSplits(split, gains[nodes, split], values, cover)
    return _SplitResult(
        level_splits, [grad_stats, counts], smaller=cover[1::2] < cover[::2]
    )


def _take_rows(column: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at sorted, unique indices, avoiding a copy if all rows are selected."""
    return column if len(indices) == len(column) else column.take(indices)


def _level_slice(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def _assign_leaves(block: Block, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return route_to_leaves(block["beyond"], splits, len(block["label"]))


def _route_to_smaller_children(
    block: Block, splits: np.ndarray, smaller: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's node on the last split level and whether it goes to the smaller child."""
    level_start = len(smaller) - 1
    nodes, node_masks = _assign_leaves(block, splits[:level_start])
    flip_mask = np.where(smaller, np.uint8(0), np.uint8(0xFF))[:, None]
    node_masks &= (
        block["beyond"].take(splits[level_start : 2 * level_start + 1], axis=0)
        ^ flip_mask
    )
    return nodes, np.unpackbits(
        np.bitwise_or.reduce(node_masks), count=len(nodes)
    ).view(bool)
