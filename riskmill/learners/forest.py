"""Random forests (Breiman, 2001). Trees for all folds and candidates share passes over the data."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.cohort import SEED
from riskmill.functions.arrays import hash_keys
from riskmill.learners.base import (
    SCORE_SCHEMA,
    Learner,
    Model,
    Trial,
    fit_on_samples,
    build_score_batch,
)
from riskmill.learners.blocks import Block
from riskmill.learners.forest_growth import TreeSpec, grow_trees
from riskmill.learners.training_set import Subset, TrainingSet
from riskmill.learners.trees import Trees, normalise_to_proportions
from riskmill.runtime import concurrent_map

UNLIMITED_DEPTH = 64
LARGE_MODEL_DEPTH = 12

MIN_TREES_PER_GROUP = 50
MAX_TREES_PER_GROUP = 500


@dataclass(frozen=True, eq=False)
class ForestModel(Model):
    """A fitted forest that averages the positive-class fraction of a row's leaf across trees."""

    trees: Trees

    def probability(self, features: np.ndarray) -> np.ndarray:
        return self.trees.total(features) / len(self.trees.roots)

    def storage(self) -> int:
        return id(self.trees.cut)

    def importances(self, num_features: int) -> np.ndarray:
        return normalise_to_proportions(
            normalise_to_proportions(self.trees.gains(num_features)).sum(axis=0)
        )


class _TreeSequence(NamedTuple):
    """An unbounded, seeded sequence of trees. A forest is a prefix pruned to a given depth."""

    subset: Subset
    min_leaf: int
    seed: int

    def first(self, count: int) -> list[TreeSpec]:
        keys = hash_keys(np.arange(count), self.seed).tolist()
        return [TreeSpec(key, self.subset, self.min_leaf) for key in keys]


@dataclass(frozen=True)
class RandomForest(Learner):
    """Gini trees on bootstrap samples; each split considers sqrt(n) of the n features.

    The size of a deep tree scales with the row count, and the model is sent to every executor. Set
    ``max_training_rows`` for deep forests so that they train on ``TrainingSet.sample``.
    """

    trees: int = 100
    depth: int = 10
    min_split: int = 2
    min_leaf: int = 1
    max_training_rows: int | None = None
    seed: int = SEED

    @classmethod
    def fit_many(
        cls, training: TrainingSet, trials: Sequence[Trial]
    ) -> list[ForestModel]:
        return fit_on_samples(training, trials, _fit_trials)

    @classmethod
    def fit_and_score(
        cls,
        training: TrainingSet,
        trials: Sequence[Trial],
        eval_subsets: Sequence[Subset],
    ) -> DataFrame:
        """Fit and score the trials. Forests that share trees use one copy and one traversal."""
        groups = defaultdict(dict)
        for request_id, ((learner, subset), eval_subset) in enumerate(
            zip(trials, eval_subsets)
        ):
            sequence = _TreeSequence(subset, learner.min_leaf, learner.seed)
            groups[sequence, learner.max_training_rows, eval_subset][
                request_id
            ] = learner

        def fit_and_score_group(group_key: tuple) -> DataFrame:
            (sequence, max_rows, eval_subset), forests = group_key, groups[group_key]
            depths = _get_required_depths(
                [(learner, sequence) for learner in forests.values()]
            )
            trees = _grow_trees_in_parallel(
                training.sample(max_rows), depths, len(groups)
            )
            return training.blocks.to_rows(
                _ForestScoringGroup(forests, trees, eval_subset).scores, SCORE_SCHEMA
            )

        return reduce(
            DataFrame.unionByName,
            concurrent_map(training.spark, fit_and_score_group, groups),
        )

    @property
    def is_bulky(self) -> bool:
        return self.depth >= LARGE_MODEL_DEPTH


def _fit_trials(training: TrainingSet, trials: Sequence[Trial]) -> list[ForestModel]:
    """Fit all trials, growing each shared tree once to the maximum depth required."""
    forests = [
        (learner, _TreeSequence(subset, learner.min_leaf, learner.seed))
        for learner, subset in trials
    ]
    depths = _get_required_depths(forests)
    tree_counts = defaultdict(int)
    for learner, sequence in forests:
        tree_counts[sequence] = max(tree_counts[sequence], learner.trees)
    all_trees = _grow_trees_in_parallel(training, depths)
    root_by_spec = dict(zip(depths, all_trees.roots))

    @cache
    def prune_trees(sequence: _TreeSequence, depth: int, min_split: int) -> Trees:
        roots = np.array(
            [root_by_spec[spec] for spec in sequence.first(tree_counts[sequence])]
        )
        return replace(all_trees, roots=roots).pruned(depth, min_split)

    return [
        ForestModel(
            prune_trees(sequence, learner.depth, learner.min_split).first(learner.trees)
        )
        for learner, sequence in forests
    ]


def _get_required_depths(
    forests: Sequence[tuple[RandomForest, _TreeSequence]],
) -> dict[TreeSpec, int]:
    depths = defaultdict(int)
    for learner, sequence in forests:
        for spec in sequence.first(learner.trees):
            depths[spec] = max(depths[spec], learner.depth)
    return depths


@dataclass(frozen=True, eq=False)
class _ForestScoringGroup:
    """Forests keyed by request ID (``exam_no``), their shared trees, and the subset to score."""

    forests: dict[int, RandomForest]
    trees: Trees
    subset: Subset

    def scores(self, block: Block) -> Iterator[pa.RecordBatch]:
        mask = self.subset.mask(block)
        totals = {params: np.zeros(mask.sum()) for params in self._values}
        for num_trees, leaves in enumerate(
            self.trees.leaves(block["features"][mask]), 1
        ):
            for params, values in self._values.items():
                totals[params] += values.take(leaves)
            for request_id, learner in self.forests.items():
                if learner.trees == num_trees:
                    yield build_score_batch(
                        request_id,
                        block,
                        mask,
                        totals[learner.depth, learner.min_split] / num_trees,
                    )

    @cached_property
    def _values(self) -> dict[tuple[int, int], np.ndarray]:
        pruning_params = {
            (learner.depth, learner.min_split) for learner in self.forests.values()
        }
        return {params: self.trees.pruned_values(*params) for params in pruning_params}


def _grow_trees_in_parallel(
    training: TrainingSet, depths: dict[TreeSpec, int], num_jobs: int = 1
) -> Trees:
    """Grow trees in concurrent batches to use cores that ``num_jobs`` jobs would leave idle."""
    target_size = math.ceil(len(depths) / math.ceil(training.spare_lanes / num_jobs))
    batch_size = min(max(target_size, MIN_TREES_PER_GROUP), MAX_TREES_PER_GROUP)
    batches = map(dict, batched(depths.items(), batch_size))
    return Trees.joined(
        concurrent_map(training.spark, partial(grow_trees, training), batches)
    )
