"""Tests for driver memory usage during grid search."""

import numpy as np

from riskmill.learners.base import Trial
from riskmill.learners.forest import UNLIMITED_DEPTH, RandomForest
from riskmill.learners.training_set import Subset, TrainingSet
from riskmill.learners.trees import Trees
from tests.support import to_pandas, make_features_df


def test_forests_sharing_trees_are_scored_without_pruned_copies(spark, monkeypatch):
    rng = np.random.default_rng(5)
    folds = np.arange(300, dtype=np.int32) % 5
    features = rng.normal(size=(300, 4))
    df = make_features_df(
        spark, "row_id", features, label=rng.integers(0, 2, 300), fold_no=folds
    )
    grid = RandomForest().grid(
        trees=[2, 5], depth=[3, UNLIMITED_DEPTH], min_split=[2, 9], min_leaf=[1, 2]
    )
    trials = [Trial(learner, Subset().without(0)) for learner in grid]
    with TrainingSet(df, list("abcd")) as training_set:
        models = RandomForest.fit_many(training_set, trials)
        monkeypatch.delattr(Trees, "pruned")
        scores_df = RandomForest.fit_and_score(
            training_set, trials, [Subset().only(0)] * len(grid)
        )
        scores = to_pandas(scores_df, "exam_no", "row_id").score
    expected = [model.probability(features[folds == 0]) for model in models]
    np.testing.assert_array_equal(scores, np.concatenate(expected))
