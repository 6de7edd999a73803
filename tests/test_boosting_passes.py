"""Tests for the amount of data aggregated in each gradient boosting pass."""

import numpy as np

from riskmill.learners import boosting
from riskmill.learners.binning import Bins, FeatureGrids
from riskmill.learners.training_set import Subset, TrainingSet
from tests.support import make_features_df


def test_feature_grids_reproduce_per_feature_histograms():
    bins_per_feature = [32, 2, 30, 2, 4, 17, 2]
    cuts = [
        (i, cut)
        for i, size in enumerate(bins_per_feature)
        for cut in [*range(size - 1), np.inf]
    ]
    bins = Bins(*map(np.array, zip(*cuts)))
    block = dict.fromkeys(
        ["label", "draw", "is_synthetic", "source_folds"], np.zeros(500)
    )
    block["features"] = np.random.default_rng(1).integers(
        0, bins_per_feature, (500, len(bins_per_feature))
    )
    grids = FeatureGrids(bins, rows=10**6)
    cells = grids.encode(block)["cells"]
    assert len(cells) == 3
    np.testing.assert_array_equal(
        grids.by_bin(np.bincount(cells.ravel(), minlength=len(grids))),
        np.bincount(bins.encode(block)["codes"].ravel(), minlength=len(bins)),
    )


def test_passes_aggregate_only_smaller_children_and_limit_tree_replay(
    spark, monkeypatch
):
    features = np.random.default_rng(2).normal(size=(400, 3))
    pass_stats = []
    df = make_features_df(
        spark, "row_id", features, label=(features.prod(axis=1) > 0.1) * 1
    )
    learner = boosting.Boosting(trees=12, depth=2)
    original_count_level = boosting._count_level

    def count_level_spy(blocks, steps, grids, tree_idx, level):
        sums, (step,) = (
            original_count_level(blocks, steps, grids, tree_idx, level),
            steps.values(),
        )
        pass_stats.append((level, sums[1].sum() / 3, len(step.leaf_values)))
        if tree_idx == 10:
            spark.catalog.clearCache()
        return sums

    with TrainingSet(df, list("abc")) as training:
        expected = learner.fit(training).probability(features)
        monkeypatch.setattr(boosting, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(boosting, "_count_level", count_level_spy)
        np.testing.assert_array_equal(
            learner.fit(training).probability(features), expected
        )
    assert all(
        row_count <= 200 if level else row_count == 400
        for level, row_count, _ in pass_stats
    )
    assert max(replayed_trees for *_, replayed_trees in pass_stats) < 5


def test_compact_block_encoding_preserves_splits_and_subsets():
    bins_per_feature = [32, 2, 30, 2, 4, 17, 2]
    rng = np.random.default_rng(4)
    cuts = [
        (i, cut)
        for i, size in enumerate(bins_per_feature)
        for cut in [*range(size - 1), np.inf]
    ]
    bins = Bins(*map(np.array, zip(*cuts)))
    block = {
        "features": rng.integers(0, bins_per_feature, (501, len(bins_per_feature))),
        "label": rng.integers(0, 2, 501),
        "draw": rng.random(501),
        "is_synthetic": rng.random(501) < 0.5,
        "source_folds": 1 << rng.integers(0, 5, 501),
    }
    for grids in (FeatureGrids(bins, rows=501), FeatureGrids(bins, rows=10**6)):
        encoded = grids.encode(block)
        assert sum(column.nbytes for column in encoded.values()) <= 18 * 501
        right_bitmasks = grids.with_sides(encoded, np.arange(len(bins)))["beyond"]
        goes_right = block["features"][:, bins.feature] > bins.cut
        np.testing.assert_array_equal(
            np.unpackbits(right_bitmasks, axis=1, count=501).T, goes_right
        )
        for subset in (Subset().without(4), Subset().only(2), Subset().without(9)):
            np.testing.assert_array_equal(subset.mask(encoded), subset.mask(block))
