"""Check each learner against its definition on data with constant, duplicate and rare features."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from riskmill.functions.newton import NotConvergedError
from riskmill.learners import blocks
from riskmill.learners.base import Trial
from riskmill.learners.boosting import Boosting
from riskmill.learners.forest import UNLIMITED_DEPTH, RandomForest
from riskmill.learners.knn import NearestNeighbours
from riskmill.learners.linear import Logistic
from riskmill.learners.spark_ml import SparkMl
from riskmill.learners.stacking import Stacking
from riskmill.learners.svm import SupportVector
from riskmill.learners.training_set import Subset, TrainingSet
from tests.support import (
    reference_roc_auc,
    brute_force_neighbours,
    to_pandas,
    logistic,
    fit_ridge_logistic,
    make_features_df,
)

FEATURE_NAMES = ["linear", "curved", "noise", "rare", "constant", "repeat"]
NUM_ROWS = 900
FOLD_IDS = np.arange(NUM_ROWS) % 5


def sample(seed, size):
    rng = np.random.default_rng(seed)
    linear, quadratic, noise = rng.normal(size=(3, size))
    rare = (rng.random(size) < 0.03) * 1.0
    labels = rng.random(size) < logistic(
        1.5 * linear + 1.5 * quadratic**2 + 2 * rare - 3
    )
    return (
        np.column_stack([linear, quadratic, noise, rare, np.zeros(size), linear]),
        labels * 1,
    )


X, Y = sample(1, NUM_ROWS)
NEW_X, NEW_Y = sample(2, 2000)


@pytest.fixture(scope="module")
def rows(spark):
    return make_features_df(
        spark, "row_id", X, label=Y, fold_no=FOLD_IDS.astype(np.int32)
    )


@pytest.fixture(scope="module")
def training(rows):
    with TrainingSet(rows, FEATURE_NAMES) as training_set:
        yield training_set


def score_new_rows(spark, model):
    return to_pandas(
        model.score(make_features_df(spark, "id", NEW_X)), "id"
    ).probability.to_numpy()


def force_distributed_boosting(monkeypatch):
    """Force the distributed boosting path used for training sets too large to broadcast."""
    monkeypatch.setattr("riskmill.learners.boosting.BROADCAST_ROWS", 0)
    monkeypatch.setattr("riskmill.learners.boosting.TREES_PER_CHECKPOINT", 2)


def test_ridge_logistic_matches_spark_ml(spark, training):
    model = Logistic().fit(training)
    np.testing.assert_allclose(
        [*model.weights, model.intercept], fit_ridge_logistic(X, Y), atol=1e-8
    )
    baseline = SparkMl(
        LogisticRegression(regParam=1 / NUM_ROWS, standardization=False, tol=1e-12)
    )
    np.testing.assert_allclose(
        score_new_rows(spark, model),
        score_new_rows(spark, baseline.fit(training)),
        atol=1e-6,
    )


def test_lasso_weights_satisfy_optimality_conditions(training):
    grid = Logistic(penalty="l1").grid(c_value=[0.001, 0.05, 10.0])
    models = Logistic.fit_many(training, [Trial(learner, Subset()) for learner in grid])
    for learner, model in zip(grid, models):
        residuals = Y - model.probability(X)
        nonzero = model.weights != 0
        neg_gradient = learner.c_value * residuals @ X
        assert abs(residuals.sum()) < 1e-6 and (np.abs(neg_gradient) < 1 + 1e-6).all()
        np.testing.assert_allclose(
            neg_gradient[nonzero], np.sign(model.weights[nonzero]), atol=1e-6
        )
        penalty = np.abs(model.weights).sum() / learner.c_value
        assert model.objective == pytest.approx(
            penalty - np.log(1 - np.abs(residuals)).sum()
        )
    assert (
        not models[0].weights.any()
        and models[2].weights[FEATURE_NAMES.index("constant")] == 0
    )


def test_linear_svm_is_within_one_percent_of_optimal_hinge_objective(training):
    design = np.column_stack([X, np.ones(NUM_ROWS)])
    signs = 2 * Y - 1
    sample_weights = NUM_ROWS / 2 / np.bincount(Y)[Y]

    def objective(weights):
        hinge = np.maximum(1 - signs * (design @ weights), 0)
        return sample_weights @ hinge + weights[:-1] @ weights[:-1] / 2

    weights, best_objective = np.zeros(design.shape[1]), np.inf
    for step in range(1, 20_000):
        neg_gradient = (
            sample_weights * signs * (signs * (design @ weights) < 1)
        ) @ design - [*weights[:-1], 0]
        weights = weights + neg_gradient / NUM_ROWS / step**0.5
        best_objective = min(best_objective, objective(weights))
    model = SupportVector(kernel="linear").fit(training)
    assert objective(np.append(model.weights, model.intercept)) == pytest.approx(
        best_objective, rel=0.01
    )
    assert model.platt.slope > 0 and model.probability(X).mean() == pytest.approx(
        Y.mean()
    )


def test_rbf_svm_approximates_kernel_and_learns_nonlinear_boundary(spark, training):
    model = SupportVector().fit(training)
    kernel = np.exp(-np.square(X[:, None] - X).sum(axis=2) / X.var(axis=0).sum())
    assert np.abs(model.radial(X) @ model.radial(X).T - kernel).mean() < 0.002
    linear_scores = Logistic().fit(training).probability(NEW_X)
    assert (
        reference_roc_auc(NEW_Y, score_new_rows(spark, model))
        > reference_roc_auc(NEW_Y, linear_scores) + 0.1
    )


def test_rbf_svm_uses_custom_gamma(training):
    feature_map = SupportVector(gamma=0.05).fit(training).radial
    kernel = np.exp(-0.05 * np.square(X[:, None] - X).sum(axis=2))
    assert np.abs(feature_map(X) @ feature_map(X).T - kernel).mean() < 0.002


@pytest.mark.parametrize(
    "grid",
    [
        RandomForest().grid(trees=[5, 2], depth=[2, 7], min_split=[40]),
        Boosting(row_share=0.7).grid(trees=[5, 2], depth=[1, 3]),
    ],
)
def test_batched_fits_match_individual_fits(training, monkeypatch, grid):
    trials = [Trial(learner, Subset().without(i % 2)) for i, learner in enumerate(grid)]
    individual_models = [
        trial.learner.fit_many(training, [trial])[0] for trial in trials
    ]
    force_distributed_boosting(monkeypatch)
    for batched, individual in zip(
        grid[0].fit_many(training, trials), individual_models
    ):
        np.testing.assert_allclose(
            batched.probability(NEW_X), individual.probability(NEW_X)
        )


def test_boosted_leaf_values_are_newton_steps_from_previous_trees(training):
    model = Boosting(trees=20, depth=3, leaf_penalty=2.0).fit(training)
    margins = np.full(NUM_ROWS, np.log(Y.mean() / (1 - Y.mean())))
    for root in model.trees.roots:
        steps = replace(model.trees, roots=np.array([root])).total(X)
        p = logistic(margins)
        assert 1 < len(set(steps)) <= 8
        for step in set(steps):
            leaf_mask = steps == step
            assert step == pytest.approx(
                0.1 * (Y - p)[leaf_mask].sum() / ((p * (1 - p))[leaf_mask].sum() + 2)
            )
        margins += steps


@pytest.mark.parametrize(
    "feature_share, in_passes", [(1.0, False), (0.4, False), (0.4, True)]
)
def test_boosted_splits_maximise_gain_given_previous_trees(
    training, monkeypatch, feature_share, in_passes
):
    if in_passes:
        force_distributed_boosting(monkeypatch)
    learner = Boosting(
        5 if in_passes else 25, 3, 0.3, feature_share=feature_share, leaf_penalty=2.0
    )
    model, bins = learner.fit(training), training.bins
    trees = model.trees
    goes_left = X[:, bins.feature] <= bins.cut
    for tree_idx, root in enumerate(trees.roots):
        p = replace(model, trees=trees.first(tree_idx)).probability(X)
        node_masks = [np.ones(NUM_ROWS, bool)]
        for level in range(3):
            sampled_features = learner.drawn_features(tree_idx, level, len(bins.firsts))
            assert (sampled_features.sum(axis=1) == 5 * feature_share).all()
            for offset, allowed in enumerate(
                sampled_features[:, bins.line], 2**level - 1
            ):
                node = root + offset
                in_node = node_masks[offset][:, None]
                masks = goes_left & in_node, ~goes_left & in_node, in_node
                hessians = [p * (1 - p) @ mask for mask in masks]
                left, right, parent = (
                    ((Y - p) @ m) ** 2 / (h + 2) for m, h in zip(masks, hessians)
                )
                gains = (
                    (left + right - parent) * allowed * (np.minimum(*hessians[:2]) >= 1)
                )
                (split_idx,) = np.flatnonzero(
                    (bins.feature == trees.feature[node])
                    & (bins.cut == trees.cut[node])
                )
                assert [gains[split_idx], trees.gain[node]] == pytest.approx(
                    [gains.max()] * 2, abs=1e-8
                )
                assert trees.cover[node] == in_node.sum()
                node_masks += [masks[0][:, split_idx], masks[1][:, split_idx]]


def test_forests_respect_min_leaf_and_max_training_rows_on_large_input(spark):
    features, labels = sample(3, 25_000)
    grid = [
        *RandomForest(trees=2, depth=15).grid(min_leaf=[1, 2]),
        RandomForest(trees=2, depth=2, max_training_rows=1_000),
    ]
    with TrainingSet(
        make_features_df(spark, "row_id", features, label=labels), FEATURE_NAMES
    ) as training_set:
        min_leaf_1, min_leaf_2, row_capped = RandomForest.fit_many(
            training_set, [Trial(learner, Subset()) for learner in grid]
        )
        subsample = training_set.sample(1_000)
    assert (min_leaf_1.trees.cover.min(), min_leaf_2.trees.cover.min()) == (1, 2)
    assert subsample.size in (999, 1_000) and subsample.positives == labels.sum() // 25
    np.testing.assert_allclose(
        row_capped.trees.cover[row_capped.trees.roots], 1_000, rtol=0.12
    )
    assert grid[2].settings()["max_training_rows"] == 1_000


@pytest.mark.parametrize(
    "learner, limit, value",
    [
        (Logistic(), "riskmill.functions.newton.MAX_PASSES", 2),
        (Logistic(penalty="l1"), "riskmill.functions.newton.MAX_SWEEPS", 0),
        (
            SupportVector(kernel="linear"),
            "riskmill.learners.svm.SOFTNESS_STEPS",
            (0.8,),
        ),
    ],
)
def test_fit_raises_when_not_converged(training, monkeypatch, learner, limit, value):
    monkeypatch.setattr(limit, value)
    with pytest.raises(NotConvergedError):
        learner.fit(training)


@pytest.mark.parametrize("weights", ["uniform", "distance"])
def test_knn_task_local_scores_match_join_based_scores(spark, training, weights):
    model = NearestNeighbours(weights=weights).fit(training)
    features = np.vstack([X[:9], NEW_X])
    join_scores = to_pandas(
        model.score(make_features_df(spark, "id", features)), "id"
    ).probability
    np.testing.assert_allclose(model.in_task().probability(features), join_scores)


def test_boosting_subsamples_rows_per_tree(training):
    trees = (
        Boosting(trees=4, depth=2, learning_rate=0, row_share=0.6).fit(training).trees
    )
    sample_fractions = trees.cover[trees.roots] / NUM_ROWS
    assert (
        np.allclose(sample_fractions, 0.6, atol=0.06) and len(set(sample_fractions)) > 1
    )


def test_forest_node_statistics_are_consistent_with_bootstrap_samples(training):
    deep, shallow = RandomForest(trees=8, min_leaf=2).grid(depth=[UNLIMITED_DEPTH, 3])
    deep_model, shallow_model = RandomForest.fit_many(
        training, [Trial(deep, Subset()), Trial(shallow, Subset())]
    )
    trees = deep_model.trees
    internal_nodes = np.flatnonzero(~trees.is_leaf(np.arange(len(trees.cut))))
    impurity = 2 * trees.cover * trees.value * (1 - trees.value)
    np.testing.assert_allclose(
        trees.cover[internal_nodes],
        trees.cover[trees.children[internal_nodes]].sum(axis=1),
    )
    np.testing.assert_allclose(
        trees.gain[internal_nodes],
        impurity[internal_nodes] - impurity[trees.children[internal_nodes]].sum(axis=1),
    )
    np.testing.assert_allclose(trees.cover[trees.roots], NUM_ROWS, rtol=0.12)
    assert trees.cover.min() == 2 and len(shallow_model.trees.levels()) == 4
    np.testing.assert_array_equal(
        shallow_model.probability(NEW_X), shallow.fit(training).probability(NEW_X)
    )
    importances = dict(zip(FEATURE_NAMES, deep_model.importances(len(FEATURE_NAMES))))
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["curved"] > importances["noise"] > importances["constant"] == 0


@pytest.mark.parametrize(
    "learner, built_in",
    [
        (RandomForest(trees=40, depth=5), RandomForestClassifier),
        (Boosting(trees=20, depth=3), GBTClassifier),
    ],
)
def test_tree_ensemble_holdout_auc_is_comparable_to_spark_ml(
    spark, training, learner, built_in
):
    baseline = SparkMl(built_in(maxDepth=learner.depth, seed=1)).fit(training)
    model = learner.fit(training)
    scores = score_new_rows(spark, model)
    np.testing.assert_allclose(scores, model.probability(NEW_X))
    assert (
        reference_roc_auc(NEW_Y, scores)
        > reference_roc_auc(NEW_Y, score_new_rows(spark, baseline)) - 0.01
    )


def test_fit_is_unchanged_when_cache_is_cleared_before_every_pass(
    spark, rows, training, monkeypatch
):
    learner = Boosting(trees=5, depth=2, row_share=0.8)
    original_total = blocks.Blocks.total
    expected = learner.fit(training).probability(NEW_X)

    def clear_cache_and_aggregate(*args):
        spark.catalog.clearCache()
        return original_total(*args)

    monkeypatch.setattr(blocks.Blocks, "total", clear_cache_and_aggregate)
    force_distributed_boosting(monkeypatch)
    with TrainingSet(rows, FEATURE_NAMES) as training_set:
        np.testing.assert_array_equal(
            learner.fit(training_set).probability(NEW_X), expected
        )


def out_of_fold_logistic_scores():
    scores = np.empty(NUM_ROWS)
    for fold in range(5):
        *weights, intercept = fit_ridge_logistic(
            X[FOLD_IDS != fold], Y[FOLD_IDS != fold]
        )
        scores[FOLD_IDS == fold] = logistic(X[FOLD_IDS == fold] @ weights + intercept)
    return scores


def out_of_fold_knn_scores(k, power):
    scores = np.empty(NUM_ROWS)
    for fold in range(5):
        indices, _ = brute_force_neighbours(
            X[FOLD_IDS == fold], X[FOLD_IDS != fold], k, power
        )
        scores[FOLD_IDS == fold] = Y[FOLD_IDS != fold][indices].mean(axis=1)
    return scores


def expected_fold_stats(metric, scores):
    fold_metrics = [
        metric(Y[FOLD_IDS == fold], scores[FOLD_IDS == fold]) for fold in range(5)
    ]
    return pytest.approx((np.mean(fold_metrics), np.std(fold_metrics)))


def accuracy(labels, scores):
    return np.mean(labels == (scores > 0.5))


def test_stacking_fits_meta_learner_on_out_of_fold_scores(spark, training):
    model = Stacking((Logistic(), NearestNeighbours(k=11))).fit(training)
    oof_scores = np.column_stack(
        [out_of_fold_logistic_scores(), out_of_fold_knn_scores(11, 2)]
    )
    np.testing.assert_allclose(
        model.blend, fit_ridge_logistic(oof_scores, Y), atol=1e-7
    )
    assert reference_roc_auc(NEW_Y, score_new_rows(spark, model)) > 0.85


def test_synthetic_rows_do_not_leak_across_folds():
    block = {
        "source_folds": np.array([0b001, 0b010, 0b011, 0b110, 0b001]),
        "is_synthetic": np.array([False, False, True, True, True]),
        "draw": np.zeros(5),
    }
    assert np.flatnonzero(Subset().without(0).mask(block)).tolist() == [1, 3]
    assert np.flatnonzero(Subset().only(0).mask(block)).tolist() == [0]
