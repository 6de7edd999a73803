"""Tests for the modelling and tuning jobs on the cohort."""

import json

import numpy as np
import pandas as pd
import pytest
from riskmill.learners.knn import NearestNeighbours
from riskmill.learners.linear import Logistic
from riskmill.plans import modelling
from tests.support import (
    reference_roc_auc,
    to_pandas,
    load_labels,
    logistic,
    prepare_reference_features,
    copy_with_overrides,
    fit_ridge_logistic,
    run_statement,
)


@pytest.fixture(scope="module")
def followed_up(medium_data):
    return run_statement(medium_data, "latest_outcomes").merge(
        run_statement(medium_data, "distinct_screenings")
    )


@pytest.fixture(scope="module")
def whole_cohort_area(medium_data):
    features = prepare_reference_features(medium_data)
    labels = load_labels(medium_data, features.index)
    return reference_roc_auc(
        labels, features @ fit_ridge_logistic(features, labels)[:-1]
    )


@pytest.mark.parametrize(
    "job",
    [
        modelling.random_forest_scores,
        modelling.gradient_boosting_scores,
        modelling.regularized_boosting_scores,
        modelling.linear_svm_scores,
        modelling.kernel_svm_scores,
        modelling.stacking_scores,
    ],
)
def test_scores_beat_age_baseline_and_match_event_rate(
    spark, medium_data, followed_up, job
):
    scores = to_pandas(job(spark, medium_data), "screening_id")
    assert (
        scores.screening_id.tolist()
        == prepare_reference_features(medium_data, "screenings").index.tolist()
    )
    assert scores.probability.between(0, 1).all()
    labelled = scores.merge(followed_up)
    assert (
        reference_roc_auc(labelled.y, labelled.probability)
        >= reference_roc_auc(labelled.y, labelled.age) + 0.05
    )
    assert labelled.probability.mean() == pytest.approx(labelled.y.mean(), abs=0.02)


def test_logistic_scores(spark, awkward_data):
    patients = prepare_reference_features(awkward_data)
    screenings = prepare_reference_features(awkward_data, "screenings")
    *weights, intercept = fit_ridge_logistic(
        patients, load_labels(awkward_data, patients.index)
    )
    scores = to_pandas(modelling.logistic_scores(spark, awkward_data), "screening_id")
    np.testing.assert_allclose(
        scores.probability, logistic(screenings @ weights + intercept), atol=1e-9
    )


@pytest.mark.parametrize(
    "job",
    [
        modelling.logistic_scores,
        modelling.naive_bayes_scores,
        modelling.sparse_logistic_weights,
    ],
)
def test_single_class_cohort_returns_no_rows(spark, small_data, tmp_path, job):
    negative_only_dir = copy_with_overrides(
        small_data, tmp_path, patients="FROM patients WHERE ten_year_chd = 0"
    )
    assert job(spark, negative_only_dir).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        modelling.random_forest_scores,
        modelling.gradient_boosting_scores,
        modelling.kernel_svm_scores,
    ],
)
def test_tree_and_kernel_models_predict_only_observed_class(
    spark, small_data, tmp_path, job
):
    positive_only_dir = copy_with_overrides(
        small_data, tmp_path, patients="FROM patients WHERE ten_year_chd = 1"
    )
    scores = to_pandas(job(spark, positive_only_dir), "screening_id")
    assert (
        scores.screening_id.tolist()
        == prepare_reference_features(small_data, "screenings").index.tolist()
    )
    assert (scores.probability == 1).all()


def test_sparse_weights_reproduce_reported_objective(spark, awkward_data):
    features = prepare_reference_features(awkward_data)
    signs = 2 * load_labels(awkward_data, features.index) - 1
    fits = to_pandas(modelling.sparse_logistic_weights(spark, awkward_data)).set_index(
        "term"
    )
    for c_value, fit in fits.groupby("c_value"):
        weights = fit.weight[features.columns]
        loss = np.logaddexp(
            0, -signs * (features @ weights + fit.weight["intercept"])
        ).sum()
        np.testing.assert_allclose(fit.objective, loss + weights.abs().sum() / c_value)
    nonzero_counts = (fits.weight != 0).groupby(fits.c_value).sum()
    assert (
        nonzero_counts.is_monotonic_increasing
        and nonzero_counts[0.01] < nonzero_counts[10]
    )


def test_adaboost_stumps_reproduce_reported_errors_and_vote_weights(
    spark, awkward_data
):
    features = prepare_reference_features(awkward_data)
    labels = load_labels(awkward_data, features.index)
    weights = np.ones(len(features))
    votes = 0
    stumps = to_pandas(modelling.adaboost_rounds(spark, awkward_data), "round_no")
    assert stumps.round_no.tolist() == list(range(1, 51))
    for stump in stumps.itertuples():
        predicted = np.where(
            features[stump.feature] <= stump.cut, stump.left_class, stump.right_class
        )
        error = np.average(predicted != labels, weights=weights)
        assert stump.weighted_error == pytest.approx(error)
        assert stump.vote_weight == pytest.approx(np.log(1 / error - 1))
        weights *= np.exp(stump.vote_weight * (predicted != labels))
        votes += stump.vote_weight * predicted
    assert (
        reference_roc_auc(labels, votes)
        > reference_roc_auc(labels, features.age) + 0.05
    )


def test_forest_importances(spark, small_data):
    features = prepare_reference_features(small_data)
    ranked = to_pandas(
        modelling.forest_feature_importance(spark, small_data), "importance_rank"
    )
    importances = ranked.set_index("feature").importance
    assert importances.is_monotonic_decreasing and importances.sum() == pytest.approx(1)
    assert (importances == 0).to_dict() == (features.nunique() == 1).to_dict()


@pytest.mark.parametrize(
    "job", [modelling.forest_feature_importance, modelling.boosting_feature_importance]
)
def test_label_determining_feature_has_highest_importance(
    spark, small_data, tmp_path, job
):
    relabel_sql = (
        "SELECT * REPLACE ((heart_rate > 80)::INT AS ten_year_chd) FROM patients"
    )
    ranked = to_pandas(
        job(spark, copy_with_overrides(small_data, tmp_path, patients=relabel_sql)),
        "importance_rank",
    )
    assert ranked.feature[0] == "heart_rate" and ranked.importance[0] > 0.5
    assert ranked.importance.sum() == pytest.approx(1)


def test_holdout_metrics_detect_overfitting(spark, small_data):
    learners = {"nearest": NearestNeighbours(k=1), "logistic": Logistic()}
    report = to_pandas(modelling.holdout_metrics(spark, small_data, learners))
    accuracy = report.query("metric == 'accuracy'").set_index("model_name")
    assert len(report) == 8 and accuracy.train_value["nearest"] > 0.99
    assert accuracy.gap["nearest"] > 0.1 > abs(accuracy.gap["logistic"])
