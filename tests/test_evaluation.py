import numpy as np
import pandas as pd
import pytest

from riskmill.operators import calibration, roc
from riskmill.plans import evaluation
from tests.support import (
    reference_roc_auc,
    to_pandas,
    logistic,
    copy_with_overrides,
    fit_ridge_logistic,
    run_statement,
)


def make_predictions(spark, rows):
    return spark.createDataFrame(rows, "label int, score double").selectExpr(
        "*", "'m' AS model"
    )


def test_tied_scores_get_half_credit_and_share_one_roc_point(spark):
    tied_df = make_predictions(
        spark, [(1, 0.9), (0, 0.9), (1, 0.4), (0, 0.4), (0, 0.1)]
    )
    assert roc.roc_auc(tied_df, ["model"]).first().roc_auc == pytest.approx(4 / 6)
    points = to_pandas(roc.roc_points(tied_df, ["model"]), "point_no")
    assert points[["tp", "fp"]].values.tolist() == [[0, 0], [1, 1], [2, 2], [2, 3]]


def test_roc_auc_is_exact_with_heavily_tied_scores(spark):
    df = spark.range(6000, numPartitions=5).selectExpr(
        "nullif(id % 2, 0) AS model",
        "int(sin(id) + cos(7 * id) > 0.5) AS label",
        "CASE id % 3 WHEN 0 THEN 0.3D WHEN 1 THEN rint(sin(id) * 5) / 5 ELSE sin(id) END AS score",
    )
    groups = to_pandas(df).groupby("model", dropna=False)
    actual = to_pandas(roc.roc_auc(df, ["model"]), "model").roc_auc
    np.testing.assert_allclose(
        actual,
        [reference_roc_auc(group.label, group.score) for _, group in groups],
        rtol=1e-12,
    )


def test_roc_auc_is_invariant_to_score_scaling(spark):
    df = spark.range(3000).selectExpr(
        "int(sin(id) + cos(7 * id) > 0.5) AS label", "sin(id) AS raw"
    )
    stacked_df = df.selectExpr(
        "label", "stack(2, 'wide', raw, 'narrow', 0.5 + raw / 1e6) AS (model, score)"
    )
    wide_auc, narrow_auc = to_pandas(roc.roc_auc(stacked_df, ["model"])).roc_auc
    assert wide_auc == narrow_auc


def test_platt_calibration_per_model(spark, awkward_data):
    scores = run_statement(awkward_data, "usable_scores")
    actual = to_pandas(evaluation.platt_calibration(spark, awkward_data))
    assert len(actual) == (scores.split_name == "test").sum()
    for name, group in actual.groupby("model_name"):
        val = scores[(scores.model_name == name) & (scores.split_name == "val")]
        has_both_classes = val.y.nunique() == 2
        slope, intercept = (
            fit_ridge_logistic(val.score, val.y)
            if has_both_classes
            else (np.nan, np.nan)
        )
        np.testing.assert_allclose(
            group[["platt_intercept", "platt_slope"]].iloc[0],
            [intercept, slope],
            atol=1e-8,
        )
        np.testing.assert_allclose(
            group.calibrated_score, logistic(intercept + slope * group.score)
        )
    assert set(actual.model_name[actual.calibrated_score.isna()]) == {"adaboost", "svm"}


def test_calibrated_stage_is_skipped_when_validation_has_one_class(
    spark, small_data, tmp_path
):
    query = "FROM model_scores WHERE split_name <> 'val' OR ten_year_chd = 0"
    (row,) = evaluation.calibrate_best_model(
        spark, copy_with_overrides(small_data, tmp_path, model_scores=query)
    ).collect()
    assert (row.stage, row.threshold) == ("raw", 0.1)


def test_comparison_report_is_sorted_by_rank_and_overwritten(
    spark, small_data, tmp_path
):
    for _ in range(2):
        comparison = to_pandas(
            evaluation.compare_models(spark, small_data, str(tmp_path)), "model_rank"
        )
    (report_path,) = (tmp_path / "model_comparison").glob("*.csv")
    pd.testing.assert_frame_equal(
        pd.read_csv(report_path), comparison, check_dtype=False
    )
