import math

import numpy as np
import pandas as pd
import pytest

from riskmill.cohort import INPUTS, REQUIRED_INPUTS
from riskmill.functions.clinical import FEATURES
from riskmill.operators import splitting
from riskmill.plans import sampling
from tests.support import (
    assert_same_rows,
    brute_force_neighbours,
    to_pandas,
    load_labels,
    prepare_reference_features,
    copy_with_overrides,
    run_statement,
)


def assert_split_sizes(rows, label_col):
    for _, class_rows in rows.groupby(label_col):
        test_size = round(0.2 * len(class_rows))
        holdout_size = round(0.4 * len(class_rows))
        sizes = [
            (class_rows.split_name == name).sum() for name in ("test", "val", "train")
        ]
        assert sizes == [
            test_size,
            holdout_size - test_size,
            len(class_rows) - holdout_size,
        ]


def test_splits_of_small_classes_do_not_depend_on_row_order(spark):
    input_df = spark.range(40).selectExpr("id", "int(sqrt(2 * id)) AS label")
    original_split, repartitioned_split = (
        to_pandas(splitting.stratified_split(df, "id", "label"), "id")
        for df in (input_df, input_df.repartition(3))
    )
    assert_split_sizes(original_split, "label")
    assert original_split.equals(repartitioned_split)


def test_holdout_split_rounds_test_size_up(spark, awkward_data):
    rows = to_pandas(sampling.holdout_split(spark, awkward_data))
    assert len(rows) == len(run_statement(awkward_data, "cohort"))
    assert (rows.split_name == "test").sum() == math.ceil(len(rows) / 5)
    assert (
        splitting.holdout_split(spark.range(11), "id")
        .where("split_name = 'test'")
        .count()
        == 3
    )


def test_fold_sizes_differ_by_at_most_one_per_class(spark, awkward_data):
    rows = to_pandas(sampling.stratified_folds(spark, awkward_data))
    sizes = pd.crosstab(rows.fold_no, rows.ten_year_chd)
    assert sizes.index.tolist() == [0, 1, 2, 3, 4] and sizes.columns.tolist() == [0, 1]
    assert (sizes.max() - sizes.min() <= 1).all()


def test_background_sample_contains_unmodified_complete_records(spark, awkward_data):
    complete = run_statement(awkward_data, "cohort").dropna(subset=REQUIRED_INPUTS)
    sample = to_pandas(sampling.background_sample(spark, awkward_data), "patient_id")
    assert sample.sample_no.tolist() == list(range(1, 101))
    assert set(sample.population) == {len(complete)}
    columns = ["patient_id", *INPUTS]
    assert_same_rows(
        sample[columns], complete[complete.patient_id.isin(sample.patient_id)][columns]
    )


def test_smote_interpolates_between_minority_neighbours(spark, awkward_data):
    patients = prepare_reference_features(awkward_data)
    minority = patients[load_labels(awkward_data, patients.index) == 1]
    rows = to_pandas(sampling.smote_oversample(spark, awkward_data), "synthetic_no")
    assert rows.synthetic_no.tolist() == list(
        range(1, len(patients) - 2 * len(minority) + 1)
    )
    assert (rows.ten_year_chd == 1).all() and (rows.base_id != rows.neighbour_id).all()
    assert rows.gap.between(0, 1).all() and rows.gap.mean() == pytest.approx(
        0.5, abs=0.05
    )
    assert rows.base_id.nunique() > 0.95 * len(minority)
    base, neighbour = (
        minority.loc[ids].to_numpy() for ids in (rows.base_id, rows.neighbour_id)
    )
    expected = base + rows.gap.to_numpy()[:, None] * (neighbour - base)
    np.testing.assert_allclose(rows[minority.columns], expected, atol=1e-9)
    assert (
        rows[[name for name in FEATURES if name not in minority]].isna().all(axis=None)
    )
    _, distances = brute_force_neighbours(base, minority.to_numpy(), 6, 2)
    assert (np.linalg.norm(neighbour - base, axis=1) <= distances[:, -1] + 1e-9).all()


def test_training_set_is_fitted_and_balanced_on_train_split_only(
    spark, small_data, tmp_path
):
    rows = to_pandas(
        sampling.prepare_training_set(spark, small_data, f"{tmp_path}/out"),
        "patient_id",
    )
    real_rows = rows[~rows.is_synthetic]
    train_rows = rows[rows.split_name == "train"]
    assert (
        real_rows.patient_id.tolist()
        == prepare_reference_features(small_data).index.tolist()
    )
    assert_split_sizes(real_rows, "ten_year_chd")
    assert (
        train_rows.ten_year_chd.mean() == 0.5
        and train_rows.is_synthetic.sum() == rows.is_synthetic.sum()
    )
    assert rows.patient_id[rows.is_synthetic].isna().all()

    ids = train_rows.patient_id.dropna().astype(int).tolist()
    train_only_dir = copy_with_overrides(
        small_data,
        tmp_path / "train",
        patients=f"FROM patients WHERE patient_id IN {ids}",
    )
    expected = prepare_reference_features(train_only_dir)
    np.testing.assert_allclose(
        train_rows[~train_rows.is_synthetic][expected.columns], expected, atol=1e-9
    )
    assert rows[expected.columns].notna().all(axis=None)
    assert_same_rows(
        pd.read_parquet(tmp_path / "out/preparation"),
        run_statement(train_only_dir, "fit_preparation"),
    )
    counts = pd.read_parquet(tmp_path / "out/left_out").iloc[0]
    assert counts.patients - counts.unlabelled - counts.labelled_but_incomplete == len(
        real_rows
    )
    assert len(pd.read_parquet(tmp_path / "out/sets/split_name=train")) == len(
        train_rows
    )

    reordered_dir = copy_with_overrides(
        small_data, tmp_path / "reordered", patients="FROM patients ORDER BY bmi"
    )
    assert_same_rows(
        to_pandas(sampling.prepare_training_set(spark, reordered_dir)), rows
    )
