import numpy as np
import pytest

from riskmill.cohort import BINARY_INPUTS
from riskmill.functions.clinical import DUMMY_FEATURES, feature_formula
from riskmill.operators.preparation import Preparation
from riskmill.operators.selection import evaluate_features
from riskmill.operators.transforms import (
    Imputer,
    OneHotEncoder,
    Standardizer,
    Winsorizer,
    one_hot_code,
)
from riskmill.plans.features import feature_correlations, fit_preparation
from riskmill.sources.tables import read_training_patients
from tests.support import to_pandas, prepare_reference_features, run_statement


def evaluate_formulas(spark, input_column, values, features):
    df = spark.createDataFrame([(value,) for value in values], f"{input_column} double")
    return [
        tuple(row) for row in df.selectExpr(*map(feature_formula, features)).collect()
    ]


def test_age_bands_include_upper_bound(spark):
    ages = [0.0, 40.0, 40.5, 50.0, 60.0, 100.0, 101.0, None]
    no_band = (0, 0, 0)
    forties = (1, 0, 0)
    fifties = (0, 1, 0)
    over_sixty = (0, 0, 1)
    actual = evaluate_formulas(
        spark, "age", ages, ["age_40_50", "age_50_60", "age_60plus"]
    )
    assert actual == [
        no_band,
        no_band,
        forties,
        forties,
        fifties,
        over_sixty,
        no_band,
        no_band,
    ]


def test_bmi_categories_include_lower_bound(spark):
    actual = evaluate_formulas(
        spark, "bmi", [24.9, 25.0, 29.99, 30.0, None], ["is_overweight", "is_obese"]
    )
    assert actual == [(0, 0), (1, 0), (1, 0), (0, 1), (0, 0)]


@pytest.fixture(scope="module")
def ties(spark):
    df = spark.createDataFrame(
        [(3.0,), (1.0,), (1.0,), (3.0,), (10.0,), (None,)], "x double"
    )
    return df.selectExpr("x", "x AS y", "0.1D AS flat", "double(NULL) AS empty")


def test_imputer_uses_smallest_mode_and_skips_all_null_columns(ties):
    assert Imputer.fit(ties, ["x", "empty"], ["y"]).fill_values == {"x": 3, "y": 1}


def test_winsorizer_preserves_nulls_and_skips_missing_columns(ties):
    clipped_df = Winsorizer.fit(ties, ["x", "y", "empty"]).apply(ties.drop("y"))
    assert [row.x for row in clipped_df.collect()] == [3, 1, 1, 3, 6, None]


def test_standardizer_scales_constant_column_to_exact_zeros(ties):
    scaled = to_pandas(Standardizer.fit(ties, ties.columns).apply(ties))
    assert (scaled.flat == 0).all() and scaled["empty"].isna().all()
    assert (scaled.x.mean(), scaled.x.std(ddof=0)) == pytest.approx((0, 1))


def test_one_hot_encoder_uses_fitted_categories(spark):
    train_df = spark.createDataFrame(
        [("b.`c",), ("a",), ("d",), (None,)], "kind string"
    )
    test_df = spark.createDataFrame(
        [("d",), ("a",), ("unseen",), (None,)], "kind string"
    )
    encoded_df = OneHotEncoder.fit(train_df, ["kind"]).apply(test_df)
    assert encoded_df.columns == ["kind_b.`c", "kind_d"]
    assert [tuple(row) for row in encoded_df.collect()] == [
        (0, 1),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_one_hot_code_handles_high_cardinality(spark):
    train_df = spark.range(120_000).selectExpr("format_string('%06d', id) AS kind")
    test_df = spark.createDataFrame(
        [(0, "000000"), (1, "110000"), (2, None)], "id int, kind string"
    )
    codes = [
        row.kind_code
        for row in sorted(one_hot_code(test_df, train_df, "kind", "id").collect())
    ]
    assert [code.find("1") for code in codes] == [-1, 109_999, -1]
    assert set(map(len, codes)) == {119_999}


def test_drops_second_of_two_correlated_features(spark):
    df = spark.range(200).selectExpr(
        "sin(id) / 100 AS faint",
        "sin(id) AS a",
        "2 * sin(id) + cos(id) / 9 AS b",
        "cos(5 * id) AS c",
    )
    decisions = [result.decision for result in evaluate_features(df, df.columns)]
    assert decisions == ["low_variance", "keep", "high_correlation", "keep"]


def test_reloaded_preparation_matches_reference(spark, awkward_data, tmp_path):
    fit_preparation(spark, awkward_data, str(tmp_path))
    loaded = Preparation.from_table(spark.read.parquet(f"{tmp_path}/preparation"))
    actual = to_pandas(
        loaded.apply(read_training_patients(spark, awkward_data)), "patient_id"
    )
    expected = prepare_reference_features(awkward_data)
    assert loaded.features == list(expected.columns)
    np.testing.assert_allclose(np.stack(actual.features), expected, atol=1e-9)


def test_rare_flags_are_preserved_when_excluded_from_winsorization(spark, small_data):
    patients_df = read_training_patients(spark, small_data)
    preparation = Preparation.fit(patients_df, unfenced=DUMMY_FEATURES + BINARY_INPUTS)
    diabetes_df = preparation.apply(patients_df).selectExpr(
        preparation.feature_columns()["diabetes"]
    )
    assert diabetes_df.distinct().count() == 2


def test_category_matching_ignores_case_and_trims_spaces(spark):
    cases = {
        " mAlE ": 1,
        "M": 1,
        "1": 1,
        "\tm": 0,
        "males": 0,
        "\N{FULLWIDTH DIGIT ONE}": 0,
        "": 0,
    }
    df = spark.createDataFrame([(value,) for value in [*cases, None]], "sex string")
    assert dict(df.selectExpr("sex", feature_formula("sex_m")).collect()) == cases | {
        None: 0
    }


def test_feature_correlations(spark, awkward_data):
    labels = run_statement(awkward_data, "cohort")[["patient_id", "ten_year_chd"]]
    labelled = run_statement(awkward_data, "derive_features").merge(
        labels.query("ten_year_chd in (0, 1)")
    )
    expected = labelled.corr()
    actual = to_pandas(feature_correlations(spark, awkward_data))
    assert len(actual) == 21 * 20 / 2
    pairs = zip(actual.column_a, actual.column_b)
    np.testing.assert_allclose(
        actual.r, [expected.loc[pair] for pair in pairs], atol=1e-12
    )
