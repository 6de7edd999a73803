import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from riskmill.cohort import BINARY_INPUTS, CONTINUOUS_INPUTS
from riskmill.functions import distributions
from riskmill.operators import correlation, hypotheses
from riskmill.plans import exploration
from tests.support import to_pandas, run_statement


def normal_scores(size):
    probs = (np.arange(1, size + 1) - 0.3175) / (size + 0.365)
    probs[0], probs[-1] = 1 - 0.5 ** (1 / size), 0.5 ** (1 / size)
    return np.array([NormalDist().inv_cdf(p) for p in probs])


def two_sided_t_pvalue(t, dof):
    """Compute the two-sided p-value by integrating Student's t density on a logarithmic grid."""
    log_grid = np.linspace(-40, 40, 40_001)
    log_norm = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    log_norm -= math.log(dof * math.pi) / 2
    density = np.exp(
        log_norm - (dof + 1) / 2 * np.log1p((abs(t) + np.exp(log_grid)) ** 2 / dof)
    )
    return 2 * np.trapezoid(density * np.exp(log_grid), log_grid)


@pytest.fixture(scope="module")
def cohort(awkward_data):
    patients = run_statement(awkward_data, "cohort")
    return patients.assign(pulse_pressure=patients.sys_bp - patients.dia_bp)


def test_normal_quantile_is_accurate_in_centre_and_tails(spark):
    probs = [1e-200, 1e-13, 1e-5, 0.074, 0.076, 0.5, 0.9, 0.99, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in probs], "level double")
    actual = [
        row[0]
        for row in df.selectExpr(distributions.normal_quantile("level")).collect()
    ]
    assert actual == pytest.approx([NormalDist().inv_cdf(p) for p in probs], rel=1e-13)


def test_small_tail_probabilities_retain_precision(spark):
    cases = [
        (0.0, 3.0),
        (1e-4, 1.0),
        (-2.1, 1.7),
        (5.065, 660.0),
        (30.0, 5e4),
        (300.0, 4.0),
    ]
    tail_exprs = (
        distributions.student_two_sided_tail("t", "degrees"),
        distributions.normal_upper_tail("t"),
    )
    actual = (
        spark.createDataFrame(cases, "t double, degrees double")
        .selectExpr(*tail_exprs)
        .collect()
    )
    for (t, dof), (student_p, normal_p) in zip(cases, actual):
        assert student_p == pytest.approx(two_sided_t_pvalue(t, dof), rel=1e-9, abs=0)
        assert normal_p == pytest.approx(
            math.erfc(t / math.sqrt(2)) / 2, rel=1e-11, abs=0
        )


@pytest.mark.parametrize(
    "job, tests",
    [
        (
            exploration.welch_flag_tests,
            {flag: ("ten_year_chd", flag) for flag in BINARY_INPUTS},
        ),
        (
            exploration.welch_measure_tests,
            {name: (name, "ten_year_chd") for name in CONTINUOUS_INPUTS},
        ),
    ],
)
def test_welch_tests(spark, awkward_data, cohort, job, tests):
    labelled = cohort[cohort.ten_year_chd.isin([0, 1])]
    results = to_pandas(job(spark, awkward_data))
    assert set(results.iloc[:, 0]) == set(tests)
    for name, *actual, rejected in results.itertuples(index=False):
        value_column, group_column = tests[name]
        group_1, group_0 = (
            labelled[value_column][labelled[group_column] == flag].dropna()
            for flag in (1, 0)
        )
        squared_sems = np.array([group_1.sem(), group_0.sem()]) ** 2
        t = (group_1.mean() - group_0.mean()) / squared_sems.sum() ** 0.5
        dof = (
            squared_sems.sum() ** 2
            / (squared_sems**2 / [len(group_1) - 1, len(group_0) - 1]).sum()
        )
        p = two_sided_t_pvalue(t, dof)
        expected = [
            len(group_1),
            len(group_0),
            group_1.mean(),
            group_0.mean(),
            t,
            dof,
            p,
        ]
        assert actual == pytest.approx(expected, nan_ok=True)
        assert rejected == (p < 0.05 if min(len(group_1), len(group_0)) > 1 else None)


def test_hypothesis_tests_return_null_for_degenerate_samples(spark):
    df = spark.createDataFrame(
        [
            (0.1, 1.0, 1, 1, 0),
            (0.1, 2.0, 1, 0, 0),
            (0.7, 4.0, 0, 0, 0),
            (0.7, 3.0, 0, 0, 0),
        ],
        "flat double, varied double, even int, lonely int, none int",
    )
    tests = {
        "flat": ("flat", "even"),
        "lonely": ("varied", "lonely"),
        "none": ("varied", "none"),
    }
    results = to_pandas(hypotheses.run_welch_tests(df, tests, "name"), "name")
    assert results[["t_stat", "degrees_of_freedom", "p_value"]].isna().all(axis=None)
    assert results.mean_1.isna().tolist() == [False, False, True]
    for label, predicate in [("none", "even = 1"), ("even", "none = 1")]:
        result = hypotheses.run_proportion_test(
            df, label, {"a": predicate, "b": f"NOT ({predicate})"}
        ).first()
        assert result.z_stat is None and result.p_value is None


def test_age_proportion_test(spark, awkward_data, cohort):
    valid = cohort[cohort.ten_year_chd.isin([0, 1]) & cohort.age.notna()]
    older = valid.ten_year_chd[valid.age > 50]
    younger = valid.ten_year_chd[valid.age <= 50]
    variance = valid.ten_year_chd.var(ddof=0) * (1 / len(older) + 1 / len(younger))
    z = (older.mean() - younger.mean()) / variance**0.5
    p = math.erfc(z / math.sqrt(2)) / 2
    expected = [len(older), len(younger), older.mean(), younger.mean(), z, p, p < 0.05]
    actual = exploration.age_proportion_test(spark, awkward_data).first()
    assert list(actual) == pytest.approx(expected)


def test_density_curves_approximate_exact_kde(spark, awkward_data, cohort):
    curves = to_pandas(
        exploration.class_density_curves(spark, awkward_data), "point_no"
    )
    assert len(curves) == len(CONTINUOUS_INPUTS) * 2 * 1000
    for (measure, label), curve in curves.groupby(["measure", "ten_year_chd"]):
        values = cohort[measure][cohort.ten_year_chd == label].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        margin = np.ptp(values) / 2
        grid = np.linspace(values.min() - margin, values.max() + margin, 1000)
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.density, exact, atol=exact.max() / 1000)


def test_normal_qq_points(spark, awkward_data, cohort):
    points = to_pandas(exploration.normal_qq_points(spark, awkward_data), "value_rank")
    sorted_cohort = cohort.dropna(subset="pulse_pressure").sort_values(
        ["pulse_pressure", "patient_id"]
    )
    quantiles = normal_scores(len(sorted_cohort))
    assert points.patient_id.tolist() == sorted_cohort.patient_id.tolist()
    assert points.value_rank.tolist() == list(range(1, len(sorted_cohort) + 1))
    np.testing.assert_allclose(points.normal_quantile, quantiles, atol=1e-10)
    coefficients = np.polyfit(quantiles, sorted_cohort.pulse_pressure, 1)
    np.testing.assert_allclose(points.fitted_value, np.polyval(coefficients, quantiles))


def test_transform_normality(spark, awkward_data, cohort, monkeypatch):
    monkeypatch.setattr("riskmill.operators.normality.RANKS_PER_CHUNK", 64)
    x = cohort.pulse_pressure.dropna().to_numpy()
    transformed = {
        "identity": x,
        "log": np.log1p(x[x > -1]),
        "reciprocal": 1 / (x[x != -1] + 1),
        "square_root": x[x >= 0] ** 0.5,
        "power": x[x >= 0] ** (1 / 1.2),
    }
    fits = to_pandas(exploration.transform_normality(spark, awkward_data), "fit_rank")
    assert fits.r.is_monotonic_decreasing and set(fits.transform_name) == set(
        transformed
    )
    for name, *actual, _ in fits.itertuples(index=False):
        values = np.sort(transformed[name])
        quantiles = normal_scores(len(values))
        coefficients = np.polyfit(quantiles, values, 1)
        r = np.corrcoef(quantiles, values)[0, 1]
        assert actual == pytest.approx([len(values), *coefficients, r])


def test_approx_distinct_counts(spark, medium_data):
    distinct_counts = run_statement(medium_data, "distinct_screenings").nunique()
    raw_screenings = pd.read_parquet(f"{medium_data}/screenings.parquet")
    raw_screenings = raw_screenings.replace([np.inf, -np.inf], np.nan)
    actual = to_pandas(
        exploration.approx_distinct_counts(spark, medium_data)
    ).set_index("column_name")
    assert actual.value_count.to_dict() == raw_screenings.count().to_dict()
    assert actual.distinct_estimate.to_dict() == pytest.approx(
        distinct_counts.to_dict(), rel=0.03
    )


def test_clinic_quartile_rank_error_is_within_one_percent(spark, medium_data):
    screenings = run_statement(medium_data, "distinct_screenings")
    unpivoted = screenings.melt("clinic_id", list(CONTINUOUS_INPUTS)).dropna(
        subset="value"
    )
    groups = dict(list(unpivoted.fillna(-1).groupby(["clinic_id", "variable"]).value))
    actual = to_pandas(exploration.approx_clinic_quartiles(spark, medium_data)).fillna(
        -1
    )
    assert len(actual) == len(groups)
    for row in actual.itertuples():
        values = groups[row.clinic_id, row.measure]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        for p, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert (values < estimate).sum() <= (p + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (p - 0.01) * len(values) - 1


def test_correlations_use_pairwise_complete_rows_and_are_stable_with_large_offsets(
    spark,
):
    df = spark.range(0, 900, 1, 7).selectExpr(
        "1e9 + sin(id) AS offset",
        "IF(id % 4 = 0, NULL, sin(id) + cos(3 * id)) AS gappy",
        "IF(id % 4 = 0, double(id), 0.1D) AS flat_where_gappy_is_present",
        "double(NULL) AS empty",
    )
    values = to_pandas(df)
    expected = (values - [1e9, 0, 0.1, 0]).corr()
    actual = to_pandas(correlation.compute_correlation_matrix(df, df.columns))
    assert len(actual) == 6
    for a, b, row_count, r in actual.itertuples(index=False):
        assert row_count == len(values[[a, b]].dropna())
        assert r == pytest.approx(expected[a][b], rel=1e-6, nan_ok=True)
