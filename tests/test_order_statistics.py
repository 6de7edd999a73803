import numpy as np
import pandas as pd
import pytest

from riskmill.operators import joins
from riskmill.operators.frames import unpivot_numeric
from riskmill.operators.quantiles import (
    compute_column_quantiles,
    compute_order_statistics,
)
from riskmill.operators.ranking import (
    Slicing,
    compute_grouped_quantiles,
    with_row_numbers,
)
from tests.support import assert_same_rows, to_pandas

QUANTILE_LEVELS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


@pytest.fixture(scope="module")
def columns():
    rng, size = np.random.default_rng(1), 3001
    return pd.DataFrame(
        {
            "continuous": rng.normal(size=size),
            "heaped": np.where(rng.random(size) < 0.4, 7.0, rng.integers(0, 20, size)),
            "adjacent": 1 + rng.integers(0, 500, size) * np.finfo(float).eps,
            "tiny_and_huge": rng.choice([-1, 1], size)
            * 10.0 ** rng.uniform(-300, 300, size),
            "constant": -2.5,
            "single": [4.0] + [None] * (size - 1),
            "empty": np.nan,
        }
    )


def test_quantiles_are_exact_for_any_distribution(spark, columns):
    actual = compute_column_quantiles(
        spark.createDataFrame(columns).replace(np.nan, None),
        columns.columns.tolist(),
        QUANTILE_LEVELS,
    )
    assert list(actual) == list(columns.columns.drop("empty"))
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            columns[name].quantile(QUANTILE_LEVELS).tolist(), rel=1e-15, abs=0
        )


def test_grouped_quantiles_are_exact(spark, columns):
    unpivoted_df = unpivot_numeric(
        spark.createDataFrame(columns).replace(np.nan, None), columns.columns.tolist()
    )
    actual = to_pandas(
        compute_grouped_quantiles(
            unpivoted_df, ["place"], {"low": 0.1003, "middle": 0.5}
        )
    )
    for row in actual.itertuples():
        assert [row.low, row.middle] == pytest.approx(
            columns.iloc[:, row.place].quantile([0.1003, 0.5])
        )


def test_order_statistics_preserve_integers_beyond_double_precision(spark):
    df = spark.range(1000).selectExpr("0 AS part", f"{2**62}L + id AS value")
    actual = compute_order_statistics(df, ["part"], ["0", "1", "n DIV 3", "n", "n + 1"])
    assert actual == {(0,): (1000, [None, 2**62, 2**62 + 332, 2**62 + 999, None])}


@pytest.fixture(scope="module")
def one_hot_value(spark):
    return spark.range(6000).selectExpr(
        "id", "IF(id % 2 = 0, 0D, sin(id)) AS value", "nullif(id % 3, 0) AS part"
    )


def test_row_numbers_match_window_function(one_hot_value):
    expected_df = one_hot_value.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY part ORDER BY value, id) AS row_no",
        "count(*) OVER (PARTITION BY part) AS row_count",
    )
    assert_same_rows(
        to_pandas(with_row_numbers(one_hot_value, "value", "id", ["part"])),
        to_pandas(expected_df),
    )


def test_skewed_value_is_spread_across_slices(one_hot_value):
    sliced_df = Slicing.fit(one_hot_value, "value", "id").apply(one_hot_value)
    assert to_pandas(sliced_df).slice_no.value_counts(normalize=True).max() < 0.15


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_above_broadcast_threshold_matches_plain_join(spark, monkeypatch, how):
    df = spark.range(500).selectExpr("IF(id % 3 = 0, 1, id % 50) AS key", "id")
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 10 AS found")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    joined_df = joins.join_lookup(df, lookup_df, ["key"], salt_by="id", how=how)
    assert_same_rows(to_pandas(joined_df), to_pandas(df.join(lookup_df, "key", how)))
