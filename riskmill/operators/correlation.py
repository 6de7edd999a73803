"""Pearson correlations and least-squares fits over pairwise-complete rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.functions.scalar import clip, string_literals, has_multiple_values
from riskmill.operators.frames import (
    with_columns,
    add_missing_report_rows,
    unpivot_numeric,
    project,
    aggregate_by,
    with_column_names,
)
from riskmill.runtime import distribute_package

_PARTIAL_MOMENTS_SCHEMA = """a bigint, b bigint, n double, product double,
    mean_a double, squares_a double, min_a double, max_a double,
    mean_b double, squares_b double, min_b double, max_b double"""


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute statistics for every column pair, including self-pairs, in a single scan.

    Returns ``column_a``, ``column_b``, ``pair_rows``, the sample ``covariance`` and ``r``, which is
    null if either column is constant. Hundreds of ``corr`` aggregates would be too wide for code
    generation, so each task computes partial sums with a few matrix products and Spark merges them.
    """
    distribute_package(df.sparkSession)
    partial_moments = df.selectExpr(
        *(f"double({name}) AS {name}" for name in columns)
    ).mapInArrow(_compute_partition_moments, _PARTIAL_MOMENTS_SCHEMA)
    centred = with_columns(
        partial_moments,
        **{
            f"shift_{side}": f"""mean_{side} - sum(n * mean_{side}) OVER (PARTITION BY a, b)
                / sum(n) OVER (PARTITION BY a, b)"""
            for side in "ab"
        },
    )
    merged = aggregate_by(
        centred,
        ["a", "b"],
        pair_rows="bigint(sum(n))",
        product="sum(product + n * shift_a * shift_b)",
        squares_a="sum(squares_a + n * shift_a * shift_a)",
        squares_b="sum(squares_b + n * shift_b * shift_b)",
        both_vary="min(min_a) < max(max_a) AND min(min_b) < max(max_b)",
    )
    names = f"array({string_literals(columns)})"
    r = "try_divide(product, sqrt(squares_a) * sqrt(squares_b))"
    return project(
        merged,
        column_a=f"{names}[a]",
        column_b=f"{names}[b]",
        pair_rows="pair_rows",
        covariance="try_divide(IF(both_vary, product, 0D), pair_rows - 1)",
        r=f"IF(both_vary, {clip(r, -1, 1)}, NULL)",
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_rows`` and ``r`` for each pair of distinct columns, earlier column first."""
    names = f"array({string_literals(columns)})"
    pairs = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        f"{names}[id] AS column_a",
        f"explode(slice({names}, id + 2, {len(columns)})) AS column_b",
    )
    pair_stats = pairs.join(
        compute_pairwise_moments(df, columns), ["column_a", "column_b"], "left"
    )
    return project(
        pair_stats, "column_a", "column_b", pair_rows="coalesce(pair_rows, 0)", r="r"
    )


def linear_fit_aggregates(x: str, y: str) -> dict[str, str]:
    """Return SQL aggregates for ``r``, ``slope`` and ``intercept``, regressing ``y`` on ``x``.

    ``x`` and ``y`` must be null in the same rows. All three results are null if ``x`` is constant;
    ``r`` is also null if ``y`` is constant.
    """
    slope = f"IF({has_multiple_values(x)}, try_divide(covar_pop({x}, {y}), var_pop({x})), NULL)"
    r = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x})) * sqrt(var_pop({y})))"
    return {
        "r": f"IF({has_multiple_values(x)} AND {has_multiple_values(y)}, {r}, NULL)",
        "slope": slope,
        "intercept": f"avg({y}) - {slope} * avg({x})",
    }


def fit_trend_lines(df: DataFrame, variables: Sequence[str], target: str) -> DataFrame:
    """Regress the target on each ``variable`` and return the correlation, slope and intercept."""
    pairs = unpivot_numeric(
        df.filter(f"{target} IS NOT NULL"), variables, keep=[target]
    )
    fits = aggregate_by(
        pairs, ["place"], pair_rows="count(*)", **linear_fit_aggregates("value", target)
    )
    named_fits = with_column_names(fits, variables, "variable")
    return add_missing_report_rows(named_fits, "variable", variables).fillna(
        {"pair_rows": 0}
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial moments for every column pair in one partition.

    Entry [a, b] of each matrix describes column a over the rows where column b is also non-null.
    """
    offset = None
    sums = 0.0
    minima = np.nan
    maxima = np.nan
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        if offset is None:
            # Centre on the first batch's median to avoid precision loss from a large common offset.
            offset = np.ma.median(np.ma.masked_invalid(values), axis=1).filled(0)[
                :, None
            ]
        shifted = np.where(not_null, values - offset, 0)
        mask = not_null.astype(float)
        sums += np.array(
            [mask @ mask.T, shifted @ mask.T, shifted**2 @ mask.T, shifted @ shifted.T]
        )
        minima = np.fmin(minima, _compute_pairwise_extrema(np.fmin, values, not_null))
        maxima = np.fmax(maxima, _compute_pairwise_extrema(np.fmax, values, not_null))
    if offset is None:
        return
    count, total, sum_squares, sum_products = sums
    mean = total / np.maximum(count, 1)
    stats = (offset + mean, np.maximum(sum_squares - total * mean, 0), minima, maxima)
    a, b = np.nonzero(np.triu(count))
    columns = {
        "a": a,
        "b": b,
        "n": count[a, b],
        "product": (sum_products - total * mean.T)[a, b],
    }
    for side, indices in {"a": (a, b), "b": (b, a)}.items():
        for name, matrix in zip(("mean", "squares", "min", "max"), stats):
            columns[f"{name}_{side}"] = matrix[indices]
    yield pa.RecordBatch.from_pydict(columns)


def _compute_pairwise_extrema(
    reducer: np.ufunc, values: np.ndarray, not_null: np.ndarray
) -> np.ndarray:
    """Return a matrix whose entry [a, b] is the min or max of column a where b is non-null."""
    extrema = np.tile(reducer.reduce(values, 1, initial=np.nan)[:, None], len(values))
    for column_index in np.flatnonzero(~not_null.all(axis=1)):
        extrema[:, column_index] = reducer.reduce(
            values.compress(not_null[column_index], 1), 1, initial=np.nan
        )
    return extrema
