"""Exact order statistics and quantiles without sorting or shuffling the values.

Spark's ``percentile`` holds all of a group's distinct values in one task. Here each pass only
counts values per histogram bin, and the next pass refines the bins that contain a target rank.
Measurements with about four significant digits are resolved in the first pass, and any 64-bit
values within a few passes. Results are collected to the driver, so the grouping keys must have low
cardinality, such as columns or classes. ``ranking.compute_grouped_quantiles`` supports any number
of groups.

If the input has a ``copies`` column, it is used as each row's frequency weight.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskmill.functions.scalar import number
from riskmill.operators.frames import (
    with_columns,
    unpivot_numeric,
    parameter_table,
    project,
    aggregate_by,
)
from riskmill.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# Both initial binning schemes preserve order and cover all values without a min/max scan.
# Logarithmic bins suit measurements, and equal-width bins suit 64-bit hashes.
_LOG_BIN_SQL = "floor(signum(value) * log1p(abs(double(value))) * 16384)"
_EQUAL_WIDTH_BIN_SQL = "shiftright(value, 50)"
_REFINED_BIN_SQL = "floor((value - range_low) / (range_high - range_low) * 65536)"


class OrderStatistics(NamedTuple):
    """A group's size and its value at each requested rank; None for an out-of-range rank."""

    count: int
    values: list


def build_value_histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a fine-grained histogram of ``value`` per group.

    Each bin has its ``size``, its ``low`` and ``high`` value, the number of values ``below`` it
    and the group's total ``n``.
    """
    return _aggregate_bins(with_columns(values, cell=_initial_bin_sql(values)), keys)


def compute_order_statistics(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> dict[tuple, OrderStatistics]:
    """Return each group's ``value`` at the given 1-based ranks.

    ``ranks`` are SQL expressions over the group size ``n``. Keys and values must not be null.
    """
    ranks_sql = ", ".join(f"bigint({rank})" for rank in ranks)
    bins = build_value_histogram(values, keys).selectExpr(
        "*",
        "n AS group_size",
        "cell AS first_cell",
        f"posexplode(array({ranks_sql})) AS (slot, rank)",
    )
    stats_by_group: dict[tuple, OrderStatistics] = {}
    while True:
        unresolved_bins = []
        # Clamp out-of-range ranks to the first or last bin so that every group is in the result.
        for row in bins.filter(
            "least(greatest(rank, 1), n) - below BETWEEN 1 AND size"
        ).collect():
            empty_stats = OrderStatistics(row.group_size, [None] * len(ranks))
            stats = stats_by_group.setdefault(
                tuple(row[key] for key in keys), empty_stats
            )
            if not 1 <= row.rank <= row.n:
                continue
            if row.low == row.high or row.rank == row.below + 1:
                stats.values[row.slot] = row.low
            elif row.rank == row.below + row.size:
                stats.values[row.slot] = row.high
            else:
                unresolved_bins.append(row)
        if not unresolved_bins:
            return stats_by_group
        bins = _refine_bins(values, keys, unresolved_bins)


def compute_exact_quantiles(
    values: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> dict[tuple, list[float]]:
    """Compute quantiles of ``value`` per group, interpolated linearly at index level * (n - 1)."""
    ranks = [
        f"{round_fn}({number(level)} * (n - 1)) + 1"
        for level in levels
        for round_fn in ("floor", "ceil")
    ]
    return {
        group: [
            low + level * (count - 1) % 1 * (high - low)
            for level, low, high in zip(levels, bounds[::2], bounds[1::2])
        ]
        for group, (count, bounds) in compute_order_statistics(
            values, keys, ranks
        ).items()
    }


def compute_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the count (``copies``) of each ``value`` per column index (``place``).

    This takes a single scan. Measurements repeat, so the result is much smaller than the input and
    can be reused for any number of statistics.
    """
    values = unpivot_numeric(df, columns)
    return materialize(aggregate_by(values, ["place", "value"], copies="count(*)"))


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles for multiple columns at once, omitting columns with no values."""
    if not columns:
        return {}
    quantiles_by_index = compute_exact_quantiles(
        unpivot_numeric(df, columns), ["place"], levels
    )
    return {
        columns[index]: quantiles
        for (index,), quantiles in sorted(quantiles_by_index.items())
    }


def fences(q1: float, q3: float, factor: float = IQR_MULTIPLIER) -> tuple[float, float]:
    """Return the lower and upper Tukey fences, beyond which a value is an outlier."""
    return q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)


def with_iqr_fences(quartiles: DataFrame, factor: float = IQR_MULTIPLIER) -> DataFrame:
    """Add the lower and upper Tukey fences to a DataFrame with ``q1`` and ``q3`` columns."""
    margin = f"{number(factor)} * (q3 - q1)"
    return with_columns(
        quartiles, lower_fence=f"q1 - {margin}", upper_fence=f"q3 + {margin}"
    )


def _initial_bin_sql(values: DataFrame) -> str:
    return (
        _EQUAL_WIDTH_BIN_SQL
        if dict(values.dtypes)["value"] == "bigint"
        else _LOG_BIN_SQL
    )


def _aggregate_bins(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    size_sql = "sum(copies)" if "copies" in values.columns else "count(*)"
    bins = aggregate_by(
        values, [*keys, "cell"], size=size_sql, low="min(value)", high="max(value)"
    )
    return project(
        bins,
        "*",
        below=f"sum(size) OVER ({partition_clause} ORDER BY cell) - size",
        n=f"sum(size) OVER ({partition_clause})",
    )


def _refine_bins(
    values: DataFrame, keys: Sequence[str], bins: Sequence[Row]
) -> DataFrame:
    """Split the given bins, at most one per group and target rank, into finer bins."""
    dtypes = dict(values.dtypes)
    group_fields = {key: dtypes[key] for key in keys}
    group_fields |= {
        "slot": "int",
        "group_size": "bigint",
        "first_cell": "bigint",
        "rank": "bigint",
    }
    fields = group_fields | {
        "range_low": dtypes["value"],
        "range_high": dtypes["value"],
    }
    ranges = parameter_table(
        values.sparkSession,
        (
            row.asDict()
            | {
                "rank": row.rank - row.below,
                "range_low": row.low,
                "range_high": row.high,
            }
            for row in bins
        ),
        ", ".join(f"{name} {dtype}" for name, dtype in fields.items()),
    )
    in_range_df = (
        with_columns(values, first_cell=_initial_bin_sql(values))
        .join(F.broadcast(ranges), [*keys, "first_cell"])
        .filter("value BETWEEN range_low AND range_high")
    )
    return _aggregate_bins(
        with_columns(in_range_df, cell=_REFINED_BIN_SQL), list(group_fields)
    )
