"""Running totals, row numbers and quantiles within groups of any size.

A plain window sorts a whole group in one task. These operators range-partition the sort key into
buckets (``slice_no``) of similar size, accumulate within each bucket, and add the totals of the
preceding buckets. No task processes more than one bucket of a group's rows, or one summary row per
bucket.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from riskmill.cohort import SEED
from riskmill.functions.scalar import number
from riskmill.operators.frames import with_columns, project, aggregate_by
from riskmill.runtime import get_shuffle_partitions

BUCKETS_PER_TASK = 2
MAX_BUCKETS = 16_384
SAMPLES_PER_BUCKET = 100


@dataclass(frozen=True)
class Slicing:
    """Fixed bucket boundaries for a numeric sort key. They affect load balance, never results."""

    order: str
    cuts: list[float]
    tie_break: str | None = None
    tie_cuts: list[float] | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, order_by: str, tie_break: str | None = None
    ) -> "Slicing":
        """Choose boundaries from the quantiles of a random sample of bounded size."""
        num_buckets = min(
            BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS
        )
        fraction = min(1.0, SAMPLES_PER_BUCKET * num_buckets / max(df.count(), 1))
        sort_keys_df = df.selectExpr(
            *(f"double({key})" for key in (order_by, tie_break) if key)
        )
        boundaries, *tie_boundaries = (
            sorted(
                set(np.sort(sample)[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET].tolist())
            )
            or [0.0]
            for sample in sort_keys_df.sample(fraction, SEED).toArrow().columns
        )
        return cls(order_by, boundaries, tie_break, *tie_boundaries)

    @property
    def on_cut(self) -> str:
        """The SQL condition that a row's sort key equals a bucket boundary.

        A value too frequent for one bucket is always a boundary.
        """
        # Adding 0 normalizes -0.0 to 0.0.
        boundaries_sql = ", ".join(number(boundary + 0.0) for boundary in self.cuts)
        return f"double({self.order}) + 0D IN ({boundaries_sql})"

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the bucket index ``slice_no``, which is non-decreasing in sort order."""
        bucketed_df = _bucketize(df, self.order, self.cuts, "slice_no")
        if self.tie_break is None:
            return with_columns(bucketed_df, slice_no="int(slice_no)")
        bucketed_df = _bucketize(
            bucketed_df, self.tie_break, self.tie_cuts, "tie_slice"
        )
        stride = len(self.tie_cuts) + 2
        bucket_sql = (
            f"int(slice_no * {stride} + IF({self.on_cut}, tie_slice, {stride - 1}))"
        )
        return with_columns(bucketed_df, slice_no=bucket_sql).drop("tie_slice")


def over(keys: Sequence[str], order_by: str | None = None) -> str:
    """Build a window clause over the whole group, or up to the current row with ``order_by``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {order_by} ROWS UNBOUNDED PRECEDING" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"


def aggregate_and_bucketize(
    df: DataFrame, keys: Sequence[str], value: str, **aggregates: str
) -> DataFrame:
    """Aggregate by ``keys`` and ``value`` to collapse ties, then assign range buckets."""
    return Slicing.fit(df, value).apply(aggregate_by(df, [*keys, value], **aggregates))


def with_running_totals(
    bucketed_df: DataFrame, keys: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_before``, the sum over the group's preceding rows, and ``<col>_total``.

    A temporary offset row at the start of each bucket holds the sum of all preceding buckets.
    """
    bucket_keys = [*keys, "slice_no"]
    offsets = project(
        aggregate_by(
            bucketed_df, bucket_keys, **{name: f"sum({name})" for name in sum_cols}
        ),
        *bucket_keys,
        is_opening="true",
        **{name: f"sum({name}) {over(keys, 'slice_no')} - {name}" for name in sum_cols},
        **{f"{name}_total": f"sum({name}) {over(keys)}" for name in sum_cols},
    )
    running_window = over(bucket_keys, f"is_opening NULLS LAST, {order_by}")
    totals = with_columns(
        bucketed_df.unionByName(offsets, allowMissingColumns=True),
        **{
            f"{name}_before": f"sum({name}) {running_window} - {name}"
            for name in sum_cols
        },
        **{
            f"{name}_total": f"first({name}_total) {running_window}"
            for name in sum_cols
        },
    )
    return totals.filter("is_opening IS NULL").drop("slice_no", "is_opening")


def with_row_numbers(
    df: DataFrame, order_by: str, tie_break: str | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_count`` and a 1-based ``row_no``, sorted by numeric ``order_by`` and ``tie_break``."""
    bucketed_df = with_columns(
        Slicing.fit(df, order_by, tie_break).apply(df), unit="1L"
    )
    totals = with_running_totals(
        bucketed_df, keys, ", ".join(filter(None, (order_by, tie_break))), ["unit"]
    )
    return project(
        totals, *df.columns, row_no="unit_before + 1", row_count="unit_total"
    )


def compute_cumulative_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and ``value``, with ``size``, ``size_before`` and ``size_total``."""
    value_counts = aggregate_and_bucketize(values, keys, "value", size="count(*)")
    return with_running_totals(value_counts, keys, "value", ["size"])


def compute_grouped_quantiles(
    values: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of ``value``, one column per named level."""

    def quantile_sql(level: float) -> str:
        position = f"({number(level)} * (size_total - 1))"
        low, high = (
            f"max(IF(size_before <= {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + max({position} % 1) * ({high} - {low})"

    aggregates = {name: quantile_sql(level) for name, level in levels.items()}
    return aggregate_by(compute_cumulative_counts(values, keys), keys, **aggregates)


def _bucketize(
    df: DataFrame, input_col: str, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    splits = [-math.inf, *boundaries, math.inf]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
