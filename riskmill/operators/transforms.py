"""Column transforms that are fitted on one DataFrame and can be applied to any other.

A fitted transform holds a small set of parameters, which are inlined as literals in a projection.
Applying it needs no join or shuffle, and each row is transformed independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskmill.functions.scalar import clip, indicator, number, text, has_multiple_values
from riskmill.operators.frames import (
    with_columns,
    explode_rows,
    project,
    aggregate_by,
    aggregate_values,
)
from riskmill.operators.joins import join_lookup
from riskmill.operators.quantiles import (
    IQR_MULTIPLIER,
    compute_column_quantiles,
    compute_exact_quantiles,
    fences,
    compute_value_counts,
)
from riskmill.operators.ranking import with_running_totals
from riskmill.runtime import run_concurrently, materialize


@dataclass(frozen=True)
class Imputer:
    """Imputes missing values with a fill value per column."""

    fill_values: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, median_cols: Sequence[str], mode_cols: Sequence[str] = ()
    ) -> "Imputer":
        """Compute exact medians and modes. Ties for the mode resolve to the smallest value."""
        columns = [*median_cols, *mode_cols]
        counts_df = compute_value_counts(df, columns)
        mode_expr = "min(struct(-copies, value)).value"
        medians, modes = run_concurrently(
            df.sparkSession,
            lambda: compute_exact_quantiles(
                counts_df.filter(f"place < {len(median_cols)}"), ["place"], [0.5]
            ),
            aggregate_by(
                counts_df.filter(f"place >= {len(median_cols)}"),
                ["place"],
                mode=mode_expr,
            ).collect,
        )
        fill_by_index = {
            index: median for (index,), (median,) in medians.items()
        } | dict(modes)
        return cls(
            {columns[index]: fill_by_index[index] for index in sorted(fill_by_index)}
        )

    def filled(self) -> dict[str, str]:
        """Map each fitted column to a SQL expression that fills its nulls."""
        return {
            name: f"coalesce({name}, {number(v)})"
            for name, v in self.fill_values.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Fill nulls in the fitted columns present in ``df``."""
        return _replace_existing_columns(df, self.filled())


@dataclass(frozen=True)
class Winsorizer:
    """Clips outliers to per-column lower and upper bounds."""

    fences: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        iqr_multiplier: float = IQR_MULTIPLIER,
    ) -> "Winsorizer":
        """Compute IQR fences from exact quartiles."""
        quartiles = compute_column_quantiles(df, columns, [0.25, 0.75])
        return cls(
            {
                name: fences(q1, q3, iqr_multiplier)
                for name, (q1, q3) in quartiles.items()
            }
        )

    def limits(self, column: str) -> tuple[float | None, float | None]:
        """Return a column's lower and upper bounds, with None for a missing bound."""
        return self.fences.get(column, (None, None))

    def apply(self, df: DataFrame) -> DataFrame:
        """Clip the fitted columns present in ``df``."""
        clip_exprs = {name: clip(name, *bounds) for name, bounds in self.fences.items()}
        return _replace_existing_columns(df, clip_exprs)


@dataclass(frozen=True)
class Standardizer:
    """Converts columns to z-scores using a per-column center and scale."""

    scales: dict[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        """Compute means and population standard deviations. Constant columns scale to exactly 0."""
        if not columns:
            return cls({})
        agg_exprs = {
            "center": f"IF({has_multiple_values('value')}, avg(value), min(value))",
            "spread": f"IF({has_multiple_values('value')}, stddev_pop(value), 1D)",
        }
        rows = aggregate_values(df, columns, **agg_exprs).collect()
        scales = {name: (center, scale) for name, center, scale in rows}
        return cls({name: scales.get(name, (None, 1.0)) for name in columns})

    def scaled(self, column: str, value_expr: str) -> str:
        """Build SQL for the z-score of ``value_expr`` using the statistics of ``column``."""
        center, scale = self.scales[column]
        return f"({value_expr} - {number(center)}) / {number(scale)}"

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardize the fitted columns present in ``df``."""
        return _replace_existing_columns(
            df, {name: self.scaled(name, name) for name in self.scales}
        )


def fit_winsorizer_and_standardizer(
    df: DataFrame, columns: Sequence[str], unclipped_cols: Sequence[str] = ()
) -> tuple[Winsorizer, Standardizer]:
    """Fit a ``Winsorizer``, then a ``Standardizer`` on the clipped values, in a single scan."""
    counts_df = compute_value_counts(df, columns)
    quartiles = sorted(
        compute_exact_quantiles(counts_df, ["place"], [0.25, 0.75]).items()
    )
    bounds = {
        columns[index]: fences(*col_quartiles) for (index,), col_quartiles in quartiles
    }
    winsorizer = Winsorizer(
        {name: bounds[name] for name in bounds if name not in unclipped_cols}
    )
    clip_exprs = ", ".join(clip("value", *winsorizer.limits(name)) for name in columns)
    # Shift values by their lower quartile to avoid precision loss at large magnitudes.
    offsets = {index: q1 for (index,), (q1, _) in quartiles}
    offset_expr = f"array({', '.join(number(offsets.get(i)) for i in range(len(columns)))})[place]"
    mean, mean_square = (
        f"sum(copies * pow(value - origin, {k})) / sum(copies)" for k in (1, 2)
    )
    stats_df = aggregate_by(
        with_columns(
            counts_df, value=f"array({clip_exprs})[place]", origin=offset_expr
        ),
        ["place"],
        center=f"IF({has_multiple_values('value')}, min(origin) + {mean}, min(value))",
        spread=f"IF({has_multiple_values('value')}, sqrt({mean_square} - pow({mean}, 2)), 1D)",
    )
    scales = {
        columns[index]: (center, scale) for index, center, scale in stats_df.collect()
    }
    return winsorizer, Standardizer(
        {name: scales.get(name, (None, 1.0)) for name in columns}
    )


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encodes string columns, with categories in code point order."""

    categories: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], drop_first: bool = True
    ) -> "OneHotEncoder":
        """Collect the distinct categories. If too many to fit in a schema, use ``one_hot_code``."""
        values_df = explode_rows(
            df, [], ({"name": text(name), "value": name} for name in columns)
        )
        category_rows = values_df.filter("value IS NOT NULL").distinct().collect()
        return cls(
            {
                name: sorted(row.value for row in category_rows if row.name == name)[
                    int(drop_first) :
                ]
                for name in columns
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with one 0/1 column per category, named ``column_value``."""
        indicators = {
            f"{name}_{value}": indicator(f"{name} = {text(value)}")
            for name, values in self.categories.items()
            for value in values
        }
        return with_columns(df, **indicators).drop(*self.categories)


def one_hot_code(
    df: DataFrame, reference_df: DataFrame, column: str, id_col: str
) -> DataFrame:
    """Replace a string column with ``<column>_code``, its one-hot encoding as a bit string.

    Categories are the distinct values in ``reference_df`` in code point order, with the first
    dropped. They are indexed in a lookup table and joined, so cardinality is not limited.
    """
    categories_df = reference_df.select(column).dropna().distinct().orderBy(column)
    partitioned_df = materialize(
        with_columns(categories_df, slice_no="spark_partition_id()", unit="1L")
    )
    index_df = project(
        with_running_totals(partitioned_df, [], column, ["unit"]),
        column,
        place="int(unit_before)",
    )
    zeros_expr = f"repeat('0', {max(partitioned_df.count() - 1, 0)})"
    code_expr = (
        f"IF(place > 0, overlay({zeros_expr} PLACING '1' FROM place), {zeros_expr})"
    )
    joined_df = join_lookup(df, index_df, [column], salt_by=id_col, how="left")
    return with_columns(joined_df, **{f"{column}_code": code_expr}).drop(
        column, "place"
    )


def _replace_existing_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    replacements = {
        name: sql for name, sql in expressions.items() if name in df.columns
    }
    return with_columns(df, **replacements)
