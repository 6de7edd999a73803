"""Projection, aggregation and reshaping helpers that take SQL expression strings."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from riskmill.functions.arrays import to_matrix, to_vectors
from riskmill.functions.scalar import finite_or_null, quoted, text, string_literals
from riskmill.runtime import distribute_package


def project(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns`` followed by the named expressions."""
    return df.selectExpr(*columns, *_alias_expressions(expressions))


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add the named expressions as columns, replacing columns of the same name in place."""
    return project(df, **{name: quoted(name) for name in df.columns} | expressions)


def with_column_from_features(
    df: DataFrame,
    output_column: str,
    output_type: str,
    batch_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add a column by applying ``batch_fn`` to each batch of ``features``, passed as a matrix."""
    distribute_package(df.sparkSession)

    @F.arrow_udf(output_type)
    def transform_features(features: pa.Array) -> pa.Array:
        result = batch_fn(to_matrix(features))
        return pa.array(result) if result.ndim == 1 else to_vectors(result)

    return df.withColumn(output_column, transform_features("features"))


def aggregate_by(
    df: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def explode_rows(
    df: DataFrame, keep: Sequence[str], rows: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into a fixed number of rows, each defined by named expressions."""
    return df.selectExpr(*keep, f"inline({_struct_array_sql(rows)})")


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    name: str = "column_name",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute per-column aggregates and return one row per group and column."""
    structs = _struct_array_sql(
        {name: text(column), **build_aggregates(column)} for column in columns
    )
    return aggregate_by(df, keys, per_column=structs).selectExpr(
        *keys, "inline(per_column)"
    )


def aggregate_values(
    df: DataFrame, columns: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Apply the same aggregates of ``value`` to each numeric column, skipping all-null columns.

    Unlike ``aggregate_columns``, the generated aggregation code does not grow with the column count.
    """
    by_position = aggregate_by(unpivot_numeric(df, columns), ["place"], **aggregates)
    return with_column_names(by_position, columns, "column_name")


def unpivot_numeric(
    df: DataFrame, value_columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to one row per non-null ``value``, with the column index as ``place``.

    Grouping by index is cheaper than by name; ``with_column_names`` restores the names afterwards.
    """
    doubles = ", ".join(f"double({column})" for column in value_columns)
    return explode_array(df, f"array({doubles})", keep).filter("value IS NOT NULL")


def explode_array(df: DataFrame, array_sql: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode an array into one row per ``value``, with its index as ``place``."""
    # With a non-outer generator, the optimizer would infer a filter that recomputes the array.
    exploded = df.selectExpr(*keep, f"posexplode_outer({array_sql}) AS (place, value)")
    return exploded.filter("place IS NOT NULL")


def with_column_names(
    report: DataFrame, column_names: Iterable[str], name: str
) -> DataFrame:
    """Replace the ``place`` index from ``unpivot_numeric`` with a leading column of names."""
    return report.selectExpr(
        f"array({string_literals(column_names)})[place] AS {name}", "* EXCEPT (place)"
    )


def report_rank_sql(order_by: str) -> str:
    """Return a SQL expression that numbers the rows of an aggregated report from 1.

    The window is unpartitioned, so use it only on DataFrames with one row per column, feature or
    model. Use ``ranking.with_row_numbers`` to rank data rows.
    """
    return f"row_number() OVER (ORDER BY {order_by})"


def parameter_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame of fitted parameters without using a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def add_missing_report_rows(
    report: DataFrame, key: str, names: Iterable[str]
) -> DataFrame:
    """Add a row of nulls for each name missing from a report with at most one row per name."""
    expected_keys = parameter_table(
        report.sparkSession, ({key: name} for name in names), f"{key} string"
    )
    return expected_keys.join(F.broadcast(report), key, "left")


def get_numeric_columns(
    df: DataFrame, candidates: Sequence[str] | None = None
) -> list[str]:
    """Return the numeric columns among ``candidates`` (default: all columns), preserving order."""
    types = {field.name: field.dataType for field in df.schema}
    return [
        name for name in candidates or types if isinstance(types.get(name), NumericType)
    ]


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in floating-point columns with null."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return with_columns(
        df, **{name: finite_or_null(quoted(name)) for name in float_columns}
    )


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        sql if sql == quoted(name) else f"{sql} AS {quoted(name)}"
        for name, sql in expressions.items()
    ]


def _struct_array_sql(rows: Iterable[Mapping[str, str]]) -> str:
    structs = (
        ", ".join(f"{text(name)}, {sql}" for name, sql in row.items()) for row in rows
    )
    return "array(" + ", ".join(f"named_struct({fields})" for fields in structs) + ")"
