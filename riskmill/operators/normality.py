"""Normal Q-Q plots: sorted values against theoretical normal quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmill.functions.distributions import normal_quantile, plotting_position
from riskmill.functions.scalar import isolate_codegen, number, has_multiple_values
from riskmill.operators.correlation import linear_fit_aggregates
from riskmill.operators.frames import with_columns, project, aggregate_by
from riskmill.operators.ranking import with_row_numbers, compute_cumulative_counts
from riskmill.runtime import materialize, get_shuffle_partitions

RANKS_PER_CHUNK = 10_000


def compute_qq_points(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Return ``value_rank``, ``normal_quantile`` and ``fitted_value`` for each non-null value."""
    non_null_df = project(df, id_col, value_col).filter(f"{value_col} IS NOT NULL")
    ranked_df = _with_normal_quantile(
        with_row_numbers(non_null_df, value_col, id_col), "row_no", "row_count"
    )
    points = materialize(
        project(
            ranked_df,
            id_col,
            value_col,
            value_rank="row_no",
            normal_quantile="normal_quantile",
        )
    )
    fit = aggregate_by(
        points, **linear_fit_aggregates("normal_quantile", value_col)
    ).first()
    fitted_sql = f"{number(fit.intercept)} + {number(fit.slope)} * normal_quantile"
    return with_columns(points, fitted_value=fitted_sql)


def fit_qq_lines(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a Q-Q line per group. An ``r`` closer to 1 indicates a distribution closer to normal.

    Tied values have consecutive ranks, so only distinct values are sorted. Each rank range is split
    into chunks and repartitioned before being exploded back into individual ranks.
    """
    last_rank = "size_before + size"
    chunks = compute_cumulative_counts(values, keys).selectExpr(
        "*",
        f"explode(sequence(size_before + 1, {last_rank}, {RANKS_PER_CHUNK})) AS chunk_start",
    )
    repartitioned_df = chunks.repartition(
        get_shuffle_partitions(values.sparkSession), *keys, "chunk_start"
    )
    chunk_end = f"least(chunk_start + {RANKS_PER_CHUNK - 1}, {last_rank})"
    ranks = repartitioned_df.selectExpr(
        "*", f"explode(sequence(chunk_start, {chunk_end})) AS value_rank"
    )
    fit_aggregates = linear_fit_aggregates("normal_quantile", "value")
    return aggregate_by(
        _with_normal_quantile(ranks, "value_rank", "size_total"),
        keys,
        value_count="count(*)",
        **{
            name: f"IF({has_multiple_values('value')}, {sql}, NULL)"
            for name, sql in fit_aggregates.items()
        },
    )


def _with_normal_quantile(df: DataFrame, rank_col: str, count_col: str) -> DataFrame:
    positions_df = with_columns(df, level=plotting_position(rank_col, count_col))
    return with_columns(
        positions_df, normal_quantile=isolate_codegen(normal_quantile("level"))
    )
