"""Exact ROC curves and AUC, without discretizing scores or sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmill.operators.frames import with_columns, explode_rows, project, aggregate_by
from riskmill.operators.ranking import (
    Slicing,
    over,
    with_running_totals,
    aggregate_and_bucketize,
)

CLASS_COUNT_AGGREGATES = {
    "positives": "count_if(label = 1)",
    "negatives": "count_if(label = 0)",
}
ROC_AUC_SQL = "try_divide(wins, double(positives) * negatives)"
_TIED_WINS_SQL = "0.5D * positives * negatives"


def class_count_aggregates(predictions: DataFrame) -> dict[str, str]:
    """Return class count aggregates for either row-level or pre-aggregated predictions."""
    is_aggregated = CLASS_COUNT_AGGREGATES.keys() <= set(predictions.columns)
    return (
        {name: f"sum({name})" for name in CLASS_COUNT_AGGREGATES}
        if is_aggregated
        else CLASS_COUNT_AGGREGATES
    )


def roc_auc_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` from one row of class counts per group and score."""
    bucket_stats = count_concordant_pairs(
        Slicing.fit(counts, "score").apply(counts), [*keys, "slice_no"], "score"
    )
    return project(
        count_concordant_pairs(bucket_stats, keys, "slice_no", "wins"),
        *keys,
        *CLASS_COUNT_AGGREGATES,
        roc_auc=ROC_AUC_SQL,
    )


def roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC as the fraction of concordant positive-negative pairs, counting ties as half.

    Pairs are counted from rank sums within each score bucket and then across buckets, so the rows
    are shuffled once. Rows on a bucket boundary are all tied, so they only need counting and are
    salted by input partition to avoid skew. The AUC is null if either class is absent.
    """
    slicing = Slicing.fit(predictions, "score")
    bucketed_df = with_columns(slicing.apply(predictions), on_cut=slicing.on_cut)
    bucket_keys = [*keys, "slice_no", "on_cut"]
    salted_df = with_columns(bucketed_df, salt="IF(on_cut, spark_partition_id(), 0)")
    score_window = f"OVER (PARTITION BY {', '.join(bucket_keys)}, salt ORDER BY score)"
    ranked_df = with_columns(
        salted_df, mid_rank=f"(rank() {score_window} + count(*) {score_window}) / 2"
    )
    bucket_stats = aggregate_by(
        ranked_df,
        bucket_keys,
        rank_sum="sum(label * mid_rank)",
        **CLASS_COUNT_AGGREGATES,
    )
    concordant_sql = (
        f"IF(on_cut, {_TIED_WINS_SQL}, rank_sum - 0.5D * positives * (positives + 1))"
    )
    group_stats = count_concordant_pairs(
        bucket_stats, keys, "slice_no, on_cut DESC", inner_wins=concordant_sql
    )
    return project(group_stats, *keys, *CLASS_COUNT_AGGREGATES, roc_auc=ROC_AUC_SQL)


def count_concordant_pairs(
    counts: DataFrame,
    keys: Sequence[str],
    order_by: str,
    inner_wins: str = _TIED_WINS_SQL,
    **aggregates: str,
) -> DataFrame:
    """Aggregate ordered class counts into one row per group with its concordant pairs (``wins``).

    ``inner_wins`` is SQL for the concordant pairs within a single row; by default all of a row's
    pairs are ties. Each group is one window partition, so its row count must be bounded.
    """
    cumulative_df = with_columns(
        counts, beaten=f"sum(negatives) {over(keys, order_by)} - negatives"
    )
    return aggregate_by(
        cumulative_df,
        keys,
        wins=f"sum({inner_wins} + double(positives) * beaten)",
        **aggregates,
        positives="sum(positives)",
        negatives="sum(negatives)",
    )


def roc_points(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score in descending order, with the origin as point 0."""
    score_counts = aggregate_and_bucketize(
        predictions, keys, "score", **CLASS_COUNT_AGGREGATES
    )
    descending_df = with_columns(score_counts, slice_no="-slice_no", points="1L")
    totals = with_running_totals(
        descending_df, keys, "score DESC", [*CLASS_COUNT_AGGREGATES, "points"]
    )
    point_exprs = {
        "point_no": "points_before + 1",
        "threshold": "score",
        "tp": "positives_before + positives",
        "fp": "negatives_before + negatives",
    }
    origin_exprs = {
        "point_no": "IF(points_before = 0, 0L, NULL)",
        "threshold": "double(NULL)",
        "tp": "0L",
        "fp": "0L",
    }
    points = explode_rows(
        totals,
        [*keys, "positives_total", "negatives_total"],
        [origin_exprs, point_exprs],
    )
    return project(
        points.filter("point_no IS NOT NULL"),
        *keys,
        *point_exprs,
        tpr="try_divide(tp, positives_total)",
        fpr="try_divide(fp, negatives_total)",
    )
