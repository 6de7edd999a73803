"""Model comparison from a long table of ``model_name``, ``split_name``, ``label``, ``score``."""

from pyspark.sql import DataFrame

from riskmill.functions.scalar import text
from riskmill.operators.frames import (
    with_columns,
    explode_rows,
    project,
    report_rank_sql,
    aggregate_by,
)
from riskmill.operators.metrics import CONFUSION_COLUMNS, HEADLINE_RATES, rates
from riskmill.operators.ranking import over
from riskmill.operators.roc import CLASS_COUNT_AGGREGATES, roc_auc_from_counts
from riskmill.operators.thresholds import (
    TUNING_PERCENTS,
    scan_thresholds,
    threshold_counts,
)
from riskmill.runtime import materialize

MODEL_KEYS = ["model_name"]
HEADLINE_METRICS = (*HEADLINE_RATES, "roc_auc")


def count_classes_by_score(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute and materialize class counts by model, ``keys`` and score in a single scan."""
    return materialize(
        aggregate_by(
            predictions, [*MODEL_KEYS, *keys, "score"], **CLASS_COUNT_AGGREGATES
        )
    )


def rank_models(class_counts: DataFrame) -> DataFrame:
    """Return each model's ``roc_auc`` and ``model_rank``, ranked by descending AUC, then name."""
    return project(
        roc_auc_from_counts(class_counts, MODEL_KEYS),
        *MODEL_KEYS,
        "roc_auc",
        model_rank=report_rank_sql("roc_auc DESC NULLS LAST, model_name"),
    )


def get_top_models(predictions: DataFrame, top_n: int) -> list[str]:
    """Return the names of the ``top_n`` models by ROC AUC, best first."""
    top_models = (
        rank_models(count_classes_by_score(predictions))
        .filter(f"model_rank <= {top_n}")
        .collect()
    )
    return [
        row.model_name for row in sorted(top_models, key=lambda row: row.model_rank)
    ]


def compute_tuned_test_counts(
    predictions: DataFrame, keys: list[str] = MODEL_KEYS
) -> DataFrame:
    """Return each model's validation-tuned ``threshold`` and the resulting test confusion counts."""
    val_df, test_df = (
        predictions.filter(f"split_name = '{split}'") for split in ("val", "test")
    )
    tuned_thresholds = project(
        scan_thresholds(val_df, keys).filter("chosen"), *keys, tuned_pct="threshold_pct"
    )
    counts = threshold_counts(test_df, keys, TUNING_PERCENTS).join(
        tuned_thresholds, keys, "left"
    )
    tuned_counts = counts.filter(
        f"threshold_pct = coalesce(tuned_pct, {TUNING_PERCENTS[0]})"
    )
    return tuned_counts.selectExpr(
        *keys, "threshold_pct / 100 AS threshold", *CONFUSION_COLUMNS
    )


def build_comparison_table(predictions: DataFrame) -> DataFrame:
    """Compute each model's test metrics at its tuned threshold. Tuning never uses test rows."""
    class_counts = count_classes_by_score(
        predictions.filter("split_name IN ('val', 'test')"), "split_name"
    )
    test_metrics = project(
        compute_tuned_test_counts(class_counts),
        *MODEL_KEYS,
        "threshold",
        test_rows=" + ".join(CONFUSION_COLUMNS),
        **rates(*HEADLINE_RATES),
    )
    return test_metrics.join(
        rank_models(class_counts.filter("split_name = 'test'")), MODEL_KEYS
    )


def build_leaderboard(comparison: DataFrame) -> DataFrame:
    """Unpivot a comparison table and rank the models within each metric."""
    metrics = (
        {"metric": text(name), "metric_value": name} for name in HEADLINE_METRICS
    )
    unpivoted = explode_rows(comparison, MODEL_KEYS, metrics)
    rank = (
        f"row_number() {over(['metric'], 'metric_value DESC NULLS LAST, model_name')}"
    )
    ranked = project(unpivoted, "metric", *MODEL_KEYS, "metric_value", model_rank=rank)
    return with_columns(ranked, in_top_three="model_rank <= 3")
