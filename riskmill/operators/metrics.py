"""Classification metrics at a fixed threshold.

``predictions`` has a 0/1 ``label`` and a non-null ``score``; ``keys`` are the grouping columns,
such as model, split or fold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmill.functions.scalar import number, safe_divide, text
from riskmill.operators.frames import with_columns, explode_rows, aggregate_by

DEFAULT_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# SQL for each rate over the confusion counts. A rate is 0 when its denominator is 0.
RATE_EXPRESSIONS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "f2": safe_divide("5 * tp", "5 * tp + 4 * fn + fp"),
    "specificity": safe_divide("tn", "tn + fp"),
    "npv": safe_divide("tn", "tn + fn"),
}
RATE_EXPRESSIONS |= {
    "sensitivity": RATE_EXPRESSIONS["recall"],
    "ppv": RATE_EXPRESSIONS["precision"],
}

HEADLINE_RATES = ("accuracy", "precision", "recall", "f1")
SCREENING_RATES = ("sensitivity", "specificity", "ppv", "npv")


def rates(*names: str) -> dict[str, str]:
    """Return the named rates as SQL expressions over ``tp``, ``fp``, ``fn`` and ``tn``."""
    return {name: RATE_EXPRESSIONS[name] for name in names}


def predicted_positive_sql(threshold: float) -> str:
    """Return the SQL condition for a positive prediction."""
    return f"score >= {number(threshold)}"


def compute_confusion_counts(
    predictions: DataFrame,
    keys: Sequence[str],
    positive_sql: str = predicted_positive_sql(DEFAULT_THRESHOLD),
    weight: str = "1",
) -> DataFrame:
    """Compute the confusion matrix per group, predicting label 1 where ``positive_sql`` is true."""
    return aggregate_by(predictions, keys, **confusion_aggregates(positive_sql, weight))


def confusion_aggregates(positive_sql: str, weight: str = "1") -> dict[str, str]:
    """Return the aggregate expressions used by ``compute_confusion_counts``."""

    def count_sql(predicted: bool, label: int) -> str:
        return f"coalesce(sum(IF(({positive_sql}) = {predicted} AND label = {label}, {weight}, 0)), 0)"

    return {
        "tp": count_sql(True, 1),
        "fp": count_sql(True, 0),
        "fn": count_sql(False, 1),
        "tn": count_sql(False, 0),
    }


def compute_screening_metrics(counts: DataFrame) -> DataFrame:
    """Add percentages and screening test metrics to the confusion counts."""
    percentages = {
        f"{name}_pct": safe_divide(f"100 * {name}", " + ".join(CONFUSION_COLUMNS))
        for name in CONFUSION_COLUMNS
    }
    return with_columns(
        counts, **percentages, **rates("accuracy", *SCREENING_RATES, "f1")
    )


def build_classification_report(
    counts: DataFrame, keys: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus macro and weighted averages."""
    negative_rates = {
        "precision": RATE_EXPRESSIONS["npv"],
        "recall": RATE_EXPRESSIONS["specificity"],
        "f1": safe_divide("2 * tn", "2 * tn + fp + fn"),
    }
    positive_rates = rates(*negative_rates)
    total = "(tp + fp + fn + tn)"
    macro_avg = {
        name: f"({negative_rates[name]} + {positive_rates[name]}) / 2"
        for name in negative_rates
    }
    weighted_avg = {
        name: safe_divide(
            f"{negative_rates[name]} * (tn + fp) + {positive_rates[name]} * (tp + fn)",
            total,
        )
        for name in negative_rates
    }
    report_rows = (
        (class_names[0], negative_rates, "tn + fp"),
        (class_names[1], positive_rates, "tp + fn"),
        ("macro avg", macro_avg, total),
        ("weighted avg", weighted_avg, total),
    )
    return explode_rows(
        counts,
        keys,
        (
            {"report_line": text(name), **metrics, "support": support}
            for name, metrics, support in report_rows
        ),
    )


def compute_train_test_gap(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare train and test metrics. ROC AUC is computed from 0/1 predictions, not scores."""
    train_test_df = predictions.filter("split_name IN ('train', 'test')")
    metrics = rates("accuracy", "precision", "recall")
    metrics["roc_auc"] = "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2"
    split_metrics = explode_rows(
        compute_confusion_counts(train_test_df, [*keys, "split_name"]),
        [*keys, "split_name"],
        ({"metric": text(name), "value": sql} for name, sql in metrics.items()),
    )
    pivoted_df = aggregate_by(
        split_metrics,
        [*keys, "metric"],
        train_value="max(IF(split_name = 'train', value, NULL))",
        test_value="max(IF(split_name = 'test', value, NULL))",
        splits="count(*)",
    )
    return with_columns(
        pivoted_df.filter("splits = 2").drop("splits"), gap="train_value - test_value"
    )
