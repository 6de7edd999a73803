"""Model evaluation jobs based on predicted scores: metrics, curves, thresholds and calibration."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.cohort import CLASS_NAMES
from riskmill.functions.scalar import number, text
from riskmill.operators import calibration, comparison, metrics, roc, shapes, thresholds
from riskmill.operators.comparison import MODEL_KEYS
from riskmill.operators.frames import explode_rows, project
from riskmill.runtime import run_concurrently, materialize, resolve_output_dir
from riskmill.sources.sinks import write_csv_report, write_table
from riskmill.sources.tables import read_predictions

SCORE_BINS = 20


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test set confusion matrix and screening metrics at threshold 0.5."""
    counts_df = metrics.compute_confusion_counts(
        read_predictions(spark, data_dir, "test"), MODEL_KEYS
    )
    return metrics.compute_screening_metrics(counts_df)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class and average precision, recall and F1 on the test set."""
    counts_df = metrics.compute_confusion_counts(
        read_predictions(spark, data_dir, "test"), MODEL_KEYS
    )
    return metrics.build_classification_report(counts_df, MODEL_KEYS, CLASS_NAMES)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model and split."""
    return roc.roc_auc(read_predictions(spark, data_dir), [*MODEL_KEYS, "split_name"])


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each model's ROC curve on the test set."""
    return roc.roc_points(read_predictions(spark, data_dir, "test"), MODEL_KEYS)


def threshold_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's candidate thresholds on the validation set and flag the chosen one."""
    return thresholds.scan_thresholds(
        read_predictions(spark, data_dir, "val"), MODEL_KEYS
    ).drop("tn")


def train_test_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's train and test metrics. A large gap indicates overfitting."""
    return metrics.compute_train_test_gap(read_predictions(spark, data_dir), MODEL_KEYS)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's binned predicted risk with the observed event rate on the test set."""
    test_df = read_predictions(spark, data_dir, "test")
    return calibration.calibration_bins(test_df, MODEL_KEYS, count="patient_count")


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each model's predicted risks on the test set."""
    scores_df = project(
        read_predictions(spark, data_dir, "test"), *MODEL_KEYS, value="score"
    )
    return shapes.histograms(scores_df, MODEL_KEYS, SCORE_BINS, "patient_count").drop(
        "group_mean"
    )


def decision_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's clinical net benefit on the test set versus treat-all and treat-none."""
    return thresholds.decision_curves(
        read_predictions(spark, data_dir, "test"), MODEL_KEYS
    )


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune thresholds on the validation set, rank models on the test set and write a CSV report."""
    output_path = resolve_output_dir(spark, "comparison", output_dir)
    comparison_df = comparison.build_comparison_table(read_predictions(spark, data_dir))
    return write_csv_report(
        comparison_df, f"{output_path}/model_comparison", "model_rank"
    )


def metric_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models on each test metric and flag the top three."""
    return comparison.build_leaderboard(
        comparison.build_comparison_table(read_predictions(spark, data_dir))
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's test scores with Platt scaling fitted on its validation set."""
    test_df = read_predictions(spark, data_dir, "test").select(
        *MODEL_KEYS, "patient_id", "score"
    )
    return calibration.calibrate_by_group(
        read_predictions(spark, data_dir, "val"), test_df, *MODEL_KEYS
    )


def calibrate_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the model with the highest test ROC AUC and report its metrics before and after.

    Calibration changes the scores, so each stage's threshold is tuned separately on the validation
    set. Writes the reliability bins for both stages, the calibrated decision curve and the
    deployment parameters.
    """
    output_path = resolve_output_dir(spark, "calibration", output_dir)
    predictions_df = read_predictions(spark, data_dir)
    top_models = comparison.get_top_models(read_predictions(spark, data_dir, "test"), 1)
    best_model_df = predictions_df.filter(predictions_df.model_name.isin(top_models))
    platt = calibration.fit_platt(best_model_df.filter("split_name = 'val'"))
    stage_exprs = {"raw": "score"} | (
        {"calibrated": platt.sql("score")} if platt else {}
    )
    stage_scores_df = explode_rows(
        best_model_df,
        [*MODEL_KEYS, "split_name", "label"],
        ({"stage": text(stage), "score": sql} for stage, sql in stage_exprs.items()),
    )
    group_keys = ["stage", *MODEL_KEYS]
    test_df = stage_scores_df.filter("split_name = 'test'")
    report_df = materialize(
        project(
            comparison.compute_tuned_test_counts(stage_scores_df, group_keys),
            *group_keys,
            platt_intercept=f"IF(stage = 'raw', NULL, {number(platt and platt.intercept)})",
            platt_slope=f"IF(stage = 'raw', NULL, {number(platt and platt.slope)})",
            threshold="threshold",
            **metrics.rates(*metrics.SCREENING_RATES),
        )
    )
    curve_df = thresholds.decision_curves(
        test_df.filter("stage = 'calibrated'"), MODEL_KEYS
    )
    deployment_df = report_df.filter(report_df.stage == list(stage_exprs)[-1]).drop(
        *metrics.SCREENING_RATES
    )
    run_concurrently(
        spark,
        lambda: write_table(
            calibration.calibration_bins(test_df, group_keys),
            f"{output_path}/calibration_bins",
        ),
        lambda: write_csv_report(
            curve_df, f"{output_path}/decision_curve", "threshold_pct"
        ),
        lambda: write_table(deployment_df, f"{output_path}/calibration"),
    )
    return report_df
