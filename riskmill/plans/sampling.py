"""Jobs for cohort splitting, sampling, class balancing and nearest-neighbour search."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.cohort import INPUTS, IS_COMPLETE, IS_LABELLED, LABEL
from riskmill.learners.modelling_data import ModellingData, as_training_rows
from riskmill.learners.shapley import BACKGROUND_ROWS
from riskmill.operators import oversampling, splitting
from riskmill.operators.frames import project, report_rank_sql, aggregate_by
from riskmill.operators.neighbours import (
    APPROX_PROBE_SHARES,
    find_nearest_neighbours,
    knn_self_join,
)
from riskmill.operators.preparation import Preparation
from riskmill.runtime import run_concurrently, materialize, resolve_output_dir
from riskmill.sources import tables
from riskmill.sources.sinks import write_table


def prepare_cohort(spark: SparkSession, data_dir: str) -> tuple[Preparation, DataFrame]:
    """Fit a ``Preparation`` on all training patients and return it with the transformed rows."""
    patients_df = tables.read_training_patients(spark, data_dir)
    preparation = Preparation.fit(patients_df)
    prepared_df = as_training_rows(preparation, patients_df)
    return preparation, materialize(prepared_df.select("row_id", "label", "features"))


def prepare_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prepared train/val/test splits, preprocessing parameters and exclusion counts."""
    output_path = resolve_output_dir(spark, "training-set", output_dir)
    data = ModellingData.build(tables.read_training_patients(spark, data_dir))
    splits_df = project(
        data.rows(*splitting.SPLITS),
        "IF(is_synthetic, NULL, row_id) AS patient_id",
        "is_synthetic",
        "split_name",
        f"label AS {LABEL}",
        **data.preparation.feature_columns(),
    )
    exclusion_counts_df = aggregate_by(
        tables.patients(spark, data_dir),
        patients="count(*)",
        unlabelled=f"count(*) - count_if({IS_LABELLED})",
        labelled_but_incomplete=f"count_if({IS_LABELLED} AND NOT ({IS_COMPLETE}))",
    )
    written_df, _, _ = run_concurrently(
        spark,
        lambda: write_table(
            splits_df, f"{output_path}/sets", partition_by="split_name"
        ),
        lambda: write_table(
            data.preparation.to_table(spark), f"{output_path}/preparation"
        ),
        lambda: write_table(exclusion_counts_df, f"{output_path}/left_out"),
    )
    return written_df


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled patients 60/20/20 into train, val and test, stratified by class."""
    patients_df = tables.read_labelled_patients(spark, data_dir).select(
        "patient_id", LABEL
    )
    return splitting.stratified_split(patients_df, "patient_id", LABEL)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all patients 80/20 into train and test."""
    patients_df = tables.patients(spark, data_dir).select("patient_id")
    return splitting.holdout_split(patients_df, "patient_id")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled patients to five folds, stratified by class."""
    patients_df = tables.read_labelled_patients(spark, data_dir).select(
        "patient_id", LABEL
    )
    return splitting.stratified_folds(patients_df, "patient_id", LABEL)


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random patient sample that ``sampled_shapley`` uses as its background dataset."""
    patients_df = tables.read_complete_patients(spark, data_dir)
    sample_df = splitting.sample_rows(patients_df, "patient_id", BACKGROUND_ROWS)
    sample_no_expr = f"{report_rank_sql('patient_id')} AS sample_no"
    return sample_df.selectExpr(sample_no_expr, "population", "patient_id", *INPUTS)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class patient's five nearest neighbours among the rest of that class."""
    _, prepared_df = prepare_cohort(spark, data_dir)
    minority = oversampling.find_minority(prepared_df)
    return knn_self_join(minority.rows, "row_id", oversampling.NEIGHBOURS).selectExpr(
        "query_id AS patient_id",
        "neighbour_rank",
        "point_id AS neighbour_id",
        "distance",
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the SMOTE rows needed to balance the cohort, with their source patient IDs."""
    preparation, prepared_df = prepare_cohort(spark, data_dir)
    return project(
        oversampling.synthesize(prepared_df),
        "synthetic_no",
        f"label AS {LABEL}",
        "base_id",
        "neighbour_id",
        "gap",
        **preparation.feature_columns(),
    )


def approx_nearest_patients(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    probe_share: float = APPROX_PROBE_SHARES["manhattan"],
) -> DataFrame:
    """Find the approximate k nearest patients to each screening by Manhattan distance.

    A ``probe_share`` of 1 makes the search exact.
    """
    return nearest_patients(spark, data_dir, k, "manhattan", probe_share).selectExpr(
        "query_id AS screening_id",
        "neighbour_rank",
        "point_id AS patient_id",
        "distance",
    )


def nearest_patients(
    spark: SparkSession, data_dir: str, k: int, metric: str, probe_share: float
) -> DataFrame:
    """Run ``find_nearest_neighbours`` for complete screenings against the training patients."""
    preparation, prepared_df = prepare_cohort(spark, data_dir)
    screenings_df = preparation.apply(
        tables.read_screenings(spark, data_dir).filter(IS_COMPLETE)
    )
    queries_df = screenings_df.withColumnRenamed("screening_id", "query_id")
    points_df = prepared_df.withColumnRenamed("row_id", "point_id")
    return find_nearest_neighbours(
        queries_df, points_df, k, metric, probe_share=probe_share
    )
