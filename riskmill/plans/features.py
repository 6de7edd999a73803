"""Feature engineering jobs for the individual steps and the full preprocessing pipeline."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.cohort import (
    IMPUTED_INPUTS,
    LABEL,
    CONTINUOUS_INPUTS,
    MEDIAN_IMPUTED_INPUTS,
    MODE_IMPUTED_INPUTS,
    TEXT_INPUTS,
)
from riskmill.functions import clinical
from riskmill.functions.scalar import count_true, finite_or_null
from riskmill.operators import correlation, preparation, selection
from riskmill.operators.frames import with_columns, parameter_table, project
from riskmill.operators.transforms import (
    Imputer,
    Standardizer,
    Winsorizer,
    one_hot_code,
)
from riskmill.runtime import resolve_output_dir
from riskmill.sources import tables
from riskmill.sources.bundles import load_current_bundle
from riskmill.sources.sinks import write_table


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the 20 features for each patient, without imputation, clipping or scaling."""
    return preparation.derive_features(tables.patients(spark, data_dir), ["patient_id"])


def power_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each candidate skew-reducing transform to every patient's pulse pressure."""
    patients = tables.patients(spark, data_dir)
    pulse_pressure_df = project(
        patients, "patient_id", pulse_pressure=finite_or_null(clinical.PULSE_PRESSURE)
    )
    transforms = clinical.power_transforms("pulse_pressure")
    return with_columns(
        pulse_pressure_df, **{f"{name}_value": sql for name, sql in transforms.items()}
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the screenings' string inputs using cohort categories, dropping the first."""
    encoded_df = tables.read_screenings(spark, data_dir, TEXT_INPUTS)
    for name in TEXT_INPUTS:
        encoded_df = one_hot_code(
            encoded_df, tables.patients(spark, data_dir), name, "screening_id"
        )
    return encoded_df


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing screening values with the cohort's medians and modes."""
    imputer = Imputer.fit(
        tables.patients(spark, data_dir), MEDIAN_IMPUTED_INPUTS, MODE_IMPUTED_INPUTS
    )
    screenings = tables.read_screenings(spark, data_dir, IMPUTED_INPUTS)
    null_count_expr = count_true(f"{name} IS NULL" for name in imputer.fill_values)
    return imputer.apply(with_columns(screenings, filled_count=null_count_expr))


def winsorize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the screenings' continuous inputs to the cohort's IQR fences."""
    winsorizer = Winsorizer.fit(tables.patients(spark, data_dir), CONTINUOUS_INPUTS)
    cast_exprs = [f"double({name}) AS {name}" for name in CONTINUOUS_INPUTS]
    return winsorizer.apply(tables.read_screenings(spark, data_dir, cast_exprs))


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the screenings' continuous inputs to z-scores using the cohort's statistics."""
    standardizer = Standardizer.fit(tables.patients(spark, data_dir), CONTINUOUS_INPUTS)
    return standardizer.apply(
        tables.read_screenings(spark, data_dir, CONTINUOUS_INPUTS)
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features would be dropped and why (low variance or high correlation)."""
    decisions = selection.evaluate_features(
        derive_features(spark, data_dir), clinical.FEATURES
    )
    return parameter_table(
        spark, (row._asdict() for row in decisions), selection.DECISION_SCHEMA
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the derived features and the label to reveal redundancy."""
    features_df = preparation.derive_features(
        tables.read_labelled_patients(spark, data_dir), [LABEL]
    )
    return correlation.compute_correlation_matrix(
        features_df, [*clinical.FEATURES, LABEL]
    )


def fit_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit imputation, clipping, feature selection and scaling on the training set and save them.

    Use ``Preparation.from_table`` to restore the fitted transform from the saved table.
    """
    pipeline = preparation.Preparation.fit(
        tables.read_training_patients(spark, data_dir)
    )
    output_path = resolve_output_dir(spark, "preparation", output_dir)
    return write_table(pipeline.to_table(spark), f"{output_path}/preparation")


def prepare_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current model's feature matrix from the screenings. Unused features are null."""
    pipeline = load_current_bundle(spark, data_dir).preparation
    prepared_df = pipeline.apply(tables.read_screenings(spark, data_dir))
    return project(prepared_df, "screening_id", **pipeline.feature_columns())
