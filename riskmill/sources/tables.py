"""Readers for the Parquet tables in a data directory, using explicit schemas.

Each table is a file or directory at ``<data_dir>/<name>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskmill.cohort import INPUT_TYPES, INPUTS, IS_COMPLETE, IS_LABELLED, LABEL
from riskmill.operators.frames import missing_as_null, project
from riskmill.runtime import is_small_scan, get_parallelism, repartition_if_small

_INPUT_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in INPUT_TYPES.items()
)

SCHEMAS = {
    "patients": f"patient_id bigint, {_INPUT_COLUMNS}, {LABEL} int",
    "screenings": f"""screening_id bigint, person_id bigint, clinic_id bigint,
        measured_at timestamp, received_at timestamp, {_INPUT_COLUMNS}""",
    "outcomes": f"report_id bigint, screening_id bigint, reported_at timestamp, {LABEL} int",
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "api_requests": """request_id bigint, clinic_id bigint, sent_at timestamp,
        received_at timestamp, endpoint string, body string""",
    "model_scores": f"""patient_id bigint, model_name string, split_name string, {LABEL} int,
        score double""",
    "field_rules": """field_name string, is_whole boolean, default_value double,
        min_value double, max_value double""",
    "model_bundles": """bundle_id bigint, model_name string, saved_at timestamp, threshold double,
        intercept double, platt_intercept double, platt_slope double,
        fill_values array<struct<field_name string, fill_value double>>,
        features array<struct<feature string, lower_fence double, upper_fence double,
            center double, spread double, weight double>>,
        tree_nodes array<struct<tree_no int, node_no int, feature string, cut double,
            left_no int, right_no int, leaf_value double, cover int>>""",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema and no transformations."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(get_table_path(data_dir, "{" + name + "}"))


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all patients, replacing NaN and infinite values with null."""
    return missing_as_null(read_table(spark, data_dir, "patients"))


def read_labelled_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read patients whose label is 0 or 1."""
    return patients(spark, data_dir).filter(IS_LABELLED)


def read_complete_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read patients who have all inputs required for scoring."""
    return patients(spark, data_dir).filter(IS_COMPLETE)


def read_training_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled, complete patient records used for training."""
    return read_labelled_patients(spark, data_dir).filter(IS_COMPLETE)


def read_raw_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all screenings, including duplicates, with missing values as null."""
    return missing_as_null(read_table(spark, data_dir, "screenings"))


def read_screenings(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = INPUTS
) -> DataFrame:
    """Read one row per ``screening_id`` with the requested columns or expressions.

    Redelivered rows are exact duplicates, so ``distinct`` removes them. It deduplicates map-side
    before the shuffle, and only the requested columns are read and shuffled. Jobs that reduce a
    screening to a few values use ``read_raw_screenings`` instead and deduplicate afterwards.
    """
    return (
        read_raw_screenings(spark, data_dir)
        .selectExpr("screening_id", *columns)
        .distinct()
    )


def read_uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of all uploaded CSV files."""
    return repartition_if_small(read_table(spark, data_dir, "csv_lines"))


def read_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate logged requests, repartitioning small logs as parsing is expensive."""
    raw_df = read_table(spark, data_dir, "api_requests")
    deduped_df = raw_df.dropDuplicates(["request_id"])
    return (
        deduped_df.repartition(2 * get_parallelism(spark), "request_id")
        if is_small_scan(raw_df)
        else deduped_df
    )


def read_predictions(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read the rows of ``model_scores`` that have a 0/1 ``label`` and a ``score`` in [0, 1]."""
    scores_df = read_table(spark, data_dir, "model_scores")
    valid_df = scores_df.filter(f"{IS_LABELLED} AND score >= 0 AND score <= 1")
    if split:
        valid_df = valid_df.filter(valid_df.split_name == split)
    return project(
        valid_df, "model_name", "split_name", "patient_id", "score", label=LABEL
    )
