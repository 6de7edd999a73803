"""Jobs that ingest records from files, API requests and clinics, and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.cohort import INPUT_TYPES, INPUTS, LABEL, RECORD_COLUMNS
from riskmill.operators import validation
from riskmill.operators.frames import with_columns, missing_as_null, aggregate_by
from riskmill.runtime import materialize, resolve_output_dir
from riskmill.sources import requests, uploads
from riskmill.sources.files import read_lines
from riskmill.sources.sinks import exists, write_table, write_tables
from riskmill.sources.tables import (
    read_logged_requests,
    read_table,
    get_table_path,
    read_uploaded_lines,
)


def record_rules(spark: SparkSession, data_dir: str) -> list[validation.FieldRule]:
    """Load the field validation rules from the data directory."""
    return validation.load_field_rules(read_table(spark, data_dir, "field_rules"))


def load_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded files, writing typed rows to ``records`` and bad lines to ``quarantine``."""
    parsed_df = materialize(uploads.parse_lines(read_uploaded_lines(spark, data_dir)))
    valid_df = parsed_df.filter("reason IS NULL")
    malformed_df = parsed_df.filter("reason IS NOT NULL")
    key_cols = ["file_id", "line_no"]
    outputs = {
        "records": lambda: valid_df.select(*key_cols, *RECORD_COLUMNS),
        "quarantine": lambda: malformed_df.select(*key_cols, "line_text", "reason"),
    }
    write_tables(spark, resolve_output_dir(spark, "uploads", output_dir), outputs)
    return parsed_df.selectExpr(
        *key_cols, "IF(reason IS NULL, 'ok', 'bad') AS status", *RECORD_COLUMNS
    )


def import_cohort(spark: SparkSession, data_dir: str, *, csv_path: str) -> DataFrame:
    """Import CSV exports into the ``patients`` table, deduplicated by patient id.

    Headers may be snake case or camel case. Keeps each patient's last valid line, ordered by file
    path and line number. Malformed lines and lines without an id go to ``import_quarantine``.
    A rerun overwrites the previous import, but an existing table that was not created by an import
    is never overwritten and raises ``FileExistsError``.
    """
    patients_path, quarantine_path = (
        get_table_path(data_dir, name) for name in ("patients", "import_quarantine")
    )
    if exists(spark, patients_path) and not exists(spark, quarantine_path):
        raise FileExistsError(
            f"{patients_path} was not made by an import; choose another data folder."
        )
    column_types = {"id": "bigint", **INPUT_TYPES, LABEL: "int"}
    parsed_df = uploads.parse_lines(
        read_lines(spark, csv_path), loose_names=True, types=column_types
    )
    reason_expr = "coalesce(reason, IF(id IS NULL, 'the patient id is missing', NULL))"
    validated_df = materialize(with_columns(parsed_df, reason=reason_expr))
    last_line_expr = f"max(struct(file_path, line_no, {', '.join(RECORD_COLUMNS)}))"
    patients = aggregate_by(
        validated_df.filter("reason IS NULL"), ["id"], line=last_line_expr
    ).selectExpr("id AS patient_id", *(f"line.{name}" for name in RECORD_COLUMNS))
    quarantine_df = validated_df.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "line_text", "reason"
    )
    write_table(quarantine_df, quarantine_path)
    return write_table(patients, patients_path)


def parse_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of accepted requests, with defaults applied and categories normalized."""
    validated_df = requests.with_accepted_flag(
        _load_validated_requests(spark, data_dir)
    )
    return requests.get_accepted_records(validated_df).select(
        "request_id", "record_index", *INPUTS
    )


def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors in the logged requests, by record and field."""
    return requests.explode_errors(_load_validated_requests(spark, data_dir))


def validate_screenings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate screenings and write them to ``valid`` (with defaults applied) or ``quarantine``."""
    rules = record_rules(spark, data_dir)
    raw_df = read_table(spark, data_dir, "screenings")
    cleaned_df = missing_as_null(with_columns(raw_df.distinct(), original="struct(*)"))
    result_cols = ["screening_id", "is_valid", "failed_fields", "defaults_used"]
    validated_df = validation.validate_records(cleaned_df, rules).select(
        "original.*", *result_cols[1:]
    )
    validated_df = materialize(validated_df)
    valid_df = missing_as_null(validated_df.filter("is_valid")).drop(
        "is_valid", "failed_fields"
    )
    outputs = {
        "valid": lambda: validation.apply_defaults(valid_df, rules),
        "quarantine": lambda: validated_df.filter("NOT is_valid").drop("is_valid"),
    }
    written_tables = write_tables(
        spark, resolve_output_dir(spark, "validation", output_dir), outputs
    )
    passed_df = with_columns(
        written_tables["valid"], is_valid="true", failed_fields="''"
    )
    failed_df = with_columns(written_tables["quarantine"], is_valid="false")
    return passed_df.select(result_cols).unionByName(failed_df.select(result_cols))


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(
        read_logged_requests(spark, data_dir), record_rules(spark, data_dir)
    )
