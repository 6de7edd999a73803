"""Schema validation for typed records and cleaning of manually entered records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskmill.cohort import INPUTS, TEXT_INPUTS
from riskmill.functions.clinical import category_code, stored_category
from riskmill.functions.scalar import (
    isolate_codegen,
    count_true,
    number,
    text,
    string_literals,
)
from riskmill.operators.frames import with_columns, project
from riskmill.operators.transforms import Imputer

# Default values for fields missing from manually entered records.
MANUAL_DEFAULTS = {
    "education": 2,
    "cigs_per_day": 0,
    "bp_meds": 0,
    "prevalent_stroke": 0,
    "prevalent_hyp": 0,
    "diabetes": 0,
    "tot_chol": 200,
    "sys_bp": 120,
    "dia_bp": 80,
    "bmi": 25,
    "heart_rate": 75,
    "glucose": 85,
}


class FieldRule(NamedTuple):
    """Constraints on an input field. Fields with no default are required; bounds are inclusive."""

    field_name: str
    is_whole: bool
    default_value: float | None
    min_value: float
    max_value: float

    def violation(self, value_expr: str, is_absent_expr: str) -> str:
        """Build SQL that returns the field's first validation error, or null if it is valid.

        ``value_expr`` is the field's numeric value, or null if it is not numeric.
        ``is_absent_expr`` is true if the field is missing from the record entirely.
        """
        return f"""CASE
            WHEN {is_absent_expr} THEN {"'absent'" if self.default_value is None else "NULL"}
            WHEN {value_expr} IS NULL THEN 'bad_type'
            WHEN {self.is_whole} AND {value_expr} != rint({value_expr}) THEN 'not_whole'
            WHEN {value_expr} < {number(self.min_value)} OR {value_expr} > {number(self.max_value)}
                THEN 'out_of_range' END"""

    def accepted(self, value_expr: str) -> str:
        """Build SQL for a valid field in the cohort's storage format, with the default for null."""
        name = self.field_name
        filled_expr = f"coalesce({value_expr}, {number(self.default_value)})"
        return (
            stored_category(name, filled_expr) if name in TEXT_INPUTS else filled_expr
        )


def load_field_rules(rules_df: DataFrame) -> list[FieldRule]:
    """Load the validation rules, in ``INPUTS`` order, from a table with one row per field."""
    input_rules_df = rules_df.filter(
        f"field_name IN ({string_literals(INPUTS)})"
    ).select(*FieldRule._fields)
    rules = {row.field_name: FieldRule(*row) for row in input_rules_df.collect()}
    if missing_fields := [name for name in INPUTS if name not in rules]:
        raise ValueError(f"There is no field rule for {missing_fields}.")
    return [rules[name] for name in INPUTS]


def validate_records(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Add ``is_valid``, the comma-separated ``failed_fields`` and a count of ``defaults_used``."""
    failure_exprs = (
        f"IF({rule.violation(_to_numeric_sql(name), f'{name} IS NULL')} IS NULL, NULL, {text(name)})"
        for name, rule in sorted((rule.field_name, rule) for rule in rules)
    )
    optional_fields = [
        rule.field_name for rule in rules if rule.default_value is not None
    ]
    failed_fields_expr = f"concat_ws(',', {', '.join(failure_exprs)})"
    validated_df = with_columns(df, failed_fields=isolate_codegen(failed_fields_expr))
    return project(
        validated_df,
        *df.columns,
        is_valid="failed_fields = ''",
        failed_fields="failed_fields",
        defaults_used=count_true(f"{name} IS NULL" for name in optional_fields),
    )


def apply_defaults(df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Fill defaults in valid records and normalize their categories to the cohort's format."""
    return with_columns(
        df, **{r.field_name: r.accepted(_to_numeric_sql(r.field_name)) for r in rules}
    )


def clean_manual_entries(
    df: DataFrame, defaults: dict[str, float] = MANUAL_DEFAULTS
) -> DataFrame:
    """Normalize categories (unknown values become null), and fill and count missing values."""
    missing_cols = [name for name in defaults if name not in df.columns]
    return with_columns(
        with_columns(df, **dict.fromkeys(missing_cols, "double(NULL)")),
        **{name: stored_category(name, category_code(name)) for name in TEXT_INPUTS},
        **Imputer(defaults).filled(),
        defaults_used=count_true(f"{name} IS NULL" for name in defaults),
    )


def _to_numeric_sql(column: str) -> str:
    return f"({category_code(column)})" if column in TEXT_INPUTS else column
