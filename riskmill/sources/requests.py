"""Parse the JSON bodies of scoring requests into typed, validated records, entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.scalar import isolate_codegen, parse_decimal, text
from riskmill.operators.frames import with_columns, project, aggregate_by
from riskmill.operators.validation import FieldRule
from riskmill.sources.files import FILE_ID

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
REQUEST_LEVEL_INDEX = -1

_SINGLE = text(SINGLE_ENDPOINT)
_BATCH = text(BATCH_ENDPOINT)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_ARRAY_START_PATTERN = text(r"\A\s*+\[")
_STRING_PATTERN = text(r'"((?:[^"\\]++|\\.)*+"?)')
_NULL_PATTERN = text(r"(?<!\\)null")
_STRING_PREFIX = "_"


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON file as one request containing a single record or an array of records."""
    return project(
        spark.read.text(path, wholetext=True),
        request_id=FILE_ID,
        file_path="_metadata.file_path",
        endpoint=f"IF(value RLIKE {_ARRAY_START_PATTERN}, {_BATCH}, {_SINGLE})",
        body="value",
    )


def validate_requests(requests_df: DataFrame, rules: Sequence[FieldRule]) -> DataFrame:
    """Parse and validate requests, returning one row per record. The input must be deduplicated.

    Each row has the request's columns, ``record_index``, the typed inputs and ``errors``. Only a
    request's first row keeps the ``body``. A request-level error produces one row with index
    ``REQUEST_LEVEL_INDEX``, and an empty batch produces one row with a null index.
    """
    passthrough_cols = [*requests_df.columns, "record_index"]
    rules_by_field = {rule.field_name: rule for rule in rules}
    record_schema = ", ".join(
        f"{_STRING_PREFIX}{name} string" for name in rules_by_field
    )
    token_exprs = {name: f"record.{_STRING_PREFIX}{name}" for name in rules_by_field}
    parsed_df = project(
        _split_into_records(requests_df),
        *passthrough_cols,
        "shape_error",
        record=f"from_json(IF(shape_error IS NULL, element, NULL), {text(record_schema)}, {_STRICT_JSON_OPTIONS})",
    )
    numbers_expr = isolate_codegen(
        f"array({', '.join(map(_parse_number_sql, token_exprs.values()))})"
    )
    value_exprs = {
        name: f"numbers[{index}]" for index, name in enumerate(rules_by_field)
    }
    violations = ", ".join(
        _error_struct_sql(
            name, rule.violation(value_exprs[name], f"{token_exprs[name]} IS NULL")
        )
        for name, rule in rules_by_field.items()
    )
    errors_expr = f"IF(record IS NULL, array({_error_struct_sql('', 'shape_error')}), array({violations}))"
    return project(
        with_columns(parsed_df, numbers=numbers_expr),
        *passthrough_cols,
        **{
            name: rule.accepted(value_exprs[name])
            for name, rule in rules_by_field.items()
        },
        errors=f"filter({errors_expr}, found -> found.error IS NOT NULL)",
    )


def with_accepted_flag(records_df: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag that is true only if no record in the request has an error.

    A request's records all come from one input row, which bounds the window partition size.
    """
    return with_columns(
        records_df, accepted="max(size(errors)) OVER (PARTITION BY request_id) = 0"
    )


def get_accepted_records(flagged_df: DataFrame) -> DataFrame:
    """Return the records of requests accepted by ``with_accepted_flag``."""
    return flagged_df.filter("accepted AND record_index IS NOT NULL").drop(
        "errors", "accepted"
    )


def explode_errors(records_df: DataFrame) -> DataFrame:
    """Return one row per error: ``request_id``, ``record_index``, ``field_name`` and ``error``."""
    # A non-outer generator would make the optimizer infer a filter that re-parses every record.
    errors_df = records_df.selectExpr(
        "request_id", "record_index", "inline_outer(errors)"
    )
    return errors_df.filter("error IS NOT NULL")


def get_rejected_requests(flagged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and all ``errors`` for each request rejected by ``with_accepted_flag``."""
    error_struct = "struct(record_index, e.field_name AS field_name, e.error AS error)"
    return aggregate_by(
        flagged_df.filter("NOT accepted"),
        ["request_id"],
        **{
            name: f"any_value({name}, true)" for name in columns if name != "request_id"
        },
        errors=f"sort_array(flatten(collect_list(transform(errors, e -> {error_struct}))))",
    )


def _split_into_records(requests_df: DataFrame) -> DataFrame:
    """Explode requests into one row per JSON ``element``, setting ``shape_error`` if malformed.

    Spark's parser ignores content after a complete value, so each body is wrapped in an array that
    ends with its checksum as a sentinel. The body is valid only if the sentinel parses in position.
    """
    tagged_df = with_columns(
        requests_df,
        is_array=f"body RLIKE {_ARRAY_START_PATTERN}",
        seal="md5(body)",
        json=_tag_json_types("body"),
    )
    wrapped_json = """concat('[', IF(is_array, json, concat('[', json, ']')), ',["', seal, '"]]')"""
    parsed_df = with_columns(
        tagged_df,
        parts=f"from_json({wrapped_json}, 'array<array<string>>', {_STRICT_JSON_OPTIONS})",
    )
    is_valid_json = "size(parts) = 2 AND parts[1] = array(seal) AND (is_array OR size(parts[0]) = 1)"
    validated_df = with_columns(
        parsed_df,
        request_error=f"""CASE
            WHEN endpoint NOT IN ({_SINGLE}, {_BATCH}) THEN 'bad_endpoint'
            WHEN ({is_valid_json}) IS NOT TRUE THEN 'bad_json'
            WHEN is_array != (endpoint = {_BATCH}) THEN 'bad_shape'
            WHEN NOT is_array AND startswith(parts[0][0], '{{') IS NOT TRUE THEN 'bad_shape' END""",
    )
    arrays_df = with_columns(
        validated_df,
        element="IF(request_error IS NULL, parts[0], array())",
        has_elements="request_error IS NULL AND size(parts[0]) > 0",
        body="array(body)",
    )
    # Zipping pairs the body with the first element only, so that it is not copied per record.
    elements_df = arrays_df.selectExpr(
        "* EXCEPT (element, body)",
        "posexplode_outer(arrays_zip(element, body)) AS (place, pair)",
    ).selectExpr("* EXCEPT (pair)", "pair.*")
    is_non_object = "has_elements AND startswith(element, '{') IS NOT TRUE"
    return with_columns(
        elements_df,
        record_index=f"IF(has_elements, place, IF(request_error IS NULL, NULL, {REQUEST_LEVEL_INDEX}))",
        shape_error=f"IF({is_non_object}, 'bad_shape', request_error)",
    )


def _tag_json_types(json_expr: str) -> str:
    """Build SQL that prefixes every JSON string, including keys, and replaces null with ``[]``.

    Spark otherwise cannot distinguish "true" from true, or a null field from a missing one. Like
    null, an empty array is invalid as a record or a number, so neither rewrite affects validity.
    """
    tagged_expr = (
        f"""regexp_replace({json_expr}, {_STRING_PATTERN}, '"{_STRING_PREFIX}$1')"""
    )
    return f"IF(contains({json_expr}, 'null'), regexp_replace({tagged_expr}, {_NULL_PATTERN}, '[]'), {tagged_expr})"


def _parse_number_sql(token: str) -> str:
    """Build SQL that casts a number, boolean or numeric string to double, or else returns null."""
    return f"""CASE WHEN {token} = 'true' THEN 1D WHEN {token} = 'false' THEN 0D
        WHEN startswith({token}, '{_STRING_PREFIX}') THEN {parse_decimal(f"substr({token}, 2)")}
        ELSE try_cast({token} AS double) END"""


def _error_struct_sql(field_name: str, error_expr: str) -> str:
    return f"named_struct('field_name', {text(field_name)}, 'error', {error_expr})"
