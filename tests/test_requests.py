"""Tests for request validation and handling. All request bodies, valid or not, are synthetic."""

import json

import numpy as np
import pandas as pd
import pytest

from riskmill.plans import ingestion
from riskmill.sources import requests
from tests.support import to_pandas

PATIENT = {
    "age": 58,
    "sex": 1,
    "is_smoking": 0,
    "tot_chol": 231,
    "sys_bp": 138,
    "dia_bp": 84,
    "bmi": 27.3,
    "heart_rate": 71,
    "glucose": 93,
}
VALID_BODY = json.dumps(PATIENT)


def body_with_fields(fields):
    return f"{VALID_BODY[:-1]}, {fields}}}"


# Request bodies for the single-record endpoint, with expected errors as (record, field, error).
SINGLE_BODIES = [
    (f" \n{VALID_BODY}\t", []),
    (
        body_with_fields(
            '"age": "x", "age": "5.8e1", "sex": true, "diabetes": 1.0, "AGE": 0'
        ),
        [],
    ),
    (
        body_with_fields(
            '"age": 20, "bmi": 60, "note": {"age": [1, "{"], "age": null}'
        ),
        [],
    ),
    (body_with_fields('"a\\u0067e": 19.999'), [(0, "age", "out_of_range")]),
    (body_with_fields('"bmi": 1e999'), [(0, "bmi", "out_of_range")]),
    (
        body_with_fields('"sex": 1.5, "education": null'),
        [(0, "education", "bad_type"), (0, "sex", "not_whole")],
    ),
    (VALID_BODY.replace("glucose", "Glucose"), [(0, "glucose", "absent")]),
    *(
        (body_with_fields(f'"diabetes": {value}'), [(0, "diabetes", "bad_type")])
        for value in (
            '"true"',
            '" 1"',
            '"1\\n"',
            '"1d"',
            '"Infinity"',
            '""',
            "[1]",
            '{"a": 1, "a": 1}',
        )
    ),
    *(
        (body, [(-1, "", "bad_json")])
        for body in (
            None,
            "",
            VALID_BODY[:-1],
            f"{VALID_BODY} x",
            f"{VALID_BODY},{VALID_BODY}",
            f"{VALID_BODY}]]",
            "{'age': 1}",
        )
    ),
    *(
        (body_with_fields(f'"age": {value}'), [(-1, "", "bad_json")])
        for value in ("NaN", "058", "58,")
    ),
    *(
        (body, [(-1, "", "bad_shape")])
        for body in (f"[{VALID_BODY}]", "7", "null", json.dumps(VALID_BODY))
    ),
]
BATCH_BODIES = [
    ("[ ]", []),
    (f"[{VALID_BODY},\n{VALID_BODY}]", []),
    (VALID_BODY, [(-1, "", "bad_shape")]),
    (f"[{VALID_BODY}],[]", [(-1, "", "bad_json")]),
    (
        f"[{VALID_BODY}, null, 3, [{VALID_BODY}], {json.dumps(VALID_BODY)}]",
        [(index, "", "bad_shape") for index in (1, 2, 3, 4)],
    ),
]
CASES = [
    *(("/predict", *case) for case in SINGLE_BODIES),
    *(("/predict/batch", *case) for case in BATCH_BODIES),
    ("/Predict", None, [(-1, "", "bad_endpoint")]),
]


@pytest.fixture(scope="module")
def records(spark, small_data):
    rows = [
        (request_id, endpoint, body)
        for request_id, (endpoint, body, _) in enumerate(CASES)
    ]
    requests_df = spark.createDataFrame(
        rows, "request_id bigint, endpoint string, body string"
    )
    return requests.validate_requests(
        requests_df, ingestion.record_rules(spark, small_data)
    )


def test_detects_every_error_type(records):
    actual = [(endpoint, body, []) for endpoint, body, _ in CASES]
    for request_id, *error in sorted(requests.explode_errors(records).collect()):
        actual[request_id][2].append(tuple(error))
    assert [case for case in actual if case not in CASES] == []


def test_only_valid_requests_produce_records(records):
    accepted = to_pandas(
        requests.get_accepted_records(requests.with_accepted_flag(records)),
        "request_id",
        "record_index",
    )
    assert accepted.record_index.tolist() == [0, 0, 0, 0, 1]
    parsed_values = accepted.loc[
        1, ["age", "sex", "is_smoking", "diabetes", "education", "cigs_per_day"]
    ]
    assert parsed_values.tolist() == [58, "M", "NO", 1, 2, 0]


def test_valid_screenings_get_defaults_and_invalid_are_quarantined_unchanged(
    spark, awkward_data, tmp_path
):
    validated = to_pandas(
        ingestion.validate_screenings(spark, awkward_data, str(tmp_path))
    )
    valid_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("valid", "quarantine")
    )
    assert [quarantine_df.count(), valid_df.count()] == np.bincount(
        validated.is_valid
    ).tolist()
    assert to_pandas(valid_df).loc[:, "age":].notna().all(axis=None)
    assert (
        quarantine_df.where(
            "isnan(dia_bp) AND contains(failed_fields, 'dia_bp')"
        ).count()
        > 0
    )
