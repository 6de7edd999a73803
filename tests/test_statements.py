"""Tests that jobs expressible in SQL match their reference queries exactly."""

import pytest

from riskmill.cli import jobs
from tests.support import assert_same_rows, to_pandas, run_statement


@pytest.mark.parametrize("name", ["load_csv_files"])
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr("riskmill.operators.joins.BROADCAST_ROWS", 0)
    assert_same_rows(
        to_pandas(jobs()[name](spark, awkward_data)), run_statement(awkward_data, name)
    )
