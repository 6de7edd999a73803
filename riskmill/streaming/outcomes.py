"""Join a stream of decisions with a stream of follow-up reports, in either arrival order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.cohort import IS_LABELLED, LABEL
from riskmill.operators.frames import with_columns, explode_rows, project, aggregate_by
from riskmill.runtime import distribute_package


def compute_outcome_deltas(decisions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return micro-batch deltas: ``clinic_id``, ``chd_prediction``, ``label`` and ``weight``.

    A screening is added to a confusion matrix cell with weight 1 once both its decision and a
    report have arrived. A correction retracts it from that cell with weight -1 and adds it to
    another. Run in update mode.

    The state of a screening holds its decision and its reports, each tagged with its micro-batch
    timestamp, which Spark preserves on replay. The timestamps are used to reconstruct the state
    before the current batch, so a batch only updates the screenings it contains.
    """
    distribute_package(reports.sparkSession)
    valid_reports = reports.filter(f"{IS_LABELLED} AND screening_id IS NOT NULL")
    timestamp_expr = "current_timestamp() AS stamp"
    events = project(
        valid_reports.mapInArrow(_keep_latest_per_batch, valid_reports.schema),
        "screening_id",
        report=f"struct(reported_at, report_id, {LABEL} AS label, {timestamp_expr})",
    ).unionByName(
        project(
            decisions,
            "screening_id",
            decision=f"struct({timestamp_expr}, clinic_id, chd_prediction)",
        ),
        allowMissingColumns=True,
    )
    state = aggregate_by(
        events,
        ["screening_id"],
        decision="min(decision)",
        reports="collect_set(report)",
    )
    prior_reports_expr = (
        "filter(reports, report -> report.stamp != current_timestamp())"
    )
    labelled = with_columns(
        state.filter("decision IS NOT NULL"),
        label_now="array_max(reports).label",
        label_before=f"IF(decision.stamp != current_timestamp(), array_max({prior_reports_expr}).label, NULL)",
    )
    deltas = explode_rows(
        labelled.filter("label_now IS DISTINCT FROM label_before"),
        ["decision.clinic_id", "decision.chd_prediction"],
        [
            {"label": "label_now", "weight": "1L"},
            {"label": "label_before", "weight": "-1L"},
        ],
    )
    return deltas.filter("label IS NOT NULL")


def _keep_latest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each screening's latest report per Arrow batch to limit state growth on hot keys."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("reported_at", "descending"), ("report_id", "descending")]
        )
        yield sorted_batch.take(
            np.unique(sorted_batch["screening_id"].to_numpy(), return_index=True)[1]
        )
