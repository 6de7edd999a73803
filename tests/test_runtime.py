"""Tests for shared storage, the CLI and physical query plans."""

import json
import re
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from riskmill import cli, runtime
from riskmill.functions.scalar import isolate_codegen
from riskmill.operators.calibration import fit_score_blends
from riskmill.operators.comparison import build_comparison_table
from riskmill.operators.joins import join_lookup
from riskmill.operators.preparation import Preparation
from riskmill.plans import ingestion
from riskmill.sources import tables
from riskmill.sources.bundles import load_current_bundle
from riskmill.sources.tables import read_raw_screenings
from tests.support import assert_same_rows, to_pandas


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_scans(df, job):
    """Return the number of full scans of `df` that `job` performs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(df.mapInArrow(count_rows, df.schema))
    return rows_read.value / df.count()


def test_fits_and_reports_do_not_rescan_input_tables(spark, small_data, monkeypatch):
    def validate(screenings_df):
        rules = ingestion.record_rules(spark, small_data)
        monkeypatch.setattr(ingestion, "record_rules", lambda *_: rules)
        monkeypatch.setattr(ingestion, "read_table", lambda *_: screenings_df)
        ingestion.validate_screenings(spark, small_data).collect()

    predictions_df = tables.read_predictions(spark, small_data)
    assert (
        count_scans(tables.read_training_patients(spark, small_data), Preparation.fit)
        == 3
    )
    assert (
        count_scans(predictions_df, lambda df: build_comparison_table(df).collect())
        == 1
    )
    assert (
        count_scans(
            predictions_df, lambda df: fit_score_blends(df, "model_name", ["score"])
        )
        == 1
    )
    assert (
        count_scans(tables.read_table(spark, small_data, "screenings"), validate) == 1
    )


@pytest.mark.parametrize(
    "name, limit",
    [
        ("platt_calibration", "riskmill.operators.calibration.GROUPS_PER_FIT"),
    ],
)
def test_batching_models_does_not_change_results(
    spark, small_data, monkeypatch, name, limit
):
    unbatched = to_pandas(cli.jobs()[name](spark, small_data))
    monkeypatch.setattr(limit, 4)
    assert_same_rows(to_pandas(cli.jobs()[name](spark, small_data)), unbatched)


def test_lookup_above_byte_threshold_is_not_broadcast(spark, capsys, monkeypatch):
    monkeypatch.setattr("riskmill.operators.joins.BROADCAST_BYTES", 1_000)
    for width, is_broadcast in ((10, True), (500, False)):
        lookup_df = spark.range(3).selectExpr("id", f"repeat('x', {width}) AS note")
        assert (
            "Broadcast"
            in get_query_plan(join_lookup(spark.range(9), lookup_df, ["id"]), capsys)
        ) == is_broadcast


def test_isolated_expression_is_excluded_from_whole_stage_codegen(spark, capsys):
    plan = get_query_plan(spark.range(9).selectExpr(isolate_codegen("id + 1")), capsys)
    assert "* Range" in plan and "* Project" not in plan


def test_checkpoints_and_default_outputs_use_configured_dir(spark, caplog):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.resolve_output_dir(spark, "job").startswith(checkpoint_dir)
    assert runtime.resolve_output_dir(spark, "job") != runtime.resolve_output_dir(
        spark, "job"
    )
    assert runtime.resolve_output_dir(spark, "job") in caplog.text
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scoring_runs_in_single_jvm_stage(spark, small_data, capsys):
    plan = get_query_plan(
        load_current_bundle(spark, small_data).assess(
            read_raw_screenings(spark, small_data)
        ),
        capsys,
    )
    assert not re.search("Exchange|Python|Arrow|Join", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    plan = get_query_plan(cli.jobs()["confusion_metrics"](spark, small_data), capsys)
    assert "EqualTo(split_name,test)" in plan and "patient_id" not in plan
    plan = get_query_plan(cli.jobs()["one_hot_encode"](spark, small_data), capsys)
    assert (
        "ReadSchema: struct<screening_id:bigint,sex:string,is_smoking:string>" in plan
    )


def test_stratified_split_does_not_shuffle(spark, small_data, capsys):
    assert "Exchange" not in get_query_plan(
        cli.jobs()["stratified_split"](spark, small_data), capsys
    )


@pytest.mark.parametrize("name", ["roc_auc", "roc_points", "parse_api_requests"])
def test_row_level_jobs_avoid_cross_joins_and_single_partition(
    spark, small_data, capsys, name
):
    plan = get_query_plan(cli.jobs()[name](spark, small_data), capsys)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


def test_cli_passes_options_and_writes_or_prints_result(
    spark, small_data, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "age_proportion_test",
            small_data,
            "--older-than",
            "200",
            "--result",
            f"{tmp_path}/r",
        ]
    )
    assert pd.read_parquet(tmp_path / "r").n_older.tolist() == [0]
    # Synthetic patient record.
    patient = json.dumps({"age": 45, "sex": "f", "is_smoking": 0})
    cli.main(["score_patient", small_data, "--patient", patient, "--threshold", "0"])
    assert "High Risk" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="No model bundle"):
        cli.main(["score_patient", str(tmp_path), "--patient", patient])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.jobs() if f"`{name}`" not in readme] == []
