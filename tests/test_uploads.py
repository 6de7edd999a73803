"""Tests for CSV parsing and scoring. All input lines, valid or malformed, are synthetic."""

import pandas as pd
import pytest
from riskmill.plans import ingestion
from riskmill.sources import tables
from tests.support import assert_same_rows, to_pandas, run_statement

LONG_NOTE = '"' + 'word, ""quoted"" ' * 20_000 + '"'

# CSV lines for the header `bmi,note,sex,age`, with the expected (age, sex, bmi) or parse error.
LINES = [
    ("25.5,,M,50", (50, "M", 25.5)),
    ('"2.55e1","a, ""b""","x,""y""",+50.\r', (50, 'x,"y"', 25.5)),
    (f".5,{LONG_NOTE}, f ,-1", (-1, " f ", 0.5)),
    ('NA,,"NaN",""', (None, None, None)),
    ("30", (None, None, 30)),
    (",,,", (None, None, None)),
    ("25,,M,50,", "more fields than the header"),
    ('25,"open,M,50', "a quote is not closed"),
    ("bmi,note,sex,age", "age is not a number"),
    *(
        (f"{value},,M,50", "bmi is not a number")
        for value in (" 25", "25d", "0x1A", "Infinity", "nan", "٢٥")
    ),
]


def test_csv_load_is_idempotent(spark, awkward_data, tmp_path):
    for _ in range(2):
        statuses = to_pandas(
            ingestion.load_csv_files(spark, awkward_data, str(tmp_path))
        ).status
    records, quarantine = (
        pd.read_parquet(tmp_path / name) for name in ("records", "quarantine")
    )
    assert statuses.value_counts().to_dict() == {
        "ok": len(records),
        "bad": len(quarantine),
    }
    assert quarantine[["line_text", "reason"]].notna().all(axis=None)


def test_cohort_round_trips_through_csv(spark, small_data, tmp_path):
    cohort = (
        run_statement(small_data, "cohort").replace("", None).sort_values("patient_id")
    )
    exported = cohort.rename(columns=lambda name: name.title().replace("_", ""))
    exported.to_csv(tmp_path / "all.csv", index=False)
    for _ in range(2):
        ingestion.import_cohort(spark, str(tmp_path), csv_path=f"{tmp_path}/all.csv")
    assert_same_rows(
        to_pandas(tables.read_table(spark, str(tmp_path), "patients")), cohort
    )


def test_import_keeps_last_valid_line_per_patient(spark, tmp_path):
    invalid_lines = [
        "1,50.5,M",
        "1,3e9,M",
        ",50,M",
        "x,50,M",
        "9223372036854775808,50,M",
        "1e-30,50,M",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "id,age,sex,sysBP\n1,40,F,120\n2,41,F,121\n2,42.0,a\rb,\r\n"
    )
    (tmp_path / "in/b.csv").write_text(
        "\n".join(
            [
                "Patient_ID,AGE,sex,id",
                "1,4.3e1, m ,7",
                "9223372036854775807,NA",
                *invalid_lines,
            ]
        )
    )
    (tmp_path / "in/c.csv").write_text("")
    imported_df = ingestion.import_cohort(
        spark, str(tmp_path), csv_path=f"{tmp_path}/in"
    )
    assert sorted(
        map(tuple, imported_df.select("patient_id", "age", "sex", "sys_bp").collect())
    ) == [
        (1, 43, " m ", None),
        (2, 42, "a\rb", None),
        (2**63 - 1, None, None, None),
    ]
    assert set(
        pd.read_parquet(tmp_path / "import_quarantine.parquet").line_text
    ) == set(invalid_lines)


def test_import_does_not_overwrite_table_from_another_source(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/patients.parquet")
    with pytest.raises(FileExistsError):
        ingestion.import_cohort(spark, str(tmp_path), csv_path=str(tmp_path))
