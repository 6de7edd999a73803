import os

import pytest

from riskmill.runtime import build_session
from tests.support import copy_with_overrides


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tables are too small to justify the overhead of the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory):
    """Copy the small dataset, injecting hot keys, missing or invalid values and imbalanced groups.

    One record, one screening, one request and one clinic each make up about a third of their
    table. Some models lack a class or a split, a file lacks its header, and the current model is an
    uncalibrated gradient boosting model with no threshold.
    """
    return copy_with_overrides(
        small_data,
        tmp_path_factory.mktemp("awkward"),
        patients=r"""
            SELECT * REPLACE (
                if(patient_id % 41 = 0, NULL, age) AS age,
                CASE patient_id % 53 WHEN 0 THEN NULL WHEN 1 THEN 'it''s ${odd} \' WHEN 2 THEN '😀'
                    WHEN 3 THEN 'Ｆ' WHEN 4 THEN '' ELSE sex END AS sex,
                if(patient_id % 43 = 0, '-inf'::DOUBLE, sys_bp) AS sys_bp,
                if(patient_id % 47 = 0, sys_bp + 1, dia_bp) AS dia_bp,
                if(patient_id % 37 = 0, 'nan'::DOUBLE, bmi) AS bmi,
                if(patient_id % 31 = 0, 9, ten_year_chd) AS ten_year_chd
            ) FROM patients
            UNION ALL
            SELECT hot.* REPLACE (-1 - range AS patient_id, NULL AS glucose)
            FROM (FROM patients WHERE ten_year_chd = 0 ORDER BY patient_id LIMIT 1) hot, range(300)
        """,
        screenings="""
            SELECT * REPLACE (
                if(screening_id % 29 = 1, NULL, person_id) AS person_id,
                if(screening_id % 3 = 0, NULL, clinic_id) AS clinic_id,
                if(screening_id % 31 = 1, NULL, measured_at) AS measured_at,
                if(screening_id % 37 = 1, NULL, age) AS age,
                if(screening_id % 41 = 1, NULL, prevalent_stroke) AS prevalent_stroke,
                if(screening_id % 43 = 1, 0.5, bp_meds) AS bp_meds,
                if(screening_id % 47 = 1, 'nan'::DOUBLE, dia_bp) AS dia_bp
            ) FROM (
                FROM screenings UNION ALL
                SELECT hot.* FROM (FROM screenings ORDER BY screening_id LIMIT 1) hot, range(1000)
            )
        """,
        outcomes="""
            SELECT * REPLACE (if(report_id % 5 = 0, NULL, reported_at) AS reported_at) FROM outcomes
        """,
        csv_lines="""
            FROM csv_lines WHERE line_no > 1 OR file_id > (SELECT min(file_id) FROM csv_lines)
        """,
        api_requests="""
            FROM api_requests UNION ALL
            SELECT hot.* FROM (FROM api_requests ORDER BY request_id LIMIT 1) hot, range(100)
        """,
        model_scores="""
            SELECT * REPLACE (
                if(model_name = 'svm', 0, ten_year_chd) AS ten_year_chd,
                CASE WHEN model_name = 'knn' THEN 0.3 WHEN model_name = 'stacking' THEN score / 20
                    WHEN patient_id % 59 = 0 THEN 1.5 ELSE score END AS score
            ) FROM model_scores
            WHERE (model_name, split_name) NOT IN (('adaboost', 'val'), ('naive_bayes', 'test'))
            UNION ALL
            SELECT -1 - range, 'logistic', split_name, 0, 0.29
            FROM range(300), (VALUES ('train', 2), ('val', 3), ('test', 5)) splits(split_name, step)
            WHERE (299 - range) % step = 0
        """,
        model_bundles="""
            FROM model_bundles UNION ALL
            SELECT * REPLACE (
                100 + bundle_id AS bundle_id, (SELECT max(saved_at) FROM model_bundles) AS saved_at,
                NULL AS threshold, NULL AS platt_intercept, NULL AS platt_slope
            ) FROM model_bundles WHERE model_name = 'gradient_boosting'
        """,
    )
