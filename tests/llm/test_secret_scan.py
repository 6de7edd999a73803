"""Tests for secret scanning. All keys and tokens here are fake, built from random characters."""

import random
import string

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from riskmill.llm import secret_scan
from riskmill.llm.secret_scan import SecretForest
from tests.llm.support import make_documents, generate_text, runs_python

FINDINGS_SCHEMA = (
    "value string, path string, before string, after string, is_secret boolean"
)


def make_labelled_findings(spark, seed, count):
    rng = random.Random(seed)

    def make_finding():
        alphabet = rng.choice(
            [string.ascii_letters + string.digits, "0123456789abcdef"]
        )
        random_token = "".join(rng.choices(alphabet, k=rng.randint(20, 48)))
        prefix = rng.choice(['token = "', "apiKey: ", "password="])
        placeholder = rng.choice(["your_api_key_here", "changeThisPassword1"])
        value, path, before, is_secret = rng.choice(
            [
                *[(random_token, "app/main.py", prefix, True)] * 2,
                (random_token, "tests/fixture.py", prefix, False),
                (
                    random_token,
                    "app/main.py",
                    rng.choice(["commit ", 'checksum = "']),
                    False,
                ),
                (placeholder, "app/main.py", prefix, False),
            ]
        )
        return value, path, before, "", is_secret

    return spark.createDataFrame(
        [make_finding() for _ in range(count)], FINDINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def forest(spark):
    invalid_findings = spark.createDataFrame(
        [(None, None, None, None, False), ("x", "", "", "", None)], FINDINGS_SCHEMA
    )
    return SecretForest.fit(
        make_labelled_findings(spark, 1, 900).union(invalid_findings),
        max_training_rows=600,
    )


def test_classifies_held_out_findings_accurately(spark, forest):
    scored = forest.score(
        make_labelled_findings(spark, 2, 500).selectExpr(
            "*", "0 AS length", "0 AS probability"
        )
    )
    assert (
        sum((row.probability >= 0.5) == row.is_secret for row in scored.collect())
        >= 490
    )


def test_sql_forest_predictions_match_fitted_model(spark, monkeypatch):
    fitted_models = []
    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    forest = SecretForest.fit(make_labelled_findings(spark, 3, 200), trees=5, depth=3)
    feature_columns = secret_scan.features()
    scored = forest.score(make_labelled_findings(spark, 4, 100)).withColumns(
        feature_columns
    )
    vectors = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(scored)
    rows = fitted_models[0].transform(vectors).collect()
    assert len(rows) == 100
    assert [row.probability for row in rows] == pytest.approx(
        [row.prediction for row in rows]
    )


def test_scans_full_text_and_reports_each_span_once(spark, forest):
    key = "q7Zt0LmX2vB9sKd4Hy6RwE1n"
    texts = [
        f'😀 {generate_text(1, 50_000)} token = "{key}"',
        f"see commit {key}",
        None,
        "",
        "a" * 200_000,
    ]
    docs = make_documents(spark, [*texts, (1, texts[1]), (None, texts[1])])
    findings = secret_scan.find_secrets(
        docs.selectExpr("*", "string(NULL) AS path"), forest
    )
    rows = sorted(findings.collect())
    assert [(row.doc_id, row.is_secret) for row in rows] == [(0, True), (1, False)]
    assert all(texts[row.doc_id][row.start : row.end] == key for row in rows)
    assert not runs_python(findings)
    assert secret_scan.find_secrets(docs.limit(0), forest, "kind").collect() == []


def test_empty_training_set_scores_all_candidates_as_secrets(spark):
    findings = make_labelled_findings(spark, 5, 3)
    assert {
        row.probability
        for row in SecretForest.fit(findings.limit(0)).score(findings).collect()
    } == {1}
