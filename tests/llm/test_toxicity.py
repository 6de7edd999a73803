"""Tests for toxicity scoring. The insults, in English and an invented language, are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from riskmill.llm import queries, toxicity
from riskmill.llm.isotonic import Isotonic
from riskmill.llm.scanning import HashTable
from riskmill.llm.toxicity import ToxicityModel
from riskmill.llm.toxicity_features import NormalisedTexts
from tests.llm.support import (
    SYLLABLES,
    assert_columns_preserved,
    make_data_dir,
    make_documents,
    generate_text,
)
from tests.support import reference_roc_auc

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_texts(count):
    rng, rows = random.Random(1), []
    for seed in range(count):
        insults = rng.choice(
            [["idiot", "m0ron", "st*pid"], [f"xyqw{suffix}" for suffix in SYLLABLES]]
        )
        is_toxic = rng.random() < 0.25
        rows.append(
            (
                " ".join(
                    [
                        generate_text(seed, rng.randint(20, 120)),
                        *rng.choices(insults, k=3 * is_toxic),
                    ]
                ),
                is_toxic,
            )
        )
    return rows


def test_features_are_independent_of_other_texts_in_batch():
    lexicon = HashTable(np.empty(0, np.uint64), np.empty(0, np.float32))
    texts = ["thank you", "idiot", "YOU utter id!ot!! sooo bad", "", "é😀 " * 300_000]
    batch_features = NormalisedTexts(texts).features(lexicon)
    for i, text in enumerate(texts):
        single_features = NormalisedTexts([text]).features(lexicon)
        assert {name: batch_features[name][i] for name in batch_features} == {
            name: values[0] for name, values in single_features.items()
        }
    assert batch_features["aimed_offence"].tolist() == [0, 0, 1 / 2 / 5, 0, 0]
    expected_counts = {
        "capitals": 3,
        "exclamations": 2,
        "disguised_letters": 1,
        "stretched_letters": 1,
    }
    assert {
        name: round(batch_features[name][2] * (len(texts[2]) + 1))
        for name in expected_counts
    } == expected_counts


def test_calibration_matches_isotonic_regression_min_max_formula(spark):
    scores = np.arange(60) / 60
    labels = np.random.default_rng(2).random(60) < scores
    df = spark.createDataFrame(
        zip(scores.tolist(), map(int, labels)), "score double, label int"
    )
    expected = [
        max(
            min(labels[start:end].mean() for end in range(i + 1, 61))
            for start in range(i + 1)
        )
        for i in range(60)
    ]
    np.testing.assert_allclose(Isotonic.fit(df)(scores.round(4)), expected)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    texts, true_labels = zip(*make_labelled_texts(600))
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(600)]
    )
    docs = make_documents(
        spark,
        [*texts, None, "", generate_text(0, 80_000), (0, texts[0]), (None, "no id")],
    )

    def compute_scores(run_name, label_values):
        labels = spark.createDataFrame(
            [*enumerate(map(int, label_values)), (600, None), (None, 1)], LABELS_SCHEMA
        )
        data_dir = make_data_dir(tmp_path / run_name, documents=docs, labels=labels)
        return (
            queries.toxicity_scores(spark, data_dir)
            .toPandas()
            .sort_values("doc_id", ignore_index=True)
        )

    scores = compute_scores("true", true_labels)
    assert (
        len(scores) == 603
        and scores.score.between(0, 1).all()
        and not scores.predicted[600:].any()
    )
    assert (scores.held_out[:600] == held_out).all()
    assert (scores.predicted == (scores.score >= 0.7)).all()
    assert (scores.predicted[:600] == true_labels)[held_out].mean() > 0.98
    pd.testing.assert_frame_equal(
        compute_scores("flipped", held_out ^ true_labels), scores
    )


def test_meets_auc_and_false_positive_rate_targets_on_sample_corpus(spark, medium_data):
    scores = queries.toxicity_scores(spark, medium_data).toPandas()
    eval_df = scores[scores.held_out].merge(
        pd.read_parquet(f"{medium_data}/labels.parquet")
    )
    assert reference_roc_auc(eval_df.toxic, eval_df.score) > 0.75
    assert eval_df.predicted[eval_df.toxic == 0].mean() < 0.02


def test_filter_classifies_each_row_independently(spark):
    texts, true_labels = zip(*make_labelled_texts(400))
    labels = spark.createDataFrame(enumerate(map(int, true_labels)), LABELS_SCHEMA)
    model = ToxicityModel.fit(
        make_documents(spark, texts), labels, max_training_rows=300
    )
    clean_text = generate_text(900, 40)
    toxic_text = f"{generate_text(901, 40)} idiot scum moron"
    docs = make_documents(
        spark,
        [
            (1, clean_text),
            (1, clean_text),
            (2, toxic_text),
            (3, None),
            (None, toxic_text),
            (None, clean_text),
        ],
    )
    output_rows = assert_columns_preserved(toxicity.drop_toxic(docs, model), docs)
    assert output_rows == [
        (1, clean_text),
        (1, clean_text),
        (3, None),
        (None, clean_text),
    ]


@pytest.mark.parametrize(
    "known, expected", [([], 0), ([(0, 1), (0, 0), (1, 1)], 1), ([(0, 0), (1, 1)], 0.5)]
)
def test_insufficient_labels_produce_constant_score(spark, known, expected):
    docs = make_documents(spark, ["some text", "another one", None])
    model = ToxicityModel.fit(docs, spark.createDataFrame(known, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == [expected] * 3
