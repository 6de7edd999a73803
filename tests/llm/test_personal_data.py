"""Tests for PII detection. All names, addresses and numbers here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from riskmill.llm import personal_data, queries
from riskmill.llm.label_model import fit_classifier, fit_label_model
from tests.llm.support import make_data_dir, make_documents, generate_text, runs_python


def is_card(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def find_rule_based_spans(text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (regex, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    )
    return [span for *_, span in matches]


def test_rule_based_spans_match_reference_regexes(spark, small_data, tmp_path):
    rng = random.Random(2)
    fragments = [
        *"a.@_+- (\n\x01😀é",
        "1",
        "25",
        "256",
        "007",
        ".9",
        "1.2.3.4",
        "x@y.z",
        "4111 1111",
        "+4",
    ]
    texts = [
        *pd.read_parquet(f"{small_data}/documents.parquet").text,
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
        *(
            None,
            "",
            "a@b.c_d@e.f",
            "0000000000000000000001.2.3.255",
            "😀 4111-1111-1111-1111",
        ),
        f"{generate_text(3, 50_000)} {'1 ' * 50_000}x@{'a.' * 50_000}b {'+1 555 010 0199, ' * 2000}",
    ]
    docs = make_documents(spark, [*texts, (len(texts) - 2, texts[-2]), (None, "a@b.c")])
    rows = sorted(
        queries.personal_data_report(
            spark, make_data_dir(tmp_path, documents=docs)
        ).collect()
    )
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        spans = find_rule_based_spans(text)
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in PII_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans == ",".join(spans)


def test_classifier_accepts_ambiguous_spans_only_with_supporting_votes(spark):
    pii_by_text = {
        "Please call 415-555-0134 today": "415-555-0134",
        "Her SSN is 123-45-6789 now": "123-45-6789",
        "My name is Maria Quillfeather today": "Maria Quillfeather",
        "Ask Dr. Zorblat Quux about it": "Zorblat Quux",
        "She lives at 12 Elm Street now": "12 Elm Street",
        "Write to jo (at) mailhost (dot) com soon": "jo (at) mailhost (dot) com",
    }
    clean_texts = [
        "The Grand Canyon is deep",
        "see part 100 200 3000 here",
        "order 000 00 0000",
        "The The",
    ]
    docs = make_documents(spark, [*pii_by_text, *clean_texts * 30])
    spans = personal_data.find_personal_data(docs).collect()
    assert sorted((span.doc_id, span.value) for span in spans) == list(
        enumerate(pii_by_text.values())
    )
    assert all(list(pii_by_text)[s.doc_id][s.start : s.end] == s.value for s in spans)
    assert not runs_python(personal_data.find_candidate_spans(docs))


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(3)
    accuracy = np.array([0.95, 0.8, 0.62])
    true_labels = np.where(rng.random(60_000) < 0.2, 1, -1)[:, None]
    votes = np.where(rng.random((60_000, 3)) < accuracy, true_labels, -true_labels) * (
        rng.random((60_000, 3)) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, assumed_share=0.5)
    assert [model.true_share, *model.accuracy] == pytest.approx(
        [0.2, *accuracy], abs=0.02
    )
    weights = fit_classifier(patterns, counts, model.posterior(patterns))
    assert weights[1:] == pytest.approx(
        np.log(model.accuracy / (1 - model.accuracy)), abs=0.01
    )


def test_empty_input_returns_no_spans(spark):
    assert personal_data.find_personal_data(make_documents(spark, [])).collect() == []
