import re

import pandas as pd
import pytest

from riskmill.llm import licenses, queries
from riskmill.llm.license_templates import NOTICE_TEMPLATES
from tests.llm.support import make_data_dir, make_documents, generate_text, runs_python

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def named_places(text):
    words = re.findall(licenses.WORD_REGEX, (text or "").encode().lower().decode())
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_mentions_match_brute_force_search(spark, small_data, tmp_path):
    texts = [
        *pd.read_parquet(f"{small_data}/documents.parquet").text,
        *(None, "", "mit", "MIT\nLICENSE", "mit license mit license"),
        "general public, public license",
        *("mİt license", "émit license", "General-Public_License or apache\x00license"),
        f"{generate_text(1, 60_000)} {'mit license ' * 3000}",
    ]
    docs = make_documents(
        spark, [*texts, (len(texts) - 1, texts[-1]), (None, "mit license")]
    )
    report = queries.license_report(spark, make_data_dir(tmp_path, documents=docs))
    rows = sorted(report.collect())
    assert [tuple(row[1:6]) for row in rows] == list(map(named_places, texts))
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(row.score == bool(row.labels) for row in rows) and not runs_python(
        report
    )


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    notice = re.findall(
        r"\w+", next(t.text for t in NOTICE_TEMPLATES if t.label == "bsd")
    )
    edited = [
        *notice[:8],
        "two",
        "more",
        *notice[8:20],
        *notice[21:30],
        "other",
        *notice[31:],
    ]
    fragmented = [
        word
        for i in range(0, len(notice), 4)
        for word in (*notice[i : i + 4], generate_text(i, 30))
    ]
    variants = (edited, fragmented, notice[:15])
    texts = [
        f"{generate_text(2, 7)} {' '.join(words)} {generate_text(3, 5)}"
        for words in variants
    ]
    (span,) = licenses.find_licenses(make_documents(spark, texts)).collect()
    assert span[:5] == (0, "bsd", False, 7, 7 + len(edited))
    assert span.score == pytest.approx((len(notice) - 2) / len(edited))


def test_empty_input_returns_no_spans(spark):
    assert licenses.find_licenses(make_documents(spark, [])).collect() == []
