"""Tests for benchmark decontamination. The questions here are synthetic."""

import pandas as pd

from riskmill.llm import decontamination, queries
from tests.llm.support import assert_columns_preserved, make_documents, generate_text

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and buys {3} apples. {4} gives half of the apples to {5} and "
    "walks home. How many {6} did {7} walk, and how many apples does {8} have now?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", 12, "Ann", "Tom", "miles", "Ann", "Tom"
)
SHORT_QUESTION = "name the seventh planet from the sun"


def make_benchmark(spark, *items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id"
    )


def test_detects_copies_and_reparameterised_items_with_and_without_broadcast(
    spark, monkeypatch
):
    buyer = "Kim Zorblat"
    recipient = "Lee"
    unit = "kilometers"
    texts = [
        f"{generate_text(1, 100_000)} {ORIGINAL_QUESTION}",
        ORIGINAL_QUESTION.upper().replace(" ", "!! "),
        QUESTION_TEMPLATE.format(
            buyer, "2.5", unit, "twenty four", buyer, recipient, unit, buyer, recipient
        ),
        ORIGINAL_QUESTION.replace("walks home", "then slowly strolls back home"),
        f"Quiz: {SHORT_QUESTION}!",
        QUESTION_TEMPLATE.format("Al", 1, "feet", 2, "Bo", "Cy", "hours", "Di", "Ed"),
        "She walks to the market and buys apples. How many apples does she have now?",
        "Yes or no",
        *ORIGINAL_QUESTION.split(" ", 5)[:5],
    ]
    items = make_benchmark(
        spark,
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, "Yes or no"),
        (4, None),
        (5, ""),
    )
    for broadcast_rows in (1000, 0):
        monkeypatch.setattr("riskmill.operators.joins.BROADCAST_ROWS", broadcast_rows)
        leaks = sorted(
            decontamination.find_leaks(
                make_documents(spark, [*texts, (2, texts[2])]), items
            ).collect()
        )
        assert [leak[:2] for leak in leaks] == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 2)]
        assert [leak.is_reparameterised for leak in leaks] == [
            False,
            False,
            True,
            False,
            False,
        ]
        assert [leak.coverage == 1 for leak in leaks] == [True, True, True, False, True]


def test_report_flags_sample_documents_containing_benchmark_items(spark, medium_data):
    docs, items = (
        pd.read_parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    doc_words, item_words = (
        df.text.str.lower().str.findall(r"\w+").str.join(" ") for df in (docs, items)
    )
    expected = {
        doc_id: [
            item_id for item_id, item in zip(items.item_id, item_words) if item in words
        ]
        for doc_id, words in zip(docs.doc_id, doc_words)
    }
    report = queries.contamination_report(spark, medium_data).collect()
    assert {row.doc_id: row.item_ids for row in report} == expected and any(
        expected.values()
    )
    assert not any(row.n_reparameterised for row in report)


def test_filter_keeps_edge_case_rows_and_drops_nothing_for_empty_benchmark(spark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, None),
        (3, ""),
        (4, "clean"),
        (4, "clean"),
        (None, "x"),
    ]
    docs = make_documents(spark, rows)
    items = make_benchmark(spark, (1, ORIGINAL_QUESTION), (None, "clean " * 9))
    assert (
        assert_columns_preserved(decontamination.drop_contaminated(docs, items), docs)
        == rows[2:]
    )
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(rows)
