"""Tests for the corpus pipeline. The corpus, including its insults and duplicates, is synthetic."""

import re

import corpus_pipeline
from riskmill.llm import corpus
from tests.llm.support import (
    assert_columns_preserved,
    make_data_dir,
    make_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(1000, 30)


def make_corpus_dir(spark, tmp_path, rows, toxic_ids=()):
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(200)]
    return make_data_dir(
        tmp_path,
        documents=make_documents(spark, rows),
        labels=spark.createDataFrame(labels, "doc_id long, toxic int"),
        benchmark=spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    toxic_ids = set(range(0, 200, 4))
    texts = [
        generate_text(i, 60) + " you stupid idiot" * (i in toxic_ids)
        for i in range(200)
    ]
    injected_docs = {
        200: texts[1],
        201: f"{generate_text(201, 60)}\n{texts[2]}",
        202: texts[3].replace(" ", "\n"),
        203: f"{generate_text(203, 60)} {BENCHMARK_ITEM}",
        204: None,
        205: "",
        206: generate_text(206, 30_000, 300_000),
    }
    rows = [*texts, *injected_docs.items(), (5, texts[5]), (None, "no id")]
    data_dir = make_corpus_dir(spark, tmp_path, rows, toxic_ids)
    docs, remaining_ids = corpus.read(spark, data_dir, "documents"), {*range(207), None}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [toxic_ids, {200}, {202, 205}, {203}], strict=True
    ):
        input_docs, docs = docs, corpus.stored(stage(spark, docs, data_dir))
        output_rows = assert_columns_preserved(docs, input_docs)
        remaining_ids = remaining_ids - dropped_ids
        assert dict(output_rows).keys() == remaining_ids
    assert len(output_rows) == len(remaining_ids) and dict(output_rows)[
        201
    ] == generate_text(201, 60)
    assert {
        chunk.doc_id for chunk in pack(spark, docs, data_dir).collect()
    } == remaining_ids - {None}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed = corpus_pipeline.run(spark, make_corpus_dir(spark, tmp_path, []))
    assert packed.collect() == [] and {"doc_id", "sequence_id", "offset"} < set(
        packed.columns
    )


def test_near_duplicate_removal_respects_broadcast_thresholds(
    spark, tmp_path, monkeypatch, capsys
):
    materialize = corpus.stored
    rows = [
        generate_text(1, 60),
        generate_text(2, 60),
        generate_text(1, 60),
        (1, generate_text(2, 60)),
    ]
    data_dir = make_corpus_dir(spark, tmp_path, rows)
    monkeypatch.setattr(corpus, "stored", lambda df: df.explain() or materialize(df))
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
    monkeypatch.setattr("riskmill.operators.joins.BROADCAST_ROWS", -1)
    docs = corpus.read(spark, data_dir, "documents")
    deduplicated = corpus.stored(
        corpus_pipeline.drop_near_duplicates(spark, docs, data_dir)
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 1]
    # The salt table covers a fixed number of buckets, so it is always small enough to broadcast.
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", capsys.readouterr().out)) == {
        "bucket"
    }
