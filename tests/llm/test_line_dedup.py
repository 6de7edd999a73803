import math
import random
from fractions import Fraction

import pytest

from riskmill.llm import corpus, line_dedup
from tests.llm.support import (
    assert_columns_preserved,
    make_documents,
    generate_text,
    runs_python,
)


def brute_force_duplicates(texts, threshold):
    lines = [
        ((doc_id, line_no), set(line.lower().split()))
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
        if line.split()
    ]
    return {
        line_key
        for i, (line_key, words) in enumerate(lines)
        if any(
            len(words & other) >= threshold * len(words | other)
            for _, other in lines[:i]
        )
    }


def generate_line_variants(seed):
    """Generate variants of a few small-vocabulary lines, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    base_lines = [
        generate_text(i, size, 400).split()
        for i, size in enumerate([2, 4, 5, 9, 10, 20, 45, 95, 280, 400])
    ]

    def make_variant():
        words = rng.choice(base_lines)
        max_edits = len(words) // 6 + 1
        sampled_words = rng.sample(words, len(words) - rng.randint(0, max_edits))
        return " ".join(
            [
                *sampled_words,
                generate_text(rng.random(), rng.randint(0, max_edits), 400),
            ]
        )

    return [
        "\n".join(make_variant() for _ in range(rng.randint(1, 9))) for _ in range(120)
    ]


@pytest.mark.parametrize(
    "threshold, crowd_size", [("0.8", 1000), ("0.8", 100), ("0.55", 1000)]
)
def test_duplicate_lines_match_brute_force(spark, threshold, crowd_size):
    texts = generate_line_variants(crowd_size)
    duplicates = line_dedup.find_repeated_lines(
        make_documents(spark, texts), float(threshold), crowd_size
    )
    assert set(map(tuple, duplicates.collect())) == brute_force_duplicates(
        texts, Fraction(threshold)
    )


def test_removes_later_duplicates_and_keeps_edge_case_rows(spark, monkeypatch):
    captured_dfs, materialize = [], corpus.stored
    monkeypatch.setattr(
        corpus, "stored", lambda df: captured_dfs.append(df) or materialize(df)
    )
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    long_line = generate_text(1, 40_000, 300_000)
    rows = [
        (1, "a b c d e\n\nfirst\r\nA\tB c d"),
        *[(2, "FIRST\n \nsecond\n")] * 2,
        (3, "\ne d c b a\nsecond"),
        *((4, None), (5, ""), (6, "\n\n"), (None, "first")),
        *((7, long_line), (8, f"{long_line} more\nlast")),
    ]
    docs = make_documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    deduplicated = line_dedup.remove_repeated_lines(docs)
    expected = [
        (1, "a b c d e\n\nfirst\r"),
        *[(2, " \nsecond\n")] * 2,
        *rows[4:9],
        (8, "last"),
    ]
    assert assert_columns_preserved(deduplicated, docs) == sorted(expected, key=repr)
    assert {
        (r.doc_id, r.n_chars) for r in deduplicated.collect() if r.n_chars != -1
    } == {(1, 17), (2, 9), (8, 4)}
    assert not any(map(runs_python, [*captured_dfs, deduplicated]))


def test_lines_and_prefix_entries_are_each_shuffled_once(spark, monkeypatch):
    captured_dfs = []
    materialize = corpus.stored
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(
        corpus, "stored", lambda df: captured_dfs.append(df) or materialize(df)
    )
    line_dedup.find_repeated_lines(make_documents(session, ["a b c"]))
    assert (
        captured_dfs[1]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def capture_materialized_frames(spark, monkeypatch, texts):
    """Return the DataFrames the join materializes, in order: lines, candidate entries, etc."""
    captured_dfs, materialize = [], corpus.stored
    monkeypatch.setattr(
        corpus, "stored", lambda df: captured_dfs.append(df) or materialize(df)
    )
    line_dedup.find_repeated_lines(make_documents(spark, texts))
    return captured_dfs


def test_candidate_pair_uses_one_token_and_exact_dedup_avoids_sort_aggregate(
    spark, monkeypatch
):
    line = generate_text(1, 100)
    candidates = capture_materialized_frames(
        spark, monkeypatch, [line, f"{line} more"]
    )[1]
    assert sorted(row.doc_id for row in candidates.collect()) == [0, 1]
    assert (
        "SortAggregate"
        not in candidates._jdf.queryExecution().executedPlan().toString()
    )


def test_prefixes_contain_rarest_tokens(spark, monkeypatch):
    common_text = generate_text(1, 16)
    texts = [f"{common_text} a{i} b{i} c{i} d{i} e{i}" for i in range(50)]
    lines = capture_materialized_frames(spark, monkeypatch, texts)[0]
    assert len({token for row in lines.collect() for token in row.prefix}) == 250


def test_token_frequencies_are_not_inlined_in_query_plans(spark, monkeypatch, capsys):
    for df in capture_materialized_frames(spark, monkeypatch, ["a b c", "c b a"]):
        df.explain(extended=True)
        plan_length = len(capsys.readouterr().out)
        assert plan_length < line_dedup.NUM_HASH_BUCKETS // 4


def test_token_frequencies_are_not_copied_into_each_line(spark, monkeypatch, capsys):
    capture_materialized_frames(spark, monkeypatch, ["a b c"])[0].explain()
    plan = capsys.readouterr().out
    assert "crc32(substring(coalesce(Subquery" in plan and "AS classes" not in plan


def test_each_token_is_ordered_by_its_own_frequency(spark, monkeypatch):
    counts = [1, 2, 3, 5, 9, 40, 700]
    texts = [" ".join([f"w{count}"] * count) for count in counts]
    lines = sorted(capture_materialized_frames(spark, monkeypatch, texts)[0].collect())
    frequency_classes = [row.prefix[0] >> line_dedup._HASH_BITS for row in lines]
    assert frequency_classes == [math.floor(2 * math.log2(count)) for count in counts]


def test_frequent_token_gets_distinct_join_keys_for_short_and_long_lines(spark):
    token = 20 << line_dedup._HASH_BITS
    rows = [(size, 0, token) for size in (10, 20, 40, 80)]
    entries = spark.createDataFrame(rows, "size long, position int, token int")
    join_keys = [
        row.token
        for row in line_dedup._band_by_line_length(entries, Fraction("0.8")).collect()
    ]
    assert len(rows) <= len(set(join_keys)) == len(join_keys) <= 2 * len(rows)


@pytest.mark.parametrize("threshold", ["0.00001", "0.7", "0.8", "0.95", "1"])
def test_length_banding_preserves_all_matches(spark, monkeypatch, threshold):
    monkeypatch.setattr(line_dedup, "BANDED_FROM", 1)
    min_similarity, texts = Fraction(threshold), []
    for size in range(1, 130):
        for shortfall in (0, 1):
            words = [f"w{size}-{shortfall}-{i}" for i in range(size)]
            pair = [
                " ".join(words),
                " ".join(words[: math.ceil(min_similarity * size) - shortfall][::-1]),
            ]
            texts += pair if size % 2 else pair[::-1]
    duplicates = line_dedup.find_repeated_lines(
        make_documents(spark, texts), float(threshold)
    )
    assert set(map(tuple, duplicates.collect())) == brute_force_duplicates(
        texts, min_similarity
    )


def test_keeps_first_occurrence_across_full_int64_id_range(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [
        (max_id, "a\nb\nc\nc"),
        (max_id - 1, "\nb"),
        (-1, "d\na\nd"),
        (min_id, "\n" * 11 + "a\na"),
    ]
    duplicates = line_dedup.find_repeated_lines(make_documents(spark, rows))
    assert set(map(tuple, duplicates.collect())) == {
        (min_id, 12),
        (-1, 1),
        (-1, 2),
        (max_id, 0),
        (max_id, 1),
        (max_id, 3),
    }


def test_report_includes_every_document(spark):
    report = line_dedup.build_line_report(
        make_documents(spark, ["x y\nz", "z\nY X", None])
    )
    assert sorted(map(tuple, report.collect())) == [
        (0, 2, [], "x y\nz"),
        (1, 2, [0, 1], ""),
        (2, 1, [], ""),
    ]
