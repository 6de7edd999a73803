import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskmill.llm import packing, queries, tokenization
from tests.llm.support import make_documents, generate_text

TOKENIZER_PATH = tokenization.resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = tokenization.CachingEncoder(TOKENIZER.to_str())


def ids_of(text, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\x0b\x1c\x85\xa0́Σİ'.", "'s", "<|endoftext|>", "the", "12"]
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert ENCODER.word_by_word(pa.array(texts)).to_pylist() == [
        ids_of(t)[:-1] for t in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", 2_000)
    for text in (generate_text(seed, 200, vocabulary=300) for seed in range(5)):
        assert ENCODER.word_by_word(pa.array([text])).to_pylist() == [ids_of(text)[:-1]]


def test_packs_all_chunks_contiguously_with_near_optimal_sequence_count(
    spark, small_data
):
    texts = [
        *pd.read_parquet(f"{small_data}/documents.parquet").text,
        *(None, "", "the " * 2047, "the " * 2048, generate_text(1, 30_000)),
    ]
    docs = make_documents(spark, [*texts, (0, texts[0]), (None, "no id")])
    plan = (
        queries.build_packing_plan(docs)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    expected = [
        (doc_id, start // 2048, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")))
        for doc_id, token_ids in enumerate(map(ids_of, texts))
        for start in range(0, len(token_ids), 2048)
        for chunk in [token_ids[start : start + 2048]]
    ]
    assert sorted(plan.iloc[:, :5].itertuples(index=False, name=None)) == expected
    end_offsets = plan.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - plan.length == plan.offset
    ).all() and end_offsets.max() == 2048
    assert plan.sequence_id.nunique() <= math.ceil(plan.length.sum() / 2048) + 2


def test_documents_round_trip_through_multi_shard_packing(spark):
    tokenizer_path = tokenization.resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [f"{generate_text(i, i % 40)}  X\n" for i in range(120)]
    chunks = tokenization.tokenize_documents(
        make_documents(spark, texts), tokenizer_path, max_tokens=64
    )
    packed = packing.pack(
        chunks.selectExpr("*", "1 AS shard", "2 AS offset"), 64, pieces_per_shard=30
    )
    tokens_by_sequence = {
        s.sequence_id: np.frombuffer(s.ids, "<u4")
        for s in packing.assemble_sequences(packed).collect()
    }
    restored = [[] for _ in texts]
    for chunk in sorted(packed.collect()):
        restored[chunk.doc_id] += tokens_by_sequence[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert restored == [ids_of(text, tokenizer) for text in texts]


def test_best_two_fit_swaps_smallest_chunk_for_better_fitting_pair():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    bins, _ = packing.pack_best_two_fit(lengths, 10)
    assert [sorted(lengths[bins == bin_id]) for bin_id in sorted(set(bins))] == [
        [2, 3, 5],
        [3, 3, 4],
    ]
    with pytest.raises(ValueError, match="fits no sequence"):
        packing.pack_best_two_fit(lengths, 4)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40))
def test_first_bin_load_matches_brute_force_pair_search(lengths):
    first_bin, remaining = [], []
    for length in sorted(lengths, reverse=True):
        (first_bin if sum(first_bin) + length <= 30 else remaining).append(length)
    swap_loads = [
        sum(first_bin[:-1]) + a + b
        for i, a in enumerate(remaining)
        for b in remaining[:i]
        if first_bin[1:]
    ]
    bin_loads = np.bincount(
        packing.pack_best_two_fit(np.array(lengths), 30)[0], lengths
    )
    assert bin_loads[0] == max(
        load for load in [sum(first_bin), *swap_loads] if load <= 30
    )
    assert bin_loads.max() <= 30
