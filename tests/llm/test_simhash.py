import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash

from riskmill.llm import queries, simhash
from riskmill.llm.components import connected_components
from tests.llm.support import (
    assert_columns_preserved,
    make_data_dir,
    make_documents,
    generate_text,
)


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(num_nodes, edges):
    component_ids = np.arange(num_nodes)
    for a, b in edges:
        component_ids[np.isin(component_ids, component_ids[[a, b]])] = component_ids[
            [a, b]
        ].min()
    return component_ids.tolist()


def brute_force_hamming_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )


def test_near_duplicate_clusters_match_brute_force(spark, small_data, tmp_path):
    texts = [
        *pd.read_parquet(f"{small_data}/documents.parquet").text,
        *(f"{generate_text(1, 300)} {generate_text(seed, 3)}" for seed in range(40)),
        *(
            None,
            "",
            " \t\n",
            "one",
            "ONE\x0btwo",
            "É é\xa0x K",
            "a b c d",
            "la " * 70_000,
        ),
    ]
    docs = make_documents(spark, [*texts, (0, texts[0]), (None, "no id")])
    rows = sorted(
        queries.near_duplicate_classes(
            spark, make_data_dir(tmp_path, documents=docs)
        ).collect()
    )
    fingerprints = list(map(fingerprint, texts))
    assert [row.fingerprint for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in rows] == reference_connected_components(
        len(texts), brute_force_hamming_pairs(fingerprints, 3)
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_preserves_connectivity_in_dense_cluster_spanning_many_tiles(spark, distance):
    rng = random.Random(distance)

    def flip_random_bits(value, bit_width, num_flips):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    centres = [rng.getrandbits(64) for _ in range(150)]
    neighbours = [
        flip_random_bits(centre, 64, rng.randint(1, distance + 1)) for centre in centres
    ]
    dense_cluster = [
        flip_random_bits(centres[0], 20, rng.randrange(9)) for _ in range(400)
    ]
    fingerprints = np.array(list({*centres, *neighbours, *dense_cluster}), np.uint64)
    nodes = spark.createDataFrame(
        enumerate(fingerprints.view(np.int64).tolist()), "node long, fingerprint long"
    )
    edges = simhash.find_spanning_edges(nodes, distance, tile_size=16).collect()
    assert reference_connected_components(
        len(fingerprints), edges
    ) == reference_connected_components(
        len(fingerprints), brute_force_hamming_pairs(fingerprints, distance)
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((node, 500) for node in range(100, 300))]
    edges_df = spark.createDataFrame(
        [sorted(edge)[::-1] for edge in edges], "high long, low long"
    )
    expected = {
        node: root
        for node, root in enumerate(reference_connected_components(501, edges))
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_keeps_one_row_per_duplicate_cluster(spark):
    a, b = generate_text(5, 50), generate_text(6, 50)
    docs = make_documents(
        spark, [(7, a), (3, a.upper()), (9, b), (9, b), (4, None), (5, ""), (None, a)]
    )
    output_rows = assert_columns_preserved(simhash.drop_near_duplicates(docs), docs)
    assert output_rows == [(3, a.upper()), (4, None), (9, b), (None, a)]


def test_variants_and_tiles_are_not_auto_broadcast_based_on_source_size(spark, capsys):
    nodes = spark.range(2_000).selectExpr("xxhash64(id) AS fingerprint", "id AS node")
    simhash.find_spanning_edges(nodes).explain()
    assert "Broadcast" not in capsys.readouterr().out
