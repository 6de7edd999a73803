import math

import numpy as np
import pandas as pd
import pytest

from riskmill.llm import queries, vector_search
from riskmill.llm.vantage_tree import VantageTree, Vectors

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k=5):
    def cosine_similarity(a, b):
        return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))

    return [
        (query_id, rank, neighbour_id, -negated_score)
        for query_id in query_ids
        for scores in [
            sorted(
                (-cosine_similarity(vectors[query_id], v), vec_id)
                for vec_id, v in vectors.items()
                if vec_id != query_id
            )
        ]
        for rank, (negated_score, neighbour_id) in enumerate(scores[:k], 1)
    ]


def test_unrelaxed_search_is_exact_across_shards_blocks_ties_and_invalid_rows(spark):
    points = np.random.default_rng(1).normal(size=(900, 4))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [math.nan, 1.0] * 2,
        [-math.inf] * 4,
        [1.0],
    ]
    rows = [
        *vectors.items(),
        (20, vectors[20]),
        (None, vectors[1]),
        *zip(range(1000, 1070, 10), invalid_vectors),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS block", "2 AS score")
    actual = vector_search.find_nearest_neighbours(
        df.where("vec_id % 10 = 0"),
        df,
        relaxation=1,
        shard_rows=250,
        block_rows=40,
        leaf_size=4,
    ).collect()
    expected = brute_force_neighbours(vectors, range(0, 900, 10))
    assert [row[:3] for row in sorted(actual)] == [row[:3] for row in expected]
    assert [row.score for row in sorted(actual)] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_default_relaxation_meets_recall_target_on_sample_embeddings(
    spark, medium_data
):
    table = pd.read_parquet(f"{medium_data}/embeddings.parquet")
    vectors = {
        vec_id: vector.tolist()
        for vec_id, vector in zip(table.vec_id.tolist(), table.embedding)
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    actual_df = queries.embedding_neighbours(spark, medium_data)
    assert (
        vector_search.compute_recall(
            actual_df, spark.createDataFrame(expected, actual_df.schema)
        )
        >= 0.98
    )


def test_higher_relaxation_prunes_more_within_distance_bound():
    rng = np.random.default_rng(2)
    tree = VantageTree(
        Vectors(np.arange(8000), rng.normal(size=(8000, 6)) * 1e200), leaf_size=32
    )
    query_vectors = Vectors(-np.ones(100, int), rng.normal(size=(100, 6)))
    exact, relaxed = (
        tree.search(query_vectors, 5, relaxation) for relaxation in (1, 2)
    )
    assert relaxed.comparisons < exact.comparisons < 0.3 * 100 * 8000
    assert (np.sqrt(1 - relaxed.scores) <= 2 * np.sqrt(1 - exact.scores)).all()
    assert (
        np.mean([np.isin(*pair).mean() for pair in zip(exact.ids, relaxed.ids)]) >= 0.9
    )


def test_handles_fewer_than_k_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-2.0, 0.0])], SCHEMA)
    actual = vector_search.find_nearest_neighbours(df, df).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 1, -1), (1, 1, 0, -1)]
    assert vector_search.find_nearest_neighbours(df, df.limit(0)).collect() == []
