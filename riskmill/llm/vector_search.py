"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each task
builds a shard's tree once and streams the queries through it in blocks. It holds one shard and one
block in memory at a time, and emits k rows per query.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmill.llm import corpus
from riskmill.llm.vantage_tree import VantageTree, Vectors


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    relaxation: float = 2.0,
    shard_rows: int = 16_384,
    block_rows: int = 2_048,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's k nearest candidates: query_id, 1-based rank, vec_id and cosine score.

    Both inputs need ``vec_id`` and ``embedding`` columns. With ``relaxation`` 1 the search is
    exact. A larger factor prunes more, and each returned neighbour is at most that many times as
    far from the query, on the unit sphere, as the true neighbour of the same rank.

    Self-matches are excluded by id, and ties go to the smaller vec_id. Rows with a null id are
    dropped, as are vectors that are null, empty, zero or contain a null or non-finite component.
    Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the
    minimum embedding.
    """
    if relaxation < 1 or k < 1:
        raise ValueError("relaxation and k must be at least 1.")
    corpus.prepare_workers(candidates.sparkSession)
    shards, shard_count = _group_into_blocks(candidates, shard_rows)
    query_blocks, _ = _group_into_blocks(queries, block_rows)
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1)))
    search_input = shards.withColumn("is_query", F.lit(False)).unionByName(
        query_blocks.withColumn("block", shard_ids).withColumn("is_query", F.lit(True))
    )
    search = partial(_search_shards, k=k, relaxation=relaxation, leaf_size=leaf_size)
    shard_neighbours = (
        search_input.repartitionById(shard_count, "block")
        .sortWithinPartitions("block", "dimensions", "is_query")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = shard_neighbours.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours retrieved, or 1 if it is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    max_value = F.array_max("embedding")
    min_value = F.array_min("embedding")
    # NaN sorts above infinity, so the first comparison also excludes it.
    is_finite = (max_value < math.inf) & (min_value > -math.inf)
    has_no_nulls = ~F.exists("embedding", lambda component: component.isNull())
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & ((max_value != 0) | (min_value != 0))
        & has_no_nulls
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _group_into_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Deduplicate the valid vectors by id and hash them into blocks of about ``block_rows``.

    Returns a DataFrame with one row per block and vector dimension, and the number of blocks.
    """
    deduplicated = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    deduplicated = corpus.stored(deduplicated)
    block_count = max(1, math.ceil(deduplicated.count() / block_rows))
    block = F.pmod(F.xxhash64("vec_id"), block_count).cast("int").alias("block")
    members = F.collect_list(F.struct("vec_id", "embedding")).alias("members")
    return (
        deduplicated.groupBy(block, F.size("embedding").alias("dimensions")).agg(
            members
        ),
        block_count,
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, relaxation: float, leaf_size: int
) -> Iterator[pa.RecordBatch]:
    tree, tree_key = None, None
    for batch in batches:
        keys = zip(batch["block"].to_pylist(), batch["dimensions"].to_pylist())
        for key, is_query, members in zip(
            keys, batch["is_query"].to_pylist(), batch["members"]
        ):
            ids, embeddings = members.values.flatten()
            values = (
                embeddings.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
            )
            vectors = Vectors(ids.to_numpy().copy(), values)
            if not is_query:
                tree = VantageTree(vectors, leaf_size)
                tree_key = key
            elif key == tree_key:
                nearest = tree.search(vectors, k, relaxation)
                query, rank = np.nonzero(np.isfinite(nearest.scores))
                columns = [
                    vectors.ids[query],
                    nearest.ids[query, rank],
                    nearest.scores[query, rank],
                ]
                yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])
