"""Detect near-duplicate documents using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one
segment differs by at most one bit. Those segment values are either equal or become equal when the
same bit is replaced by a wildcard in both, so an equi-join on these variants finds every edge.

Skew is handled at three levels. Identical fingerprints are deduplicated. Variants are generated
from distinct segment values, so each variant has at most two rows. Fingerprints that share a segment
value are verified in tiles of bounded size, which emit spanning edges instead of all pairs.

Every join specifies its strategy. Spark estimates a side's size from its compressed files, not its
exploded or decompressed rows, and would otherwise broadcast tables 100x larger than estimated.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm import corpus
from riskmill.llm.batches import sizes_to_offsets, enumerate_runs, slice_by_weight
from riskmill.llm.components import connected_components, reduce_to_star_edges
from riskmill.llm.expressions import ascii_lower, explode_ngrams
from riskmill.operators.joins import join_lookup

FINGERPRINT_BITS = 64
WORD_REGEX = r"[^\x20\x09-\x0D]+"
PAIRS_PER_STEP = 500_000

_LANE_BITS = FINGERPRINT_BITS // 2
_SEGMENT_KEY = ["value", "segment"]


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's 64-bit SimHash ``fingerprint`` and its row count, ``copies``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    including repeats. A text shorter than ``shingle_words`` is treated as a single shingle, and a
    text with no words has fingerprint 0.
    """
    words = F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(WORD_REGEX), 0
    ).alias("words")
    ngrams_df = explode_ngrams(
        corpus.texts(docs).select("doc_id", words), ["doc_id"], shingle_words
    )
    word_cols = [F.col(f"w{offset}") for offset in range(shingle_words)]
    is_first = F.coalesce("position", F.lit(0)) == 0
    shingle_hash = F.when(
        word_cols[0].isNotNull(), F.xxhash64(F.concat_ws(" ", *word_cols))
    ).otherwise(0)
    shingles_df = ngrams_df.filter(is_first | word_cols[-1].isNotNull()).select(
        "doc_id", is_first.alias("is_first"), shingle_hash.alias("hash")
    )
    # Each sum packs the counts for two bit positions into its lower and upper 32 bits.
    packed_counts = (
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(1 << _LANE_BITS | 1)).alias(
            f"ones_{bit}"
        )
        for bit in range(_LANE_BITS)
    )
    bit_counts_df = shingles_df.groupBy("doc_id").agg(
        F.count("*").alias("shingles"),
        F.count_if("is_first").alias("copies"),
        *packed_counts,
    )
    fingerprint = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), map(_majority_bit, range(FINGERPRINT_BITS))
    )
    return bit_counts_df.select("doc_id", fingerprint.alias("fingerprint"), "copies")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_size: int = 256
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, fingerprint, copies and component_id per document.

    ``component_id`` is the smallest doc_id in the connected component, where edges connect
    fingerprints within Hamming distance ``max_distance``. Null and empty texts have fingerprint 0
    and are matched like any other text.
    """
    fingerprints_df = corpus.stored(fingerprints(docs, shingle_words))
    nodes_df = corpus.stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components_df = connected_components(
        find_spanning_edges(nodes_df, max_distance, tile_size)
    )
    component_lookup_df = nodes_df.join(
        components_df.hint("merge"), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    clustered_df = join_lookup(
        fingerprints_df, component_lookup_df, ["fingerprint"], salt_by="doc_id"
    )
    return clustered_df.select("doc_id", "fingerprint", "copies", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest doc_id in each component and deduplicate its rows."""
    clustered_df = corpus.stored(
        find_near_duplicates(docs, shingle_words, max_distance)
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    unique_df = corpus.without(
        docs, clustered_df.filter(~is_canonical | (F.col("copies") > 1))
    )
    duplicate_ids_df = clustered_df.filter(is_canonical & (F.col("copies") > 1)).select(
        "doc_id"
    )
    if duplicate_ids_df.isEmpty():
        return unique_df
    duplicates_df = docs.join(
        corpus.prepare_lookup_join(duplicate_ids_df), "doc_id", "left_semi"
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(["doc_id"]))


def find_spanning_edges(
    nodes: DataFrame, max_distance: int = 3, tile_size: int = 256
) -> DataFrame:
    """Return edges (high, low) that span each connected component of near-duplicate fingerprints.

    ``nodes`` must have one row per distinct ``fingerprint``, each with a unique ``node`` id.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    segments = [
        part.tolist()
        for part in np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    ]
    segment_values = F.array(
        *(F.col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits in segments)
    )
    members_df = nodes.select(
        "fingerprint", "node", F.posexplode(segment_values).alias("segment", "value")
    )
    segment_stats_df = corpus.stored(
        members_df.groupBy(*_SEGMENT_KEY).agg(
            (F.count("*") > 1).alias("is_shared"),
            F.ceil(F.count("*") / tile_size).cast("int").alias("tiles"),
        )
    )
    skewed_keys_df = segment_stats_df.filter(F.col("tiles") > 1).drop("is_shared")
    tile_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).cast(
        "int"
    )
    tiles_df = corpus.stored(
        join_lookup(
            members_df, skewed_keys_df, _SEGMENT_KEY, salt_by="fingerprint", how="left"
        )
        .groupBy(*_SEGMENT_KEY, tile_id.alias("tile"))
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
    )
    other_tiles_df = tiles_df.toDF(
        "other_value", "segment", "other_tile", "other_members"
    )
    candidates_df = (
        _build_tile_pairs(segment_stats_df, segments)
        .join(tiles_df.hint("merge"), [*_SEGMENT_KEY, "tile"])
        .join(other_tiles_df.hint("merge"), ["other_value", "segment", "other_tile"])
    )
    corpus.prepare_workers(nodes.sparkSession)
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return candidates_df.select("members", "other_members").mapInArrow(
        verify, "high long, low long"
    )


def _bit_mask(bits: list[int]) -> Column:
    return F.lit(int(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64))).cast(
        "long"
    )


def _majority_bit(bit: int) -> Column:
    lane = F.shiftrightunsigned(f"ones_{bit % _LANE_BITS}", bit - bit % _LANE_BITS)
    ones_count = lane.bitwiseAND((1 << _LANE_BITS) - 1)
    return F.shiftleft((2 * ones_count > F.col("shingles")).cast("long"), bit)


def _build_tile_pairs(segment_stats: DataFrame, segments: list[list[int]]) -> DataFrame:
    """Return the unique pairs of tiles whose segment values differ by at most one bit."""
    variants_df = segment_stats.select(
        *_SEGMENT_KEY,
        "tiles",
        F.explode(F.lit(segments)[F.col("segment")]).alias("wildcard"),
    ).selectExpr(
        "value & ~shiftleft(1L, wildcard) AS variant",
        "wildcard",
        "getbit(value, wildcard) AS hidden",
        "segment",
        "tiles",
    )
    bit_unset_df = variants_df.filter("hidden = 0")
    bit_set_df = variants_df.filter("hidden = 1").selectExpr(
        "variant", "wildcard", "tiles AS other_tiles"
    )
    near_matches_df = bit_unset_df.join(
        bit_set_df.hint("merge"), ["variant", "wildcard"]
    ).selectExpr(
        "segment",
        "variant AS value",
        "tiles",
        "variant | shiftleft(1L, wildcard) AS other_value",
        "other_tiles",
    )
    exact_matches_df = segment_stats.filter("is_shared").selectExpr(
        "segment", "value", "tiles", "value AS other_value", "tiles AS other_tiles"
    )
    start_tile_sql = "if(value = other_value, tile, 0)"
    return (
        near_matches_df.unionByName(exact_matches_df)
        .withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
        .withColumn(
            "other_tile",
            F.expr(f"explode(sequence({start_tile_sql}, other_tiles - 1))"),
        )
        .drop("tiles", "other_tiles")
    )


class _Tiles:
    """An Arrow column of tiles, flattened into NumPy arrays."""

    def __init__(self, column: pa.ListArray):
        self.sizes = column.value_lengths().to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.sizes)
        self.fingerprints, self.nodes = (
            field.to_numpy() for field in column.flatten().flatten()
        )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = map(_Tiles, batch.columns)
        pair_counts = left.sizes * right.sizes
        for row_slice in slice_by_weight(pair_counts, PAIRS_PER_STEP):
            row_idx, pair_idx = enumerate_runs(pair_counts[row_slice])
            row_idx += row_slice.start
            left_idx, right_idx = np.divmod(pair_idx, right.sizes[row_idx])
            left_idx = left_idx + left.starts[row_idx]
            right_idx = right_idx + right.starts[row_idx]
            differing_bits = (
                left.fingerprints[left_idx] ^ right.fingerprints[right_idx]
            ).view(np.uint64)
            is_match = np.bitwise_count(differing_bits) <= max_distance
            edges = reduce_to_star_edges(
                left.nodes[left_idx[is_match]], right.nodes[right_idx[is_match]]
            )
            yield pa.record_batch(list(edges), names=["high", "low"])
