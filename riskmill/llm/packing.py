"""Bin packing of document pieces into sequences by best-two-fit (Friesen and Langston, 1991).

Each training sequence is filled greedily, longest fitting piece first. If capacity remains, its
shortest piece is replaced by the best-fitting pair of unpacked pieces, provided that leaves less
unused space.
"""

import math
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.functions.scalar import quoted
from riskmill.llm import corpus


def pack(
    pieces: DataFrame, max_tokens: int = 2048, pieces_per_shard: int = 20_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (a row with doc_id, piece and length).

    Pieces are hash-partitioned into shards. Each shard has a representative length distribution and
    is packed by one task. Length ties are broken by doc_id and piece for deterministic results.
    Duplicate rows are packed once. Any existing sequence_id or offset is replaced, and other columns
    are preserved. Pieces without a positive length are dropped, and any piece longer than
    ``max_tokens`` raises an error.
    """
    corpus.prepare_workers(pieces.sparkSession)
    pieces = corpus.stored(
        pieces.drop("sequence_id", "offset").filter("length > 0").distinct()
    )
    num_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))
    shard_col = corpus.unique_column_name(pieces, "shard")

    def pack_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns(shard_col).sort_by(
            [("doc_id", "ascending"), ("piece", "ascending")]
        )
        bin_ids, offsets = pack_best_two_fit(table["length"].to_numpy(), max_tokens)
        with_sequence_ids = table.append_column(
            "sequence_id", pa.array(bin_ids * num_shards + key[0].as_py())
        )
        return with_sequence_ids.append_column("offset", pa.array(offsets))

    output_template = pieces.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(None).cast("long"))
    )
    sharded = pieces.withColumn(
        shard_col, F.pmod(F.xxhash64(*map(quoted, pieces.columns)), num_shards)
    )
    return sharded.groupBy(shard_col).applyInArrow(pack_shard, output_template.schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence_id with its concatenated ``ids`` and its pieces' doc_ids and offsets."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    pieces = F.col("pieces")
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def pack_best_two_fit(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within that bin. Lengths must be positive."""
    if lengths.max(initial=0) > capacity:
        raise ValueError(
            f"A piece of {lengths.max()} tokens fits no sequence of {capacity}."
        )
    slots = []
    for bin_id, bin_items in enumerate(
        _fill_bins(_RemainingLengths(lengths, capacity), capacity)
    ):
        offset = 0
        for length in bin_items:
            slots.append((length, bin_id, offset))
            offset += length
    assignments = np.empty((len(lengths), 3), np.int64)
    assignments[np.argsort(lengths, kind="stable")] = np.reshape(sorted(slots), (-1, 3))
    return assignments[:, 1], assignments[:, 2]


class _RemainingLengths:
    """Sorted multiset of the lengths that have not been packed yet."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.distinct = np.flatnonzero(self.counts).tolist()

    def take(self, length: int) -> int:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.distinct[bisect_right(self.distinct, length) - 1]
        return length

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.distinct, length)
        self.counts[length] += 1

    def longest_within(self, capacity: int) -> int:
        num_fitting = bisect_right(self.distinct, capacity)
        return self.distinct[num_fitting - 1] if num_fitting else 0

    def best_pair_within(self, capacity: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum up to ``capacity``, or () if no pair fits.

        Ties go to the most balanced pair, which saves short pieces for later gaps.
        """
        lengths = np.flatnonzero(self.counts[:capacity])
        shorter_idx = np.flatnonzero(2 * lengths <= capacity)
        longer_idx = (
            np.searchsorted(lengths, capacity - lengths[shorter_idx], "right") - 1
        )
        is_valid_pair = (longer_idx > shorter_idx) | (
            self.counts[lengths[shorter_idx]] > 1
        )
        pairs = np.stack([lengths[longer_idx], lengths[shorter_idx]], axis=1)[
            is_valid_pair
        ][::-1]
        return tuple(pairs[pairs.sum(axis=1).argmax()].tolist()) if len(pairs) else ()


def _fill_bins(remaining: _RemainingLengths, capacity: int) -> Iterator[list[int]]:
    while remaining.distinct:
        bin_items, free_space = [], capacity
        while length := remaining.longest_within(free_space):
            bin_items.append(remaining.take(length))
            free_space -= length
        if free_space and len(bin_items) > 1:
            pair = remaining.best_pair_within(free_space + bin_items[-1])
            if sum(pair) > bin_items[-1]:
                remaining.put_back(bin_items.pop())
                bin_items += map(remaining.take, pair)
        yield bin_items
