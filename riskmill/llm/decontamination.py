"""Detect benchmark items in documents, even when numbers, names or units have been changed.

Documents and items are canonicalised into templates and joined on token window hashes. Matches at
a constant offset form an alignment. An alignment counts only if its slots are filled consistently,
meaning that item values map one-to-one to document values. This distinguishes a re-parameterised
question from text that only shares its phrasing.

Each task prefilters its windows with a Bloom filter of the benchmark, which has a bounded size and
no false negatives, so only a tiny fraction of the corpus's windows reaches the join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm import corpus
from riskmill.llm.batches import enumerate_runs, slice_by_bytes
from riskmill.llm.question_templates import WINDOW_SCHEMA, TokenForm, build_token_forms
from riskmill.llm.scanning import CHUNK_BYTES
from riskmill.operators.joins import join_lookup

FILTER_CELLS_PER_WINDOW = 2
MAX_FILTER_CELL_BITS = 22


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 8,
    min_item_words: int = 5,
    min_coverage: float = 0.5,
    enough_words: int = 13,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per document and leaked item: doc_id, item_id, coverage, is_reparameterised.

    An item has leaked if consistent alignments cover at least a ``min_coverage`` fraction of its
    words, or at least ``enough_words`` words. Case and punctuation are ignored. Items shorter than
    a window are matched in full. Items that are null, empty or shorter than ``min_item_words`` are
    skipped as too short to match reliably. Items with a null ``item_id`` are ignored, and duplicate
    rows in either input count once.
    """
    corpus.prepare_workers(docs.sparkSession)
    items = corpus.texts(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    index = corpus.stored(_item_windows(items, window_words, min_item_words).distinct())
    count, widths = index.agg(F.count("*"), F.collect_set(F.size("slots"))).first()
    windows = _document_windows(
        corpus.texts(docs), widths, _BloomFilter(index, count)
    ).selectExpr(
        "id AS doc_id",
        "is_template",
        "window_hash",
        "position AS found_at",
        "slots AS filling",
    )
    index = index.withColumnRenamed("id", "item_id")
    hits = join_lookup(
        windows, index, ["window_hash", "is_template"], "doc_id", lookup_rows=count
    )

    consistent = _compute_alignments(hits).filter(
        F.col("consistency") >= min_consistency
    )
    match_stats = consistent.groupBy("doc_id", "item_id", "is_template", "size").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("positions")))).alias("words"),
        F.bool_or("is_refilled").alias("is_refilled"),
    )
    coverage = F.col("words") / F.col("size")
    leaks = match_stats.filter(
        (coverage >= min_coverage) | (F.col("words") >= enough_words)
    )
    is_verbatim = F.bool_or(~F.col("is_template") & (coverage == 1))
    return leaks.groupBy("doc_id", "item_id").agg(
        F.max(coverage).alias("coverage"),
        (F.bool_or("is_refilled") & ~is_verbatim).alias("is_reparameterised"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop documents flagged by ``find_leaks``, forwarding any keyword arguments to it."""
    return corpus.without(docs, find_leaks(docs, benchmark, **kwargs))


class _BloomFilter:
    """Blocked Bloom filter of at most 32 MiB, setting three bits of one 64-bit cell per hash."""

    _PROBES = (0, 6, 12)

    def __init__(self, windows: DataFrame, count: int):
        cell_bits = min(
            (FILTER_CELLS_PER_WINDOW * count + 1).bit_length(), MAX_FILTER_CELL_BITS
        )
        self._shift = 64 - cell_bits
        mask = " | ".join(
            f"shiftleft(1L, int((window_hash >> {n}) & 63))" for n in self._PROBES
        )
        cell_id = F.shiftrightunsigned("window_hash", self._shift)
        cell_ids, masks = (
            windows.groupBy(cell_id).agg(F.bit_or(F.expr(mask))).toArrow().columns
        )
        self._cells = np.zeros(1 << cell_bits, np.uint64)
        self._cells[cell_ids.to_numpy()] = masks.to_numpy().view(np.uint64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        cells = self._cells.take((hashes >> self._shift).view(np.int64))
        indices = np.arange(len(hashes))
        for shift in self._PROBES:
            matches = np.flatnonzero(cells >> (hashes >> shift & 63) & 1 == 1)
            indices = indices[matches]
            cells = cells[matches]
            hashes = hashes[matches]
        return indices


def _iter_token_forms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, TokenForm]]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], CHUNK_BYTES):
            for form in build_token_forms(batch["text"][chunk].to_pylist()):
                yield batch["doc_id"][chunk], form


def _item_windows(
    items: DataFrame, window_words: int, min_item_words: int
) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, form in _iter_token_forms(batches):
            sizes = np.diff(form.bounds)
            widths = np.minimum(sizes, window_words)
            item_idx, pos = enumerate_runs(
                (sizes - widths + 1) * (sizes >= max(min_item_words, 1))
            )
            yield form.windows(ids, form.bounds[item_idx] + pos, widths[item_idx])

    return items.mapInArrow(generate_windows, WINDOW_SCHEMA)


def _document_windows(
    texts: DataFrame, widths: list[int], bloom_filter: _BloomFilter
) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, form in _iter_token_forms(batches):
            for width in widths:
                starts = bloom_filter.passing(form.all_windows(width))
                if len(starts):
                    yield form.windows(ids, starts, np.full(len(starts), width))

    return texts.mapInArrow(generate_windows, WINDOW_SCHEMA)


def _compute_alignments(hits: DataFrame) -> DataFrame:
    """Compute matched item positions and slot consistency per document, item and offset.

    A conflict is each additional document value mapped to the same item value, or vice versa.
    ``consistency`` is 1 minus the number of conflicts per slot.
    """
    position = F.sequence("position", F.col("position") + F.size("slots") - 1).alias(
        "position"
    )
    words = F.arrays_zip(position, F.col("slots").alias("original"), "filling")
    offset = (F.col("found_at") - F.col("position")).alias("offset")
    aligned = hits.groupBy("doc_id", "item_id", "is_template", "size", offset).agg(
        F.array_distinct(F.flatten(F.collect_set(words))).alias("words")
    )
    slots = F.col("slots")

    def count_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values))

    num_pairs = count_distinct(F.arrays_zip(slots["original"], slots["filling"]))
    conflicts = (
        2 * num_pairs
        - count_distinct(slots["original"])
        - count_distinct(slots["filling"])
    )
    with_slots = aligned.withColumn(
        "slots", F.filter("words", lambda word: word["original"] != 0)
    )
    return with_slots.withColumns(
        {
            "positions": F.col("words")["position"],
            "consistency": 1 - conflicts / F.greatest(F.size(slots), F.lit(1)),
            "is_refilled": slots["original"] != slots["filling"],
        }
    )
