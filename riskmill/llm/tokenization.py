"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riskmill.llm import corpus
from riskmill.llm.batches import sizes_to_offsets, enumerate_runs, slice_by_bytes

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_DTYPE = np.dtype("<u4")
MEMO_BYTES = 20 << 20
STRINGS_PER_CALL = 2_000

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into one row per piece: doc_id, piece, start, length and ids.

    Token ids are packed as little-endian 32-bit integers. Each document is encoded without added
    special tokens and terminated with ``eos_token_id``; a null or empty text yields only that token.
    Only documents longer than ``max_tokens`` are split, into full pieces and a remainder. Rows are
    tokenized independently, so duplicate rows produce duplicate pieces.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently. The
    ids are the same, but caching them per word is several times faster. The tokenizer file is read
    on the driver and does not need to exist on the executors.
    """
    corpus.prepare_workers(docs.sparkSession)
    definition = zlib.compress(Path(tokenizer_path).read_bytes())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _load_encoder(definition)
            encode = encoder.word_by_word if by_word else encoder.whole
            for row_slice in slice_by_bytes(batch["text"], 2 * corpus.BATCH_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    encode(batch["text"][row_slice]),
                    max_tokens,
                    eos_token_id,
                )
        # The Python worker is reused and would otherwise hold the freed pages through later stages.
        pa.default_memory_pool().release_unused()

    return corpus.texts(docs).mapInArrow(tokenize, PIECE_SCHEMA)


class CachingEncoder:
    """A tokenizer with a size-bounded LRU cache of token ids per word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = pa.schema(
            {"word": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def whole(self, texts: pa.Array) -> pa.ListArray:
        """Encode each full text to token ids, bypassing the cache."""
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), STRINGS_PER_CALL):
            strings = texts[start : start + STRINGS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            encodings = self._tokenizer.encode_batch_fast(
                list(strings), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE)
            chunks.append(
                pa.ListArray.from_arrays(
                    sizes_to_offsets(list(map(len, ids))), flat_ids
                )
            )
        return pa.concat_arrays(chunks)

    def word_by_word(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text by concatenating the cached token ids of its words."""
        words_per_text = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = words_per_text.flatten().dictionary_encode()
        ids = self._remembered(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(words_per_text.offsets), ids.values
        )

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct ``words``, encoding misses and marking all as recently used."""
        positions = pc.index_in(self._memo["word"], value_set=words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        chunks = [
            *self._memo["ids"].filter(positions.is_valid()).chunks,
            self.whole(words.take(miss_idx)),
        ]
        ids = pa.concat_arrays(chunks).take(
            np.concatenate([hit_idx, miss_idx]).argsort()
        )

        recent_entries = pa.table([words, ids], schema=self._memo.schema)
        cache = pa.concat_tables(
            [recent_entries, self._memo.filter(positions.is_null())]
        )
        self._memo = cache[: len(cache) * MEMO_BYTES // max(cache.nbytes, 1)]
        return ids


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes) -> CachingEncoder:
    # Each task has one core, so tokenizer threads would compete with other tasks for CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(zlib.decompress(definition).decode())


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_tokens: int, eos_token_id: int
) -> pa.RecordBatch:
    token_counts = ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(
        ids.flatten().to_numpy(), np.cumsum(token_counts), eos_token_id
    ).astype(TOKEN_DTYPE, copy=False)
    doc_idx, piece_idx = enumerate_runs(token_counts // max_tokens + 1)
    starts = piece_idx * max_tokens
    lengths = np.minimum(token_counts[doc_idx] + 1 - starts, max_tokens)
    offsets = (sizes_to_offsets(lengths) * TOKEN_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
        }
    )
