"""Vectorized character and word hashing utilities for text batches, used in executor tasks."""

import sys
import unicodedata
from collections.abc import Mapping
from functools import cache

import numpy as np

from riskmill.llm.batches import sizes_to_offsets

CHUNK_BYTES = 1 << 18

# Character classes. Shifting right by one bit gives the token type: separator, number or word.
SPACE = 0
SYMBOL = 1
DIGIT = 2
LETTER = 4
CAPITAL = 5

_HASH_BASE = 0x9E3779B97F4A7C15
_LAST_MARK = 0x2000


class Characters:
    """Lowercase code points (``codes``) and classes (``kinds``) of texts, each with a newline appended."""

    def __init__(self, texts: list[str]):
        kind_table, lowercase_table = _character_tables()
        codes = np.frombuffer(
            "".join(f"{text}\n" for text in texts).encode("utf-32-le"), "<u4"
        )
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        self.kinds = kind_table.take(codes)
        self.codes = lowercase_table.take(codes)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


class Words:
    """Tokens formed from runs of letters or runs of digits, with case-insensitive ``hashes``."""

    def __init__(self, characters: Characters):
        token_types = characters.kinds >> 1
        boundaries = np.flatnonzero(token_types != np.roll(token_types, 1))
        start_idx = np.flatnonzero(token_types[boundaries])
        self.starts = boundaries[start_idx]
        self.ends = boundaries[start_idx + 1]
        self.bounds = np.searchsorted(self.starts, characters.bounds)
        self.counts = np.diff(self.bounds)
        self.texts = np.repeat(np.arange(len(self.counts)), self.counts)
        self._spans = SpanHasher(characters.codes)
        self.hashes = self._spans.of(self.starts, self.ends)

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words longer than ``prefix_length``."""
        word_idx = np.flatnonzero(self.ends - self.starts > prefix_length)
        starts = self.starts[word_idx]
        return word_idx, ~self._spans.of(starts, starts + prefix_length)


class SpanHasher:
    """Position-independent polynomial hash of any span of an integer sequence, in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        powers, self._inverses = (
            _default_powers() if size <= 2 * CHUNK_BYTES else _powers(size)
        )
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash the spans from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return hashes ^ hashes >> 32


class HashTable:
    """Lookup table from hashes to numbers, defaulting to 0. Most misses cost one array access."""

    _SLOT_BITS = 18

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order]
        self._is_used = np.zeros(1 << self._SLOT_BITS, bool)
        self._is_used[self._slots(hashes)] = True

    @classmethod
    def of_words(cls, word_lists: Mapping[int, str]) -> "HashTable":
        """Build a table that maps the words of each space-separated list to that list's key."""
        words = Words(Characters(list(word_lists.values())))
        return cls(words.hashes, np.array(list(word_lists), np.uint8)[words.texts])

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        values = np.zeros(len(hashes), self._values.dtype)
        candidate_idx = np.flatnonzero(self._is_used.take(self._slots(hashes)))
        table_idx = np.searchsorted(self._hashes[:-1], hashes[candidate_idx])
        values[candidate_idx] = self._values[table_idx] * (
            self._hashes[table_idx] == hashes[candidate_idx]
        )
        return values

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._SLOT_BITS).view(np.int64)


def with_plurals(words: str) -> str:
    """Extend a space-separated word list with plurals formed by appending "s"."""
    return " ".join(f"{word} {word}s" for word in words.split())


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables, indexed by code point."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = lowercase_table.view("U1")
    kind_table = np.full(len(lowercase_table), SYMBOL, np.uint8)
    kind_table[np.strings.isspace(characters)] = SPACE
    kind_table[np.strings.isdecimal(characters)] = DIGIT
    kind_table[np.strings.isalpha(characters)] = LETTER
    mark_codes = [
        code for code in range(_LAST_MARK) if unicodedata.category(chr(code))[0] == "M"
    ]
    kind_table[mark_codes] = LETTER
    uppercase_codes = np.flatnonzero(np.strings.isupper(characters))
    kind_table[uppercase_codes] = CAPITAL
    lowercase_table[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes
    ]
    return kind_table, lowercase_table


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``base ** (i + 1)`` and ``base ** -i`` modulo 2 ** 64 for each i in ``range(size)``."""
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64))
    return powers, inverses * np.uint64(_HASH_BASE)


@cache
def _default_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(2 * CHUNK_BYTES)
