"""Hashing of sliding word windows (n-grams) in literal and template form.

The template form uses typed placeholders: "Ann walks 3.5 miles" becomes "NAME walks NUMBER UNIT".
Any capitalised word other than a function word is treated as a name, and placeholders of the same
type at most one character apart are merged into one slot. The literal form is also kept because
name detection fails on copies whose case has changed.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskmill.llm import word_lists
from riskmill.llm.batches import sizes_to_offsets, enumerate_runs
from riskmill.llm.scanning import (
    CAPITAL,
    DIGIT,
    LETTER,
    Characters,
    HashTable,
    SpanHasher,
    Words,
    with_plurals,
)

WINDOW_SCHEMA = """id long, is_template boolean, size long, position long, window_hash long,
    slots array<long>"""

_NUMBER, _NAME, _UNIT, _UNIT_SYMBOL, _FUNCTION_WORD = range(1, 6)


class TokenForm(NamedTuple):
    """Tokens for a batch of texts, in literal or template form.

    ``slots`` holds the hash of the words each placeholder replaces, or 0 for other tokens.
    """

    is_template: bool
    bounds: np.ndarray
    spans: SpanHasher
    slots: np.ndarray

    def all_windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window, including those that cross text boundaries."""
        num_windows = max(len(self.slots) - width + 1, 0)
        return self.spans.of(slice(0, num_windows), slice(width, width + num_windows))

    def windows(
        self, ids: pa.Array, starts: np.ndarray, widths: np.ndarray
    ) -> pa.RecordBatch:
        """Return rows for the given windows that fit in one text and are at most half placeholders."""
        text_idx = np.searchsorted(self.bounds, starts, "right") - 1
        window_idx, offsets = enumerate_runs(widths)
        slots = self.slots[starts[window_idx] + offsets].view(np.int64)
        placeholder_counts = np.bincount(window_idx[slots != 0], minlength=len(starts))
        columns = {
            "id": ids.take(text_idx),
            "is_template": np.full(len(starts), self.is_template),
            "size": np.diff(self.bounds)[text_idx],
            "position": starts - self.bounds[text_idx],
            "window_hash": self.spans.of(starts, starts + widths).view(np.int64),
            "slots": pa.ListArray.from_arrays(sizes_to_offsets(widths), slots),
        }
        is_valid = (starts + widths <= self.bounds[text_idx + 1]) & (
            2 * placeholder_counts <= widths
        )
        return pa.record_batch(columns).filter(is_valid)


def build_token_forms(texts: list[str]) -> Iterator[TokenForm]:
    """Yield the literal form of the texts, followed by the template form."""
    characters = Characters(texts)
    words = Words(characters)
    literal_hasher = SpanHasher(words.hashes)
    yield TokenForm(False, words.bounds, literal_hasher, np.zeros_like(words.hashes))

    types = _placeholder_types(characters, words)
    placeholder_idx = np.flatnonzero(types)
    is_continuation = (placeholder_idx > words.bounds[words.texts[placeholder_idx]]) & (
        types[placeholder_idx - 1] == types[placeholder_idx]
    )
    is_continuation &= (
        words.starts[placeholder_idx] - words.ends[placeholder_idx - 1] <= 1
    )
    first_idx = placeholder_idx[~is_continuation]
    last_idx = placeholder_idx[~np.roll(is_continuation, -1)]
    tokens = words.hashes.copy()
    slots = np.zeros_like(words.hashes)
    tokens[first_idx] = types[first_idx]
    slots[first_idx] = literal_hasher.of(first_idx, last_idx + 1) | 1
    merged_idx = placeholder_idx[is_continuation]
    bounds = words.bounds - np.searchsorted(merged_idx, words.bounds)
    yield TokenForm(
        True,
        bounds,
        SpanHasher(np.delete(tokens, merged_idx)),
        np.delete(slots, merged_idx),
    )


def _placeholder_types(characters: Characters, words: Words) -> np.ndarray:
    """Return each word's placeholder type, or 0 if it has none."""
    types = _get_word_lookup().get(words.hashes)
    first_char_kind = characters.kinds[words.starts]
    second_char_kind = characters.kinds[words.starts + 1]
    types[first_char_kind == DIGIT] = _NUMBER
    follows_number = np.roll(types == _NUMBER, 1)
    follows_number[words.bounds[:-1][words.counts > 0]] = False
    types[(types == _UNIT_SYMBOL) & follows_number] = _UNIT
    types[
        (first_char_kind == CAPITAL) & (second_char_kind == LETTER) & (types == 0)
    ] = _NAME
    return types * (types <= _UNIT)


@cache
def _get_word_lookup() -> HashTable:
    return HashTable.of_words(
        {
            _NUMBER: word_lists.NUMBER_WORDS,
            _UNIT: with_plurals(word_lists.UNITS),
            _UNIT_SYMBOL: word_lists.UNIT_SYMBOLS,
            _FUNCTION_WORD: word_lists.FUNCTION_WORDS,
        }
    )
