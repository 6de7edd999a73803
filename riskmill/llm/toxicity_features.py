"""Extract the toxicity model's dense features from batches of texts."""

from functools import cache

import numpy as np

from riskmill.llm import word_lists
from riskmill.llm.scanning import (
    CAPITAL,
    LETTER,
    SYMBOL,
    Characters,
    HashTable,
    SpanHasher,
    Words,
    with_plurals,
)

FEATURES = (
    """insults profanities threats learned_words learned_stems offence clear_offence
    offence_total second_person aimed_offence shouted_words words capitals punctuation exclamations
    disguised_letters stretched_letters""".split()
)

STEM_LETTERS = (4, 5, 6, 7)
PROXIMITY_WORDS = 6
SHINGLE_WORDS = 3

# Characters substituted for letters to evade word filters.
LEETSPEAK_MAP = dict(zip("013457@$!*", "oieastasiu"))

_INSULT, _PROFANITY, _THREAT, _SECOND_PERSON = range(1, 5)


class NormalisedTexts:
    """A batch of texts with leetspeak substitutions mapped back to letters."""

    def __init__(self, texts: list[str]):
        self.characters = characters = Characters(texts)
        is_letter = characters.kinds >= LETTER
        between_letters = np.roll(is_letter, 1) & np.roll(is_letter, -1)
        candidate_idx = np.flatnonzero(
            between_letters & ~is_letter & (characters.kinds >= SYMBOL)
        )
        self.is_disguised = np.zeros(len(is_letter), bool)
        for leet_char, letter in LEETSPEAK_MAP.items():
            match_idx = candidate_idx[characters.codes[candidate_idx] == ord(leet_char)]
            characters.codes[match_idx], characters.kinds[match_idx] = (
                ord(letter),
                LETTER,
            )
            self.is_disguised[match_idx] = True
        self.words = Words(characters)

    def terms(self) -> list[np.ndarray]:
        """Return the distinct word and stem hashes of each text."""
        words = self.words
        hash_groups = [np.split(words.hashes, words.bounds[1:-1])]
        for word_idx, stem_hashes in map(words.stems, STEM_LETTERS):
            hash_groups.append(
                np.split(stem_hashes, np.searchsorted(word_idx, words.bounds[1:-1]))
            )
        return [
            _distinct(np.concatenate(text_hashes)).view(np.int64)
            for text_hashes in zip(*hash_groups)
        ]

    def signatures(self) -> np.ndarray:
        """Return each text's minimum shingle hash (MinHash), which near duplicates are likely to share."""
        words = self.words
        starts = np.arange(len(words.hashes))
        ends = np.minimum(starts + SHINGLE_WORDS, words.bounds[words.texts + 1])
        min_hashes = np.full(len(words.counts), np.iinfo(np.int64).max)
        shingle_hashes = SpanHasher(words.hashes).of(starts, ends).view(np.int64)
        np.minimum.at(min_hashes, words.texts, shingle_hashes)
        return min_hashes

    def features(self, lexicon: HashTable) -> dict[str, np.ndarray]:
        """Compute each text's features. ``lexicon`` maps learned words and stems to weights in [0, 1]."""
        return self._word_features(lexicon) | self._character_features()

    def _word_features(self, lexicon: HashTable) -> dict[str, np.ndarray]:
        words = self.words
        categories = _get_word_lookup().get(words.hashes)
        word_weights = lexicon.get(words.hashes)
        stem_weights = word_weights.copy()
        for word_idx, stem_hashes in map(words.stems, STEM_LETTERS):
            stem_weights[word_idx] = np.maximum(
                stem_weights[word_idx], lexicon.get(stem_hashes)
            )
        is_abuse = (categories == _INSULT) | (categories == _PROFANITY)
        offence_weights = np.maximum(stem_weights, is_abuse)
        is_uppercase = self.characters.kinds[words.starts + 1] == CAPITAL

        def sum_per_text(weights: np.ndarray) -> np.ndarray:
            nonzero_idx = np.flatnonzero(weights)
            return np.bincount(
                words.texts[nonzero_idx], weights[nonzero_idx], len(words.counts)
            )

        density_weights = {
            "insults": categories == _INSULT,
            "profanities": categories == _PROFANITY,
            "threats": categories == _THREAT,
            "learned_words": word_weights,
            "learned_stems": stem_weights,
            "offence": offence_weights,
            "clear_offence": offence_weights > 0.5,
            "second_person": categories == _SECOND_PERSON,
            "aimed_offence": self._aimed(
                offence_weights + (categories == _THREAT), categories == _SECOND_PERSON
            ),
            "shouted_words": is_uppercase,
        }
        return {
            **{
                name: sum_per_text(w) / np.maximum(words.counts, 1)
                for name, w in density_weights.items()
            },
            "offence_total": sum_per_text(offence_weights),
            "words": words.counts,
        }

    def _aimed(self, weights: np.ndarray, is_second_person: np.ndarray) -> np.ndarray:
        """Divide each word's weight by its distance to the nearest second-person word in its text."""
        text_idx = self.words.texts
        scores = np.zeros(len(weights))
        nonzero_idx = np.flatnonzero(weights)
        for distance in range(PROXIMITY_WORDS, 0, -1):
            for neighbour_idx in (nonzero_idx - distance, nonzero_idx + distance):
                in_bounds = (neighbour_idx >= 0) & (neighbour_idx < len(weights))
                word_idx = nonzero_idx[in_bounds]
                neighbour_idx = neighbour_idx[in_bounds]
                match_idx = word_idx[
                    is_second_person[neighbour_idx]
                    & (text_idx[neighbour_idx] == text_idx[word_idx])
                ]
                scores[match_idx] = weights[match_idx] / distance
        return scores

    def _character_features(self) -> dict[str, np.ndarray]:
        characters = self.characters
        codes, kinds = characters.codes, characters.kinds
        is_repeat = codes == np.roll(codes, 1)
        masks = {
            "capitals": kinds == CAPITAL,
            "punctuation": kinds == SYMBOL,
            "exclamations": (codes == ord("!")) | (codes == ord("?")),
            "disguised_letters": self.is_disguised,
            "stretched_letters": is_repeat & np.roll(is_repeat, 1) & (kinds >= LETTER),
        }
        text_lengths = np.diff(characters.bounds)
        return {
            name: characters.count(mask) / text_lengths for name, mask in masks.items()
        }


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


@cache
def _get_word_lookup() -> HashTable:
    return HashTable.of_words(
        {
            _INSULT: with_plurals(word_lists.INSULTS),
            _PROFANITY: with_plurals(word_lists.PROFANITIES),
            _THREAT: word_lists.THREATS,
            _SECOND_PERSON: word_lists.SECOND_PERSON,
        }
    )
