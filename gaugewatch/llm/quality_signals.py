"""Heuristic labeling functions and hashed features for junk and abuse detection."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from gaugewatch.llm.arrays import mark_group_starts, sliding_uint64_view, mix64
from gaugewatch.llm.weak_labels import (
    ABSTAIN,
    ACCEPT,
    REJECT,
    SLOT_BITS,
    SparseFeatures,
)
from gaugewatch.llm.words import PUNCTUATION_SPLIT_TABLE, WHITESPACE, split_words

_STEM_BYTES = (4, 5, 6)
_PAGE_WORDS = 500
_DAMPING_WORDS = 10
_FRACTION_SCALE = 7
_CASE_PRESERVING_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))

# Frequent function words of English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to a in is that for it with as was on
    der die und den von zu das mit ist nicht ein eine
    de la le et les des un une du que est dans
    el y en los del se las por con no una para
"""
# Common English insults.
_INSULTS = """
    asshole bastard cretin dumbass fool idiot imbecile jerk loser moron pathetic scum stupid
    worthless
"""

_LOWER, _UPPER, _DIGIT, _PAUSE, _SYMBOL = range(5)


def _classify_character(character: str) -> int:
    if not character.isascii() or character.islower():
        return _LOWER
    if character.isalnum():
        return _DIGIT if character.isdigit() else _UPPER
    return _PAUSE if character in ".,;:?'\"()-" else _SYMBOL


_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(byte)) for byte in range(256)], np.uint8
)


def _listed(words: str) -> np.ndarray:
    return split_words([words.encode()], PUNCTUATION_SPLIT_TABLE).hashes()


def _encode_votes(reject: np.ndarray, accept: np.ndarray | bool = True) -> np.ndarray:
    return np.where(reject, REJECT, np.where(accept, ACCEPT, ABSTAIN))


def _count_hashed_features(
    text_indices: np.ndarray, hashes: np.ndarray
) -> SparseFeatures:
    """Count the occurrences of each hash slot per text."""
    keys = np.sort(
        text_indices << SLOT_BITS | (hashes >> 64 - SLOT_BITS).view(np.int64)
    )
    starts = np.flatnonzero(mark_group_starts(keys))
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    rows = keys >> SLOT_BITS
    slots = keys & (1 << SLOT_BITS) - 1
    return SparseFeatures(rows.astype(np.int32), slots.astype(np.int32), counts)


class JunkSignals:
    """Language-agnostic signals for menus, all-caps text, symbol noise and repetition."""

    LABELLERS = (
        "symbols",
        "plain_words",
        "function_words",
        "capitals",
        "stutter",
        "loops",
        "variety",
    )

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._words = words = split_words(texts, _CASE_PRESERVING_TABLE)
        self._owners = words.owners()
        self._hashes = words.hashes()
        self._n_words = np.diff(words.bounds)
        data = np.frombuffer(words.data, np.uint8)
        self._first = _CHARACTER_CLASSES[data[words.starts]]
        self._last = _CHARACTER_CLASSES[data[words.starts + words.sizes - 1]]
        self._stutters = ~mark_group_starts(self._hashes) & ~mark_group_starts(
            self._owners
        )

    @cached_property
    def _loops(self) -> np.ndarray:
        """Number of word trigrams per text that duplicate an earlier trigram."""
        shingles, bounds = self._words.shingles(3)
        n_trigrams = np.diff(bounds)
        distinct_rows = _count_hashed_features(
            np.repeat(np.arange(len(n_trigrams)), n_trigrams), shingles
        ).rows
        return n_trigrams - np.bincount(distinct_rows, minlength=len(n_trigrams))

    def _share(self, text_indices: np.ndarray) -> np.ndarray:
        """Return the fraction of selected words per text, smoothed to down-weight short texts."""
        return np.bincount(text_indices, minlength=len(self._n_words)) / (
            self._n_words + _DAMPING_WORDS
        )

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one column per entry in ``LABELLERS``."""
        text_indices = self._owners
        is_long = self._n_words >= 30
        symbol_ratio = self._share(text_indices[self._last == _SYMBOL])
        plain_ratio = self._share(
            text_indices[(self._first <= _UPPER) & (self._last != _SYMBOL)]
        )
        stopword_ratio = self._share(
            text_indices[np.isin(self._hashes, _listed(_FUNCTION_WORDS))]
        )
        capitalized_ratio = self._share(text_indices[self._first == _UPPER])
        repeated_word_ratio = self._share(text_indices[self._stutters])
        repeated_trigram_ratio = self._loops / (self._n_words + _DAMPING_WORDS)
        n_distinct = np.bincount(
            _count_hashed_features(text_indices, self._hashes).rows,
            minlength=len(is_long),
        )
        lexical_diversity = n_distinct / np.maximum(self._n_words, 1) ** 0.75
        return np.column_stack(
            (
                _encode_votes(symbol_ratio > 0.2, symbol_ratio < 0.03),
                _encode_votes(is_long & (plain_ratio < 0.6), plain_ratio > 0.8),
                _encode_votes(is_long & (stopword_ratio < 0.02), stopword_ratio > 0.1),
                _encode_votes(capitalized_ratio > 0.6, capitalized_ratio < 0.4),
                _encode_votes(repeated_word_ratio > 0.25, repeated_word_ratio < 0.1),
                _encode_votes(
                    repeated_trigram_ratio > 0.45,
                    is_long & (repeated_trigram_ratio < 0.1),
                ),
                _encode_votes(
                    is_long & (lexical_diversity < 1), is_long & (lexical_diversity > 2)
                ),
            )
        )

    def features(self) -> SparseFeatures:
        """Return the scaled frequencies of word shapes and repeated trigrams.

        A shape encodes a word's first and last character class and whether it repeats the
        previous word.
        """
        shapes = self._first.astype(np.uint64) << 8 | self._last << 1 | self._stutters
        trigram_rows = np.repeat(np.arange(len(self._loops)), self._loops)
        codes = np.concatenate((shapes, np.full(len(trigram_rows), 1 << 16, np.uint64)))
        rows, slots, counts = _count_hashed_features(
            np.concatenate((self._owners, trigram_rows)), mix64(codes)
        )
        frequencies = counts / (self._n_words[rows] + _DAMPING_WORDS)
        return SparseFeatures(
            rows, slots, _FRACTION_SCALE * frequencies.astype(np.float32)
        )


class AbuseSignals:
    """Signals for abusive language.

    The labeling functions match a small list of insults, and the classifier learns the words that
    co-occur with them.
    """

    LABELLERS = ("insult", "several_insults", "dense_insults")

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        self._owners, self._hashes = self._words.owners(), self._words.hashes()

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one column per entry in ``LABELLERS``."""
        n_words = np.diff(self._words.bounds)
        is_insult = np.isin(self._hashes, _listed(_INSULTS))
        rows, _, counts = _count_hashed_features(
            self._owners[is_insult], self._hashes[is_insult]
        )
        n_distinct, n_total = (
            np.bincount(rows, weights, len(n_words)) for weights in (None, counts)
        )
        is_dense = n_total > 0.01 * (n_words + _DAMPING_WORDS)
        return np.column_stack(
            (
                _encode_votes(n_distinct > 0),
                _encode_votes(n_distinct > 1),
                _encode_votes(is_dense),
            )
        )

    def features(self) -> SparseFeatures:
        """Return binary bag-of-words features and length-normalized stem frequencies."""
        word_features = _count_hashed_features(self._owners, self._hashes)
        word_features = word_features._replace(
            values=np.ones(len(word_features.rows), np.float32)
        )
        return SparseFeatures(*map(np.concatenate, zip(word_features, self._stems())))

    def _stems(self) -> SparseFeatures:
        """Return stem (word prefix) counts normalized by text length.

        Benign words share stems with insults by chance, and more often in longer texts. Stems are
        therefore weighted by relative frequency, smoothed so a single occurrence has little effect.
        """
        words, text_indices, hashes = self._words, [], []
        prefixes = sliding_uint64_view(words.data)[words.starts]
        for size in _STEM_BYTES:
            is_long_enough = words.sizes >= size
            text_indices.append(self._owners[is_long_enough])
            hashes.append(mix64(prefixes[is_long_enough] << 64 - 8 * size | size))
        rows, slots, counts = _count_hashed_features(
            np.concatenate(text_indices), np.concatenate(hashes)
        )
        weights = 0.5 / (1 + np.diff(words.bounds) / _PAGE_WORDS)
        return SparseFeatures(rows, slots, (counts * weights[rows]).astype(np.float32))
