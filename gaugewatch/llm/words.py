"""Vectorised tokenization of text batches into hashed words and shingles."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugewatch.llm.arrays import (
    mark_group_starts,
    distinct,
    sliding_uint64_view,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
_ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Translation tables that lowercase A-Z and map every separator to a space.
WHITESPACE_SPLIT_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE)).lower()
PUNCTUATION_SPLIT_TABLE = bytes.maketrans(
    _ASCII_NON_ALPHANUMERIC, b" " * len(_ASCII_NON_ALPHANUMERIC)
).lower()


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 1 << 19
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield ``doc_id`` and UTF-8 ``text`` in batches of about ``n_bytes``, never splitting a text."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        texts = batch["text"].cast(pa.large_binary())
        offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(mark_group_starts(offsets // n_bytes)), len(ids)]
        ):
            yield ids[start:end], texts[start:end].to_pylist()


def hash_spans(
    data: bytes | np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Requires 7 bytes of padding after the last span."""
    blocks = sliding_uint64_view(data)
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = (
        blocks[starts[span_idx] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_idx,
        mix64(mix64(extra_blocks) + block_offsets.astype(np.uint64) * _HASH_MULTIPLIER),
    )
    return hashes


class TokenizedTexts(NamedTuple):
    """Word spans for a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.sizes)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``width`` words, and their bounds per text.

        A shorter text yields a single shingle of all its words. A text with no words yields none.
        """
        n_words = np.diff(self.bounds)
        text_offsets = sizes_to_offsets(n_words + width - 1)
        padded = np.zeros(text_offsets[-1] + width, np.uint64)
        padded[concat_ranges(text_offsets[:-1], n_words)] = self.hashes()
        rolling_hashes = padded
        for shift in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER + padded[shift:]
        counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        return mix64(
            rolling_hashes[concat_ranges(text_offsets[:-1], counts)]
        ), sizes_to_offsets(counts)


def split_words(texts: Sequence[bytes], table: bytes) -> TokenizedTexts:
    """Apply the translation ``table`` to the texts and split them into words on spaces."""
    data = b" ".join([b"", *texts, b" " * 7]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = np.ascontiguousarray(edges[::2])
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(data, starts, edges[1::2] - starts, bounds)


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, tokenized on whitespace."""
    shingles, bounds = split_words(texts, WHITESPACE_SPLIT_TABLE).shingles(width)
    return [
        distinct(shingles[start:end].view(np.int64)) for start, end in pairwise(bounds)
    ]
