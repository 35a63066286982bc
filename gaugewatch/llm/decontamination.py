"""Find benchmark items in documents using MinHash containment search and exact verification.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are
therefore partitioned by size (Zhu et al., "LSH Ensemble", 2016), and each partition is compared
with document windows at most four times the size of its items. The shingle that gives an item's
MinHash value is then also the minimum of its window with probability at least 1/5. A single MinHash
collision produces a candidate pair, whose exact containment is computed over the whole document.
Items shorter than one shingle are looked up among all word n-grams of the same length.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from gaugewatch.frames import union_by_name
from gaugewatch.llm.arrays import distinct, mix64, concat_ranges
from gaugewatch.llm.corpus import Batches, checkpoint_and_clean_shuffle, select_texts
from gaugewatch.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    split_words,
    iter_text_batches,
)

_FILTER_MASK = (1 << 20) - 1
_MATCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "containment": pa.float64()}
)


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    n_hashes: int = 64,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the ``doc_id``, ``item_id`` pairs whose ``containment`` is at least ``threshold``.

    Containment is the fraction of an item's distinct shingles of ``shingle_size`` words that occur
    in the document, ignoring case and punctuation. With the defaults, the false negative rate at
    the threshold is about 1 in 70,000, regardless of document length. An item with fewer words is
    treated as a single shingle and is never missed. Items with no id or no words never match, nor
    do null or empty texts. Duplicate rows produce a single pair.

    ``benchmark_df`` has ``item_id`` and ``text``. It is indexed in shards of about ``index_bytes``,
    and each shard is broadcast for one pass over the documents, which are not shuffled.
    """
    items_df = select_texts(
        benchmark_df.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    n_bytes = items_df.agg(F.sum(octet_length("text") + 4 * n_hashes)).first()[0] or 1
    n_shards = math.ceil(n_bytes / index_bytes)
    shard_col = pmod(xxhash64("doc_id", "text"), lit(n_shards))
    return union_by_name(
        _find_matches(
            select_texts(docs_df),
            items_df.where(shard_col == shard_id).toArrow(),
            shingle_size,
            threshold,
            n_hashes,
        )
        for shard_id in range(n_shards)
    )


def _words(texts: Sequence[bytes]) -> TokenizedTexts:
    """Lowercase and tokenize texts, splitting on anything but letters and digits of any script."""
    column = pa.array(
        [text.decode(errors="replace") for text in texts], pa.large_string()
    )
    column = pc.replace_substring_regex(
        pc.utf8_lower(column), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    return split_words(
        column.cast(pa.large_binary()).to_pylist(), PUNCTUATION_SPLIT_TABLE
    )


def _build_exact_shingles(
    words: TokenizedTexts, text_idx: int, shingle_size: int
) -> set[tuple[bytes, ...]]:
    first = words.bounds[text_idx]
    last = words.bounds[text_idx + 1] - 1
    tokens = words.data[
        words.starts[first] : words.starts[last] + words.sizes[last]
    ].split()
    return set(zip(*(tokens[offset:] for offset in range(shingle_size))))


def _compute_block_minhashes(
    shingles: np.ndarray, block_size: int, n_hashes: int
) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values for each block of ``block_size`` consecutive shingles."""
    padded = np.pad(
        shingles.astype(np.uint32), (0, -len(shingles) % block_size), "edge"
    )
    blocks = np.ascontiguousarray(padded.reshape(-1, block_size).T)
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    return np.array([(blocks * multiplier).min(axis=0) for multiplier in multipliers])


def _build_minhash_index(
    words: TokenizedTexts, shingle_size: int, n_hashes: int
) -> dict[int, tuple[np.ndarray, ...]]:
    """Map each power-of-two size limit to a prefilter, sorted MinHash keys and item indices."""
    shingles, bounds = words.shingles(shingle_size)
    partitions = defaultdict(dict)
    for item_idx in np.flatnonzero(np.diff(words.bounds) >= shingle_size):
        item_shingles = distinct(shingles[bounds[item_idx] : bounds[item_idx + 1]])
        size_limit = 1 << (len(item_shingles) - 1).bit_length()
        partitions[size_limit][item_idx] = np.resize(item_shingles, size_limit)
    index = {}
    for size_limit, shingles_by_item in sorted(partitions.items()):
        minhashes = _compute_block_minhashes(
            np.concatenate(list(shingles_by_item.values())), size_limit, n_hashes
        )
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[minhashes & _FILTER_MASK] = True
        keys = (np.arange(n_hashes)[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        index[size_limit] = (
            prefilter,
            keys[order],
            np.tile(list(shingles_by_item), n_hashes)[order],
        )
    return index


def _find_minhash_candidates(
    words: TokenizedTexts, index: dict, shingle_size: int, n_hashes: int
) -> list[tuple[int, int]]:
    """Return (text, item) index pairs where a text window shares a MinHash value with the item."""
    shingles, bounds = words.shingles(shingle_size)
    chunk_size, pairs = max(1 << 16, *index), set()
    for offset in range(0, len(shingles), chunk_size):
        window_size = min(index)
        minhashes = _compute_block_minhashes(
            shingles[offset : offset + chunk_size], window_size, n_hashes
        )
        for size_limit, (prefilter, keys, item_indices) in index.items():
            while window_size < 2 * size_limit:
                minhashes = np.pad(
                    minhashes, ((0, 0), (0, minhashes.shape[1] % 2)), "edge"
                )
                minhashes = np.minimum(minhashes[:, ::2], minhashes[:, 1::2])
                window_size = 2 * window_size
            prefilter_hits = np.flatnonzero(
                prefilter.take(minhashes.ravel() & _FILTER_MASK)
            )
            hash_indices, window_indices = np.divmod(prefilter_hits, minhashes.shape[1])
            probe_keys = hash_indices << 32 | minhashes[hash_indices, window_indices]
            first_hit = np.searchsorted(keys, probe_keys)
            n_hits = np.searchsorted(keys, probe_keys, "right") - first_hit
            window_starts = offset + np.repeat(window_indices, n_hits) * window_size
            first_text = np.searchsorted(bounds, window_starts, "right") - 1
            n_texts = (
                np.searchsorted(bounds[:-1], window_starts + window_size) - first_text
            )
            candidate_items = np.repeat(
                item_indices[concat_ranges(first_hit, n_hits)], n_texts
            )
            pairs.update(
                zip(
                    concat_ranges(first_text, n_texts).tolist(),
                    candidate_items.tolist(),
                )
            )
    return sorted(pair for pair in pairs if bounds[pair[0]] < bounds[pair[0] + 1])


def _build_short_item_index(
    words: TokenizedTexts, shingle_size: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each word count below ``shingle_size`` to sorted whole-item hashes and item indices."""
    n_words, index = np.diff(words.bounds), {}
    for length in distinct(n_words[(n_words > 0) & (n_words < shingle_size)]).tolist():
        shingles, bounds = words.shingles(length)
        item_indices = np.flatnonzero(n_words == length)
        item_hashes = shingles[bounds[item_indices]]
        order = np.argsort(item_hashes)
        index[length] = item_hashes[order], item_indices[order]
    return index


def _find_short_item_candidates(
    words: TokenizedTexts, index: dict
) -> set[tuple[int, int]]:
    """Return (text, item) index pairs where a word n-gram has the same hash as the whole item."""
    pairs = set()
    for length, (item_hashes, item_indices) in index.items():
        ngram_hashes, bounds = words.shingles(length)
        first_hit = np.searchsorted(item_hashes, ngram_hashes)
        n_hits = np.searchsorted(item_hashes, ngram_hashes, "right") - first_hit
        text_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        pairs.update(
            zip(
                np.repeat(text_indices, n_hits).tolist(),
                item_indices[concat_ranges(first_hit, n_hits)].tolist(),
            )
        )
    return pairs


def _find_matches(
    texts_df: DataFrame,
    items: pa.Table,
    shingle_size: int,
    threshold: float,
    n_hashes: int,
) -> DataFrame:
    words = _words(items["text"].cast(pa.large_binary()).to_pylist())
    indexes = _build_minhash_index(
        words, shingle_size, n_hashes
    ), _build_short_item_index(words, shingle_size)
    shard = (items["doc_id"].to_pylist(), tuple(words), *indexes)
    shard_broadcast = texts_df.sparkSession.sparkContext.broadcast(shard)

    def search_partition(batches: Batches) -> Batches:
        item_ids, item_words, minhash_index, short_item_index = shard_broadcast.value
        item_words = TokenizedTexts(*item_words)
        item_shingle_sizes = np.minimum(
            np.diff(item_words.bounds), shingle_size
        ).tolist()
        for doc_ids, texts in iter_text_batches(batches):
            text_words = _words(texts)
            matches = []
            cached_text_idx = None
            shingle_cache = {}
            pairs = (
                _find_minhash_candidates(
                    text_words, minhash_index, shingle_size, n_hashes
                )
                if minhash_index
                else []
            )
            for text_idx, item_idx in sorted(
                [*pairs, *_find_short_item_candidates(text_words, short_item_index)]
            ):
                if text_idx != cached_text_idx:
                    cached_text_idx, shingle_cache = text_idx, {}
                if (length := item_shingle_sizes[item_idx]) not in shingle_cache:
                    shingle_cache[length] = _build_exact_shingles(
                        text_words, text_idx, length
                    )
                item_shingles = _build_exact_shingles(item_words, item_idx, length)
                if (
                    containment := len(item_shingles & shingle_cache[length])
                    / len(item_shingles)
                ) >= threshold:
                    matches.append((doc_ids[text_idx], item_ids[item_idx], containment))
            if matches:
                yield pa.record_batch(list(zip(*matches)), schema=_MATCH_SCHEMA)

    matches_df = texts_df.mapInArrow(
        search_partition, "doc_id long, item_id long, containment double"
    )
    matches_df = checkpoint_and_clean_shuffle(matches_df.distinct())
    shard_broadcast.unpersist()
    return matches_df
