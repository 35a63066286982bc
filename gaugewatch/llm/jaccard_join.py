"""Jaccard similarity self-join on document shingle sets, using R-trees over count vectors.

1. Deduplicate identical sets, and compute each set's count vector and prefix (its rarest shingles).
   Similar sets must share prefix shingles, so using these as blocking keys loses no matches.
2. Pack sets that share many blocks into leaves of bounded size; every other set gets its own leaf.
   In groups that span several leaves, sets close to a common centre form a clique and are linked
   in bulk.
3. Search each block's R-tree for leaf pairs whose bounding boxes pass the overlap bound, skipping
   pairs within the same clique.
4. Process each leaf pair (tile) once. An R-tree over its count vectors yields the candidate pairs
   to verify, and the task emits only link counts and a spanning forest.

A large cluster of near-duplicates is therefore spread over many tasks, and its pairs are never
materialised as rows.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from gaugewatch.frames import deduplicate_keep_first
from gaugewatch.llm.arrays import to_list_array, rebatch_by_key
from gaugewatch.llm.cliques import build_clique_edges, find_cliques
from gaugewatch.llm.components import connected_components
from gaugewatch.llm.corpus import (
    Batches,
    prepare_lookup_table,
    checkpoint_and_clean_shuffle,
    sum_partition_vectors,
    select_texts,
)
from gaugewatch.llm.count_rtree import find_candidate_pairs, meets_jaccard_threshold
from gaugewatch.llm.words import build_shingle_sets, iter_text_batches

_GROUP_BITS = 5
_N_GROUPS = 1 << _GROUP_BITS
_SHINGLES_PER_WITNESS = 64
_LEAF_SHINGLES, _LEAF_SETS = 400_000, 500
_WEAKEST_PULL = 32
_WORDS_AT_ONCE = 1 << 20


def join_similar_texts(
    docs: DataFrame, width: int = 5, percent: int = 80, n_counters: int = 1 << 20
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets are at least ``percent``% Jaccard-similar.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``n_links``. There are no false negatives; shingles are compared by 64-bit hash.
    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than ``width`` words is
    a single shingle. Null, empty and blank texts are never linked. Duplicate input rows count as
    one document and produce duplicate output rows.

    Shingle frequencies are estimated with ``n_counters`` hash buckets. More buckets give smaller
    blocks on a very large corpus, and do not change the result.
    """
    if not 10 <= percent <= 100:
        raise ValueError("The similarity must be from 10 to 100 percent.")
    texts = select_texts(docs)
    counters = sum_partition_vectors(
        texts, partial(_count_shingles, width, n_counters), n_counters
    )
    ranks = np.minimum(counters - counters.min(), 0xFFFF).astype(np.uint16)
    ranks_bc = texts.sparkSession.sparkContext.broadcast(ranks)
    profiles = texts.mapInArrow(
        lambda batches: _build_prefix_profiles(batches, width, percent, ranks_bc.value),
        "doc_id long, n_shingles long, set_key binary, counts array<int>, rarest array<long>",
    )
    profiles = checkpoint_and_clean_shuffle(profiles)
    non_empty = profiles.where("n_shingles > 0")
    copy_counts = non_empty.groupBy("set_key").agg(
        F.min("doc_id").alias("set_id"), count_distinct("doc_id").alias("copies")
    )
    doc_nodes = profiles.join(
        checkpoint_and_clean_shuffle(copy_counts.where("copies > 1")), "set_key", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("set_id", "doc_id").alias("node"),
        coalesce("copies", lit(1)).alias("copies"),
    )
    doc_nodes = checkpoint_and_clean_shuffle(doc_nodes)
    duplicate_ids = prepare_lookup_table(
        doc_nodes.where("doc_id != node").select("doc_id")
    )
    unique_sets = non_empty.join(duplicate_ids, "doc_id", "left_anti")

    min_affinity = max(_WEAKEST_PULL, 4 * math.sqrt(counters.mean()))
    sets_with_leaf = checkpoint_and_clean_shuffle(
        _assign_leaves(
            texts,
            checkpoint_and_clean_shuffle(
                _assign_home_blocks(unique_sets, min_affinity)
            ),
            width,
            percent,
        )
    )
    leaf_pairs = checkpoint_and_clean_shuffle(
        _find_candidate_leaf_pairs(sets_with_leaf, percent)
    )
    assignments = sets_with_leaf.select("doc_id", "leaf", "clique")
    assignments = checkpoint_and_clean_shuffle(
        assignments.join(doc_nodes.select("doc_id", "copies").distinct(), "doc_id")
    )
    clique_edges = build_clique_edges(assignments.where("clique != 0"))
    edges = checkpoint_and_clean_shuffle(
        _verify(texts, assignments, leaf_pairs, width, percent).union(clique_edges)
    )

    components = connected_components(edges.select("node", "root"))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        doc_nodes.join(
            checkpoint_and_clean_shuffle(degrees.join(components, "node", "left")),
            "node",
            "left",
        )
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .withColumn("component_id", coalesce("component", "node"))
        .select("doc_id", "n_shingles", "component_id", "n_links")
    )


def _build_count_vector(shingles: np.ndarray) -> np.ndarray:
    groups = shingles >> 64 - _GROUP_BITS & _N_GROUPS - 1
    return np.bincount(groups, minlength=_N_GROUPS).astype(np.int32)


def _count_shingles(width: int, n_counters: int, batches: Batches) -> np.ndarray:
    counters = np.zeros(n_counters, np.int32)
    for _, texts in iter_text_batches(batches):
        np.add.at(
            counters,
            np.concatenate(build_shingle_sets(texts, width)) % n_counters,
            np.int32(1),
        )
    return counters


def _build_prefix_profiles(
    batches: Batches, width: int, percent: int, ranks: np.ndarray
) -> Batches:
    """Compute each document's shingle count, set hash, count vector and prefix.

    The prefix holds the rarest shingles: as many as a similar set can be missing, plus a few extra
    (witnesses). The prefixes of two similar sets then overlap by at least the smaller set's number
    of witnesses.
    """

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        max_missing = len(shingles) * (100 - percent) // 100
        n_witnesses = 1 + len(shingles) // _SHINGLES_PER_WITNESS
        order = np.argsort(ranks[shingles % len(ranks)], kind="stable")
        return shingles[order[: max_missing + n_witnesses]]

    for doc_ids, texts in iter_text_batches(batches):
        sets = build_shingle_sets(texts, width)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_shingles": [len(shingles) for shingles in sets],
                "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "counts": to_list_array(
                    [_build_count_vector(shingles) for shingles in sets]
                ),
                "rarest": to_list_array([select_prefix(shingles) for shingles in sets]),
            }
        )


def _assign_home_blocks(sets: DataFrame, min_affinity: float) -> DataFrame:
    """Return the sets that share a block, with their shared ``blocks`` and a ``home`` grouping key.

    A block's ``leader`` is its smallest ``doc_id``. Each set is grouped under the leader whose
    blocks give it the most co-occurrences with other sets (``pull``), provided that count reaches
    ``min_affinity``, which rules out chance overlap. The grouping affects performance only.
    """
    postings = sets.select("doc_id", explode("rarest").alias("block"))
    block_stats = postings.groupBy("block").agg(
        (count("*") - 1).alias("others"), F.min("doc_id").alias("leader")
    )
    best_leaders = (
        postings.join(
            checkpoint_and_clean_shuffle(block_stats.where("others > 0")).hint(
                "shuffle_hash"
            ),
            "block",
        )
        .repartition("doc_id")
        .groupBy("doc_id", "leader")
        .agg(F.sum("others").alias("pull"), collect_set("block").alias("blocks"))
        .groupBy("doc_id")
        .agg(
            F.max(struct("pull", "leader")).alias("best"),
            flatten(collect_list("blocks")).alias("blocks"),
        )
    )
    count_vectors = deduplicate_keep_first(
        sets.select("doc_id", "n_shingles", "counts"), ["doc_id"], "n_shingles"
    )
    size_bucket = floor(log2("n_shingles"))
    home_key = when(
        col("best.pull") >= min_affinity, xxhash64("best.leader", size_bucket)
    )
    sets_with_home = best_leaders.join(count_vectors, "doc_id").withColumn(
        "home", home_key.otherwise(xxhash64("doc_id"))
    )
    return sets_with_home.drop("best")


def _assign_leaves(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Add ``clique`` (0 if none) and ``leaf``. Sets in one leaf have the same home and clique."""
    sliced = _with_slices(sets).withColumn("clique", lit(0).cast("long"))
    clique_candidates = sliced.where("slice is not null").selectExpr(
        "doc_id", "home", "slice = 0 as votes"
    )
    if not clique_candidates.isEmpty():
        cliques = prepare_lookup_table(
            find_cliques(texts, clique_candidates, width, percent)
        )
        sets = sets.join(cliques, "doc_id", "left").fillna({"clique": 0})
        sliced = _with_slices(sets.withColumn("home", xxhash64("home", "clique")))
    return sliced.withColumn("leaf", xxhash64("home", "slice"))


def _with_slices(sets: DataFrame) -> DataFrame:
    """Add a ``slice`` salt that splits each ``home`` too large for one leaf; null otherwise."""
    load = F.sum(greatest(col("n_shingles") / _LEAF_SHINGLES, lit(1 / _LEAF_SETS)))
    oversized_homes = (
        sets.groupBy("home").agg(ceil(load).alias("n_leaves")).where("n_leaves > 1")
    )
    salt = pmod(xxhash64("doc_id"), "n_leaves")
    return sets.join(prepare_lookup_table(oversized_homes), "home", "left").withColumn(
        "slice", salt
    )


def _find_candidate_leaf_pairs(sets_with_leaf: DataFrame, percent: int) -> DataFrame:
    """Return the leaf pairs to verify. A leaf that needs a self-comparison is paired with null."""
    leaves = sets_with_leaf.groupBy("leaf", "clique").agg(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        array(*[F.max(col("counts")[group]) for group in range(_N_GROUPS)]).alias(
            "counts"
        ),
        array_distinct(flatten(collect_list("blocks"))).alias("blocks"),
    )

    def search_blocks(batches: Batches) -> Batches:
        for entries in rebatch_by_key(batches, "block"):
            leaf_ids, *block_and_sizes = (
                entries[name].to_numpy()
                for name in ("leaf", "block", "smallest", "largest")
            )
            counts = (
                entries["counts"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, _N_GROUPS)
            )
            n_witnesses = 1 + block_and_sizes[1] // _SHINGLES_PER_WITNESS
            for left, right in find_candidate_pairs(
                *block_and_sizes, counts, percent, entries["clique"].to_numpy()
            ):
                yield pa.record_batch(
                    {
                        "leaf": np.minimum(leaf_ids[left], leaf_ids[right]),
                        "other": np.maximum(leaf_ids[left], leaf_ids[right]),
                        "witnesses": np.minimum(n_witnesses[left], n_witnesses[right]),
                    }
                )

    cross_pairs = (
        leaves.withColumn("block", explode("blocks"))
        .drop("blocks")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(search_blocks, "leaf long, other long, witnesses long")
        .groupBy("leaf", "other", "witnesses")
        .count()
        .where("count >= witnesses")
    )
    self_pairs = (
        sets_with_leaf.where("clique = 0").groupBy("leaf").count().where("count > 1")
    )
    return cross_pairs.select("leaf", "other").union(
        self_pairs.select("leaf", lit(None))
    )


def _verify(
    texts: DataFrame,
    assignments: DataFrame,
    leaf_pairs: DataFrame,
    width: int,
    percent: int,
) -> DataFrame:
    """Verify candidate leaf pairs, returning one row per linked set in each pair.

    ``links`` is the set's link count within that leaf pair, and ``root`` is the smallest id in its
    local connected component.
    """
    candidate_leaves = leaf_pairs.select(
        explode(array("leaf", "other")).alias("leaf")
    ).distinct()
    candidate_docs = prepare_lookup_table(assignments.join(candidate_leaves, "leaf"))
    leaf_contents = collect_set(struct("doc_id", "copies", "text")).alias("sets")
    leaves = checkpoint_and_clean_shuffle(
        texts.join(candidate_docs, "doc_id")
        .groupBy("leaf", "clique")
        .agg(leaf_contents)
    )

    def verify_partition(batches: Batches) -> Batches:
        for batch in batches:
            edges = []
            for left_sets, right_sets in zip(batch["sets"], batch["other_sets"]):
                sets = pa.concat_arrays(
                    [side.values for side in (left_sets, right_sets) if side.is_valid]
                )
                edges.append(_compute_tile_edges(sets, len(left_sets), width, percent))
            yield pa.record_batch(
                list(map(np.concatenate, zip(*edges))), ["node", "root", "links"]
            )

    right_leaves = leaves.selectExpr("leaf as other", "sets as other_sets")
    cross_pairs = (
        leaf_pairs.join(leaves, "leaf")
        .join(right_leaves, "other")
        .select("sets", "other_sets")
    )
    self_pairs = leaves.where("clique = 0 and size(sets) > 1").select("sets", lit(None))
    return cross_pairs.union(self_pairs).mapInArrow(
        verify_partition, "node long, root long, links long"
    )


def _compute_tile_edges(
    rows: pa.StructArray, n_left: int, width: int, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, component roots and link counts of the linked sets in one tile.

    The first ``n_left`` sets are compared with the rest, or with each other if there are no others.
    """
    ids, copy_counts, texts = rows.flatten()
    ids = ids.to_numpy()
    copy_counts = copy_counts.to_numpy()
    sets = build_shingle_sets(texts.cast(pa.large_binary()).to_pylist(), width)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    for left, right in _find_similar_pairs(sets, n_left, percent):
        adjacency[left, right] = adjacency[right, left] = True
    roots = ids.copy()
    has_edges = adjacency.any(axis=1)
    unvisited = has_edges.copy()
    while unvisited.any():
        component = frontier = adjacency[unvisited.argmax()]
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        roots[component], unvisited[component] = ids[component].min(), False
    return ids[has_edges], roots[has_edges], adjacency[has_edges] @ copy_counts


def _find_similar_pairs(
    sets: Sequence[np.ndarray], n_left: int, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = np.array([len(shingles) for shingles in sets])
    count_vectors = np.array([_build_count_vector(shingles) for shingles in sets])
    bitsets = None
    for left, right in find_candidate_pairs(
        np.zeros_like(sizes), sizes, sizes, count_vectors, percent
    ):
        if n_left < len(sets):
            is_cross_pair = (left < n_left) != (right < n_left)
            left = left[is_cross_pair]
            right = right[is_cross_pair]
        bitsets = _build_bitsets(sets, sizes) if bitsets is None else bitsets
        chunk_size = max(1, _WORDS_AT_ONCE // bitsets.shape[1])
        for offset in range(0, len(left), chunk_size):
            left_chunk = left[offset : offset + chunk_size]
            right_chunk = right[offset : offset + chunk_size]
            overlap = np.bitwise_count(bitsets[left_chunk] & bitsets[right_chunk]).sum(
                axis=1, dtype=np.int64
            )
            is_similar = meets_jaccard_threshold(
                overlap, sizes[left_chunk] + sizes[right_chunk], percent
            )
            yield left_chunk[is_similar], right_chunk[is_similar]


def _build_bitsets(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in more than one set."""
    _, shingle_idx, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_idx]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    bit_idx = np.cumsum(counts > 1)[shingle_idx]
    bitsets = np.zeros((len(sets), bit_idx.max(initial=0) // 64 + 1), np.uint64)
    bit_idx = bit_idx[is_shared]
    np.bitwise_or.at(
        bitsets,
        (set_idx, bit_idx // 64),
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )
    return bitsets
