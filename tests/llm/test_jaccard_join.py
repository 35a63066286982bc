"""Test the Jaccard similarity join, R-tree and connected components against brute force."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from gaugewatch.llm import jaccard_join
from gaugewatch.llm.components import connected_components
from gaugewatch.llm.count_rtree import find_candidate_pairs
from gaugewatch.llm.jaccard_join import join_similar_texts
from gaugewatch.runtime import session_setting
from tests.llm.corpora import (
    documents,
    replace_random_words,
    normalize_rows,
    generate_text,
    collect_sorted_tuples,
    build_rows_with_edge_cases,
)


def brute_force_jaccard_clusters(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in normalize_rows(rows):
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    component, n_links = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            n_links[left_id], n_links[right_id] = (
                n_links[left_id] + 1,
                n_links[right_id] + 1,
            )
            merged = component[left_id] | component[right_id]
            component |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingles[n]), min(component[n]), n_links[n])
        for n, _ in normalize_rows(rows)
    )


def build_corpus():
    base_text = generate_text(0, 200)
    long_text = generate_text(1, 20_000)
    numbered_words = [f"w{n}" for n in range(400)]
    texts = [
        *(replace_random_words(base_text, seed, seed % 7) for seed in range(120)),
        *(
            replace_random_words(generate_text(n // 3, 10 + n), n, n % 3)
            for n in range(6, 150)
        ),
        *(f"{base_text[:400]} {generate_text(n, n % 9)}" for n in range(40)),
        *(" ".join(numbered_words[start : start + 103]) for start in range(0, 290, 7)),
        *(" ".join(numbered_words[::-1][:size]) for size in (103, 88, 75, 23, 20)),
        *(
            "one two",
            "ONE\ttwo",
            "one two three",
            "Éa b",
            "éa b",
            "so " * 9,
            "so " * 90,
        ),
        *(
            long_text,
            replace_random_words(long_text, 1, 300),
            replace_random_words(long_text, 2, 700),
        ),
    ]
    random.Random(0).shuffle(texts)
    return build_rows_with_edge_cases(texts)


@pytest.mark.parametrize(
    ("width", "percent", "leaf_sets"), [(4, 85, 500), (5, 80, 7), (1, 50, 20)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, percent, leaf_sets
):
    monkeypatch.setattr(jaccard_join, "_LEAF_SETS", leaf_sets)
    rows = build_corpus()
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        result = collect_sorted_tuples(
            join_similar_texts(documents(spark, rows), width, percent)
        )
    assert result == brute_force_jaccard_clusters(rows, width, percent)


def test_near_duplicate_clique_is_linked_without_leaf_verification(spark, monkeypatch):
    base_text = generate_text(0, 200)
    original_verify = jaccard_join._verify
    tile_counts = []

    def verify_spy(texts_df, assignments_df, tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_verify(texts_df, assignments_df, tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    rows = [(n, replace_random_words(base_text, n % 3900, 1)) for n in range(4000)]
    components_df = (
        join_similar_texts(documents(spark, rows))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert (collect_sorted_tuples(components_df), tile_counts) == (
        [(0, 3999, 4000)],
        [0],
    )


def test_rtree_skips_pairs_within_a_large_clique():
    clique_ids = np.append([0, -3], np.full(100_000, 7))
    counts = np.ones((len(clique_ids), 8), np.int32)
    sizes = np.full(len(clique_ids), 8)
    batches = find_candidate_pairs(
        np.zeros_like(clique_ids), sizes, sizes, counts, 80, clique_ids
    )
    assert sum(len(left) for left, _ in batches) == 2 * 100_000 + 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "alone")]])
def test_handles_input_without_similar_pairs(spark, rows):
    assert collect_sorted_tuples(
        join_similar_texts(documents(spark, rows))
    ) == brute_force_jaccard_clusters(rows, 5, 80)


def test_rtree_returns_exactly_the_pairs_passing_the_similarity_bound():
    rng = np.random.default_rng(0)
    counts = rng.poisson(rng.uniform(1, 30, (300, 1)), (300, 8))
    block_ids = rng.integers(0, 4, 300)
    sizes = counts.sum(axis=1)
    batches = find_candidate_pairs(block_ids, sizes, sizes, counts, 75)
    candidate_pairs = sorted(
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch)
    )
    assert candidate_pairs and candidate_pairs == [
        (i, j)
        for i, j in combinations(range(300), 2)
        if block_ids[i] == block_ids[j]
        and 4 * counts[[i, j]].min(axis=0).sum() >= 3 * counts[[i, j]].max(axis=0).sum()
    ]


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [*pairwise(nodes), (100, 101), (102, 102)], "a long, b long"
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == [
        *((n, 0) for n in range(1, 60)),
        (101, 100),
    ]
