"""Test the masked language model's probabilities, gradient, training and scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from gaugewatch.llm.lm_scoring import score_documents, train_language_model
from gaugewatch.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpora import (
    documents,
    normalize_rows,
    generate_text,
    build_rows_with_edge_cases,
)

NETWORK_SHAPE = NetworkShape(embedding=8, hidden=15, branches=6)


def create_random_network():
    n_weights = sum(map(math.prod, NETWORK_SHAPE.layers))
    return WindowNetwork(
        NETWORK_SHAPE, np.random.default_rng(0).normal(0, 0.5, n_weights)
    )


def generate_sequential_text(seed, n_words=80):
    """Return a synthetic word list in which each word is predictable from either neighbour."""
    start = random.Random(seed).randrange(30)
    return [f"n{(start + step) % 30}" for step in range(n_words)]


def test_token_probabilities_sum_to_one():
    windows = np.tile([3, NETWORK_SHAPE.n_tokens, 0, 7], (NETWORK_SHAPE.n_tokens, 1))
    log_probs = create_random_network().log_probabilities(
        windows, np.arange(NETWORK_SHAPE.n_tokens)[::-1]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = create_random_network()
    gradient = create_random_network()
    rng = np.random.default_rng(1)
    tokens = rng.integers(0, NETWORK_SHAPE.n_tokens - NETWORK_SHAPE.branches, 200)
    windows = NETWORK_SHAPE.windows(tokens, np.array([0, 50, 200]))
    before = network.log_probabilities(windows, tokens, gradient).sum()
    step = rng.normal(0, 1e-7, len(network.weights))
    after = (
        WindowNetwork(NETWORK_SHAPE, network.weights + step)
        .log_probabilities(windows, tokens)
        .sum()
    )
    assert before - after == pytest.approx(gradient.weights @ step, rel=1e-4)


def test_context_windows_mask_target_and_pad_at_document_boundaries():
    pad_id = NETWORK_SHAPE.n_tokens
    assert NETWORK_SHAPE.windows(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4])
    ).tolist() == [
        [pad_id, pad_id, 2, 3],
        [pad_id, 1, 3, pad_id],
        [1, 2, pad_id, pad_id],
        [pad_id] * 4,
    ]


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    corpus_df = documents(
        spark, [(n, " ".join(generate_sequential_text(n))) for n in range(3000)]
    )
    model = train_language_model(corpus_df, NETWORK_SHAPE, head_words=1 << 14, epochs=2)
    words = generate_sequential_text(-1, 10_000)
    held_out = enumerate(
        map(" ".join, (words, random.Random(0).sample(words, len(words))))
    )
    ordered, shuffled = (
        score_documents(documents(spark, held_out), model).sort("doc_id").collect()
    )
    assert ordered.pseudo_perplexity < 2 < 30 < shuffled.pseudo_perplexity


def test_symbol_noise_increases_perplexity(spark):
    corpus_df = documents(spark, [(n, generate_text(n, 200)) for n in range(200)])
    model = train_language_model(corpus_df, NETWORK_SHAPE, head_words=1 << 18)
    held_out = enumerate(
        [generate_text(999, 200), generate_text(999, 200).replace(" ", "$$ ")]
    )
    clean, noisy = (
        score_documents(documents(spark, held_out), model).sort("doc_id").collect()
    )
    assert noisy.pseudo_perplexity > 10 * clean.pseudo_perplexity


def test_word_counts_and_scores_are_independent_of_vocabulary_head_size(spark):
    texts = [generate_text(n, 300) for n in range(40)]
    corpus_df = documents(spark, enumerate(texts), partitions=1)
    with_oov_df = documents(spark, enumerate([*texts, generate_text(999, 300)]))
    expected_counts = sorted(Counter(" ".join(texts).encode().lower().split()).values())
    scores = []
    for head_words in (100, 100_000):
        model = train_language_model(
            corpus_df.sortWithinPartitions("doc_id"), NETWORK_SHAPE, head_words
        )
        head_counts = model.vocabulary.head_counts
        tail_counts = model.vocabulary.tail.toArrow()["count"]
        assert (
            len(head_counts) <= head_words
            and sorted([*head_counts, *tail_counts.to_pylist()]) == expected_counts
        )
        scored_df = score_documents(with_oov_df, model).sort("doc_id")
        scores.append([row.log_likelihood for row in scored_df.collect()])
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_edge_case_scores_are_independent_of_partitioning(spark):
    rows = build_rows_with_edge_cases([generate_text(0, 50), generate_text(1, 30_000)])
    model = train_language_model(
        documents(spark, rows), NETWORK_SHAPE, head_words=1 << 12
    )
    single_partition_rows, multi_partition_rows = (
        score_documents(documents(spark, rows, partitions), model)
        .sort("doc_id")
        .collect()
        for partitions in (1, 12)
    )
    assert [row.doc_id for row in single_partition_rows] == sorted(
        doc_id for doc_id, _ in normalize_rows(rows)
    )
    for row, repartitioned_row in zip(single_partition_rows, multi_partition_rows):
        assert row.log_likelihood == pytest.approx(
            repartitioned_row.log_likelihood, rel=1e-5
        )
        assert (
            (row.n_tokens == 0)
            == (row.log_likelihood == 0)
            == (row.pseudo_perplexity is None)
        )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert score_documents(docs_df, train_language_model(docs_df)).count() == 0
