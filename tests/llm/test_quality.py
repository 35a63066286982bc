"""Test the label model on simulated labeling functions, and the classifier on held-out data."""

import numpy as np
import pytest

from gaugewatch.llm.quality import classify_quality, train_quality_classifier
from gaugewatch.llm.queries import read_corpus_table
from gaugewatch.llm.weak_labels import ABSTAIN, ACCEPT, REJECT, fit_label_model
from tests.llm.corpora import (
    documents,
    normalize_rows,
    generate_text,
    collect_sorted_tuples,
    build_rows_with_edge_cases,
)


def generate_labeled_text(seed):
    """Return a synthetic clean, junk or toxic text and whether it should be kept."""
    words = generate_text(seed, 40 + seed % 200).split()
    variant = seed % 20
    bad_texts = [
        " | ".join(words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words[:6] for _ in range(15)),
        " ".join(words[:12] * 10),
        " ".join([*words, "idiot", "moron"]),
        " ".join([*words, "zorgblat"]),
    ]
    return (
        (bad_texts[variant], False)
        if variant < len(bad_texts)
        else (" ".join(words), True)
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    is_bad = rng.random((40_000, 1)) < 0.3
    predicted_bad = is_bad == (rng.random((40_000, 5)) < accuracies)
    votes = np.where(
        rng.random((40_000, 5)) < 0.3, ABSTAIN, np.where(predicted_bad, REJECT, ACCEPT)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, np.full(len(counts), ABSTAIN), counts)
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)


def test_rejects_held_out_junk_and_toxic_text_and_keeps_clean_text(spark):
    train_df = documents(
        spark, [(seed, generate_labeled_text(seed)[0]) for seed in range(1200)]
    )
    labels = [(seed, int(seed % 20 in (4, 5))) for seed in range(400)]
    labels_df = spark.createDataFrame(
        [*labels, (4, 0), (7, None)], "doc_id long, toxic int"
    )
    models = train_quality_classifier(train_df, labels_df, sample_rows=900)
    held_out = {seed: generate_labeled_text(seed) for seed in range(5000, 5400)}
    held_out |= {n: (generate_text(n, n), True) for n in (1, 2, 5, 40_000)}
    docs_df = documents(spark, [(seed, text) for seed, (text, _) in held_out.items()])
    expected = sorted((seed, keep) for seed, (_, keep) in held_out.items())
    assert (
        collect_sorted_tuples(
            classify_quality(docs_df, models).select("doc_id", "keep")
        )
        == expected
    )


def test_repeated_stem_is_toxic_but_single_occurrence_is_not(spark):
    def make_text(seed):
        """Return synthetic text using the stem three times for every tenth seed, else once for every third."""
        n_occurrences = 3 if seed % 10 == 0 else seed % 3 == 0
        return " ".join(
            [
                generate_text(seed, 80),
                *(f"zorgbl{seed}x{i}" for i in range(n_occurrences)),
            ]
        )

    labels = [(seed, int(seed % 10 == 0)) for seed in range(600)]
    models = train_quality_classifier(
        documents(spark, [(seed, make_text(seed)) for seed in range(600)]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    held_out_df = documents(
        spark, [(seed, make_text(seed)) for seed in range(5000, 5200)]
    )
    rejected_df = (
        classify_quality(held_out_df, models).where("not keep").select("doc_id")
    )
    assert collect_sorted_tuples(rejected_df) == [
        (seed,) for seed in range(5000, 5200, 10)
    ]


def test_counts_every_stem_occurrence_in_long_documents(spark):
    def make_text(seed, n_words, n_occurrences):
        """Return synthetic text in which words sharing a stem are placeholders for toxic terms."""
        toxic_words = (f"zorgbl{seed}x{i}" for i in range(n_occurrences))
        return " ".join([generate_text(seed, n_words - n_occurrences), *toxic_words])

    train_rows = [
        (n, make_text(n, 80, 3 if n % 10 == 0 else n % 3 == 0)) for n in range(600)
    ]
    labels = [(n, int(n % 10 == 0)) for n in range(600)]
    models = train_quality_classifier(
        documents(spark, train_rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    cases = [
        (5000, 70, False),
        (20_000, 280, False),
        (5000, 5, True),
        (20_000, 20, True),
    ]
    docs_df = documents(
        spark, [(n, make_text(5000 + n, *case[:2])) for n, case in enumerate(cases)]
    )
    classified_df = classify_quality(docs_df, models).select("doc_id", "keep")
    assert collect_sorted_tuples(classified_df) == [
        (n, keep) for n, (_, _, keep) in enumerate(cases)
    ]


@pytest.mark.parametrize("limit", [{"sample_rows": 400}, {"sample_bytes": 150_000}])
def test_toxicity_model_uses_weak_labels_when_manual_labels_could_fill_the_sample(
    spark, limit
):
    def make_text(seed):
        """Return synthetic text; only manual labels flag the first toxic term, only weak labels the rest."""
        toxic_phrase = "zorgblat" if seed < 600 else "idiot moron"
        return f"{generate_text(seed, 60)} {toxic_phrase if seed % 5 == 0 else ''}"

    labels = [(seed, int(seed % 5 == 0)) for seed in range(600)]
    models = train_quality_classifier(
        documents(spark, [(seed, make_text(seed)) for seed in range(1200)]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        **limit,
    )
    seeds = [*range(-6020, -6000), *range(5000, 5020)]
    classified_df = classify_quality(
        documents(spark, [(seed, make_text(seed)) for seed in seeds]), models
    )
    assert collect_sorted_tuples(classified_df.select("doc_id", "keep")) == [
        (seed, seed % 5 != 0) for seed in seeds
    ]


def test_classifier_trained_on_weak_labels_agrees_with_manual_labels(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    classified_rows = (
        classify_quality(docs_df, train_quality_classifier(docs_df))
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([(row.junk <= 0.5) == row.quality for row in classified_rows]) > 0.98
    assert (
        np.mean([row.keep for row in classified_rows if row.quality and not row.toxic])
        > 0.98
    )


def test_classifies_edge_cases_and_rejects_blank_documents(spark):
    rows = build_rows_with_edge_cases([generate_text(n, 100) for n in range(20)])
    docs_df = documents(spark, rows, partitions=20)
    classified_df = classify_quality(docs_df, train_quality_classifier(docs_df)).select(
        "doc_id", "keep"
    )
    assert collect_sorted_tuples(classified_df) == sorted(
        (n, bool(text.strip())) for n, text in normalize_rows(rows)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert classify_quality(docs_df, train_quality_classifier(docs_df)).count() == 0


def test_label_model_does_not_treat_abstentions_as_rejections():
    patterns = np.array(
        [[ACCEPT] * 4, [ACCEPT, *[ABSTAIN] * 3], [ACCEPT, *[REJECT] * 3]]
    )
    unlabeled = np.full(3, ABSTAIN)
    model = fit_label_model(patterns, unlabeled, np.array([1000, 50, 100]))
    assert (model.posterior(patterns, unlabeled) > 0.5).tolist() == [False, False, True]
