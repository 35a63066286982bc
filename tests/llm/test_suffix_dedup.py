"""Test substring deduplication against brute force, and the k-way merge against a plain sort."""

import os
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugewatch.llm import suffix_dedup
from gaugewatch.llm.arrays import sizes_to_offsets
from gaugewatch.llm.loser_tree import (
    PADDING,
    compute_pairwise_lcp,
    merge_runs,
    compute_lcp_array,
)
from gaugewatch.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    replace_random_words,
    normalize_rows,
    generate_text,
    build_rows_with_edge_cases,
)


def brute_force_suffix_dedup(rows, window):
    texts = sorted((doc_id, text.encode()) for doc_id, text in normalize_rows(rows))
    first_seen, results = {}, []
    for doc_id, text in texts:
        removal_mask = [False] * len(text)
        for start in range(len(text) - window + 1):
            if first_seen.setdefault(text[start : start + window], doc_id) < doc_id:
                removal_mask[start : start + window] = [True] * window
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        deduped_text = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                [(run[0], run[-1] + 1) for run in removed_runs],
                deduped_text,
            )
        )
    return results


def run_suffix_dedup(spark, rows, **options):
    result = remove_repeated_passages(documents(spark, rows), **options).collect()
    return sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )


def build_corpus():
    rng = random.Random(1)
    base_text = generate_text(0, 300)
    long_text = generate_text(1, 25_000)
    letters = "".join(rng.choices("abcdefgh", k=200))
    return build_rows_with_edge_cases(
        [
            base_text,
            *(replace_random_words(base_text, seed, 12) for seed in range(12)),
            *(
                f"{generate_text(seed, 30)} {base_text[100:260]} {generate_text(-seed, 9)}"
                for seed in range(2, 40)
            ),
            *("".join(rng.choices("ab", [12, 1], k=400)) for _ in range(20)),
            *(
                letters,
                f"<{letters[10:59]}>",
                f"<{letters[70:120]}>",
                letters[130:155],
                letters[155:180],
            ),
            *("\x00" * 70, "\x00" * 51 + "z", "a" * 60, "é" * 40 + "è", "é" * 41),
            *(
                long_text,
                long_text[60_000:70_000],
                replace_random_words(long_text, 3, 500),
            ),
        ]
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"bucket_bytes": 20_000, "fan_out": 3}, {"window": 16}, {"window": 128}],
)
def test_deduplication_matches_brute_force(spark, options):
    rows = build_corpus()
    assert run_suffix_dedup(spark, rows, **options) == brute_force_suffix_dedup(
        rows, options.get("window", 50)
    )


def test_hot_key_splitting_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_HOT_SAMPLE", 1.0)
    shared_line = "a line that stands in each of the documents"
    rows = [
        (n, f"{generate_text(n % 90, 3)} {shared_line} {generate_text(n % 70, 3)}")
        for n in range(400)
    ]
    texts_df = documents(spark, rows).select("doc_id", "text")
    assert len(suffix_dedup._hot_slots(texts_df, suffix_dedup.SuffixFormat(50), 1000))
    assert run_suffix_dedup(spark, rows, bucket_bytes=1000) == brute_force_suffix_dedup(
        rows, 50
    )


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, []) == []


def to_byte_matrix(strings):
    padded = b"".join(text.ljust(20 + PADDING, b"\x00") for text in strings)
    return np.frombuffer(padded, np.uint8).reshape(len(strings), -1)


byte_strings = st.text("ab", max_size=20).map(str.encode)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(byte_strings, min_size=1, max_size=40).map(sorted),
        min_size=1,
        max_size=40,
    )
)
def test_merge_runs_returns_sort_order_and_lcp_array(runs):
    rows = to_byte_matrix([text for run in runs for text in run])
    run_lcp = np.concatenate([compute_lcp_array(to_byte_matrix(run)) for run in runs])
    order, merged_lcp = merge_runs(
        rows, run_lcp, sizes_to_offsets([len(run) for run in runs])
    )
    expected = sorted(row[:20].tobytes() for row in rows)
    assert [row[:20].tobytes() for row in rows[order]] == expected
    assert sorted(order) == list(range(len(rows)))
    assert list(merged_lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in pairwise(expected)
    ]


def test_pairwise_lcp_skips_known_prefix():
    rows = to_byte_matrix([b"XXXabcd", b"YYYabce"])
    assert compute_pairwise_lcp(rows, np.array([0]), np.array([1]), known=3) == [6]
