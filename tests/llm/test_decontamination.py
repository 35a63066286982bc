"""Test the containment search against a brute-force comparison of all item-document pairs."""

import re
from functools import cache

import pytest

from gaugewatch.llm.decontamination import find_benchmark_items
from tests.llm.corpora import (
    documents,
    replace_random_words,
    normalize_rows,
    generate_text,
    collect_sorted_tuples,
    build_rows_with_edge_cases,
)

ITEM_WORD_COUNTS = [5, 6, 9, 14, 20, 37, 60, 150, 700] * 3
BENCHMARK_ITEMS = [
    (n, generate_text(1000 + n, size)) for n, size in enumerate(ITEM_WORD_COUNTS)
]
EDGE_CASE_ITEMS = [
    (50, None),
    (51, ""),
    (52, "the of"),
    (None, BENCHMARK_ITEMS[3][1]),
    BENCHMARK_ITEMS[4],
]


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


@cache
def shingles(text, width):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force_contamination(rows, items):
    scored_pairs = {
        (
            doc_id,
            item_id,
            len(shingles(text, width) & item_shingles) / len(item_shingles),
        )
        for item_id, item in normalize_rows(items)
        if (width := min(len(tokenize_words(item)), 5))
        for item_shingles in [shingles(item, width)]
        for doc_id, text in normalize_rows(rows)
    }
    return sorted(pair for pair in scored_pairs if pair[2] >= 0.8)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("index_bytes", [1 << 20, 12_000])
def test_finds_all_contained_items(spark, index_bytes):
    texts = []
    for n, item in BENCHMARK_ITEMS:
        midpoint = len(item) // 2
        texts += [
            f"{generate_text(n, 40 * n)} {item} {generate_text(-n, 300)}",
            f"“{item.title()}”".replace(" ", " —\n"),
            f"{generate_text(n, 100)} {replace_random_words(item, n, 1 + len(item) // 250)}",
            f"{item[:midpoint]} {generate_text(n, 500)} {item[midpoint:]}",
            item[:midpoint],
        ]
    rows = build_rows_with_edge_cases(
        [*texts, f"{generate_text(7, 90_000)} {BENCHMARK_ITEMS[2][1]}"]
    )
    items_df = create_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    matches = collect_sorted_tuples(
        find_benchmark_items(documents(spark, rows), items_df, index_bytes=index_bytes)
    )
    assert matches == brute_force_contamination(rows, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    assert len(matches) > 2 * len(BENCHMARK_ITEMS) and any(
        containment < 1 for _, _, containment in matches
    )


@pytest.mark.parametrize("longer", [[], BENCHMARK_ITEMS])
def test_item_shorter_than_shingle_requires_full_match(spark, longer):
    short_items = [
        "Quokka",
        "red fox",
        "Red fox!",
        "one two three",
        "north south east west",
        "...",
    ]
    texts = [
        "quokka",
        f"{generate_text(1, 20_000)} RED, fox",
        "one two three north south east west one two three",
        "quokkas, fox red, one two four three, north south east",
        "west",
    ]
    items_df = create_benchmark_df(spark, [*enumerate(short_items, start=100), *longer])
    matches_df = find_benchmark_items(
        documents(spark, build_rows_with_edge_cases(texts)), items_df
    )
    expected_pairs = [(-2, 100), (-1, 101), (-1, 102), (0, 103), (0, 104)]
    assert collect_sorted_tuples(matches_df) == [
        (*pair, 1.0) for pair in expected_pairs
    ]


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_benchmark_items(
            documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        find_benchmark_items(
            documents(spark, BENCHMARK_ITEMS), create_benchmark_df(spark, [])
        ).count()
        == 0
    )
