"""Test exact deduplication against a brute-force grouping by whitespace-stripped text."""

import hashlib
import re
from collections import defaultdict

import pytest

from gaugewatch.llm.corpus import BROADCAST_MAX_RECORDS_KEY
from gaugewatch.llm.exact_dedup import (
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from gaugewatch.runtime import session_setting
from tests.llm.corpora import (
    documents,
    normalize_rows,
    generate_text,
    collect_sorted_tuples,
    build_rows_with_edge_cases,
)

LONG_TEXT = generate_text(1, 30_000)
ROWS = build_rows_with_edge_cases(
    ["only once", "a b", "ab", "a\tb", "b a", "AB", "a b", "é é", "éé\n\n"]
    + [
        LONG_TEXT,
        LONG_TEXT.replace(" ", "\n "),
        LONG_TEXT[:-1] + "#",
        "#" + LONG_TEXT[1:],
        *[generate_text(2, 400)] * 30,
    ]
)


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id))
    return sorted(
        (
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for _, keep_id in [min(group)]
        for _, doc_id in group
    )


@pytest.mark.parametrize("broadcast_records", [0, 1000])
def test_duplicate_groups_match_brute_force(spark, broadcast_records):
    with session_setting(spark, BROADCAST_MAX_RECORDS_KEY, broadcast_records):
        assert collect_sorted_tuples(
            find_exact_duplicates(documents(spark, ROWS))
        ) == brute_force_exact_dedup(ROWS)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_exact_duplicates(
        documents(spark, ROWS), fingerprint=lambda chunk: len(chunk) % 2
    )
    assert collect_sorted_tuples(result_df) == brute_force_exact_dedup(ROWS)


def test_drop_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id")) == sorted(
        {(row[1],) for row in brute_force_exact_dedup(ROWS)}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_insertion_changes_only_adjacent_chunks():
    text = LONG_TEXT.encode()
    original_chunks, edited_chunks = split_content_defined_chunks(
        [text, text[:5000] + b"inserted" + text[5000:]]
    )
    assert b"".join(original_chunks) == text
    assert (
        len(original_chunks) > 50
        and len(set(edited_chunks) - set(original_chunks)) <= 2
    )
