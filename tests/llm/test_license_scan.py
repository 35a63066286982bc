"""Test exact license matching against brute force, and fuzzy matching on reworded notices."""

import random
import re

import pytest

from gaugewatch.llm.license_scan import scan_licenses
from gaugewatch.llm.license_templates import (
    LICENSE_NOTICES,
    LICENSE_PHRASES,
    LicenseTemplate,
)
from tests.llm.corpora import (
    documents,
    normalize_rows,
    generate_text,
    build_rows_with_edge_cases,
)

MIT_LICENSE_TEXT = max(
    (notice.text for notice in LICENSE_NOTICES if notice.label == "mit"), key=len
)


def brute_force_license_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    occurrences = [
        (start, phrase.label)
        for start in range(len(words))
        for phrase in LICENSE_PHRASES
        if words[start : start + len(phrase.text.split())] == phrase.text.split()
    ]
    return len(words), occurrences


def matches(spark, texts, **options):
    rows = (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(m.label, m.first_word, m.last_word, m.score) for m in row.matches]
        for row in rows
    ]


def test_finds_every_phrase_occurrence(spark):
    rows = build_rows_with_edge_cases(
        [
            "CC-BY cc_by\ncc by",
            "cc cc by by",
            "cc by, ccby, écc by, all rights, general public",
            "ALL RIGHTS\x00RESERVED. The GNU General Public License",
            f"{generate_text(1, 60_000)} cc by",
            "cc by " * 500,
        ]
    )
    actual = sorted(
        (
            row.doc_id,
            row.n_words,
            [(m.first_word, m.label) for m in row.matches if m.exact],
        )
        for row in scan_licenses(documents(spark, rows)).collect()
    )
    assert actual == sorted(
        (doc_id, *brute_force_license_scan(text))
        for doc_id, text in normalize_rows(rows)
    )


def test_adjacent_alignment_diagonals_merge_into_one_span(spark):
    reworded = MIT_LICENSE_TEXT.replace(
        "any person", "any natural or legal person"
    ).replace("hereby ", "")
    words = MIT_LICENSE_TEXT.split()
    shuffled = " ".join(words[20:] + words[10:20] + words[:10])
    assert matches(
        spark,
        [
            f"one two {MIT_LICENSE_TEXT} {MIT_LICENSE_TEXT}",
            reworded.replace("is g", "is hereby g"),
        ],
    ) == [
        [("mit", 2, 30, 1.0), ("mit", 31, 59, 1.0)],
        [("mit", 0, 31, pytest.approx(1 - 3 / 29))],
    ]
    assert matches(
        spark, [shuffled, MIT_LICENSE_TEXT[:100], "GNU General Public License"]
    ) == [
        [],
        [],
        [("gpl", 1, 3, 1.0)],
    ]


def test_edit_near_notice_boundary_is_penalized_once(spark):
    texts = [
        "Licensed under Apache License, Version 2.0",
        "one two Licensed under just the Apache License, Version 2.0 three",
        "one two Licensed under the Apache License, 2.0",
        "Apache License, Version 2.0",
    ]
    assert matches(spark, texts) == [
        [("apache-2.0", 0, 6, 0.875)],
        [("apache-2.0", 2, 10, 0.875)],
        [("apache-2.0", 2, 8, 0.875)],
        [],
    ]


def min_edit_distance(words, template_words):
    row = [0] * (len(words) + 1)
    for template_word in template_words:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_scores_match_best_substring_alignment(spark):
    rng = random.Random(0)
    template_words = re.findall(r"\w+", MIT_LICENSE_TEXT.lower())
    texts = []
    # Synthetic notices with random word insertions, deletions and substitutions.
    for _ in range(400):
        words = list(template_words)
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                ["other", "the"], k=rng.randrange(2)
            )
        texts.append(["one"] * rng.randrange(4) + words + ["two"] * rng.randrange(4))
    actual = matches(
        spark,
        map(" ".join, texts),
        templates=[LicenseTemplate("mit", MIT_LICENSE_TEXT)],
    )
    scores = [
        1 - min_edit_distance(words, template_words) / len(template_words)
        for words in texts
    ]
    expected = [[pytest.approx(score)] if score >= 0.85 else [] for score in scores]
    assert [[match[3] for match in row] for row in actual] == expected


def test_notice_spanning_two_alignment_bands_is_reported_once(spark):
    words = [f"word{n}" for n in range(60)]
    text = " ".join([*words[:30], *["aside"] * 6, *words[30:]])
    actual = matches(
        spark, [text], templates=[LicenseTemplate("long", " ".join(words))]
    )
    assert actual == [[("long", 0, 65, pytest.approx(0.9))]]


def test_custom_templates_require_at_least_one_word(spark):
    templates = [LicenseTemplate("left", "Copyleft", exact=True)]
    assert matches(spark, ["a copyleft"], templates=templates) == [
        [("left", 1, 1, 1.0)]
    ]
    with pytest.raises(ValueError, match="Templates need"):
        matches(spark, ["a"], templates=[LicenseTemplate("none", "...")])


def test_empty_input_returns_no_rows(spark):
    assert matches(spark, []) == []
