"""Detect license statements by diagonal voting, using only built-in Spark functions.

Document word n-grams are joined to template n-grams on their hash. Each hit votes for a diagonal:
its position in the document minus its position in the template. A verbatim copy puts all votes on
one diagonal, while insertions and deletions shift them to neighbouring diagonals, which are merged
into bands. The full template is then aligned with the text within each band that has enough votes.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    decode,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from gaugewatch.frames import prevent_filter_pushdown
from gaugewatch.llm.corpus import typed_literal, prepare_lookup_table, select_texts
from gaugewatch.llm.license_templates import (
    LICENSE_NOTICES,
    LICENSE_PHRASES,
    LicenseTemplate,
)

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NGRAM_SIZE = 3
_MAX_DIAGONAL_GAP = 4
_MIN_VOTE_FRACTION = 0.4
_MAX_TEMPLATE_WORDS = 200_000
_FIRST_SYMBOL_CODE_POINT = 0x10000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_PHRASES + LICENSE_NOTICES,
    min_score: float = 0.85,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and license ``matches``, sorted by position.

    A match has ``first_word`` and ``last_word`` (zero-based), the template's ``label`` and
    ``exact`` flag, and a ``score`` of 1 - (word edit distance / template length). Every occurrence
    of an exact phrase is reported; other templates must score at least ``min_score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, and are ASCII-lowercased. Null
    and empty texts have no words. Runtime is linear in text length. Duplicate input rows produce
    duplicate output rows.
    """
    texts = select_texts(docs)
    tokenized_templates = [_tokenize_template(template.text) for template in templates]
    if (
        not all(tokenized_templates)
        or not 0 < sum(map(len, tokenized_templates)) <= _MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Templates need a word each, and at most {_MAX_TEMPLATE_WORDS} in all."
        )
    bands = _find_diagonal_bands(
        _find_ngram_hits(texts, templates, tokenized_templates)
    )
    span = struct("first_word", "last_word", "template", "lowest", "highest")
    spans = bands.groupBy("doc_id").agg(sort_array(collect_list(span)).alias("spans"))
    df = texts.join(prepare_lookup_table(spans, size("spans")), "doc_id", "left")
    df = prevent_filter_pushdown(
        df.select("doc_id", "spans", _words().alias("words")), "words"
    )

    template_lookup = typed_literal(
        [
            {**template._asdict(), "words": words}
            for template, words in zip(templates, tokenized_templates)
        ],
        "array<struct<label:string,exact:boolean,words:array<string>>>",
    )

    def widen_band(span: Column) -> Column:
        """Pad the span's diagonal range by an upper bound on the number of edits.

        Each edit shifts the alignment by at most one diagonal, and the best match has no more edits
        than the span itself.
        """
        first = span["first_word"]
        last = span["last_word"]
        template_words = template_lookup[span["template"]]["words"]
        max_edits = ceil(max(1 - min_score, 0) * size(template_words)).cast("int")
        edits = least(
            _word_edit_distance(
                F.slice("words", first + 1, last - first + 1), template_words
            ),
            max_edits,
        )
        return struct(
            span["template"].alias("template"),
            (span["lowest"] - edits).alias("lowest"),
            (span["highest"] + edits).alias("highest"),
        )

    def find_best_match(band: Column) -> Column:
        template = template_lookup[band["template"]]

        def to_match(alignment: Column) -> Column:
            return struct(
                alignment["first_word"].cast("long").alias("first_word"),
                alignment["last_word"].cast("long").alias("last_word"),
                template["label"].alias("label"),
                template["exact"].alias("exact"),
                (1 - alignment["edits"] / size(template["words"])).alias("score"),
            )

        alignments = _align_in_band(
            col("words"), template["words"], band["lowest"], band["highest"]
        )
        return transform(alignments, to_match)[0]

    matches = F.filter(
        transform(transform(coalesce("spans", array()), widen_band), find_best_match),
        lambda match: match["score"] >= when(match["exact"], 1.0).otherwise(min_score),
    )
    n_words = size("words").cast("long")
    df = df.select(
        "doc_id", n_words.alias("n_words"), sort_array(matches).alias("matches")
    )
    # Deduplicate matches, since two bands of the same notice can produce the same alignment.
    distinct_matches = F.filter(
        "matches", lambda match, i: ~match.eqNullSafe(get("matches", i - 1))
    )
    return prevent_filter_pushdown(df, "matches").withColumn(
        "matches", distinct_matches
    )


def _tokenize_template(text: str) -> list[str]:
    return [
        word
        for word in re.split(_SEPARATOR_PATTERN, text.encode().lower().decode())
        if word
    ]


def _words() -> Column:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return array_remove(split(lowercased, _SEPARATOR_PATTERN), "")


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    tokenized_templates: Sequence[list[str]],
) -> DataFrame:
    """Return one row per template n-gram. A template shorter than n words is a single n-gram."""
    ngrams = [
        {
            "template": template_id,
            "exact": template.exact,
            "n_grams": ngram_count,
            "place": position,
            "gram": words[position : position + _NGRAM_SIZE],
        }
        for template_id, (template, words) in enumerate(
            zip(templates, tokenized_templates)
        )
        for ngram_count in [max(1, len(words) - _NGRAM_SIZE + 1)]
        for position in range(ngram_count)
    ]
    schema = "array<struct<template:int,exact:boolean,n_grams:int,place:int,gram:array<string>>>"
    df = spark.range(1, numPartitions=1).select(inline(typed_literal(ngrams, schema)))
    # Spark gives an array the same hash as its elements passed as separate arguments.
    return df.withColumns({"hash": xxhash64("gram"), "width": size("gram")}).drop(
        "gram"
    )


def _find_ngram_hits(
    texts: DataFrame,
    templates: Sequence[LicenseTemplate],
    tokenized_templates: Sequence[list[str]],
) -> DataFrame:
    """Join document positions to template positions on the n-gram hash."""
    field_names = [f"word_{offset}" for offset in range(_NGRAM_SIZE)]
    shifted_words = [
        F.slice("words", offset + 1, size("words")).alias(name)
        for offset, name in enumerate(field_names)
    ]
    df = prevent_filter_pushdown(
        texts.select("doc_id", _words().alias("words")), "words"
    )
    df = df.select(
        "doc_id", posexplode(arrays_zip(*shifted_words)).alias("word", "gram")
    )
    ngram = [col("gram")[name] for name in field_names]
    widths = sorted({min(_NGRAM_SIZE, len(words)) for words in tokenized_templates})
    hashes = [
        when(ngram[width - 1].isNotNull(), xxhash64(*ngram[:width])) for width in widths
    ]
    df = df.select("doc_id", "word", explode(array(*hashes)).alias("hash"))
    return df.join(
        broadcast(
            _build_template_ngrams(texts.sparkSession, templates, tokenized_templates)
        ),
        "hash",
    )


def _find_diagonal_bands(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands, keeping those that match enough template n-grams."""
    diagonal = (col("word") - col("place")).alias("diagonal")
    diagonals = hits.groupBy("doc_id", "template", "exact", "n_grams", diagonal).agg(
        size(collect_set("place")).alias("votes"),
        F.min("word").alias("first_word"),
        F.max(col("word") + col("width") - 1).alias("last_word"),
    )
    is_full_match = col("votes") == col("n_grams")
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_within_gap = col("diagonal") - lag("diagonal").over(window) <= _MAX_DIAGONAL_GAP
    continues_band = is_within_gap & ~is_full_match & ~lag(is_full_match).over(window)
    return (
        diagonals.where(is_full_match | ~col("exact"))
        .withColumn("begins", when(continues_band, 0).otherwise(1))
        .withColumn("band", F.sum("begins").over(window))
        .groupBy("doc_id", "template", "band", "n_grams")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.min("diagonal").alias("lowest"),
            F.max("diagonal").alias("highest"),
        )
        .where(col("votes") >= _MIN_VOTE_FRACTION * col("n_grams"))
    )


def _align_in_band(
    words: Column, template_words: Column, min_diagonal: Column, max_diagonal: Column
) -> Column:
    """Return the minimum-cost alignment of the full template ending on each diagonal, best first.

    Each alignment has ``edits``, ``last_word`` and ``first_word``; ties go to the shortest. The
    edit distance matrix is filled one anti-diagonal at a time, since the cells of an anti-diagonal
    are independent of each other.
    """
    band_width = (max_diagonal - min_diagonal + 1).cast("long")
    template_length = size(template_words)

    # Each cell packs two values: edits * band_width + (max_diagonal - alignment start).
    def fill_antidiagonal(cells: Column, step: Column) -> Column:
        def update_cell(cell: Column, i: Column) -> Column:
            position = shiftright(step - i, 1)
            is_active = (
                ((step - i) % 2 == 0) & (position >= 0) & (position < template_length)
            )
            is_match = get(words, min_diagonal + i + position) == get(
                template_words, position
            )
            indel_cost = least(get(cells, i - 1), get(cells, i + 1)) + band_width
            substitution_cost = when(is_match, cell).otherwise(cell + band_width)
            return when(is_active, least(substitution_cost, indel_cost)).otherwise(cell)

        return transform(cells, update_cell)

    def decode_alignment(cell: Column, i: Column) -> Column:
        return struct(
            floor(cell / band_width).alias("edits"),
            (least(min_diagonal + i + template_length, size(words)) - 1).alias(
                "last_word"
            ),
            greatest(max_diagonal - cell % band_width, lit(0)).alias("first_word"),
        )

    steps = sequence(lit(0), 2 * (template_length - 1) + max_diagonal - min_diagonal)
    cells = aggregate(steps, sequence(band_width - 1, lit(0)), fill_antidiagonal)
    return sort_array(transform(cells, decode_alignment))


def _word_edit_distance(span_words: Column, template_words: Column) -> Column:
    """Compute word-level edit distance, encoding each word as one character for ``levenshtein``."""

    def to_hex_code_point(word: Column) -> Column:
        return lpad(
            F.hex(array_position(template_words, word) + _FIRST_SYMBOL_CODE_POINT),
            8,
            "0",
        )

    def encode_words(words: Column) -> Column:
        return decode(
            unhex(array_join(transform(words, to_hex_code_point), "")), "UTF-32"
        )

    return levenshtein(encode_words(span_words), encode_words(template_words))
