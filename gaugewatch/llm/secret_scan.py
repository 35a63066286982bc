"""Detect credentials in text without running Python on the executors.

A high-recall regex extracts candidates. A random forest trained on labeled findings then separates
real secrets from false positives such as checksums, identifiers, numbers and placeholders.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    size,
    split,
    substr,
    xxhash64,
)

from gaugewatch.frames import prevent_filter_pushdown
from gaugewatch.llm.corpus import (
    sample_by_hash,
    checkpoint_and_clean_shuffle,
    select_texts,
)
from gaugewatch.llm.sql_forest import Forest, fit_forest

_CONTEXT_CHARS = 48
# Candidates are at least six characters long, so this many cover the context on one side.
_CONTEXT_WORDS = math.ceil(_CONTEXT_CHARS / 6)
_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[=: "'])(?<=[=:] ?["']?)[^\s"',;=]{6,}+=*+(?![^\s"',;])"""
)
_LONG_TOKEN_WITH_DIGIT_PATTERN = (
    r"(?<![\w+/~.-])(?=[\w+/~.-]{12})[A-Za-z_+/~.-]*+\d[\w+/~.-]*+"
)
_CANDIDATE_PATTERN = (
    rf"(?<!\w)(?:{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_WITH_DIGIT_PATTERN})"
)

# Publicly documented prefixes of access keys and tokens.
_ISSUER_PREFIXES = (
    "AKIA ASIA AIza eyJ ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xox"
)
# Keywords that typically precede a credential or a benign value, respectively.
_SECRET_WORDS = "auth bearer credential key passphrase passwd password pwd secret token"
_BENIGN_WORDS = (
    "build checksum commit digest etag hash id md5 order revision sha uuid version"
)
_PLACEHOLDER_WORDS = (
    "changeme dummy example fake placeholder redacted sample test todo xxxx your"
)
# Words that are common in identifiers and file names.
_DICTIONARY_WORDS = """
    access account admin api app backup buffer client config data default env file final get handler
    here host http image index input key lib local login main manager name output password path
    release report request secret server service set string system token true user util value
"""
# Path substrings that indicate example files or live configuration, respectively.
_EXAMPLE_PATH_WORDS = "doc example fixture mock readme sample spec test tutorial"
_CONFIG_PATH_WORDS = "conf credential deploy env prod secret setting"


def find_secret_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Extract assigned values and long tokens containing a digit, for labeling or classification.

    Returns ``doc_id``, ``start`` (zero-based character offset), the ``candidate``, the 48
    characters of context ``before`` and ``after`` it (including other candidates), and the ``path``
    read from ``path_col``.
    """
    texts = select_texts(
        docs, (col(path_col) if path_col else lit(None)).cast("string").alias("path")
    )
    texts = texts.withColumn(
        "found", regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    )
    texts = prevent_filter_pushdown(texts, "found").where(size("found") > 0)
    texts = prevent_filter_pushdown(
        texts.withColumn("gaps", split("text", _CANDIDATE_PATTERN)), "gaps"
    )
    context_chars = lit(_CONTEXT_CHARS)
    adjacent_gaps = [F.slice("gaps", start, size("found")) for start in (1, 2)]
    segments = arrays_zip(
        adjacent_gaps[0].alias("before"), "found", adjacent_gaps[1].alias("after")
    )
    segments = texts.select(
        "doc_id", "path", posexplode(segments).alias("place", "piece")
    ).select(
        "doc_id",
        "path",
        "place",
        col("piece.found").alias("found"),
        (F.length("piece.before") + F.length("piece.found")).alias("advance"),
        right("piece.before", context_chars).alias("before"),
        left("piece.after", context_chars).alias("after"),
    )
    doc_window = Window.partitionBy("doc_id", "path").orderBy("place")
    end_offset = F.sum("advance").over(doc_window)

    # Build the context from adjacent segments, since substring would rescan the text from the start.
    def concat_segments(segment: Column, start: int, end: int) -> Column:
        return array_join(
            collect_list(segment).over(doc_window.rowsBetween(start, end)), ""
        )

    preceding = concat_segments(
        right(concat("before", "found"), context_chars), -_CONTEXT_WORDS, -1
    )
    following = concat_segments(
        left(concat("found", "after"), context_chars), 1, _CONTEXT_WORDS
    )
    trailing_dots = substr("found", F.length("candidate") + 1)
    return (
        segments.repartition("doc_id")
        .distinct()
        .withColumns(
            {
                "start": end_offset - F.length("found"),
                "earlier": preceding,
                "later": following,
            }
        )
        .withColumn("candidate", rtrim("found", lit(".")))
        .withColumn("before", right(concat("earlier", "before"), context_chars))
        .withColumn(
            "after", left(concat(trailing_dots, "after", "later"), context_chars)
        )
        .select("doc_id", "start", "candidate", "before", "after", "path")
    )


def train_secret_filter(
    findings: DataFrame,
    sample_rows: int = 20_000,
    n_trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> Forest | None:
    """Train a random forest on a hash-based sample of at most ``sample_rows`` findings.

    ``findings`` are candidates with a boolean ``is_secret`` label. Unlabeled rows are ignored, and
    other nulls are treated as empty strings. Returns None unless the sample contains both classes.
    """
    labeled = findings.where(col("is_secret").isNotNull())
    sample = labeled.select("candidate", "before", "after", "path", "is_secret")
    sample = sample_by_hash(sample, sample_rows, xxhash64(lit(seed), *sample.columns))
    label = col("is_secret").cast("double").alias("label")
    examples = checkpoint_and_clean_shuffle(
        sample.select(_build_feature_vector().alias("features"), label)
    )
    if examples.select("label").distinct().count() < 2:
        return None
    return fit_forest(examples, n_trees, depth, seed)


def scan_secrets(
    docs: DataFrame,
    forest: Forest | None,
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``secret`` and ``score`` for candidates that meet the threshold.

    If ``forest`` is None, every candidate scores 1. Null and empty texts produce no findings, and a
    null path is treated as empty. Runtime is linear in text length. Findings from duplicate input
    rows are deduplicated.
    """
    candidates = find_secret_candidates(docs, path_col)
    score = lit(1.0)
    if forest is not None:
        candidates = prevent_filter_pushdown(
            candidates.withColumn("features", _build_feature_vector()), "features"
        )
        score = forest.probability(col("features"))
    scored = candidates.select(
        "doc_id", "start", col("candidate").alias("secret"), score
    )
    scored = prevent_filter_pushdown(
        scored.toDF("doc_id", "start", "secret", "score"), "score"
    )
    return scored.where(col("score") >= threshold)


def _build_alternation_pattern(*word_lists: str) -> str:
    words = sorted(" ".join(word_lists).split(), key=len, reverse=True)
    return f"(?:{'|'.join(words)})"


def _build_feature_vector() -> Column:
    """Build features from length, character transitions, dictionary coverage, context and path."""
    candidate = coalesce("candidate", lit(""))
    before, after, path = (
        lower(coalesce(name, lit(""))) for name in ("before", "after", "path")
    )
    length = greatest(F.length(candidate), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    def is_preceded_by(words: str) -> Column:
        return before.rlike(
            rf"(?:^|[\W_]|api){_build_alternation_pattern(words)}\d*(?: is)?\W*$"
        )

    unmatched_chars = regexp_replace(
        lower(candidate),
        _build_alternation_pattern(_DICTIONARY_WORDS, _PLACEHOLDER_WORDS),
        "",
    )
    features = [
        length,
        *(
            match_rate(char_class)
            for char_class in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]", "[g-zG-Z]")
        ),
        match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate(r"(.)(?=\1)"),
        1 - F.length(unmatched_chars) / length,
        candidate.rlike(f"^{_build_alternation_pattern(_ISSUER_PREFIXES)}"),
        is_preceded_by(_SECRET_WORDS),
        is_preceded_by(_BENIGN_WORDS),
        before.rlike(r"""[=:] ?["']?$"""),
        concat_ws(" ", before, after).rlike(
            rf"\b{_build_alternation_pattern(_PLACEHOLDER_WORDS)}\b"
        ),
        path.rlike(_build_alternation_pattern(_EXAMPLE_PATH_WORDS)),
        path.rlike(_build_alternation_pattern(_CONFIG_PATH_WORDS)),
    ]
    return array(*[feature.cast("double") for feature in features])
