"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ren tu sha vel or ni pe dú ßa".split()
_STOP_WORDS = "the of and to in is that with".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "spans span kept words recipe cell token count score matches ids path keep".split()
)

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "\x00\x00 \x00"]
EDGE_CASE_TEXTS += ["ÄÖÜ İı ΑΣ 漢字 🙂 é  ", "a" * 9000]


def generate_text(seed, n_words):
    """Generate sentences of random pseudo-words and stop words."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else pseudo_word
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ".", ","], [17, 2, 1])[0])
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, partitions=3):
    """Create a DataFrame of (id, text) pairs, with extra columns that collide with internal names."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        partitions
    )
    return docs_df.withColumns(
        {name: lit(None).cast("string") for name in _CONFLICTING_COLUMNS}
    )


def build_rows_with_edge_cases(texts):
    """Assign ids to the texts and edge cases, then add a duplicate first row and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-2))
    return [*rows, rows[0], (None, texts[0])]


def normalize_rows(rows):
    """Drop rows with a null id and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def collect_sorted_tuples(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))
