"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import random
import struct
from itertools import batched
from pathlib import Path

import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from gaugewatch.llm import bpe
from gaugewatch.llm.bpe_trie import TrieEncoder
from gaugewatch.llm.queries import get_default_tokenizer_path
from tests.llm.corpora import (
    documents,
    normalize_rows,
    generate_text,
    collect_sorted_tuples,
    build_rows_with_edge_cases,
)


def get_tokenizer_path(name):
    return str(Path(get_default_tokenizer_path()).with_name(name))


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return get_tokenizer_path(request.param)


def generate_edge_case_texts():
    rng = random.Random(0)
    unicode_chars = [
        chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000
    ]
    edge_case_fragments = [
        *"aabe'sStT .!1\n\x1c\x85\xa0́̈ ΣİẞK",
        "<|endoftext|>",
        "</w>",
    ]
    vocabulary = list(
        json.loads(Path(get_default_tokenizer_path()).read_bytes())["model"]["vocab"]
    )
    return [
        "It's <|startoftext|>they'll<|endoftext|><|ENDOFTEXT|> 2024, isn't it?!",
        generate_text(0, 40_000),
        "".join(rng.choices("etaoinshr", k=50_000)),
        *(
            fragment * repeats
            for fragment in ("a", "ha", "!", "🙂")
            for repeats in range(1, 20)
        ),
        *("".join(rng.choices(unicode_chars, k=200)) for _ in range(100)),
        *("".join(rng.choices(edge_case_fragments, k=60)) for _ in range(1500)),
        *("".join(rng.choices("ab's1.  \t\r\nÿĠ", k=40)) for _ in range(500)),
        *(
            "".join(rng.choices(vocabulary, k=20)).replace("</w>", "")
            for _ in range(300)
        ),
    ]


def test_encode_and_decode_match_reference_tokenizer(spark, path):
    rows = build_rows_with_edge_cases(generate_edge_case_texts())
    reference = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in sorted(normalize_rows(rows)):
        ids = reference.encode(text, add_special_tokens=False).ids
        digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        expected.append(
            (doc_id, ids, digest, reference.decode(ids, skip_special_tokens=False))
        )
    encoded_df = bpe.encode(documents(spark, rows), path)
    result_df = encoded_df.select(
        "*", bpe.ids_sha256("ids"), bpe.decode(spark, "ids", path)
    )
    assert collect_sorted_tuples(result_df) == expected


def test_whitespace_preserving_tokenizer_round_trips_text(spark):
    rows = build_rows_with_edge_cases(generate_edge_case_texts())
    path = get_tokenizer_path("byte_bpe_50k.json")
    encoded_df = bpe.encode(documents(spark, rows), path)
    decoded_df = encoded_df.select("doc_id", bpe.decode(spark, "ids", path))
    assert collect_sorted_tuples(decoded_df) == sorted(normalize_rows(rows))


def test_decoding_partial_utf8_sequences_matches_reference_tokenizer(spark):
    rng = random.Random(0)
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(n, rng.choices(range(300), k=n % 9)) for n in range(500)]
    ids_df = spark.createDataFrame([*rows, (500, None)], "n long, ids array<int>")
    expected = Tokenizer.from_file(path).decode_batch([ids for _, ids in rows])
    decoded_df = ids_df.select("n", bpe.decode(spark, "ids", path))
    assert collect_sorted_tuples(decoded_df) == list(enumerate([*expected, None]))


def test_printable_character_tokenization_matches_reference_tokenizer(spark, path):
    printable_chars = [chr(code) for code in range(0x32400) if chr(code).isprintable()]
    texts = [
        " ".join(f"a{c} {c}!" for c in batch)
        for batch in batched(printable_chars, 1000)
    ]
    reference = Tokenizer.from_file(path)
    expected = [(n, reference.encode(text).ids) for n, text in enumerate(texts)]
    assert (
        collect_sorted_tuples(bpe.encode(documents(spark, enumerate(texts)), path))
        == expected
    )


@pytest.mark.parametrize("seed", range(30))
def test_trie_encoder_matches_reference_on_random_merge_tables(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "a$", "b$"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice([token for token in tokens if "$" not in token]), rng.choice(
            tokens
        )
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    words = {"".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(500)}
    reference = BPE(vocabulary, merges, end_of_word_suffix="$")
    expected = {
        word: [token.id for token in reference.tokenize(word)] for word in words
    }
    assert dict(TrieEncoder(vocabulary, merges, "$").encode(words)) == expected


def test_decode_skips_unknown_ids_and_preserves_nulls(spark):
    rows = [([320, 10**6, None, -1, 321],), (None,), ([],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded_rows = (
        ids_df.coalesce(1)
        .select(bpe.decode(spark, "ids", get_default_tokenizer_path()))
        .collect()
    )
    assert [row[0] for row in decoded_rows] == ["a</w> b</w>", None, ""]


def test_encode_handles_empty_input_and_rejects_unsupported_tokenizers(spark, tmp_path):
    assert bpe.encode(documents(spark, []), get_default_tokenizer_path()).count() == 0
    Tokenizer(BPE()).save(str(tmp_path / "bare.json"))
    with pytest.raises(ValueError, match="word ends"):
        bpe.encode(documents(spark, []), tmp_path / "bare.json")
