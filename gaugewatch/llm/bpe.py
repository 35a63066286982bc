"""Encode text to BPE token ids and decode ids to text, without a shuffle.

Tokenizers are byte-level ``tokenizers`` JSON files of two kinds: those that drop whitespace and use
an end-of-word suffix, and those that preserve whitespace so that decoding restores the text. The
``tokenizers`` library handles normalisation; merges are applied by
:class:`~gaugewatch.llm.bpe_trie.TrieEncoder`.
"""

import hashlib
import json
from array import array
from codecs import charmap_decode
from collections.abc import Iterator, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from gaugewatch.llm.arrays import sizes_to_offsets
from gaugewatch.llm.bpe_trie import TrieEncoder
from gaugewatch.llm.corpus import Batches, select_texts
from gaugewatch.llm.words import iter_text_batches

_TRIE_TEXT_BYTES = 16 << 20
_ROWS_PER_BATCH = 512
_PIECES_PER_BATCH = 256
_MAX_TOKENIZER_BYTES = 64 << 20

# Byte-level alphabet: visible Latin-1 bytes map to themselves, the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
_BYTE_SYMBOLS_WITH_LITERAL_SPACE = _BYTE_SYMBOLS.replace(_BYTE_SYMBOLS[ord(" ")], " ")

# Pre-tokenization regex for whitespace-preserving tokenizers. It is implicit in their JSON files.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and token ``ids``.

    No tokens are added, and no padding or truncation is applied. Special tokens in the text map to
    their ids. Null and empty texts yield no tokens, as do blank texts if the tokenizer drops
    whitespace. Runtime is linear in word length. Duplicate input rows yield duplicate output rows.
    """
    definition_broadcast = docs.sparkSession.sparkContext.broadcast(
        _read_tokenizer_definition(tokenizer_path)
    )

    def encode_batches(batches: Batches) -> Batches:
        encoder = None
        for doc_ids, texts in iter_text_batches(batches, _TRIE_TEXT_BYTES):
            encoder = encoder or _build_encoder(json.loads(definition_broadcast.value))
            offset = 0
            for ids in encoder.encode(texts):
                yield pa.record_batch(
                    {"doc_id": doc_ids[offset : offset + len(ids)], "ids": ids}
                )
                offset += len(ids)

    return select_texts(docs).mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(spark: SparkSession, ids: Column | str, tokenizer_path: str) -> Column:
    """Decode a list of token ids to text. Unknown ids are skipped, and null input returns null.

    Whitespace-preserving tokenizers restore the text, with U+FFFD for incomplete UTF-8 sequences.
    Tokenizers with an end-of-word suffix return their tokens joined by spaces.
    """
    definition = json.loads(_read_tokenizer_definition(tokenizer_path))
    preserves_whitespace = _preserves_whitespace(definition)
    to_bytes, separator = (
        (_symbols_to_bytes, b"") if preserves_whitespace else (str.encode, b" ")
    )
    id_to_bytes = {
        token_id: to_bytes(token)
        for token, token_id in definition["model"]["vocab"].items()
    }
    id_to_bytes |= {
        added["id"]: added["content"].encode() for added in definition["added_tokens"]
    }
    vocab_broadcast = spark.sparkContext.broadcast(
        (pa.array(list(id_to_bytes), pa.int32()), [*id_to_bytes.values()])
    )

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        vocab_ids = vocab_broadcast.value[0]
        vocab_bytes = pa.array(vocab_broadcast.value[1])
        decoded_batches = []
        for start in range(0, len(id_lists), _ROWS_PER_BATCH):
            batch = id_lists[start : start + _ROWS_PER_BATCH]
            vocab_indices = pc.index_in(batch.flatten(), vocab_ids)
            row_indices = (
                batch.value_parent_indices().filter(vocab_indices.is_valid()).to_numpy()
            )
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            tokens = vocab_bytes.take(vocab_indices.drop_null())
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens, mask=batch.is_null()
            )
            joined = pc.binary_join(token_lists, separator)
            decoded_batches.append(
                _repair_utf8(joined)
                if preserves_whitespace
                else joined.view(pa.string())
            )
        return pa.concat_arrays(decoded_batches)

    return decode_ids(ids)


def ids_sha256(ids: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of an id list serialised as little-endian int32 values."""

    @arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [hashlib.sha256(values[start:end]).hexdigest() for start, end in bounds]
        )

    return digest(ids)


def _symbols_to_bytes(symbols: str) -> bytes:
    return bytes(map(_BYTE_SYMBOLS.index, symbols))


def _words_to_symbols(words: Sequence[str], symbols: str) -> list[str]:
    """Map words to byte-level symbols in bulk, delimited by 0xFF, which never occurs in UTF-8."""
    joined = b"\xff".join(map(str.encode, words))
    return charmap_decode(joined, None, symbols)[0].split("\xff") if words else []


def _repair_utf8(texts: pa.Array) -> pa.Array:
    decoded = [text and text.decode(errors="replace") for text in texts.to_pylist()]
    return pa.array(decoded, pa.string())


def _read_tokenizer_definition(path: str) -> bytes:
    """Return the tokenizer file's contents after validating its size and tokenizer type."""
    if Path(path).stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer.")
    definition = json.loads(content := Path(path).read_bytes())
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "unk_token",
        "ignore_merges",
    )
    uses_word_suffix = model.get("end_of_word_suffix") and not definition["decoder"]
    if any(map(model.get, unsupported_options)) or not (
        uses_word_suffix or _preserves_whitespace(definition)
    ):
        raise ValueError(
            f"{path} is not a plain BPE tokenizer with word ends or white space."
        )
    if uses_word_suffix:
        _get_word_pattern(definition)
    return content


def _preserves_whitespace(definition: dict) -> bool:
    match definition:
        case {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            },
            "decoder": {"type": "ByteLevel"},
        }:
            return not definition["model"].get("end_of_word_suffix")
    return False


def _get_word_pattern(definition: dict) -> str:
    match definition["pre_tokenizer"]:
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(
        "The tokenizer must find its words by a pattern and spell them in bytes."
    )


def _build_encoder(definition: dict) -> "_SpacedEncoder | _WordEndEncoder":
    return (_SpacedEncoder if _preserves_whitespace(definition) else _WordEndEncoder)(
        definition
    )


class _BaseEncoder:
    """Base class that holds the special tokens, normaliser and trie for both tokenizer types."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._trie = TrieEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        special_tokens = {
            added["content"]: added["id"] for added in definition["added_tokens"]
        }
        self._fixed = {
            " ": [],
            **{content: [token_id] for content, token_id in special_tokens.items()},
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        special_alternation = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self._special_pattern = regex.compile(f"({special_alternation})")
        preprocessor_config = definition | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str

    def _encode_words(
        self, chunks: Sequence[pa.Array]
    ) -> tuple[pa.ListArray, pa.Array]:
        """Return token ids per distinct word and each word's index into them. Space has index 0."""
        words = pa.concat_arrays(
            [pa.array([], pa.string()), *chunks]
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        distinct_words = []
        ids = array("i")
        offsets = array("i", [0])
        regular_words = (
            word for word in words.dictionary.to_pylist() if word not in self._fixed
        )
        for word, token_ids in chain(
            self._fixed.items(), self._trie.encode(regular_words)
        ):
            distinct_words.append(word)
            ids.extend(token_ids)
            offsets.append(len(ids))
        ids_by_word = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
        return ids_by_word, pc.index_in(
            words.dictionary, pa.array(distinct_words)
        ).take(words.indices)


class _SpacedEncoder(_BaseEncoder):
    """Encoder for tokenizers that preserve whitespace as part of each word."""

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize text, using ``tokenizers`` for non-printables, where regex engines differ."""
        words = []
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                words.append(part)
            elif regex.sub("[\t\n\r]", "", part := self._normalise(part)).isprintable():
                words += _words_to_symbols(
                    regex.findall(_BYTE_LEVEL_WORD_PATTERN, part), _BYTE_SYMBOLS
                )
            else:
                words += [word for word, _ in self._split(part)]
        return words

    def encode(self, texts: Sequence[bytes]) -> Iterator[pa.ListArray]:
        """Yield token ids per text in batches, encoding each distinct word only once."""
        word_lists = (self._words(text.decode(errors="replace")) for text in texts)
        chunks = [pa.array(words, pa.string()) for words in word_lists]
        ids_by_word, word_indices = self._encode_words(chunks)
        text_offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
        for start in range(0, len(texts), _ROWS_PER_BATCH):
            offsets = text_offsets[start : start + _ROWS_PER_BATCH + 1]
            yield _gather_lists(
                ids_by_word,
                word_indices[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )


class _WordEndEncoder(_BaseEncoder):
    """Encoder for end-of-word-suffix tokenizers. Splits text into pieces on ASCII whitespace."""

    def __init__(self, definition: dict) -> None:
        super().__init__(definition)
        self._word_or_space = regex.compile(f" |{_get_word_pattern(definition)}")

    def _words(self, joined_pieces: str) -> list[str]:
        """Pre-tokenize space-joined pieces into byte-level words, special tokens and spaces.

        All pieces are normalised and split in one pass, unless they contain a special token or a
        non-printable character, which regex engines may classify differently.
        """
        normalised = self._normalise(joined_pieces)
        if (
            not self._special_pattern.search(joined_pieces)
            and joined_pieces.isprintable()
        ):
            if normalised.count(" ") == joined_pieces.count(" "):
                return _words_to_symbols(
                    self._word_or_space.findall(normalised),
                    _BYTE_SYMBOLS_WITH_LITERAL_SPACE,
                )
        words = []
        for part in self._special_pattern.split(joined_pieces):
            for piece in regex.split("( )", part):
                if piece in self._fixed:
                    words.append(piece)
                else:
                    words += [word for word, _ in self._split(self._normalise(piece))]
        return words

    def encode(self, texts: Sequence[bytes]) -> Iterator[pa.ListArray]:
        """Yield token ids per text in batches, encoding each distinct piece and word only once."""
        pieces = pc.unique(
            pa.chunked_array(
                batch.flatten().unique() for batch in _split_on_whitespace(texts)
            )
        )
        pieces = pieces.filter(pc.not_equal(pieces, ""))
        ids_by_piece = self._encode_pieces(pieces)
        for batch in _split_on_whitespace(texts):
            yield _gather_lists(
                ids_by_piece, pc.index_in(batch.flatten(), pieces), batch.offsets
            )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        chunks = []
        for start in range(0, len(pieces), _PIECES_PER_BATCH):
            joined_pieces = " ".join(
                [*pieces[start : start + _PIECES_PER_BATCH].to_pylist(), ""]
            )
            chunks.append(pa.array(self._words(joined_pieces), pa.string()))
        ids_by_word, word_indices = self._encode_words(chunks)
        space_positions = np.flatnonzero(word_indices.to_numpy() == 0)
        return _gather_lists(ids_by_word, word_indices, np.append(0, space_positions))


def _split_on_whitespace(texts: Sequence[bytes]) -> Iterator[pa.ListArray]:
    for batch in batched(texts, _ROWS_PER_BATCH):
        yield pc.ascii_split_whitespace(
            pa.array([text.decode(errors="replace") for text in batch])
        )
        # Arrow's allocator would otherwise retain freed hash tables for the worker's lifetime.
        pa.default_memory_pool().release_unused()


def _gather_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: pa.Array
) -> pa.ListArray:
    """Concatenate the lists at ``indices`` and regroup at ``offsets``. Null indices add nothing."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)
