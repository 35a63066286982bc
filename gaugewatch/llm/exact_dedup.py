"""Exact deduplication by comparing each text's ordered list of chunk fingerprints (its recipe).

Texts are split with content-defined chunking. Chunks that share a fingerprint are compared byte for
byte, and hash collisions are resolved by assigning variant numbers. Only chunks that share a
fingerprint are shuffled, once per task that contains them.
"""

import hashlib
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    lower,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from gaugewatch.llm.arrays import sliding_uint64_view, to_list_array, sizes_to_offsets
from gaugewatch.llm.corpus import (
    Batches,
    prepare_lookup_table,
    checkpoint_and_clean_shuffle,
    select_texts,
    exclude_documents,
)
from gaugewatch.llm.words import WHITESPACE, iter_text_batches

_SHORTEST_CHUNK = 256
_MEAN_GAP = 1024
_LONGEST_CHUNK = 8192
_RECIPE_SCHEMA = (
    "doc_id long, n_code_points long, text_sha256 binary, recipe array<long>"
)

Fingerprint = Callable[[bytes], int]


def split_content_defined_chunks(texts: Sequence[bytes]) -> list[list[bytes]]:
    """Split each text where an 8-byte rolling hash is below a cutoff, within chunk size limits.

    An edit changes only the chunks around it.
    """
    rolling_hashes = sliding_uint64_view(b"".join([*texts, bytes(7)])) * np.uint64(
        0x9E3779B97F4A7C15
    )
    candidates = np.flatnonzero(rolling_hashes < np.uint64((1 << 64) // _MEAN_GAP)) + 8
    chunked_texts = []
    for text, offset in zip(
        texts, sizes_to_offsets([len(text) for text in texts]).tolist()
    ):
        boundaries = [0]
        while boundaries[-1] < len(text):
            next_idx = candidates.searchsorted(
                offset + boundaries[-1] + _SHORTEST_CHUNK
            )
            candidate = (
                int(candidates[next_idx]) - offset
                if next_idx < len(candidates)
                else len(text)
            )
            boundaries.append(
                min(candidate, boundaries[-1] + _LONGEST_CHUNK, len(text))
            )
        chunked_texts.append([text[start:end] for start, end in pairwise(boundaries)])
    return chunked_texts


def find_exact_duplicates(
    docs_df: DataFrame,
    ignored_chars: bytes = WHITESPACE,
    fingerprint: Fingerprint = xxhash.xxh3_64_intdigest,
) -> DataFrame:
    """Group texts that are identical after removing the ASCII characters in ``ignored_chars``.

    Each group keeps the text with the most code points, breaking ties by smallest id. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text
    for every row. Null, empty and blank texts form one group. Repeated rows each count towards the
    group size and get the same result. A long text needs one 8-byte fingerprint per roughly 1,300
    bytes. A weak 64-bit ``fingerprint`` slows the job down but does not change the result.
    """
    texts_df = select_texts(docs_df)

    def compute_recipes(batches: Batches) -> Batches:
        for doc_ids, raw_texts in iter_text_batches(batches):
            normalised_texts = [
                text.translate(None, ignored_chars) for text in raw_texts
            ]
            recipes = [
                np.fromiter(map(fingerprint, chunks), np.uint64).view(np.int64)
                for chunks in split_content_defined_chunks(normalised_texts)
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_code_points": [
                        len(text.decode(errors="replace")) for text in raw_texts
                    ],
                    "text_sha256": [
                        hashlib.sha256(text).digest() for text in normalised_texts
                    ],
                    "recipe": to_list_array(recipes),
                }
            )

    recipes_df = _with_collision_variants(
        checkpoint_and_clean_shuffle(
            texts_df.mapInArrow(compute_recipes, _RECIPE_SCHEMA)
        ),
        texts_df,
        ignored_chars,
    )
    dedup_keys = ["recipe", "variants"]
    canonical_id = F.min(struct(-col("n_code_points"), "doc_id"))["doc_id"]
    groups_df = recipes_df.groupBy(dedup_keys).agg(
        canonical_id.alias("keep_id"), count("*").alias("size")
    )
    duplicate_groups_df = checkpoint_and_clean_shuffle(groups_df.where(col("size") > 1))
    keep_id = coalesce("keep_id", "doc_id")
    return recipes_df.join(duplicate_groups_df, dedup_keys, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep one row per group found by :func:`find_exact_duplicates`, preserving all columns."""
    duplicates_df = checkpoint_and_clean_shuffle(
        find_exact_duplicates(docs_df).where("group_size > 1").select("doc_id", "kept")
    )
    repeated_ids_df = checkpoint_and_clean_shuffle(
        duplicates_df.where("kept").groupBy("doc_id").count().where("count > 1")
    )
    excluded_ids_df = (
        duplicates_df.where("not kept")
        .select("doc_id")
        .union(repeated_ids_df.select("doc_id"))
    )
    unique_df = exclude_documents(docs_df, excluded_ids_df)
    if repeated_ids_df.isEmpty():
        return unique_df
    lookup_df = prepare_lookup_table(repeated_ids_df.select("doc_id"))
    repeated_rows_df = docs_df.join(
        lookup_df, docs_df["doc_id"] == lookup_df["doc_id"], "left_semi"
    )
    return unique_df.union(repeated_rows_df.dropDuplicates(["doc_id"]))


def _with_collision_variants(
    recipes_df: DataFrame, texts_df: DataFrame, ignored_chars: bytes
) -> DataFrame:
    """Add a ``variants`` column that disambiguates fingerprint collisions.

    Distinct chunks with the same fingerprint are numbered in byte order. The column lists the
    position and variant number of each chunk in the recipe that is not the first variant.
    """
    chunk_refs_df = recipes_df.select(
        "doc_id", posexplode("recipe").alias("place", "fingerprint")
    )
    shared_fingerprints_df = checkpoint_and_clean_shuffle(
        chunk_refs_df.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    refs_to_verify_df = (
        chunk_refs_df.join(shared_fingerprints_df, "fingerprint")
        .groupBy("doc_id")
        .agg(collect_set(struct("place", "fingerprint")).alias("wanted"))
    )

    def extract_chunks_to_verify(batches: Batches) -> Batches:
        for batch in batches:
            refs_per_doc = iter(batch["wanted"])
            for doc_ids, raw_texts in iter_text_batches([batch]):
                normalised_texts = [
                    text.translate(None, ignored_chars) for text in raw_texts
                ]
                chunked_docs = zip(
                    doc_ids.tolist(),
                    split_content_defined_chunks(normalised_texts),
                    refs_per_doc,
                )
                rows = [
                    {"doc_id": doc_id, **chunk_ref, "chunk": chunks[chunk_ref["place"]]}
                    for doc_id, chunks, chunk_refs in chunked_docs
                    for chunk_ref in chunk_refs.as_py()
                    if chunk_ref["place"] < len(chunks)
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    chunks_df = texts_df.join(
        prepare_lookup_table(refs_to_verify_df, size("wanted")), "doc_id"
    ).mapInArrow(
        extract_chunks_to_verify,
        "doc_id long, place long, fingerprint long, chunk binary",
    )
    variant_number = row_number().over(
        Window.partitionBy("fingerprint").orderBy("chunk")
    )
    distinct_chunks_df = (
        chunks_df.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    collisions_df = checkpoint_and_clean_shuffle(
        distinct_chunks_df.where("variant > 1")
    )
    if collisions_df.isEmpty():
        return recipes_df.withColumn("variants", lit(""))
    variants_col = concat_ws(
        ",", sort_array(collect_set(concat_ws(":", "place", "variant")))
    )
    variants_by_doc = chunks_df.join(collisions_df, ["fingerprint", "chunk"]).groupBy(
        "doc_id"
    )
    variants_by_doc = checkpoint_and_clean_shuffle(
        variants_by_doc.agg(variants_col.alias("variants"))
    )
    return recipes_df.join(variants_by_doc, "doc_id", "left").fillna({"variants": ""})
