"""Predefined corpus queries. Each takes a SparkSession and the directory of the Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from gaugewatch.llm import bpe
from gaugewatch.llm.corpus import checkpoint_and_clean_shuffle, select_texts
from gaugewatch.llm.decontamination import find_benchmark_items
from gaugewatch.llm.exact_dedup import find_exact_duplicates
from gaugewatch.llm.jaccard_join import join_similar_texts
from gaugewatch.llm.license_scan import scan_licenses
from gaugewatch.llm.lm_scoring import score_documents, train_language_model
from gaugewatch.llm.quality import classify_quality, train_quality_classifier
from gaugewatch.llm.suffix_dedup import remove_repeated_passages
from gaugewatch.llm.warc import read_archives, write_archives
from gaugewatch.llm.warc_records import PAGE_ID_FIELD
from gaugewatch.runtime import new_run_folder


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level BPE file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating 50-byte substrings across the corpus."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir)
    return score_documents(docs, train_language_model(docs))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer_path = get_default_tokenizer_path()
    return bpe.encode(read_corpus_table(spark, data_dir), tokenizer_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        bpe.ids_sha256("ids").alias("ids_sha256"),
        sha2(bpe.decode(spark, "ids", tokenizer_path), 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back.

    Revisit records report the payload size and digest of the response they refer to.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    fields = col("fields")
    records = read_archives(
        write_archives(pages, new_run_folder(spark, "archives"))
    ).select(
        fields[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        fields["warc-type"].alias("record_type"),
        coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response_record"
        ),
        octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
    )
    records = checkpoint_and_clean_shuffle(records)
    responses = records.where("record_type = 'response'").drop("record_type").distinct()
    responses = checkpoint_and_clean_shuffle(
        responses.withColumnRenamed("page_id", "response_id")
    )
    return (
        records.select("page_id", "record_type", "response_record")
        .join(responses, "response_record", "left")
        .withColumn(
            "refers_to", when(col("record_type") == "revisit", col("response_id"))
        )
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of links.

    Two documents are linked if their four-word shingles have at least 85% Jaccard similarity.
    """
    return join_similar_texts(read_corpus_table(spark, data_dir), width=4, percent=85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and abuse probabilities and whether to keep it."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return classify_quality(docs, train_quality_classifier(docs, labels))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, from exact phrases only and including notices."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    exact_matches = F.filter("matches", lambda match: match["exact"])
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches["first_word"]).alias("first_word"),
        array_max(exact_matches["first_word"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and max containment."""
    docs = read_corpus_table(spark, data_dir)
    matches = find_benchmark_items(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("items"),
        F.max("containment").alias("most"),
    )
    return (
        select_texts(docs)
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("items").isNotNull().alias("contaminated"),
            coalesce("most", lit(0.0)).alias("containment"),
            concat_ws(",", col("items").cast("array<string>")).alias("item_ids"),
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))
