"""Filter, deduplicate, decontaminate and tokenize raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last filter rows and preserve the input schema. The first stage drops null ids and blank texts,
and the second drops duplicate rows. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from gaugewatch.llm import bpe
from gaugewatch.llm.corpus import exclude_documents
from gaugewatch.llm.decontamination import find_benchmark_items
from gaugewatch.llm.exact_dedup import drop_exact_duplicates
from gaugewatch.llm.jaccard_join import join_similar_texts
from gaugewatch.llm.quality import classify_quality, train_quality_classifier
from gaugewatch.llm.queries import get_default_tokenizer_path, read_corpus_table
from gaugewatch.runtime import (
    OUTPUT_CONF_KEY,
    checkpoint_scope,
    get_job_folder,
    session_builder,
)
from gaugewatch.sources.tables import write_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the documents and drop those it rejects."""
    models = train_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, classify_quality(docs, models).where("not keep"))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    components_df = join_similar_texts(docs, width=5, percent=80)
    return exclude_documents(docs, components_df.where("doc_id != component_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        docs, find_benchmark_items(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` and token count for each document."""
    encoded_df = bpe.encode(docs, get_default_tokenizer_path())
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_distinct_texts),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage's output is written as Parquet (under ``spark.gaugewatch.output``, if set) and read
    back. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    output_dir = get_job_folder(spark, "corpus")
    for name, stage in STAGES:
        with checkpoint_scope():
            docs = write_result(stage(spark, docs, sf_dir), output_dir, name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="each stage writes <output>/corpus/<stage>"
    )
    options = parser.parse_args()
    builder = session_builder("corpus-pipeline").config(OUTPUT_CONF_KEY, options.output)
    run(builder.getOrCreate(), options.data)


if __name__ == "__main__":
    main()
