"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, from_json, lit

from gaugewatch.runtime import checkpoint, session_setting

BROADCAST_MAX_RECORDS_KEY = "spark.gaugewatch.llm.broadcastRecords"
_DEFAULT_BROADCAST_MAX_RECORDS = 500_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_VECTOR_CHUNK_SIZE = 4096

Batches = Iterator[pa.RecordBatch]


def select_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, dropping null ids."""
    text_col = coalesce(col("text").cast("string"), lit(""))
    texts_df = docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_col.alias("text"), *extra_cols
    )
    return texts_df.where(col("doc_id").isNotNull())


def typed_literal(value: object, schema: str) -> Column:
    """Convert nested Python data to a single literal column with the given schema."""
    return from_json(lit(json.dumps(value)), schema)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and delete its upstream shuffle files to free disk space."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        return checkpoint(df)


def prepare_lookup_table(
    df: DataFrame, records_per_row: Column | None = None
) -> DataFrame:
    """Checkpoint a lookup table and broadcast it if possible, to avoid shuffling texts in a join.

    Size is measured in fixed-width records: one per row, or the sum of ``records_per_row`` if
    given. Above the broadcast limit, both sides of the join are shuffled.
    """
    df = checkpoint_and_clean_shuffle(df)
    n_records = (
        df.count()
        if records_per_row is None
        else df.agg(F.sum(records_per_row)).first()[0] or 0
    )
    broadcast_limit = int(
        df.sparkSession.conf.get(
            BROADCAST_MAX_RECORDS_KEY, str(_DEFAULT_BROADCAST_MAX_RECORDS)
        )
    )
    return broadcast(df) if n_records <= broadcast_limit else df


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``excluded_df``, preserving all columns."""
    valid_df = docs_df.where(col("doc_id").isNotNull())
    excluded_ids_df = prepare_lookup_table(excluded_df.select("doc_id"))
    return valid_df.join(
        excluded_ids_df, valid_df["doc_id"] == excluded_ids_df["doc_id"], "left_anti"
    )


def sample_by_hash(df: DataFrame, n_rows: int, hash_col: Column) -> DataFrame:
    """Return up to ``n_rows`` rows with the lowest 64-bit ``hash_col``, regardless of partitioning.

    A limit alone would send that many rows from every partition to one task, so rows with hashes
    well above the expected cutoff are filtered out first.
    """
    fraction = (1.1 * n_rows + 200) / max(df.count(), 1)
    return (
        df.where(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(n_rows)
    )


def sum_partition_vectors(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Compute one vector of length ``size`` per partition and return their element-wise sum.

    The vectors are split into chunks and summed across tasks, so only the total reaches the driver.
    """
    schema = "start long, values binary"

    def to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
        return pa.record_batch(
            {"start": pa.array(list(chunks), pa.int64()), "values": values}
        )

    def split_vector(batches: Batches) -> Batches:
        vector = compute_vector(batches).astype(np.float64)
        chunks = {
            offset: vector[offset : offset + _VECTOR_CHUNK_SIZE]
            for offset in range(0, size, _VECTOR_CHUNK_SIZE)
        }
        yield to_record_batch(
            {offset: chunk for offset, chunk in chunks.items() if chunk.any()}
        )

    def sum_chunks(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, values in zip(*batch.to_pydict().values()):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(values)
        yield to_record_batch(sums)

    total = np.zeros(size)
    chunk_sums_df = (
        df.mapInArrow(split_vector, schema)
        .repartition("start")
        .mapInArrow(sum_chunks, schema)
    )
    for offset, values in zip(*chunk_sums_df.toArrow().to_pydict().values()):
        total[offset : offset + _VECTOR_CHUNK_SIZE] = np.frombuffer(values)
    return total
