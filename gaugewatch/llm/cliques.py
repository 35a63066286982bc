"""Find cliques in large groups of near-duplicates without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of
a common centre are near-duplicates of each other. Each set only needs comparing with the centre.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, every, size, xxhash64

from gaugewatch.llm.arrays import to_list_array
from gaugewatch.llm.corpus import Batches, prepare_lookup_table
from gaugewatch.llm.count_rtree import meets_jaccard_threshold
from gaugewatch.llm.words import build_shingle_sets, iter_text_batches


def find_cliques(
    texts_df: DataFrame, groups_df: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return ``doc_id`` and an odd-valued ``clique`` id for documents close to their group centre.

    ``groups_df`` has ``doc_id``, the group key ``home``, and a ``votes`` flag that marks a bounded
    sample of each group. The centre is the set of shingles found in most of the sampled texts. A
    poor centre leaves more documents unassigned but never creates a false edge. Groups with the
    same centre form one clique.
    """

    def compute_centres(batches: Batches) -> Batches:
        for batch in batches:
            centres = [
                _get_majority_shingles(sample.values, shingle_size)
                for sample in batch["texts"]
            ]
            yield pa.record_batch(
                {"home": batch["home"], "centre": to_list_array(centres)}
            )

    def compare_to_centres(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = (
                shingles
                for _, texts in iter_text_batches([batch])
                for shingles in build_shingle_sets(texts, shingle_size)
            )
            centres = (centre.values.to_numpy() for centre in batch["centre"])
            is_close = [
                _is_within_half_distance(shingles, centre, threshold_pct)
                for shingles, centre in zip(shingle_sets, centres)
            ]
            yield batch.select(["doc_id", "clique"]).append_column(
                "close", pa.array(is_close)
            )

    group_texts_df = texts_df.join(prepare_lookup_table(groups_df), "doc_id")
    samples_df = (
        group_texts_df.where("votes")
        .groupBy("home")
        .agg(collect_set("text").alias("texts"))
    )
    centres_df = samples_df.mapInArrow(compute_centres, "home long, centre array<long>")
    centres_df = centres_df.withColumn("clique", xxhash64("centre").bitwiseOR(1))
    return (
        group_texts_df.join(prepare_lookup_table(centres_df, size("centre")), "home")
        .mapInArrow(compare_to_centres, "doc_id long, clique long, close boolean")
        .groupBy("doc_id", "clique")
        .agg(every("close").alias("close"))
        .where("close")
        .drop("close")
    )


def build_clique_edges(members_df: DataFrame) -> DataFrame:
    """Return an edge from each member (``node``) to the smallest id in its clique (``root``).

    ``members_df`` has ``doc_id``, ``clique`` and ``copies``, the number of documents the member
    represents. The output column ``links`` counts the documents the other members represent.
    """
    clique_stats_df = members_df.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("size")
    )
    return members_df.join(prepare_lookup_table(clique_stats_df), "clique").select(
        col("doc_id").alias("node"),
        "root",
        (col("size") - col("copies")).alias("links"),
    )


def _get_majority_shingles(texts: pa.Array, shingle_size: int) -> np.ndarray:
    shingle_sets = build_shingle_sets(
        texts.cast(pa.large_binary()).to_pylist(), shingle_size
    )
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return shingles[2 * counts > len(shingle_sets)]


def _is_within_half_distance(
    shingles: np.ndarray, centre: np.ndarray, threshold_pct: int
) -> bool:
    overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
    return meets_jaccard_threshold(
        overlap, len(shingles) + len(centre), (100 + threshold_pct) / 2
    )
