"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The edge count never
grows, and neighbours are only aggregated to their minimum, so no task collects a whole component.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from gaugewatch.llm.corpus import checkpoint_and_clean_shuffle


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node it is connected to.
    ``edges_df`` has two endpoint columns. The smallest node of each component is omitted.
    """
    endpoint_cols = edges_df.columns
    directed_edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("lower")
    )
    while True:
        directed_edges_df = checkpoint_and_clean_shuffle(
            directed_edges_df.where("node != lower").distinct()
        )
        multi_parent_obs = Observation()
        rewired_edges_obs = Observation()
        min_neighbours_df = directed_edges_df.groupBy("node").agg(
            F.min("lower").alias("lowest"), count("*").alias("n")
        )
        min_neighbours_df = checkpoint_and_clean_shuffle(
            min_neighbours_df.observe(
                multi_parent_obs, count_if(col("n") > 1).alias("n")
            ).drop("n")
        )
        large_star_df = directed_edges_df.join(
            min_neighbours_df.withColumnRenamed("node", "lower"), "lower", "left"
        )
        large_star_df = large_star_df.observe(
            rewired_edges_obs, count("lowest").alias("n")
        )
        large_star_df = checkpoint_and_clean_shuffle(
            large_star_df.select("node", coalesce("lowest", "lower").alias("lower"))
        )
        if not multi_parent_obs.get.get("n") and not rewired_edges_obs.get.get("n"):
            return large_star_df.withColumnRenamed("lower", "component")
        centres_df = large_star_df.groupBy("node").agg(F.min("lower").alias("centre"))
        neighbour_edges_df = large_star_df.join(centres_df, "node").select(
            "lower", "centre"
        )
        directed_edges_df = centres_df.union(neighbour_edges_df).toDF("node", "lower")
