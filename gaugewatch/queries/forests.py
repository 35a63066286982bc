"""Queries for the Isolation Forest, standalone and as the fifth detector in the ensemble."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gaugewatch.operators.forest import ALL_FLAGS, with_all_votes, with_forest_flags
from gaugewatch.operators.rolling import with_steps
from gaugewatch.plans.models import score_batches
from gaugewatch.queries.inputs import (
    load_new_batches,
    load_stored_readings,
    load_temperatures,
    train_and_load_models,
)


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with its station's Isolation Forest, flagging the most anomalous 2%."""
    scored = with_forest_flags(with_steps(load_temperatures(spark, data_dir)))
    return scored.keep("temperature", "rate", "iso_score", "iso_anom").rows


def five_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its scores, all five detector flags and the vote count."""
    score_columns = [
        "temperature",
        "global_z",
        "roll_mean",
        "roll_std",
        "roll_z",
        "rate",
    ]
    scored = with_all_votes(load_temperatures(spark, data_dir))
    return scored.keep(*score_columns, *ALL_FLAGS, "votes", "anomaly_any").rows


def train_forest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest on each station's history, and return its size and 2% score cutoff."""
    n_nodes = length("features").alias("n_nodes")
    columns = ["station_id", "n_rows", "n_trees", n_nodes, "iso_cutoff"]
    return train_and_load_models(spark, data_dir).select(*columns)


def forest_score_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new readings in the batches using the saved models."""
    models = train_and_load_models(spark, data_dir)
    return score_batches(
        load_stored_readings(spark, data_dir), load_new_batches(spark, data_dir), models
    )
