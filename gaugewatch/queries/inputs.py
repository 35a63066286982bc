"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.operators.cleaning import clean_feed, usable
from gaugewatch.operators.merging import parse_batch_readings
from gaugewatch.operators.quality import with_validity
from gaugewatch.operators.spikes import clean_and_inject_spikes
from gaugewatch.plans.models import load_models, train_and_save_models
from gaugewatch.runtime import get_job_folder
from gaugewatch.series import Series
from gaugewatch.sources.history import History
from gaugewatch.sources.tables import read_table


def load_temperatures(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> Series:
    """Load the cleaned feed as a temperature series per station, including ``extra_columns``."""
    return clean_feed(read_table(spark, data_dir, "readings"), *extra_columns)


def load_validated_temperatures(spark: SparkSession, data_dir: str) -> Series:
    """Load the cleaned feed with an ``is_valid`` column."""
    return clean_feed(
        with_validity(read_table(spark, data_dir, "readings")), "is_valid"
    )


def load_spiked_temperatures(spark: SparkSession, data_dir: str) -> Series:
    """Load the cleaned feed with labeled spikes injected from the saved spike plan."""
    feed, plan = (
        read_table(spark, data_dir, name) for name in ("readings", "spike_plan")
    )
    return clean_and_inject_spikes(feed, plan)


def load_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable rows of the stored history."""
    return usable(read_table(spark, data_dir, "stored_history"))


def load_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable records of the fetched batches."""
    return parse_batch_readings(read_table(spark, data_dir, "batch_records"))


def train_and_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train Isolation Forest models on the stored history, save them, and load them back."""
    folder = get_job_folder(spark, "models")
    train_and_save_models(read_table(spark, data_dir, "stored_history"), folder)
    return load_models(spark, folder)


def create_working_history(spark: SparkSession, data_dir: str, folder: str) -> History:
    """Create a history table under ``folder``, seeded with the stored history."""
    stored = read_table(spark, data_dir, "stored_history")
    return History(spark, f"{folder}/history").start_from(stored)
