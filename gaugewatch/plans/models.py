"""Train and save Isolation Forest models, and score new readings without retraining."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from gaugewatch import frames
from gaugewatch.operators.cleaning import (
    READING_KEY,
    STATION_KEY,
    to_station_series,
    usable,
)
from gaugewatch.operators.context import load_stored_context
from gaugewatch.operators.forest import (
    score_small_batch,
    score_with_models,
    train_forests,
)
from gaugewatch.operators.merging import BATCH_ARRIVAL_ORDER, merge_batches_into_series
from gaugewatch.operators.rolling import with_steps
from gaugewatch.runtime import checkpoint, checkpoint_with_count
from gaugewatch.settings import ForestSettings
from gaugewatch.sources.growing_table import GrowingTable
from gaugewatch.sources.selection import KeyFilter


def _table(spark: SparkSession, folder: str) -> GrowingTable:
    return GrowingTable(spark, f"{folder}/forest_models", STATION_KEY)


def train_and_save_models(
    history: DataFrame, folder: str, settings: ForestSettings = ForestSettings()
) -> None:
    """Fit a forest and score cutoff per station, and save them as the current models in ``folder``.

    Previous versions stay on disk, so jobs that already loaded them can keep using them.
    """
    series = to_station_series(history).map(usable).keep("temperature")
    models = train_forests(with_steps(series), settings=settings)
    _table(history.sparkSession, folder).replace_all(models)


def load_models(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest models that :func:`train_and_save_models` wrote to ``folder``."""
    return _table(spark, folder).read()


def score_readings(features: DataFrame, models: DataFrame) -> DataFrame:
    """Add Isolation Forest scores to readings with a ``rate``; null for stations without a model.

    A model is far larger than a reading, so small batches are broadcast to avoid shuffling the
    models. Only large batches are shuffled together with their stations' models.
    """
    features, n_rows = checkpoint_with_count(features)
    if n_rows <= frames.MOST_BROADCAST_ROWS:
        return score_small_batch(features, models, STATION_KEY, "ts")
    station_models = _filter_by_keys(models, features.select(*STATION_KEY).distinct())
    return score_with_models(to_station_series(features), station_models).rows


def score_batches(
    stored: DataFrame, batches: DataFrame, models: DataFrame
) -> DataFrame:
    """Score the new readings in ``batches``, computing their ``rate`` over the merged series."""
    batches = checkpoint(
        batches.select(*READING_KEY, "temperature", *BATCH_ARRIVAL_ORDER)
    )
    context = load_stored_context(
        batches, partial(_filter_by_keys, usable(stored)), 1, later=False
    )
    inserted = with_steps(merge_batches_into_series(context, batches)).where(
        col("batch_id").isNotNull()
    )
    features = inserted.keep("temperature", zeroifnull("rate").alias("rate"))
    return score_readings(features.rows, models)


def _filter_by_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    return KeyFilter(wanted, READING_KEY, "ts").of(rows)
