"""Queries for the rule-based anomaly detectors, individually and as an ensemble."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugewatch.functions.numbers import is_finite
from gaugewatch.operators import estimates, rules
from gaugewatch.operators.cleaning import READING_KEY
from gaugewatch.operators.clipping import find_sigma_clipped_outliers
from gaugewatch.operators.quality import PLAUSIBLE_RANGES
from gaugewatch.operators.rolling import compute_time_window_scores, with_rolling_zscore
from gaugewatch.operators.rules import RULE_FLAGS
from gaugewatch.operators.variants import unpivot_measures, with_daily_pattern
from gaugewatch.plans.refresh import DailySketchTable
from gaugewatch.queries.inputs import load_temperatures
from gaugewatch.runtime import get_job_folder
from gaugewatch.series import Series
from gaugewatch.sources.tables import read_table

_READING_COLUMNS = (*READING_KEY, "temperature")


def global_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's z-score against its station's overall mean, flagging ``|z| > 3``."""
    scored = rules.with_global_zscore(load_temperatures(spark, data_dir))
    return scored.rows.select(*_READING_COLUMNS, "global_z", "globalz_anom")


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's z-score over its station's last 18 readings, flagging ``|z| > 3``."""
    scored = with_rolling_zscore(load_temperatures(spark, data_dir))
    return scored.rows.select(
        *_READING_COLUMNS, "roll_mean", "roll_std", "roll_z", "rollz_anom"
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings outside their station's IQR fences."""
    scored = rules.with_iqr_flags(load_temperatures(spark, data_dir))
    return scored.rows.where("iqr_anom").select(
        *_READING_COLUMNS, "fence_low", "fence_high"
    )


def jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change between consecutive readings, flagging each station's largest 1%."""
    scored = rules.with_jump_flags(load_temperatures(spark, data_dir))
    return scored.rows.select(*_READING_COLUMNS, "rate", "jump_threshold", "jump_anom")


def station_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's exact moments, quartiles, IQR fences and jump threshold."""
    return rules.thresholds(load_temperatures(spark, data_dir)).select(
        "station_id",
        "n_rows",
        col("mean").alias("mean_temperature"),
        col("std").alias("std_temperature"),
        "q1",
        "q3",
        "fence_low",
        "fence_high",
        "jump_threshold",
    )


def rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its four rule flags, vote count and confidence tier."""
    scored = rules.with_rule_votes(load_temperatures(spark, data_dir))
    return scored.rows.select(
        *_READING_COLUMNS, *RULE_FLAGS, "votes", "anomaly_any", "tier"
    )


def tuned_rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings flagged by the rules using each station's detector profile."""
    profiles = read_table(spark, data_dir, "detector_profiles")
    station_profiles = read_table(spark, data_dir, "station_settings").join(
        profiles, "profile_id"
    )
    scored = rules.with_tuned_rule_votes(
        load_temperatures(spark, data_dir), station_profiles
    )
    return scored.rows.where("anomaly_any").select(
        *_READING_COLUMNS, *RULE_FLAGS, "votes"
    )


def rolling_zscore_three_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's z-score over a trailing three-hour window instead of a fixed row count."""
    scored = compute_time_window_scores(
        load_temperatures(spark, data_dir), timedelta(hours=3)
    )
    return scored.select(*_READING_COLUMNS, "n_window", "roll_z", "rollz_anom")


def daily_pattern_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that deviate from their station's hour-of-day temperature baseline."""
    outliers = with_daily_pattern(load_temperatures(spark, data_dir)).rows.where(
        "pattern_anom"
    )
    return outliers.select(
        *_READING_COLUMNS, "hour_of_day", "n_peers", "expected", "pattern_z"
    )


def all_measures_rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling z-score outliers for temperature, humidity, pressure and wind speed."""
    measures = list(PLAUSIBLE_RANGES)
    series = unpivot_measures(load_temperatures(spark, data_dir, *measures), measures)
    return (
        with_rolling_zscore(series, "value")
        .where("rollz_anom")
        .keep("value", "roll_z")
        .rows
    )


def event_series_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events flagged by the rules, treating each event type as a separate series."""
    events = read_table(spark, data_dir, "events").dropna(subset=["event_type", "ts"])
    series = Series.of(events.where(is_finite(col("value"))), ["event_type"], "ts")
    scored = rules.with_rule_votes(
        series.first_copies("event_id", "value").keep("value"), "value"
    )
    return scored.where("anomaly_any").keep("value", *RULE_FLAGS, "votes").rows


def iterated_global_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings removed by sigma clipping, which repeats the global test to convergence."""
    outliers = find_sigma_clipped_outliers(load_temperatures(spark, data_dir))
    return outliers.select(*_READING_COLUMNS, col("pass_no").alias("round_no"), "z")


def approx_station_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's quartiles and 99th-percentile step in bounded memory."""
    thresholds = estimates.estimate_thresholds(load_temperatures(spark, data_dir))
    step_p99 = col("large_step").alias("step_p99")
    return thresholds.select("station_id", "n_rows", "q1", "q3", step_p99)


def approx_quantile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with IQR and jump flags based on approximate quantiles."""
    scored = estimates.with_estimated_flags(load_temperatures(spark, data_dir))
    step_p99 = col("large_step").alias("step_p99")
    return scored.rows.select(
        *_READING_COLUMNS, "rate", "q1", "q3", step_p99, "iqr_anom", "jump_anom"
    )


def approx_running_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's thresholds as of the end of each day, using only stored daily sketches."""
    sketches = DailySketchTable(spark, get_job_folder(spark, "sketches"))
    sketches.add_days(read_table(spark, data_dir, "readings"))
    return sketches.thresholds().withColumnRenamed("large_step", "step_p99")
