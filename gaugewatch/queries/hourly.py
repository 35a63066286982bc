"""Queries that resample readings before running anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.functions.numbers import EPSILON
from gaugewatch.operators.resampling import (
    to_hourly_series,
    compute_noise_by_width,
    aggregate_hourly,
    with_hourly_zscore,
)
from gaugewatch.operators.rules import RULE_FLAGS, with_rule_votes
from gaugewatch.plans.studies import compare_raw_with_hourly
from gaugewatch.queries.inputs import load_temperatures
from gaugewatch.runtime import get_job_folder
from gaugewatch.settings import RuleSettings


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count and mean temperature per station and non-empty UTC hour."""
    return aggregate_hourly(load_temperatures(spark, data_dir).rows)


def hourly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hourly mean's z-score over the station's last six non-empty hours."""
    scored = with_hourly_zscore(to_hourly_series(hourly_means(spark, data_dir)))
    return scored.keep("mean_temperature", "z", "hourly_anom", "sensitive_anom").rows


def hourly_rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four rules to hourly means instead of raw readings, and count their votes."""
    hourly_series = to_hourly_series(hourly_means(spark, data_dir))
    scored = with_rule_votes(
        hourly_series, "mean_temperature", RuleSettings(jump_margin=EPSILON)
    )
    return scored.keep("mean_temperature", *RULE_FLAGS, "votes").rows


def noise_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's standard deviation and median step at each resampling interval."""
    profiles = compute_noise_by_width(load_temperatures(spark, data_dir))
    return profiles.select(
        "station_id", "width_minutes", "n_points", "std", "median_step"
    )


def raw_vs_hourly_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's standard deviation and median step for raw readings and hourly means."""
    return compare_raw_with_hourly(
        load_temperatures(spark, data_dir), get_job_folder(spark, "study")
    )
