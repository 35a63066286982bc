"""Resample series into time buckets to reduce measurement noise, and measure the effect.

A resampled series has one row per bucket regardless of the sensor's sampling rate. Its length
is bounded by the time range, so it never needs to be split.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, stddev_samp

from gaugewatch.frames import alias_columns
from gaugewatch.functions.numbers import abs_exceeds
from gaugewatch.functions.times import HOUR, floor_time, to_micros
from gaugewatch.operators.cleaning import STATION_KEY
from gaugewatch.operators.rolling import with_rolling_zscore, with_steps
from gaugewatch.series import Quantiles, Series
from gaugewatch.settings import RuleSettings

HOUR_KEY = ("station_id", "hour_start")
HOURLY_RULES = RuleSettings(roll_window=6)
# A six-value window cannot reach |z| = 3, so hourly scores also get a lower, reachable threshold.
SENSITIVE_K = 1.8
WIDTHS_IN_MINUTES = (30, 60, 180, 360, 1440)


def aggregate_hourly(readings: DataFrame, **also: Column) -> DataFrame:
    """Aggregate readings per station and non-empty UTC hour.

    Computes ``n_readings``, ``mean_temperature`` and any extra aggregates in ``also``.
    """
    return readings.groupBy(
        *STATION_KEY, floor_time("ts", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_readings"),
        avg("temperature").alias("mean_temperature"),
        *alias_columns(also),
    )


def merge_hourly_aggregates(partials_df: DataFrame, **also: Column) -> DataFrame:
    """Merge partial :func:`aggregate_hourly` results computed over disjoint sets of readings."""
    count = F.sum("n_readings")
    weighted_mean = F.sum(col("mean_temperature") * col("n_readings")) / count
    aggregates = {"n_readings": count, "mean_temperature": weighted_mean, **also}
    return partials_df.groupBy(*HOUR_KEY).agg(*alias_columns(aggregates))


def to_hourly_series(hourly_df: DataFrame) -> Series:
    """Convert hourly rows to one series per station."""
    return Series.bounded(hourly_df, STATION_KEY, "hour_start")


def with_hourly_zscore(
    hourly_series: Series, settings: RuleSettings = HOURLY_RULES
) -> Series:
    """Add ``z`` over the latest non-empty hours, plus ``hourly_anom`` and ``sensitive_anom``."""
    return with_rolling_zscore(
        hourly_series, "mean_temperature", settings
    ).with_columns(
        z=col("roll_z"),
        hourly_anom=col("rollz_anom"),
        sensitive_anom=abs_exceeds(col("roll_z"), SENSITIVE_K),
    )


def noise_aggregates(value: str) -> tuple[Quantiles, dict[str, Column]]:
    """Return the ``median_step``, ``n_points`` and ``std`` aggregates. Requires ``rate``."""
    aggregates = {"n_points": F.count("*"), "std": stddev_samp(value)}
    return Quantiles(F.abs("rate"), median_step=0.5), aggregates


def compute_noise_profile(
    series: Series, value: str = "temperature", **also: Column
) -> DataFrame:
    """Return one row per series with its noise statistics and any extra aggregates in ``also``."""
    median_step, aggregates = noise_aggregates(value)
    return with_steps(series, value).summary(median_step, **aggregates, **also)


def compute_noise_by_width(
    series: Series, widths: Sequence[int] = WIDTHS_IN_MINUTES
) -> DataFrame:
    """Return the noise profile for each bucket width in minutes; width 0 is the raw series.

    Readings are pre-aggregated once, into buckets sized to the widths' greatest common divisor.
    """
    base_bucket = floor_time(series.order, timedelta(minutes=math.gcd(*widths)))
    width_micros = col("width_minutes").cast("long") * to_micros(timedelta(minutes=1))
    means_df = (
        series.rows.groupBy(*series.keys, base_bucket.alias("start"))
        .agg(F.sum("temperature").alias("total"), F.count("*").alias("n"))
        .withColumn("width_minutes", explode(lit(list(widths))))
        .groupBy(
            *series.keys,
            "width_minutes",
            floor_time("start", width_micros).alias("start"),
        )
        .agg((F.sum("total") / F.sum("n")).alias("temperature"))
    )
    profiles_df = compute_noise_profile(
        Series.bounded(means_df, (*series.keys, "width_minutes"), "start")
    )
    return (
        compute_noise_profile(series)
        .withColumn("width_minutes", lit(0))
        .unionByName(profiles_df)
    )
