"""Variants of the z-score detectors for other measures and for time-of-day seasonality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from gaugewatch.frames import explode_records
from gaugewatch.functions.numbers import abs_exceeds, is_finite, zscore
from gaugewatch.functions.times import utc_hour_of_day
from gaugewatch.series import Series

MIN_PEERS = 9


def unpivot_measures(series: Series, measures: Sequence[str]) -> Series:
    """Unpivot into one series of ``value`` per ``measure``, dropping null and non-finite values."""

    def unpivot(df: DataFrame) -> DataFrame:
        measure_values = explode_records(
            {"measure": name, "value": col(name)} for name in measures
        )
        return df.select(*series.keys, series.order, measure_values).where(
            is_finite(col("value"))
        )

    return series.regroup(unpivot, by=["measure"])


def with_daily_pattern(
    series: Series, value: str = "temperature", k: float = 3.0
) -> Series:
    """Score each reading against its peer group: readings in the same UTC hour of day, on any date.

    Adds ``hour_of_day``, ``n_peers``, the peer mean ``expected``, ``pattern_z`` and ``pattern_anom``.
    """
    hour = utc_hour_of_day(series.order)
    stddev = when(col("n_peers") >= MIN_PEERS, col("_deviation"))
    z = zscore(col(value), col("expected"), stddev)
    return (
        series.regroup(
            lambda df: df.withColumn("hour_of_day", hour), by=["hour_of_day"]
        )
        .with_summary(
            n_peers=count("*"), expected=avg(value), _deviation=stddev_samp(value)
        )
        .with_columns(pattern_z=z, pattern_anom=abs_exceeds(z, k))
        .drop("_deviation")
    )
