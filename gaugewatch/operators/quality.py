"""Data quality checks for validity, completeness and timeliness. They report issues without dropping readings."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_if, lit

from gaugewatch.frames import alias_columns
from gaugewatch.functions.numbers import null_to_false
from gaugewatch.functions.times import HOUR, to_micros, micros_between
from gaugewatch.series import Series, running_max, running_sum

# Physically plausible bounds (inclusive), in degrees Celsius, %, hPa and m/s.
PLAUSIBLE_RANGES = {
    "temperature": (-50.0, 60.0),
    "humidity": (0.0, 100.0),
    "pressure": (870.0, 1085.0),
    "wind_speed": (0.0, float("inf")),
}

EXPECTED_INTERVAL = timedelta(minutes=10)
MIN_STUCK_READINGS = 6


def build_range_checks() -> dict[str, Column]:
    """Build a ``<measure>_ok`` range check for each validated measure. Null values fail the check."""
    return {
        f"{name}_ok": null_to_false(col(name).between(low, high))
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    }


def is_valid() -> Column:
    """Return a predicate that is true when a reading passes every range check."""
    return reduce(operator.and_, build_range_checks().values())


def with_validity(df: DataFrame) -> DataFrame:
    """Add ``is_valid``. Applying this before cleaning keeps three measure columns out of the shuffle."""
    return df.withColumn("is_valid", is_valid())


def period_aggregates() -> dict[str, Column]:
    """Return aggregates for the first and last timestamp and the microseconds between them."""
    first_ts, last_ts = F.min("ts"), F.max("ts")
    return {
        "first_ts": first_ts,
        "last_ts": last_ts,
        "span_us": micros_between(first_ts, last_ts),
    }


def coverage_aggregates() -> dict[str, Column]:
    """Return aggregates for the total and invalid reading counts and the period covered."""
    return {
        "n_rows": count("*"),
        "n_invalid": count_if(~col("is_valid")),
        **period_aggregates(),
    }


def find_gaps(
    series: Series, expected_interval: timedelta = EXPECTED_INTERVAL
) -> DataFrame:
    """Find pairs of consecutive readings that are more than ``expected_interval`` apart."""
    interval_us = to_micros(expected_interval)
    gap_columns = {
        "gap_end": col(series.order),
        "gap_us": col("gap_us"),
        "n_missed": call_function("div", col("gap_us") - 1, lit(interval_us)),
    }
    return (
        series.with_trailing(
            2, lambda lookback: {"gap_start": lookback.previous(series.order)}
        )
        .rows.withColumn("gap_us", micros_between("gap_start", series.order))
        .where(col("gap_us") > interval_us)
        .select(*series.keys, "gap_start", *alias_columns(gap_columns))
    )


def find_stuck_runs(
    series: Series, value_col: str = "temperature", min_rows: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive readings with exactly the same value.

    The detectors miss a stuck sensor: its steps are zero, and its constant windows have no z-score.
    """
    has_changed = ~col(value_col).eqNullSafe(col("before"))
    return (
        series.with_trailing(
            2, lambda lookback: {"before": lookback.previous(value_col)}
        )
        .with_running(changes_so_far=running_sum(has_changed.cast("long")))
        .rows.groupBy(*series.keys, "changes_so_far")
        .agg(
            F.min(series.order).alias("start_ts"),
            F.max(series.order).alias("end_ts"),
            count("*").alias("n_rows"),
            F.min(value_col).alias(value_col),
        )
        .where(col("n_rows") >= min_rows)
        .drop("changes_so_far")
    )


def with_lateness(series_by_arrival: Series) -> Series:
    """Add ``late_us``, the lag of ``ts`` behind its running maximum. The series must be in arrival order."""
    return (
        series_by_arrival.with_running(newest=running_max("ts"))
        .with_columns(late_us=micros_between("ts", "newest"))
        .drop("newest")
    )


def compute_lateness_profile(
    series: Series, arrival_col: str = "reading_id"
) -> DataFrame:
    """Summarize, per series, how many readings arrived out of order and how late they were."""
    late_us = col("late_us")
    return with_lateness(series.ordered_by(arrival_col)).summary(
        n_rows=count("*"),
        n_late=count_if(late_us > 0),
        n_over_hour=count_if(late_us > to_micros(HOUR)),
        max_late_us=F.max(late_us),
    )
