"""Trailing-window statistics: the step from the previous reading and the rolling z-score.

A window includes the reading being scored, so ``|z|`` cannot exceed ``(n - 1) / sqrt(n)`` in a
window of size ``n``: 4.007 for 18 readings and 2.04 for six.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    size,
    sqrt,
    stddev_samp,
    unix_micros,
    when,
    zeroifnull,
)

from gaugewatch.functions.numbers import abs_exceeds, zscore
from gaugewatch.functions.times import to_micros
from gaugewatch.series import Lookback, Series, running_sum
from gaugewatch.settings import RuleSettings


def min_periods(window: int | Column) -> Column:
    """Return the minimum number of readings a window needs: half its size, and at least three."""
    return greatest(lit(3), floor(lit(window) / 2))


def step_column(lookback: Lookback, value: str) -> dict[str, Column]:
    """Return ``rate``, the change since the previous reading, regardless of the time gap."""
    return {"rate": col(value) - lookback.previous(value)}


def rolling_columns(
    lookback: Lookback, value: str, window: int | Column
) -> dict[str, Column]:
    """Return ``roll_mean`` and ``roll_std`` of the last ``window`` readings, null during warm-up."""
    frame = lookback.last(window)
    row_count = lookback.rows_seen()
    has_min_periods = row_count >= min_periods(window)
    # Series values are never null. A non-nullable column lets Spark skip inner-loop null checks.
    non_null_value = coalesce(value, lit(float("nan")))
    mean = when(
        has_min_periods,
        F.sum(non_null_value).over(frame) / least(row_count, lit(window)),
    )
    stddev = when(has_min_periods, stddev_samp(non_null_value).over(frame))
    return {"roll_mean": mean, "roll_std": stddev}


def columns_from_window_values(window_values: Column, window: int) -> dict[str, Column]:
    """Return ``rate`` and the rolling columns from an array of window values, latest first."""
    count = size(window_values)
    latest = window_values[0]
    # Center the sums on the latest value so that a constant window gives exactly zero variance.
    total = aggregate(window_values, lit(0.0), lambda acc, x: acc + (x - latest))
    sum_squares = aggregate(
        window_values, lit(0.0), lambda acc, x: acc + (x - latest) ** 2
    )
    has_min_periods = count >= min_periods(window)
    return {
        "rate": latest - get(window_values, 1),
        "roll_mean": when(has_min_periods, latest + total / count),
        "roll_std": when(
            has_min_periods,
            sqrt(F.abs(sum_squares - total * total / count) / (count - 1)),
        ),
    }


def rolling_zscore_columns(value: str, k: float | Column) -> dict[str, Column]:
    """Return ``roll_z`` and its flag ``rollz_anom``, computed from the rolling columns."""
    z = zscore(col(value), col("roll_mean"), col("roll_std"))
    return {"roll_z": z, "rollz_anom": abs_exceeds(z, k)}


def with_steps(series: Series, value: str = "temperature") -> Series:
    """Add ``rate``, which is null for a series' first reading."""
    return series.with_trailing(2, lambda lookback: step_column(lookback, value))


def with_rolling_zscore(
    series: Series, value: str = "temperature", settings: RuleSettings = RuleSettings()
) -> Series:
    """Add ``roll_mean``, ``roll_std``, ``roll_z`` and ``rollz_anom``."""
    window = settings.roll_window
    with_stats = series.with_trailing(
        window, lambda lookback: rolling_columns(lookback, value, window)
    )
    return with_stats.with_columns(**rolling_zscore_columns(value, settings.roll_k))


def compute_time_window_scores(
    series: Series,
    span: timedelta,
    value: str = "temperature",
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Return the rows with ``n_window``, ``roll_z`` and ``rollz_anom`` over a trailing ``span``.

    A range frame would re-aggregate the whole window for every row, which is quadratic for a
    high-frequency sensor. Instead, time is bucketed into periods of length ``span``. Each window
    is then a prefix of the current period plus a suffix of the previous one, and both are running
    sums. The suffix is summed over copies of the readings shifted forward by one span (``_echo``).
    """
    span_micros = to_micros(span)

    def add_shifted_copies(df: DataFrame) -> DataFrame:
        is_shifted = col("_echo")
        ts_micros = unix_micros(series.order) + when(is_shifted, span_micros).otherwise(
            0
        )
        # A shifted copy sorts before a reading at the same timestamp, excluding it from that window.
        return df.withColumn("_echo", explode(lit([False, True]))).withColumns(
            {
                "_period": ts_micros - pmod(ts_micros, span_micros),
                "_at": ts_micros * 2 - is_shifted.cast("long"),
            }
        )

    # Center the sums on the period's first reading, which is in every window of the period.
    # This avoids catastrophic cancellation, and a constant window gives exactly zero variance.
    is_original = ~col("_echo")
    offset = col(value) - col("_anchor")
    terms = {"n": lit(1), "sum": offset, "squares": offset * offset}
    prefix_sums = {
        f"_own_{name}": running_sum(when(is_original, term))
        for name, term in terms.items()
    }
    suffix_sums = {
        f"_older_{name}": running_sum(when(~is_original, term))
        for name, term in terms.items()
    }
    n, total, sum_squares = (
        col(f"_own_{name}") + zeroifnull(f"_older_{name}") for name in terms
    )
    variance = when(
        n >= min_periods(settings.roll_window),
        (sum_squares - total * total / n) / (n - 1),
    )
    z = zscore(offset, total / n, sqrt(F.abs(variance)))
    return (
        series.regroup(add_shifted_copies, by=["_period"], order="_at")
        .with_summary(_anchor=min_by(value, when(is_original, col("_at"))))
        .with_running(**prefix_sums)
        .with_running(reverse=True, **suffix_sums)
        .rows.where(is_original)
        .withColumns(
            {"n_window": n, "roll_z": z, "rollz_anom": abs_exceeds(z, settings.roll_k)}
        )
        .drop("_echo", "_period", "_at", "_anchor", *prefix_sums, *suffix_sums)
    )
