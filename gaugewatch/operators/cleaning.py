"""Clean raw readings into series: drop incomplete rows, then deduplicate by first arrival."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from gaugewatch.frames import prevent_filter_pushdown, union_by_name
from gaugewatch.functions.numbers import null_to_false, is_finite, nan_to_null
from gaugewatch.functions.times import parse_instant
from gaugewatch.schemas import ALL_MEASURES
from gaugewatch.series import Series

STATION_KEY = ("station_id",)
READING_KEY = ("station_id", "ts")

_INCOMPLETE_REASONS = ("no_station", "no_time", "no_temperature")
_DUPLICATE_REASONS = ("same_copy", "other_copy")


def is_usable() -> Column:
    """Return a predicate for rows with a station id, a timestamp and a finite temperature."""
    has_key = col("station_id").isNotNull() & col("ts").isNotNull()
    return has_key & is_finite(col("temperature"))


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every measure column, so that missing values are always null."""
    measures = [name for name in rows.columns if name in ALL_MEASURES]
    return rows.withColumns({name: nan_to_null(col(name)) for name in measures})


def usable(rows: DataFrame) -> DataFrame:
    """Drop incomplete rows and replace NaN measures with null. Implausible values are kept."""
    return replace_nan_with_null(rows.where(is_usable()))


def with_parsed_time(records: DataFrame) -> DataFrame:
    """Replace ``ts_text`` with the parsed timestamp ``ts``, which is null if parsing fails."""
    parsed = records.withColumn("ts", parse_instant(col("ts_text"))).drop("ts_text")
    return prevent_filter_pushdown(parsed, "ts")


def to_station_series(readings: DataFrame) -> Series:
    """Group readings into one series per station, dropping rows with a null station id."""
    return Series.of(readings.where(col("station_id").isNotNull()), STATION_KEY, "ts")


def clean_feed(
    feed: DataFrame, *extra_columns: str, arrival: Sequence[str] = ("reading_id",)
) -> Series:
    """Return a deduplicated series per station, with temperature and ``extra_columns``.

    The first row in ``arrival`` order is kept for each timestamp. Incomplete rows are dropped
    beforehand, so a later complete row takes precedence over an earlier incomplete one.
    """
    value_columns = dict.fromkeys(["temperature", *extra_columns])
    readings = feed.select(*dict.fromkeys([*READING_KEY, *value_columns, *arrival]))
    # Compute series sizes before filtering, so that sizing only scans the station column.
    return (
        to_station_series(readings)
        .map(usable)
        .first_copies(*arrival)
        .keep(*value_columns)
    )


def clean_each_batch(records: DataFrame) -> DataFrame:
    """Clean each fetched batch independently and number its readings in timestamp order."""
    batches = Series.of(
        usable(with_parsed_time(records)), ("batch_id", "station_id"), "ts"
    )
    return batches.first_copies("record_no").with_position().rows


def find_dropped_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops, each with the first ``reason`` that applies."""
    incomplete = feed.where(~null_to_false(is_usable())).withColumn(
        "reason",
        when(col("station_id").isNull(), "no_station")
        .when(col("ts").isNull(), "no_time")
        .otherwise("no_temperature"),
    )
    # Exact duplicates share a reading id. They are identical, so any unique tiebreaker works.
    arrival_order = struct("reading_id", monotonically_increasing_id())
    same_temperature = col("temperature") == col("kept")
    groups = Series.of(feed.where(is_usable()), READING_KEY, "reading_id")
    groups = groups.with_columns(arrival=arrival_order)
    if groups.long:
        # Checkpoint large groups: they are scanned twice and the tiebreaker is nondeterministic.
        groups = groups.short.union(groups.long.checkpointed())
    duplicates = (
        groups.with_summary(
            first=F.min("arrival"), kept=min_by("temperature", "arrival")
        )
        .rows.where(col("arrival") != col("first"))
        .withColumn(
            "reason", when(same_temperature, "same_copy").otherwise("other_copy")
        )
    )
    return union_by_name([incomplete, duplicates.select(*incomplete.columns)])


def compute_audit_counts(feed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count raw rows, dropped rows by reason, and kept rows per station id, including null."""

    def count_by_reason(reasons: Sequence[str]) -> list[Column]:
        return [
            count_if(col("reason") == reason).alias(f"n_{reason}") for reason in reasons
        ]

    audit_rows = union_by_name(
        [feed.select("station_id"), dropped.select("station_id", "reason")]
    )
    n_raw = count_if(col("reason").isNull())
    n_kept = n_raw - count("reason")
    return audit_rows.groupBy("station_id").agg(
        n_raw.alias("n_raw"),
        *count_by_reason(_INCOMPLETE_REASONS),
        n_kept.alias("n_kept"),
        *count_by_reason(_DUPLICATE_REASONS),
    )
