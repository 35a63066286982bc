"""Incrementally refresh derived tables by recomputing only the rows affected by new readings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit

from gaugewatch.frames import deduplicate_keep_first, union_by_name
from gaugewatch.functions.numbers import null_to_false
from gaugewatch.functions.times import HOUR, floor_time, utc_day
from gaugewatch.operators.cleaning import (
    READING_KEY,
    STATION_KEY,
    to_station_series,
    usable,
)
from gaugewatch.operators.context import load_stored_context
from gaugewatch.operators.estimates import (
    build_daily_sketches,
    compute_running_estimates,
)
from gaugewatch.operators.merging import BATCH_ARRIVAL_ORDER
from gaugewatch.operators.resampling import HOUR_KEY, aggregate_hourly
from gaugewatch.operators.rolling import (
    rolling_columns,
    rolling_zscore_columns,
    with_rolling_zscore,
    with_steps,
)
from gaugewatch.runtime import checkpoint
from gaugewatch.series import Lookback, Series
from gaugewatch.settings import RuleSettings
from gaugewatch.sources.growing_table import GrowingTable
from gaugewatch.sources.history import History
from gaugewatch.sources.selection import KeyFilter

_BATCH_COLUMNS = (*READING_KEY, "temperature", *BATCH_ARRIVAL_ORDER)
_STATION_DAY_KEY = (*STATION_KEY, "day")


class HourlyMeansTable:
    """A persisted table of hourly means; ``n_added`` counts the readings inserted by batches."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.table = GrowingTable(spark, uri, HOUR_KEY, time="hour_start")

    def build(self, stored: DataFrame) -> None:
        """Initialize the table from the resampled history, unless it already exists."""
        self.table.append(
            aggregate_hourly(usable(stored), n_added=lit(0).cast("long")), number=0
        )

    def refresh(self, history: DataFrame, batches: DataFrame) -> DataFrame:
        """Upsert and return the hours that gain readings from ``batches``.

        Those hours are recomputed from their readings rather than incremented, so the refresh is
        idempotent. ``history`` may be read before or after merging these batches, but must
        include all earlier batches, with their ``batch_id``.
        """
        hour = floor_time("ts", HOUR).alias("hour_start")
        batches = checkpoint(batches.select(*_BATCH_COLUMNS))
        days = batches.select(*STATION_KEY, utc_day("ts").alias("day"))
        pruned_history = KeyFilter(days, READING_KEY, "ts").of(usable(history))
        affected_hours = batches.select("station_id", hour).distinct()
        stored = (
            Series.of(pruned_history.select("*", hour), HOUR_KEY, "ts")
            .join(affected_hours, "left_semi")
            .rows
        )
        # Stored rows have a null ``offered``, so they sort first regardless of their original batch.
        combined = union_by_name([stored, batches.withColumn("offered", lit(True))])
        deduplicated = deduplicate_keep_first(
            combined, READING_KEY, "offered", *BATCH_ARRIVAL_ORDER
        )
        hourly = aggregate_hourly(deduplicated, n_added=count("batch_id"))
        return self.table.upsert(hourly.where(col("n_added") > 0))


class RollingScoresTable:
    """A persisted table of readings and rolling z-scores that needs no separate history table."""

    _COLUMNS = (*READING_KEY, "temperature", "inserted", "roll_z", "rollz_anom")

    def __init__(
        self, spark: SparkSession, uri: str, rules: RuleSettings = RuleSettings()
    ) -> None:
        self.table = GrowingTable(spark, uri, READING_KEY, time="ts")
        self.rules = rules

    def build(self, stored: DataFrame) -> None:
        """Initialize the table from the scored history, unless it already exists."""
        series = to_station_series(usable(stored)).keep(
            "temperature", lit(False).alias("inserted")
        )
        scored = with_rolling_zscore(series, settings=self.rules).rows
        self.table.append(scored.select(*self._COLUMNS), number=0)

    def refresh(self, batches: DataFrame) -> DataFrame:
        """Upsert and return the new readings and the rows whose rolling window now includes one.

        Only stations in ``batches`` are rescored, each over its own time range padded by one window
        on either side. The upsert is a single commit, so repeating a refresh inserts nothing.
        """
        window_size = self.rules.roll_window

        def build_window_columns(lookback: Lookback) -> dict[str, Column]:
            changed = F.max("inserted").over(lookback.last(window_size))
            return {
                "changed": changed,
                **rolling_columns(lookback, "temperature", window_size),
            }

        batches = checkpoint(batches.select(*_BATCH_COLUMNS))
        stored = load_stored_context(
            batches, partial(self.table.read, None), window_size - 1, later=True
        )
        rescored = (
            to_station_series(union_by_name([stored, batches]))
            .first_copies(*BATCH_ARRIVAL_ORDER)
            .with_columns(inserted=col("batch_id").isNotNull())
            .with_trailing(window_size, build_window_columns)
            .rows.where("changed")
            .withColumns(rolling_zscore_columns("temperature", self.rules.roll_k))
        )
        return self.table.upsert(rescored.select(*self._COLUMNS))


class DailySketchTable:
    """Persisted sketches per station and day, for estimating thresholds without scanning readings."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.table = GrowingTable(spark, f"{uri}/daily_sketches", _STATION_DAY_KEY)
        self.kept = History(spark, f"{uri}/kept_readings")

    def add_days(self, feed: DataFrame) -> None:
        """Ingest readings for any days, including late, partial or duplicate data.

        Sketches are rebuilt from the stored readings for each affected day and for the station's
        next day, whose first ``rate`` may have changed. The first ``rate`` of a rebuilt day is
        computed from the last reading recorded in the preceding sketch.
        """
        feed = usable(feed.select(*READING_KEY, "reading_id", "temperature"))
        self.kept.insert_new(feed, ["reading_id"])
        days = feed.select(
            *STATION_KEY, utc_day("ts").alias("day"), lit(True).alias("touched")
        )
        days = checkpoint(days.distinct())
        boundary_readings = []
        if self.table.commits():
            existing = self.table.read(matching=days.select(*STATION_KEY))
            existing = existing.select(*_STATION_DAY_KEY, "last_ts", "last_value")
            day_window = Window.partitionBy(*STATION_KEY).orderBy("day")
            days = checkpoint(
                existing.join(days, list(_STATION_DAY_KEY), "full")
                .withColumn(
                    "stale",
                    null_to_false(col("touched") | lag("touched").over(day_window)),
                )
                .withColumn("leads_in", ~col("stale") & lead("stale").over(day_window))
            )
            last_reading_columns = col("last_ts").alias("ts"), col("last_value").alias(
                "temperature"
            )
            boundary_readings.append(
                days.where("leads_in").select(*STATION_KEY, *last_reading_columns)
            )
            days = days.where("stale")
        series = with_steps(
            to_station_series(
                union_by_name([self.kept.read(matching=days), *boundary_readings])
            )
        )
        self.table.upsert(
            build_daily_sketches(series.where(col("reading_id").isNotNull()))
        )

    def thresholds(self) -> DataFrame:
        """Return each station's cumulative threshold estimates as of the end of each day."""
        return compute_running_estimates(self.table.read())
