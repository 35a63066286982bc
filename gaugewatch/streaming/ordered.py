"""Streaming detectors that need event-time order and therefore buffer out-of-order readings.

A station's ``clock`` is its maximum event time so far, and its watermark is ``clock - wait``. A
reading older than the watermark is late and goes to a side table. A point is scored once no
on-time reading could still precede it. The state carried between micro-batches holds only the
pending points, plus as many scored points as the next window needs.
"""

from abc import abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from gaugewatch.frames import broadcast_if_small, union_by_name
from gaugewatch.functions.times import HOUR, to_micros, micros_between
from gaugewatch.operators.cleaning import READING_KEY, STATION_KEY, to_station_series
from gaugewatch.operators.quality import with_lateness
from gaugewatch.operators.resampling import (
    HOUR_KEY,
    HOURLY_RULES,
    merge_hourly_aggregates,
    to_hourly_series,
    aggregate_hourly,
    with_hourly_zscore,
)
from gaugewatch.operators.rolling import with_rolling_zscore, with_steps
from gaugewatch.plans.models import score_readings
from gaugewatch.runtime import checkpoint, run_concurrently, checkpoint_with_count
from gaugewatch.series import Series
from gaugewatch.settings import RuleSettings
from gaugewatch.sources.growing_table import GrowingTable
from gaugewatch.sources.tables import write_result
from gaugewatch.streaming.job import ReadingsStreamingJob

# Sentinel arrival ids that sort before those of all real readings.
_WATERMARK_ROW_ID = -(2**63)
_KNOWN_ID = _WATERMARK_ROW_ID + 1


class OrderedStreamingJob(ReadingsStreamingJob):
    """Score points in event-time order, each against the preceding ``window - 1`` points.

    Besides its own columns, a point has ``latest``, the timestamp of its newest reading, and
    ``done``, which is true if it was scored in an earlier micro-batch. By default a point is one
    reading. The window is at least 2, so a station's newest point, which holds its maximum event
    time, always stays in the state.
    """

    keys = READING_KEY

    def __init__(
        self, spark: SparkSession, folder: str, window: int, wait: timedelta
    ) -> None:
        super().__init__(spark, folder)
        self.window = window
        self.wait = wait
        self.late = GrowingTable(spark, f"{folder}/late_readings", READING_KEY)
        self.scores = GrowingTable(spark, f"{folder}/scores", self.keys)
        self.released = GrowingTable(spark, f"{folder}/released_scores", self.keys)

    def as_points(self, readings: DataFrame) -> DataFrame:
        """Convert readings to points, which may be partial aggregates."""
        return readings.select(*READING_KEY, "temperature", col("ts").alias("latest"))

    def as_series(self, points: DataFrame) -> Series:
        """Combine new points and points from the state into one series per station."""
        return to_station_series(points)

    def point_end(self) -> Column:
        """Return the event time from which further readings no longer affect the point."""
        return col("ts")

    @abstractmethod
    def score(self, points: Series, should_emit: Column) -> DataFrame:
        """Return scores for the points matching ``should_emit``; the others are only context."""

    def admit(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate readings and add ``late_us`` in a single shuffle.

        Each station's maximum event time, followed by its previously stored keys, is unioned in as
        sentinel rows that sort first by arrival. The stored keys are dropped right after
        deduplication: they share one arrival id, so those of a high-frequency station could not
        be split into blocks.
        """
        if batch_id:
            readings = union_by_name([readings, self._earlier_rows(readings, batch_id)])
        series = to_station_series(readings)
        if series.long:
            # Filters are not pushed down to a micro-batch's files, so select the long series only once.
            series = series.short.union(series.long.checkpointed())
        arrival = col(self.arrival)
        deduplicated = series.first_copies(self.arrival).where(arrival != _KNOWN_ID)
        lateness_df = with_lateness(deduplicated.ordered_by(self.arrival)).rows
        return self.kept.append(
            lateness_df.where(arrival != _WATERMARK_ROW_ID), batch_id
        )

    def absorb(self, new_df: DataFrame, batch_id: int) -> None:
        previous_state = [self._carried(batch_id - 1)] if batch_id else []
        is_late = col("late_us") > to_micros(self.wait)
        on_time_df = self.as_points(new_df.where(~is_late)).withColumn(
            "done", lit(False)
        )

        points = self.as_series(
            union_by_name([on_time_df, *previous_state])
        ).with_summary(clock=F.max("latest"))
        is_final = micros_between(self.point_end(), "clock") >= to_micros(self.wait)
        context_df = points.where(is_final).top(self.window - 1, desc(points.order))
        state_df = union_by_name([context_df, points.rows.where(~is_final)]).withColumn(
            "done", is_final
        )
        run_concurrently(
            self.spark,
            partial(
                self.scores.append,
                self.score(points, is_final & ~col("done")),
                batch_id,
            ),
            partial(self.late.append, new_df.where(is_late), batch_id),
            partial(
                write_result,
                state_df.select(*on_time_df.columns),
                self.folder,
                self._slot(batch_id),
            ),
        )

    def release_waiting(self) -> None:
        """Write provisional scores for the pending points.

        The points stay pending in the state. If more input arrives, these scores are superseded.
        """
        for last_commit in self.scores.commits()[-1:]:
            provisional_df = self.score(
                self.as_series(self._carried(last_commit.number)), ~col("done")
            )
            self.released.replace_all(provisional_df, last_commit.number)

    def result(self) -> DataFrame:
        scores_df = self.scores.read()
        released_commits = self.released.commits()
        if (
            released_commits
            and released_commits[-1].number == self.scores.commits()[-1].number
        ):
            return scores_df.unionByName(self.released.read())
        return scores_df

    def _earlier_rows(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Return sentinel rows for each station's maximum event time and for redelivered keys.

        No stored reading is newer than its station's maximum event time, so newer readings skip
        the lookup. The result is checkpointed to avoid rescanning the history on every pass over
        the micro-batch.
        """
        max_ts_df, n_stations = checkpoint_with_count(
            self._carried(batch_id - 1)
            .groupBy(*STATION_KEY)
            .agg(F.max("latest").alias("ts"))
        )
        bounds_df = broadcast_if_small(
            max_ts_df.withColumnRenamed("ts", "clock"), n_stations
        )
        candidates_df = readings.join(bounds_df, list(STATION_KEY)).where(
            col("ts") <= col("clock")
        )
        existing_df = self.kept.read(
            batch_id, matching=checkpoint(candidates_df.select(*READING_KEY))
        )
        sentinel_dfs = [
            max_ts_df.withColumn(self.arrival, lit(_WATERMARK_ROW_ID)),
            existing_df.select(*READING_KEY).withColumn(self.arrival, lit(_KNOWN_ID)),
        ]
        return checkpoint(union_by_name(sentinel_dfs))

    @staticmethod
    def _slot(batch_id: int) -> str:
        """Alternate between two state tables, so a retried micro-batch can read the previous state."""
        return f"carried_{batch_id % 2}"

    def _carried(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{self._slot(batch_id)}")


class RollingScoreStream(OrderedStreamingJob):
    """Compute each reading's rolling z-score over its station's recent readings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleSettings = RuleSettings(),
        wait: timedelta = HOUR,
    ) -> None:
        super().__init__(spark, folder, rules.roll_window, wait)
        self.rules = rules

    def score(self, points: Series, should_emit: Column) -> DataFrame:
        scored = with_rolling_zscore(points, settings=self.rules)
        return (
            scored.where(should_emit).keep("temperature", "roll_z", "rollz_anom").rows
        )


class ForestScoreStream(OrderedStreamingJob):
    """Score each reading with its station's saved forest, skipping stations without one.

    The job pins a copy of the models on its first run, so later retraining does not affect it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: DataFrame,
        wait: timedelta = HOUR,
    ) -> None:
        super().__init__(spark, folder, window=2, wait=wait)
        self.models = GrowingTable(spark, f"{folder}/pinned_models", STATION_KEY)
        if not self.models.commits():
            self.models.append(models)

    def score(self, points: Series, should_emit: Column) -> DataFrame:
        rate = zeroifnull("rate").alias("rate")
        features = with_steps(points).where(should_emit).keep("temperature", rate)
        return score_readings(features.rows, self.models.read()).where(
            isnotnull("iso_score")
        )


class HourlyScoreStream(OrderedStreamingJob):
    """Score each closed hour's mean against recent hours. Open hours stay in the state as means."""

    keys = HOUR_KEY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleSettings = HOURLY_RULES,
        wait: timedelta = HOUR,
    ) -> None:
        super().__init__(spark, folder, rules.roll_window, wait)
        self.rules = rules

    def as_points(self, readings: DataFrame) -> DataFrame:
        return aggregate_hourly(readings, latest=F.max("ts"))

    def as_series(self, points: DataFrame) -> Series:
        hourly_df = merge_hourly_aggregates(
            points, latest=F.max("latest"), done=bool_or("done")
        )
        # Checkpoint the aggregates: they feed both scores and state, and are smaller than the readings.
        return to_hourly_series(hourly_df).checkpointed()

    def point_end(self) -> Column:
        return timestamp_micros(unix_micros("hour_start") + to_micros(HOUR))

    def score(self, points: Series, should_emit: Column) -> DataFrame:
        scored = with_hourly_zscore(points, self.rules)
        return (
            scored.where(should_emit)
            .keep("mean_temperature", "z", "sensitive_anom")
            .rows
        )
