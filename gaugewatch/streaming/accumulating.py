"""Order-independent streaming jobs, which accept arbitrarily late readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from gaugewatch.frames import union_by_name
from gaugewatch.functions.times import HOUR, floor_time
from gaugewatch.operators.cleaning import (
    READING_KEY,
    STATION_KEY,
    to_station_series,
    usable,
)
from gaugewatch.operators.resampling import (
    HOUR_KEY,
    merge_hourly_aggregates,
    aggregate_hourly,
)
from gaugewatch.operators.rules import (
    iqr_flag_columns,
    global_zscore_columns,
    moment_aggregates,
    quartile_spec,
)
from gaugewatch.runtime import run_concurrently
from gaugewatch.settings import RuleSettings
from gaugewatch.sources.growing_table import GrowingTable
from gaugewatch.sources.history import History
from gaugewatch.sources.responses import (
    CALL_COLUMNS,
    FETCH_ARRIVAL,
    digest,
    get_valid_readings,
    rejected,
)
from gaugewatch.streaming.job import ReadingsStreamingJob, StreamJob


class CollectorStream(StreamJob):
    """Deduplicate overlapping API responses into a history table and record rejected responses."""

    source = "api_responses"
    arrival = "fetch_id"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = History(spark, f"{folder}/history")
        self.rejected = GrowingTable(
            spark, f"{folder}/rejected_responses", ["fetch_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = digest(batch_df.select(*CALL_COLUMNS))
        new_df, _ = run_concurrently(
            self.spark,
            partial(
                self.history.insert_new,
                get_valid_readings(parsed_df),
                FETCH_ARRIVAL,
                batch_id,
            ),
            partial(self.rejected.append, rejected(parsed_df), batch_id),
        )
        self.absorb(new_df, batch_id)

    def absorb(self, new_df: DataFrame, batch_id: int) -> None:
        """Hook for subclasses to process the newly inserted readings. Does nothing by default."""

    def result(self) -> DataFrame:
        return self.history.read().drop("record_no")


class HourlyMeansStream(ReadingsStreamingJob):
    """Maintain hourly means incrementally, upserting each hour that receives new readings."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = GrowingTable(
            spark, f"{folder}/hourly_means", HOUR_KEY, time="hour_start"
        )

    def absorb(self, new_df: DataFrame, batch_id: int) -> None:
        updates_df = aggregate_hourly(new_df)
        if self.hours.commits(batch_id):
            keys_df = new_df.select(
                *STATION_KEY, floor_time("ts", HOUR).alias("hour_start")
            )
            updates_df = merge_hourly_aggregates(
                union_by_name([self.hours.read(batch_id, matching=keys_df), updates_df])
            )
        self.hours.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class CoverageStream(ReadingsStreamingJob):
    """Maintain one status row per station: row counts, time range and latest temperature."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.status = GrowingTable(spark, f"{folder}/station_status", STATION_KEY)

    def absorb(self, new_df: DataFrame, batch_id: int) -> None:
        partials_df = new_df.select(
            *STATION_KEY,
            lit(1).cast("long").alias("n_rows"),
            (~col("is_valid")).cast("long").alias("n_invalid"),
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            col("temperature").alias("last_temperature"),
        )
        if self.status.commits(batch_id):
            partials_df = union_by_name(
                [partials_df, self.status.read(batch_id, matching=new_df)]
            )
        updates_df = partials_df.groupBy(*STATION_KEY).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_invalid").alias("n_invalid"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            max_by("last_temperature", "last_ts").alias("last_temperature"),
        )
        self.status.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.status.read()


class BaselineAlertStream(ReadingsStreamingJob):
    """Alert on readings that are z-score or IQR outliers against their station's baseline.

    Baselines are computed from ``history`` and stored on the first start, and never updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        rules: RuleSettings = RuleSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.alerts = GrowingTable(spark, f"{folder}/alerts", READING_KEY)
        self.baselines = GrowingTable(spark, f"{folder}/baselines", STATION_KEY)
        if not self.baselines.commits():
            history_series = to_station_series(usable(history)).keep("temperature")
            self.baselines.append(
                history_series.summary(
                    quartile_spec("temperature"), **moment_aggregates("temperature")
                )
            )

    def absorb(self, new_df: DataFrame, batch_id: int) -> None:
        alerts_df = (
            to_station_series(new_df)
            .join(self.baselines.read())
            .rows.withColumns(global_zscore_columns("temperature", self.rules))
            .withColumns(iqr_flag_columns("temperature", self.rules))
            .where(col("globalz_anom") | col("iqr_anom"))
            .select(*READING_KEY, "temperature", "global_z", "globalz_anom", "iqr_anom")
        )
        self.alerts.append(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
