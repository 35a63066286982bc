"""Run each streaming job by replaying its full source table in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.queries.inputs import load_stored_readings, train_and_load_models
from gaugewatch.runtime import get_job_folder
from gaugewatch.sources.tables import read_table
from gaugewatch.streaming.accumulating import (
    BaselineAlertStream,
    CollectorStream,
    CoverageStream,
    HourlyMeansStream,
)
from gaugewatch.streaming.job import StreamJob
from gaugewatch.streaming.monitor import MonitorStream
from gaugewatch.streaming.ordered import (
    ForestScoreStream,
    HourlyScoreStream,
    RollingScoreStream,
)
from gaugewatch.streaming.replay import replay


def _run(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob], *inputs: DataFrame
) -> DataFrame:
    source_df = read_table(spark, data_dir, job_cls.source)
    return replay(
        job_cls(spark, get_job_folder(spark, job_cls.__name__), *inputs), source_df
    )


def stream_collect_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated history from incoming responses, with no limit on lateness."""
    return _run(spark, data_dir, CollectorStream)


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means kept current as readings arrive, with hours revised by late readings."""
    return _run(spark, data_dir, HourlyMeansStream)


def stream_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status row per station with counts, time range and latest temperature."""
    return _run(spark, data_dir, CoverageStream)


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming readings that are z-score or IQR outliers against their station's history."""
    return _run(
        spark, data_dir, BaselineAlertStream, load_stored_readings(spark, data_dir)
    )


def stream_rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling z-scores over an 18-reading window, allowing one hour of lateness."""
    return _run(spark, data_dir, RollingScoreStream)


def stream_hourly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each finalised hourly mean against the station's last six hourly means."""
    return _run(spark, data_dir, HourlyScoreStream)


def stream_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming readings with Isolation Forest models trained on the stored history."""
    return _run(
        spark, data_dir, ForestScoreStream, train_and_load_models(spark, data_dir)
    )


def stream_collect_and_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each incoming response's new readings and score them once with all five detectors."""
    return _run(spark, data_dir, MonitorStream, load_stored_readings(spark, data_dir))
