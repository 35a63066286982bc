"""Data cleaning and data quality queries for station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from gaugewatch.frames import alias_columns, deduplicate_keep_first
from gaugewatch.operators import quality
from gaugewatch.operators.cleaning import (
    READING_KEY,
    clean_each_batch,
    usable,
    with_parsed_time,
)
from gaugewatch.plans.preparation import audit_cleaning, build_silver
from gaugewatch.queries.inputs import load_temperatures
from gaugewatch.runtime import get_job_folder
from gaugewatch.schemas import BATCH_MEASURES
from gaugewatch.sources.tables import read_table


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each batch record's timestamp to UTC and epoch microseconds; null if malformed."""
    records = with_parsed_time(read_table(spark, data_dir, "batch_records"))
    parsed = records.select("batch_id", "record_no", "ts").distinct()
    return parsed.withColumn("epoch_us", unix_micros("ts"))


def clean_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete records, deduplicate and number rows in time order within each batch."""
    cleaned = clean_each_batch(read_table(spark, data_dir, "batch_records"))
    return cleaned.select("batch_id", *READING_KEY, "record_no", "pos", *BATCH_MEASURES)


def silver_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table, with one numbered row per station and timestamp."""
    return build_silver(
        read_table(spark, data_dir, "readings"), get_job_folder(spark, "silver")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows and count each station's rows by cleaning outcome."""
    return audit_cleaning(
        read_table(spark, data_dir, "readings"), get_job_folder(spark, "audit")
    )


def range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the measures of each cleaned reading against their physically plausible ranges."""
    checks = {**quality.build_range_checks(), "is_valid": quality.is_valid()}
    readings = usable(read_table(spark, data_dir, "readings"))
    validated = readings.select(*READING_KEY, "reading_id", *alias_columns(checks))
    return deduplicate_keep_first(validated, READING_KEY, "reading_id").drop(
        "reading_id"
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reading count, out-of-range count and time span."""
    return (
        range_validation(spark, data_dir)
        .groupBy("station_id")
        .agg(*alias_columns(quality.coverage_aggregates()))
    )


def cadence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps over ten minutes, which row-based windows and differences ignore."""
    return quality.find_gaps(load_temperatures(spark, data_dir).keep())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive identical temperatures per station."""
    return quality.find_stuck_runs(load_temperatures(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order arrivals per station, to help choose a stream's allowed lateness."""
    return quality.compute_lateness_profile(
        load_temperatures(spark, data_dir, "reading_id")
    )
