"""Tests that a micro-batch runs each expensive step only once. All readings are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from gaugewatch.runtime import checkpoint
from gaugewatch.schemas import MEASURES
from gaugewatch.streaming.ordered import HourlyScoreStream, RollingScoreStream
from tests.building import START, ts_at, make_feed, table, collect_sorted_tuples
from tests.shuffles import count_rows_read

N_READINGS = 5000


def create_per_second_readings(spark):
    """Create one reading per second for station A from ``START``, all within the same day."""
    return spark.range(N_READINGS, numPartitions=1).select(
        col("id").alias("reading_id"),
        lit("A").alias("station_id"),
        timestamp_seconds(int(START.timestamp()) + col("id")).alias("ts"),
        *[(col("id") % 7 * 1.0).alias(name) for name in MEASURES],
    )


def run_on_edge_case_batches(spark, job):
    """Run ``job`` on a sequence of edge-case batches and return its result.

    The batches cover incomplete and duplicate rows, empty input, a duplicates-only batch,
    and finally two out-of-order readings.
    """
    incomplete_records = [
        {"reading_id": -2, "ts": ts_at(0), "temperature": 9.0},
        {"reading_id": -1, "station_id": "A", "temperature": 9.0},
    ]
    initial_df = make_feed(
        spark, ("A", 0, float("nan")), ("A", 0, 1.0), ("A", 130, 2.0), ("", 0, 3.0)
    )
    batches = [
        make_feed(spark),
        initial_df.union(initial_df).union(
            table(spark, "readings", incomplete_records)
        ),
        make_feed(spark),
        make_feed(spark, ("A", 0, 9.0), ("A", 130, 9.0), first_id=10),
        make_feed(
            spark, ("A", 69, 4.0), ("A", 120, 5.0), ("A", 140, None), first_id=20
        ),
    ]
    for batch_id, batch_df in enumerate(batches):
        job.process(batch_df, batch_id)
    job.release_waiting()
    assert collect_sorted_tuples(job.late.read(), "station_id", "ts") == [("A", 69)]
    return job.result()


def test_batch_scans_stored_readings_once(spark, folder):
    job = RollingScoreStream(spark, folder)
    job.process(
        create_per_second_readings(spark).union(
            make_feed(spark, ("A", 600, 1.0), first_id=N_READINGS)
        ),
        0,
    )
    batch_df = make_feed(spark, ("A", 0, 9.0), ("A", 610, 1.0), first_id=2 * N_READINGS)
    assert (
        N_READINGS
        <= count_rows_read(spark, lambda: job.process(batch_df, 1))
        < 1.5 * N_READINGS
    )
    assert job.kept.read().count() == N_READINGS + 2


def test_readings_newer_than_station_max_event_time_skip_lookup(spark, folder):
    job = RollingScoreStream(spark, folder, wait=timedelta(0))
    job.process(create_per_second_readings(spark), 0)
    batch_df = make_feed(spark, ("A", 600, 1.0), ("B", 0, 1.0), first_id=N_READINGS)
    assert count_rows_read(spark, lambda: job.process(batch_df, 1)) < N_READINGS / 10
    assert job.kept.read().count() == N_READINGS + 2


def test_long_series_is_filtered_from_batch_once(spark, folder, split_above):
    split_above(100)
    reading_id = col("reading_id")
    station_id = when(reading_id % 25 == 0, "A").otherwise(reading_id.cast("string"))
    batch_df = checkpoint(
        create_per_second_readings(spark).withColumn("station_id", station_id)
    )
    job = RollingScoreStream(spark, folder)
    # Expect three scans: one to compute series lengths, one for long series and one for the rest.
    assert (
        3 * N_READINGS
        <= count_rows_read(spark, lambda: job.admit(batch_df, 0))
        < 3.5 * N_READINGS
    )
    assert job.kept.read().count() == N_READINGS


@pytest.mark.parametrize("longest", [2, 100_000], ids=["in blocks", "whole"])
def test_rolling_scores_handle_edge_case_rows_and_empty_batches(
    spark, folder, split_above, longest
):
    split_above(longest)
    scores_df = run_on_edge_case_batches(spark, RollingScoreStream(spark, folder))
    expected = [("", 0, 3.0), ("A", 0, 1.0), ("A", 120, 5.0), ("A", 130, 2.0)]
    assert (
        collect_sorted_tuples(scores_df, "station_id", "ts", "temperature") == expected
    )


def test_batch_is_aggregated_once_for_scores_and_hourly_state(spark, folder):
    job = HourlyScoreStream(spark, folder)
    new_readings = job.admit(create_per_second_readings(spark), 0)
    assert (
        N_READINGS
        <= count_rows_read(spark, lambda: job.absorb(new_readings, 0))
        < 1.5 * N_READINGS
    )
    job.release_waiting()
    assert collect_sorted_tuples(job.result(), "hour_start") == [(0,), (60,)]


def test_hourly_scores_handle_edge_case_rows_and_empty_batches(spark, folder):
    scores_df = run_on_edge_case_batches(spark, HourlyScoreStream(spark, folder))
    expected = [("", 0, 3.0), ("A", 0, 1.0), ("A", 120, 3.5)]
    assert (
        collect_sorted_tuples(scores_df, "station_id", "hour_start", "mean_temperature")
        == expected
    )
