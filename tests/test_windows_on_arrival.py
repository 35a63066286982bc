"""Tests that windows hold the rows available at arrival, regardless of batch or block splits."""

import random

import pytest
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from gaugewatch.operators.context import build_windows_as_of_arrival
from gaugewatch.runtime import session_setting
from tests.shuffles import count_shuffled_rows

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def windows(spark, readings, size):
    schema = "station_id string, ts long, fetch_id long, temperature double"
    readings_df = spark.createDataFrame(readings, schema).withColumn(
        "ts", timestamp_seconds("ts")
    )
    stored_df = readings_df.where("fetch_id IS NULL").drop("fetch_id")
    new_df = readings_df.dropna()
    windows_df = build_windows_as_of_arrival(stored_df, new_df, "fetch_id", size)
    return sorted(
        map(
            tuple,
            windows_df.select("station_id", unix_seconds("ts"), "recent").collect(),
        )
    )


@pytest.mark.parametrize(
    ("stretch", "size", "long"), [(7, 18, 1000), (64, 5, 60), (10_000, 18, 1000)]
)
def test_windows_are_correct_for_any_arrival_order(
    spark, split_above, stretch, size, long
):
    split_above(long)
    rng = random.Random(stretch)
    arrival_orders = {
        "forwards": lambda n: n // 9 if n > 30 else None,
        "backwards": lambda n: -(n // 4),
        "shuffled": lambda n: rng.choice([None, *range(12)]),
        "hole filled last": lambda n: 1000 if 20 < n < 180 else n,
    }
    readings = [
        (station, n, get_fetch_id(n), rng.random())
        for station, get_fetch_id in arrival_orders.items()
        for n in range(200)
    ]

    def compute_expected_window(station, ts, as_of_fetch_id):
        station_rows = [row for row in readings if row[0] == station and row[1] <= ts]
        return [
            value
            for *_, fetch_id, value in reversed(station_rows)
            if fetch_id is None or fetch_id <= as_of_fetch_id
        ][:size]

    expected = [
        (station, n, compute_expected_window(station, n, fetch_id))
        for station, n, fetch_id, _ in readings
        if fetch_id is not None
    ]
    with session_setting(spark, ARROW_BATCH_SIZE_KEY, stretch):
        assert windows(spark, readings, size) == sorted(expected)


def test_many_responses_per_station_do_not_cause_row_explosion(spark):
    readings = [("A", n, n // 20, float(n)) for n in range(20_000)]
    assert count_shuffled_rows(spark, lambda: windows(spark, readings, 18)) < 3 * len(
        readings
    )
