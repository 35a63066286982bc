"""Test that approximate quantiles stay within their rank error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, xxhash64

from gaugewatch.operators import estimates
from gaugewatch.operators.cleaning import to_station_series
from gaugewatch.operators.rolling import with_steps
from gaugewatch.plans.refresh import DailySketchTable
from gaugewatch.queries import detection
from gaugewatch.queries.shared_sql import CLEAN_READINGS
from tests.building import make_feed, collect_sorted_tuples
from tests.comparing import to_sorted_pandas, run_sql
from tests.stopping import stopped_before_commit


def assert_within_rank_error(
    approx_quantiles, temperatures: pd.Series, rank_error: float
):
    abs_diffs = temperatures.diff().abs().dropna()
    checks = [(0.25, temperatures), (0.75, temperatures), (0.99, abs_diffs)]
    for estimate, (probability, values) in zip(approx_quantiles, checks, strict=True):
        sorted_values, n = np.sort(values), len(values)
        if n == 0:
            assert math.isnan(estimate)
            continue
        rank_bounds = [
            math.floor((probability - rank_error) * n),
            math.ceil((probability + rank_error) * n) + 1,
        ]
        low, high = sorted_values[np.clip(rank_bounds, 1, n) - 1]
        assert low <= estimate <= high


@pytest.fixture(scope="module")
def stations(awkward_dir):
    clean_pdf = to_sorted_pandas(
        run_sql(
            f"SELECT station_id, ts, temperature FROM {CLEAN_READINGS}", awkward_dir
        )
    )
    return {
        station_id: station_pdf
        for station_id, station_pdf in clean_pdf.groupby("station_id")
    }


def test_station_thresholds_are_within_rank_error(
    spark, awkward_dir, stations, split_above
):
    split_above(100)
    thresholds_pdf = to_sorted_pandas(
        detection.approx_station_thresholds(spark, awkward_dir)
    )
    assert thresholds_pdf["n_rows"].tolist() == [
        len(station_pdf) for station_pdf in stations.values()
    ]
    for row in thresholds_pdf.itertuples():
        temperatures = stations[row.station_id]["temperature"]
        assert_within_rank_error((row.q1, row.q3, row.step_p99), temperatures, 0.001)


def test_anomaly_flags_match_estimated_thresholds(spark, awkward_dir, stations):
    result_pdf = to_sorted_pandas(
        detection.approx_quantile_outliers(spark, awkward_dir)
    )
    for station_id, station_pdf in result_pdf.groupby("station_id"):
        (approx_quantiles,) = (
            station_pdf[["q1", "q3", "step_p99"]].drop_duplicates().to_numpy()
        )
        assert_within_rank_error(
            approx_quantiles, stations[station_id]["temperature"], 0.001
        )
    iqr_margin = 1.5 * (result_pdf["q3"] - result_pdf["q1"]) + 1e-9
    is_inlier = result_pdf["temperature"].between(
        result_pdf["q1"] - iqr_margin, result_pdf["q3"] + iqr_margin
    )
    assert result_pdf["iqr_anom"].equals(~is_inlier)
    jump_threshold = np.rint(np.rint(result_pdf["step_p99"] * 1e8) / 1e6) / 100
    assert result_pdf["jump_anom"].equals(result_pdf["rate"].abs() > jump_threshold)


def test_running_estimates_are_cumulative_by_day(spark, awkward_dir, stations):
    thresholds_pdf = to_sorted_pandas(
        detection.approx_running_thresholds(spark, awkward_dir)
    )
    assert len(thresholds_pdf) == sum(
        station_pdf["ts"].dt.date.nunique() for station_pdf in stations.values()
    )
    for row in thresholds_pdf.itertuples():
        station_pdf = stations[row.station_id]
        temperatures_to_date = station_pdf.loc[
            station_pdf["ts"].dt.date <= row.day, "temperature"
        ]
        assert row.n_rows == len(temperatures_to_date)
        assert_within_rank_error(
            (row.q1, row.q3, row.step_p99), temperatures_to_date, 0.005
        )


def test_add_days_is_incremental_and_idempotent(spark, folder):
    sketch_table = DailySketchTable(spark, folder)
    sketch_table.add_days(make_feed(spark, ("A", 0, 1.0), ("A", 1430, 2.0)))
    for _ in range(2):
        sketch_table.add_days(
            make_feed(spark, ("A", 1440, 9.0), ("A", 1450, 10.0), first_id=2)
        )
    thresholds = collect_sorted_tuples(
        sketch_table.thresholds(), "n_rows", "q1", "q3", "large_step"
    )
    assert thresholds == [(2, 1.0, 2.0, 1.0), (4, 1.0, 9.0, 7.0)]


def test_late_arriving_reading_updates_its_day_and_the_next_step(spark, folder):
    sketch_table = DailySketchTable(spark, folder)
    first_day_rows = [("A", 10 * i, 1.0) for i in range(100)]
    sketch_table.add_days(
        make_feed(spark, *first_day_rows, ("B", 0, 1.0), ("B", 5000, 9.0))
    )
    late_df = make_feed(
        spark, ("A", 5, 1.0), ("A", 0, 7.0), ("B", 10, 4.0), first_id=200
    )
    with stopped_before_commit("/daily_sketches"):
        sketch_table.add_days(late_df)
    sketch_table.add_days(late_df)
    thresholds = collect_sorted_tuples(
        sketch_table.thresholds(), "station_id", "n_rows", "large_step"
    )
    assert thresholds == [("A", 101, 0.0), ("B", 2, 3.0), ("B", 3, 5.0)]


@pytest.mark.parametrize("limit", [10**6, 10**5], ids=["whole", "split"])
def test_rank_error_holds_for_series_much_larger_than_sketch_size(
    spark, split_above, limit
):
    split_above(limit)
    readings_df = spark.range(300_000).select(
        lit("FAST").alias("station_id"),
        timestamp_seconds(col("id") * 2).alias("ts"),
        (xxhash64("id") / 1e18 + col("id") / 1e4).alias("temperature"),
    )
    readings_pdf = to_sorted_pandas(readings_df)
    series = to_station_series(readings_df)
    (overall,) = to_sorted_pandas(estimates.estimate_thresholds(series)).itertuples()
    assert_within_rank_error(
        (overall.q1, overall.q3, overall.large_step), readings_pdf["temperature"], 0.001
    )
    sketches_df = estimates.build_daily_sketches(with_steps(series))
    for row in to_sorted_pandas(
        estimates.compute_running_estimates(sketches_df)
    ).itertuples():
        temperatures_to_date = readings_pdf["temperature"][: row.n_rows]
        assert_within_rank_error(
            (row.q1, row.q3, row.large_step), temperatures_to_date, 0.005
        )
