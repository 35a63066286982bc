"""Tests of query results and side-output tables against small, hand-computed examples."""

from math import sqrt

import pyarrow.parquet as pq
import pytest
from pytest import approx

from gaugewatch.queries import (
    detection,
    hourly,
    quality,
    reports,
    sensitivity,
)
from gaugewatch.runtime import OUTPUT_CONF_KEY, session_setting
from tests.building import (
    ts_at,
    make_response_body,
    make_feed,
    responses,
    table,
    collect_sorted_tuples,
)

MICROS_PER_MINUTE = 60_000_000


@pytest.fixture
def given(spark, tmp_path, folder):
    """Yield a function that writes input tables as Parquet and returns their directory.

    Queries write their output tables to the ``out`` subdirectory.
    """

    def write_tables(**tables):
        for name, data in tables.items():
            data = table(spark, name, data) if isinstance(data, list) else data
            pq.write_table(data.toArrow(), tmp_path / f"{name}.parquet")
        return folder

    with session_setting(spark, OUTPUT_CONF_KEY, f"{folder}/out"):
        yield write_tables


def create_ten_minute_feed(spark, **values_by_station):
    rows = [
        (s, 10 * n, float(v))
        for s, values in values_by_station.items()
        for n, v in enumerate(values)
    ]
    return make_feed(spark, *rows)


def build_stored_records(*readings):
    return [
        {"station_id": s, "ts": ts_at(minutes), "temperature": v}
        for s, minutes, v in readings
    ]


def build_csv_file_record(station, store, *readings):
    lines = [
        "timestamp,temperature",
        *(f"{ts_at(m).isoformat()},{value}" for m, value in readings),
    ]
    path = f"{store}/{station}.csv"
    return {
        "file_path": path,
        "station_id": station,
        "store": store,
        "csv_text": "\n".join(lines),
    }


@pytest.fixture
def two_stations(spark, given):
    """Write readings for two stations with known anomalies and return the input directory.

    S spikes at minute 180. Both z-score rules and the IQR rule flag it, but the jump rule does
    not, because the steps up and down are equal in size.

    J is outside its IQR bounds at minutes 80 and 90, and its last step of 4 exceeds the jump
    threshold of 3.76.
    """
    return given(
        readings=create_ten_minute_feed(
            spark, S=[10] * 18 + [30, 10], J=[0] * 8 + [1, 5]
        )
    )


def test_anomaly_reports_for_spike_and_rise(spark, two_stations):
    assert collect_sorted_tuples(reports.top_anomalies(spark, two_stations)) == [
        ("J", 1, 90, 5.0, 2),
        ("J", 2, 80, 1.0, 1),
        ("S", 1, 180, 30.0, 3),
    ]
    episodes = collect_sorted_tuples(reports.anomaly_episodes(spark, two_stations))
    assert episodes == [("J", 80, 90, 2, 2, 90), ("S", 180, 180, 1, 3, 180)]
    report_df = reports.rule_anomaly_report(spark, two_stations)
    assert collect_sorted_tuples(report_df, "report_rank", "ts", "rate", "roll_z") == [
        (1, 180, 20.0, approx(17 / sqrt(18))),
        (2, 90, 4.0, approx(4.4 / sqrt(22.4 / 9))),
        (3, 80, 1.0, approx(8 / 3)),
    ]
    assert collect_sorted_tuples(reports.detector_agreement(spark, two_stations)) == [
        ("globalz", "iqr", 1, 0, 2, 1 / 3),
        ("globalz", "jump", 0, 1, 1, 0.0),
        ("globalz", "rollz", 1, 0, 0, 1.0),
        ("iqr", "jump", 1, 2, 0, 1 / 3),
        ("iqr", "rollz", 1, 2, 0, 1 / 3),
        ("jump", "rollz", 0, 1, 1, 0.0),
    ]


def test_control_band_is_null_then_zero_width_then_widens_at_spike(spark, two_stations):
    band_rows = collect_sorted_tuples(
        reports.control_band(spark, two_stations).where("station_id = 'S'")
    )
    mean, half_width = 10 + 20 / 18, 3 * 20 / sqrt(18)
    assert band_rows[7][3:] == (None, None, None, "normal")
    assert band_rows[8][3:] == (10.0, 10.0, 10.0, "normal")
    assert band_rows[18][3:] == (
        approx(mean),
        approx(mean - half_width),
        approx(mean + half_width),
        "high",
    )


def test_detector_profile_applies_only_to_assigned_station(spark, given, two_stations):
    sensitive_profile = dict(
        profile_id=1, roll_window=4, roll_k=1.49, global_k=2.7, jump_quantile=0.5
    )
    given(
        station_settings=[{"station_id": "J", "profile_id": 1}],
        detector_profiles=[sensitive_profile],
    )
    assert collect_sorted_tuples(detection.tuned_rule_votes(spark, two_stations)) == [
        ("J", 80, 1.0, False, True, True, True, 3),
        ("J", 90, 5.0, True, False, True, True, 3),
        ("S", 180, 30.0, True, True, True, False, 3),
    ]


def test_daily_pattern_outliers_are_relative_to_hour_of_day(spark, given):
    night_readings = [
        ("A", 1440 * day + 120, 20.0 if day == 3 else 4.0) for day in range(16)
    ]
    noon_readings = [("A", 1440 * day + 720, 20.0) for day in range(16)]
    outliers_df = detection.daily_pattern_outliers(
        spark, given(readings=make_feed(spark, *night_readings, *noon_readings))
    )
    assert collect_sorted_tuples(outliers_df) == [
        ("A", 4440, 20.0, 2, 16, 5.0, approx(15 / 4))
    ]


def test_threshold_and_window_sensitivity_with_one_injected_spike(spark, given):
    """The original 10th reading has z = 2.85; the injected spike has z = 4.007 over 18 readings."""
    readings_df = create_ten_minute_feed(spark, A=[0] * 9 + [1] + [0] * 30)
    data_dir = given(
        readings=readings_df,
        spike_plan=[{"station_id": "A", "ts": ts_at(390), "delta": 5.0}],
    )
    assert collect_sorted_tuples(sensitivity.choose_threshold(spark, data_dir)) == [
        ("A", 3.0, 1.0, 0.0)
    ]
    grid_df = sensitivity.window_threshold_grid(spark, data_dir).where("k = 2.5")
    assert collect_sorted_tuples(
        grid_df, "roll_window", "n_clean", "n_hits", "n_false"
    ) == [
        (6, 39, 0, 0),
        (12, 39, 1, 1),
        (18, 39, 1, 1),
        (36, 39, 1, 0),
        (72, 39, 1, 0),
    ]


def test_averaging_removes_alternating_noise(spark, given, folder):
    data_dir = given(readings=create_ten_minute_feed(spark, A=[0, 6] * 6))
    noise_rows = collect_sorted_tuples(
        hourly.noise_by_width(spark, data_dir).where("width_minutes <= 180")
    )
    assert [row[1:] for row in noise_rows] == [
        (0, 12, approx(sqrt(108 / 11)), 6.0),
        (30, 4, approx(sqrt(4 / 3)), 2.0),
        (60, 2, 0.0, 0.0),
        (180, 1, None, None),
    ]
    hourly.raw_vs_hourly_study(spark, data_dir)
    scores_df = spark.read.parquet(f"{folder}/out/study/hourly_scores")
    assert collect_sorted_tuples(scores_df, "hour_start", "mean_temperature", "z") == [
        (0, 3, None),
        (60, 3, None),
    ]


def test_detects_gaps_stuck_sensor_runs_and_late_arrivals(spark, given):
    minutes = [0, 10, 20, 100, 30, 90, 110, 20]
    data_dir = given(
        readings=make_feed(
            spark, *[("A", m, 2.0 if m == 110 else 1.0) for m in minutes]
        )
    )
    assert collect_sorted_tuples(quality.cadence_gaps(spark, data_dir)) == [
        ("A", 30, 90, 60 * MICROS_PER_MINUTE, 5)
    ]
    assert collect_sorted_tuples(quality.stuck_sensor_runs(spark, data_dir)) == [
        ("A", 0, 100, 6, 1.0)
    ]
    assert collect_sorted_tuples(quality.late_arrival_profile(spark, data_dir)) == [
        ("A", 7, 2, 1, 70 * MICROS_PER_MINUTE)
    ]


def test_cleaning_audit_quarantines_each_dropped_row_once(spark, given, folder):
    rows = build_stored_records(
        ("A", 0, None), ("A", 0, 1.0), ("A", 0, 1.0), ("A", 0, 2.0), (None, 0, 1.0)
    )
    rows = [
        row | {"reading_id": n} for n, row in enumerate([*rows, {"station_id": "A"}])
    ]
    for _ in range(2):
        counts = collect_sorted_tuples(
            quality.cleaning_audit(spark, given(readings=rows))
        )
    assert counts == [(None, 1, 1, 0, 0, 0, 0, 0), ("A", 5, 0, 1, 1, 1, 1, 1)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{folder}/out/audit/quarantine"), "reading_id", "reason"
    ) == [
        (0, "no_temperature"),
        (2, "same_copy"),
        (3, "other_copy"),
        (4, "no_station"),
        (5, "no_time"),
    ]


def test_end_to_end_anomaly_report_finds_single_spike(spark, given):
    readings = [(10 * n, 30 if n == 98 else 10) for n in range(99)]
    data_dir = given(
        history_files=[build_csv_file_record("A", "local", *readings)],
        station_settings=[{"station_id": "A"}],
        api_responses=[],
    )
    assert collect_sorted_tuples(
        reports.anomaly_report(spark, data_dir), "ts", "rate", "votes"
    ) == [(980, 20.0, 5)]


def test_loaded_history_studies_report_metrics_and_failed_stations(
    spark, given, folder
):
    data_dir = given(
        history_files=[
            build_csv_file_record("FLAT", "s3", *[(10 * n, 5) for n in range(19)])
        ],
        station_settings=[
            {"station_id": "FLAT", "data_source": "s3", "s3_bucket": "one"},
            {"station_id": "SHORT"},
            {"station_id": "LOST", "data_source": "s3"},
        ],
        api_responses=responses(
            spark, ("SHORT", 200, make_response_body((0, 1), (10, 3), (60, 5)))
        ),
    )
    studies_df = (
        sensitivity.loaded_history_studies(spark, data_dir)
        .where("k = 4")
        .drop("spike_delta")
    )
    assert collect_sorted_tuples(studies_df) == [
        ("FLAT", 4.0, "s3", 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, [18]),
        ("SHORT", 4.0, "api", 2.0, 2.0, approx(sqrt(4.5)), 3.0, None, 0.0, []),
    ]
    failed_stations_df = spark.read.parquet(f"{folder}/out/studies/failed_stations")
    assert collect_sorted_tuples(failed_stations_df) == [("LOST", "s3", "no_bucket")]
