"""Test the on-disk CSV format and write/read round trips."""

import csv
from pathlib import Path

import pytest
from gaugewatch.plans.csv_collector import collect_as_csv
from gaugewatch.schemas import MEASURES
from gaugewatch.sources import csv_output
from tests.building import (
    make_response_body,
    make_feed,
    responses,
    table,
    collect_sorted_tuples,
)


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="") as file:
        return list(csv.reader(file))


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, tmp_path, folder
):
    (tmp_path / "notes.txt").write_text("kept")
    csv_output.write_station_csv(make_feed(spark, ("A", 0, 1.0), ("B", 0, 2.0)), folder)
    csv_output.write_station_csv(make_feed(spark, ("A", 10, 3.0)), folder)
    exported_df = csv_output.read_station_csv(spark, folder)
    assert collect_sorted_tuples(exported_df, "station_id", "ts", "temperature") == [
        ("A", 10, 3.0)
    ]
    assert (tmp_path / "notes.txt").exists()


def test_merge_preserves_unknown_columns_and_other_station_files(spark, tmp_path):
    lines = [
        "remark,temperature,timestamp",
        '"wet, ""cold""",1,2025-03-06 00:10:00,surplus',
        "x,2",
    ]
    for station_id in "AB":
        (tmp_path / f"weather_{station_id}.csv").write_text(
            "\r\n".join(lines), newline=""
        )
    responses_df = responses(
        spark,
        ("A", 200, make_response_body((10, 9), (0, 3))),
        ("B", 500, make_response_body((0, 9))),
    )
    for _ in range(2):
        collect_as_csv(responses_df, str(tmp_path))
        assert read_csv_rows(tmp_path / "weather_A.csv") == [
            ["remark", "temperature", "timestamp", *MEASURES[1:], "dew_point"],
            ["", "3.0", "2025-03-06 00:00:00.000000+00:00", *[""] * 7],
            ['wet, "cold"', "1", "2025-03-06 00:10:00", *[""] * 7],
        ]
    assert (tmp_path / "weather_B.csv").read_bytes().decode() == "\r\n".join(lines)
