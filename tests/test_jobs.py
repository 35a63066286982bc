"""Test the batch jobs end to end, through the CLI where a command exists."""

import csv
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min

from gaugewatch.cli import main
from gaugewatch.operators.cleaning import to_station_series
from gaugewatch.operators.forest import ALL_FLAGS, with_all_votes
from gaugewatch.operators.reporting import select_anomalies, get_method_name
from gaugewatch.plans.collector import collect
from gaugewatch.queries import forests, reports
from gaugewatch.queries.collecting_sql import (
    COLLECT_HISTORY,
    COLLECT_INTO_CSV,
    COLLECT_MIRROR_AND_LOAD,
)
from gaugewatch.queries.histories_sql import LOAD_WITH_FALLBACK
from gaugewatch.queries.hourly_sql import RAW_VS_HOURLY_STUDY
from gaugewatch.queries.quality_sql import STATION_COVERAGE
from gaugewatch.queries.reports_sql import LARGEST_JUMPS, TEMPERATURE_HISTOGRAM
from gaugewatch.runtime import session_setting
from gaugewatch.sources.api import URL_CONF_KEY, RecordedApi
from gaugewatch.sources.history import History
from gaugewatch.sources.stations import load_stations
from tests.building import (
    make_response_body,
    make_feed,
    responses,
    table,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, to_sorted_pandas, run_sql

READING_COLUMNS = ("station_id", "ts", "temperature")


def run(spark, command: str, **paths: str) -> None:
    options = [arg for name, uri in paths.items() for arg in (f"--{name}", uri)]
    main([*command.split(), *options], spark)


def read_report_rows(tmp_path) -> list[dict]:
    files = sorted(tmp_path.glob("anomalies/*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_load_stations_reports_failure_reasons(spark):
    settings = [
        {"station_id": "no bucket", "data_source": "s3", "s3_bucket": ""},
        {"station_id": "no mirror", "data_source": "s3", "s3_bucket": "one"},
        {"station_id": "empty file"},
        {"station_id": "no file"},
    ]
    files = [
        {"file_path": name, "station_id": name, "store": store, "csv_text": ""}
        for name, store in [
            ("no bucket", "s3"),
            ("no mirror", "local"),
            ("empty file", "local"),
        ]
    ]
    api = RecordedApi(
        responses(
            spark,
            ("no file", 200, "{"),
            ("empty file", 200, make_response_body((0, 1))),
        )
    )
    readings_df, failures_df = load_stations(
        table(spark, "station_settings", settings),
        table(spark, "history_files", files),
        api,
    )
    assert readings_df.count() == 0
    assert collect_sorted_tuples(failures_df) == [
        ("no bucket", "s3", "no_bucket"),
        ("no file", "api", "malformed"),
        ("no mirror", "s3", "no_file"),
    ]


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (reports.anomaly_report, LOAD_WITH_FALLBACK),
        (reports.collect_and_report, COLLECT_HISTORY),
    ],
    ids=["from the sources", "after collecting"],
)
def test_report_matches_detector_flags(spark, awkward_dir, split_above, query, source):
    readings_df = spark.createDataFrame(run_sql(source, awkward_dir))
    expected = select_anomalies(
        with_all_votes(to_station_series(readings_df)), ALL_FLAGS
    ).toArrow()
    split_above(100)
    assert_same_rows(query(spark, awkward_dir), expected)


def test_summary_counts_match_scored_readings(spark, awkward_dir):
    scored = to_sorted_pandas(forests.five_detector_scores(spark, awkward_dir))
    count_column_by_flag = {flag: f"n_{get_method_name(flag)}" for flag in ALL_FLAGS}
    indicators = scored.rename(columns=count_column_by_flag).assign(
        n_rows=1, n_any=scored["votes"] >= 1, n_high=scored["votes"] >= 2
    )
    columns = ["n_rows", *count_column_by_flag.values(), "n_any", "n_high"]
    summary = to_sorted_pandas(reports.analysis_summary(spark, awkward_dir)).set_index(
        "station_id"
    )
    pd.testing.assert_frame_equal(
        summary[columns], indicators.groupby("station_id")[columns].sum()
    )


def test_analyse_writes_chart_tables(spark, awkward_dir, folder, split_above):
    split_above(100)
    run(spark, "analyse --source feed --charts", data=awkward_dir, output=folder)
    sql_by_table = {
        "station_summary": STATION_COVERAGE,
        "histogram": TEMPERATURE_HISTOGRAM,
    }
    for name, sql in (sql_by_table | {"largest_steps": LARGEST_JUMPS}).items():
        expected = run_sql(sql, awkward_dir)
        output_df = spark.read.parquet(f"{folder}/{name}")
        assert_same_rows(output_df.select(*expected.column_names), expected)
    flagged_count = (
        spark.read.parquet(f"{folder}/scored_readings").where("votes > 0").count()
    )
    counts_df = spark.read.parquet(f"{folder}/method_counts").where("method = 'any'")
    assert counts_df.agg(F.sum("n")).first()[0] == flagged_count > 0
    comparison_df = spark.read.parquet(f"{folder}/raw_vs_hourly")
    assert_same_rows(comparison_df, run_sql(RAW_VS_HOURLY_STUDY, awkward_dir))


def test_cycle_is_idempotent_and_threshold_is_configurable(
    spark, small_dir, tmp_path, folder
):
    paths = {"data": small_dir, "history": f"{folder}/history", "output": folder}
    run(spark, "cycle --start-from-stored", **paths)
    first_report = read_report_rows(tmp_path)
    votes = [int(row["votes"]) for row in first_report]
    assert votes == sorted(votes, reverse=True) and votes[0] > votes[-1] == 1
    assert all(
        re.fullmatch(r"[\d-]{10} [\d:]{8}\.\d{6}\+00:00", row["ts"])
        for row in first_report
    )

    run(spark, "compact", table=paths["history"])
    run(spark, "cycle --start-from-stored", **paths)
    assert read_report_rows(tmp_path) == first_report
    run(
        spark,
        "analyse --source history --roll-k 1.5",
        data=paths["history"],
        output=folder,
    )
    assert len(read_report_rows(tmp_path)) > len(first_report)


def test_single_station_is_collected_mirrored_and_analysed_as_csv(
    spark, small_dir, tmp_path, folder
):
    paths = {
        "history": f"{folder}/history",
        "output": folder,
        "mirror": f"{folder}/mirror",
    }
    run(spark, "collect --station MAST_01 --overwrite", data=small_dir, **paths)
    run(spark, "analyse --source csv", data=paths["mirror"], output=folder)
    summary_df = spark.read.parquet(f"{folder}/station_summary")
    stored_count = History(spark, paths["history"]).read().count()
    assert collect_sorted_tuples(summary_df, "station_id", "n_rows") == [
        ("MAST_01", stored_count)
    ]
    assert read_report_rows(tmp_path)


def test_sweep_accepts_thresholds_spike_count_and_seed(spark, small_dir, folder):
    command = "sweep --source feed --thresholds 1 2.25 --spikes 3 --seed 9"
    run(spark, command, data=small_dir, output=folder)
    sweep_df = spark.read.parquet(f"{folder}/sensitivity")
    assert collect_sorted_tuples(sweep_df.select("k", "n_spikes").distinct()) == [
        (1.0, 3),
        (2.25, 3),
    ]


def test_runs_query_by_name(spark, small_dir, folder):
    run(spark, "query quality.station_coverage", data=small_dir, output=folder)
    output_df = spark.read.parquet(f"{folder}/station_coverage")
    assert_same_rows(output_df, run_sql(STATION_COVERAGE, small_dir))
    run(spark, "query quality.cleaning_audit", data=small_dir, output=folder)
    assert spark.read.parquet(f"{folder}/audit/quarantine").count() > 0
    for unknown_query in ("quality", "quality.nothing", "nothing.station_coverage"):
        with pytest.raises(SystemExit, match="no query"):
            run(spark, f"query {unknown_query}", data=small_dir, output=folder)


def test_live_run_requires_api_url(spark, small_dir, folder):
    with pytest.raises(SystemExit, match="spark.gaugewatch.api.url"):
        run(spark, "collect --live", data=small_dir, history=folder, output=folder)


def test_live_run_requests_unknown_station_and_fails_without_responses(
    spark, small_dir, folder
):
    paths = {"data": small_dir, "history": f"{folder}/history", "output": folder}
    # Use a fake URL scheme so the request fails without network access.
    with session_setting(spark, URL_CONF_KEY, "nowhere://service"):
        with pytest.raises(SystemExit, match="Nothing was fetched.*'no_answer': 1"):
            run(spark, "collect --live --station NEW_99 --limit 25", **paths)
    summary_df = spark.read.parquet(f"{folder}/collection_summary")
    assert collect_sorted_tuples(
        summary_df, "station_id", "sent_limit", "n_stored"
    ) == [("NEW_99", 25, 0)]


def test_analyse_and_sweep_read_collected_files_in_place(spark, small_dir, folder):
    paths = {"data": small_dir, "mirror": f"{folder}/buckets"}
    run(spark, "collect-csv --start-from-files", output=f"{folder}/local", **paths)
    paths |= {"local": f"{folder}/local", "output": folder}
    run(spark, "analyse", **paths)
    run(spark, "sweep --roll-window 100 --thresholds 3", **paths)
    row_counts_sql = f"SELECT station_id, count(*) AS n_rows FROM ({COLLECT_MIRROR_AND_LOAD}) GROUP BY ALL"
    summary_df = spark.read.parquet(f"{folder}/station_summary").select(
        "station_id", "n_rows"
    )
    assert_same_rows(summary_df, run_sql(row_counts_sql, small_dir))
    sweep_df = spark.read.parquet(f"{folder}/sensitivity")
    assert sweep_df.count() == summary_df.where("n_rows > 100").count()
    assert sweep_df.agg(F.min(array_min("spike_pos"))).first()[0] >= 100
