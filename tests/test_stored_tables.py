"""Tests that stored tables stay consistent across repeated, interrupted and resumed runs."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from gaugewatch.cli import main
from gaugewatch.plans.refresh import HourlyMeansTable, RollingScoresTable
from gaugewatch.queries.histories_sql import REFRESH_HOURLY_MEANS
from gaugewatch.queries.inputs import load_new_batches, load_stored_readings
from gaugewatch.queries.shared_sql import MERGED_READINGS, rolling_stats_sql
from gaugewatch.runtime import session_setting
from gaugewatch.schemas import MEASURES
from gaugewatch.sources import growing_table
from gaugewatch.sources.folder import Folder
from gaugewatch.sources.growing_table import GrowingTable, ManifestLog
from gaugewatch.sources.history import History
from gaugewatch.streaming.accumulating import HourlyMeansStream
from gaugewatch.streaming.ordered import RollingScoreStream
from tests.building import START, make_feed, table, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_sql
from tests.shuffles import count_shuffled_rows
from tests.stopping import stopped_before_commit

ARRIVAL_ORDER_COLUMNS = ["reading_id"]
MINUTES_PER_WEEK = 7 * 24 * 60


def read_history_rows(history):
    return collect_sorted_tuples(history.read(), "station_id", "ts", "temperature")


def test_insert_new_keeps_existing_rows_and_adds_late_rows(spark, folder):
    history = History(spark, folder).start_from(
        make_feed(spark, ("A", 0, 1.0), ("A", 3 * MINUTES_PER_WEEK, 2.0))
    )
    batch_df = make_feed(
        spark,
        ("A", 0, 9.0),
        ("A", -50 * MINUTES_PER_WEEK, 3.0),
        ("A", -50 * MINUTES_PER_WEEK, 9.0),
    )
    assert history.insert_new(batch_df, ARRIVAL_ORDER_COLUMNS).count() == 1
    assert history.insert_new(batch_df, ARRIVAL_ORDER_COLUMNS).count() == 0
    assert history.insert_new(make_feed(spark), ARRIVAL_ORDER_COLUMNS).count() == 0
    assert read_history_rows(history) == [
        ("A", -50 * MINUTES_PER_WEEK, 3.0),
        ("A", 0, 1.0),
        ("A", 3 * MINUTES_PER_WEEK, 2.0),
    ]


def test_schema_evolution_persists_new_columns(spark, folder):
    history = History(spark, folder).start_from(make_feed(spark, ("A", 0, 1.0)))
    history.insert_new(
        make_feed(spark, ("A", 10, 2.0)).withColumn("dew_point", lit(-1.0)),
        ARRIVAL_ORDER_COLUMNS,
    )
    history.insert_new(
        make_feed(spark, ("A", 20, 3.0)).drop("humidity"), ARRIVAL_ORDER_COLUMNS
    )
    stored_df = History(spark, folder).read()
    assert collect_sorted_tuples(stored_df, "ts", "dew_point") == [
        (0, None),
        (10, -1.0),
        (20, None),
    ]
    assert "humidity" in stored_df.columns


def test_interrupted_replace_leaves_table_unchanged(spark, folder):
    history = History(spark, folder).start_from(
        make_feed(spark, ("A", 0, 1.0), ("B", 0, 2.0))
    )
    replacement_df = make_feed(spark, ("A", 10, 3.0))
    with stopped_before_commit():
        history.replace_stations(replacement_df, replacement_df, ARRIVAL_ORDER_COLUMNS)
    history.insert_new(make_feed(spark, ("B", 10, 4.0)), ARRIVAL_ORDER_COLUMNS)
    assert read_history_rows(history) == [("A", 0, 1.0), ("B", 0, 2.0), ("B", 10, 4.0)]


def test_station_replacement_drops_old_rows_and_survives_compaction(spark, folder):
    history = History(spark, folder).start_from(
        make_feed(spark, ("A", 0, 1.0), ("B", 0, 2.0))
    )
    replacement_df = make_feed(spark, ("A", 10, 3.0))
    history.replace_stations(replacement_df, replacement_df, ARRIVAL_ORDER_COLUMNS)
    history.insert_new(
        make_feed(spark, ("A", 0, 5.0), ("A", 10, 9.0)), ARRIVAL_ORDER_COLUMNS
    )
    expected = [("A", 0, 5.0), ("A", 10, 3.0), ("B", 0, 2.0)]
    assert read_history_rows(history) == expected
    history.compact()
    assert (read_history_rows(history), len(history.commits())) == (expected, 1)
    history.insert_new(
        make_feed(spark, ("B", 0, 9.0), ("C", 0, 6.0)), ARRIVAL_ORDER_COLUMNS
    )
    assert read_history_rows(history) == [*expected, ("C", 0, 6.0)]


def test_numbered_commits_are_idempotent_and_support_time_travel(spark, folder):
    def make_counts_df(**counts):
        return table(
            spark, "key string, n int", [{"key": k, "n": n} for k, n in counts.items()]
        )

    counts_table = GrowingTable(spark, folder, ["key"])
    with pytest.raises(FileNotFoundError):
        counts_table.read()
    counts_table.upsert(make_counts_df(a=1, b=1), number=0)
    with stopped_before_commit():
        counts_table.upsert(make_counts_df(a=7, z=7), number=1)
    counts_table.upsert(make_counts_df(a=2), number=1)
    counts_table.upsert(make_counts_df(a=8), number=1)
    assert collect_sorted_tuples(counts_table.read()) == [("a", 2), ("b", 1)]
    assert collect_sorted_tuples(counts_table.read(before=1)) == [("a", 1), ("b", 1)]


def test_incremental_hourly_refresh_counts_each_reading_once(
    spark, awkward_dir, folder
):
    history = History(spark, f"{folder}/history").start_from(
        load_stored_readings(spark, awkward_dir)
    )
    hourly = HourlyMeansTable(spark, f"{folder}/hourly")
    hourly.build(history.read())
    batches_df = load_new_batches(spark, awkward_dir)
    earlier_df = batches_df.where("batch_id < 60")
    later_df = batches_df.where("batch_id >= 60")
    with stopped_before_commit():
        hourly.refresh(history.read(), earlier_df)
    for batch_df in (earlier_df, later_df, earlier_df):
        hourly.refresh(history.read(), batch_df)
        history.insert_new(batch_df, ["batch_id", "record_no"])
    assert_same_rows(hourly.table.read(), run_sql(REFRESH_HOURLY_MEANS, awkward_dir))


def test_incremental_score_refresh_matches_full_recompute(spark, awkward_dir, folder):
    scores = RollingScoresTable(spark, folder)
    scores.build(load_stored_readings(spark, awkward_dir))
    batches_df = load_new_batches(spark, awkward_dir)
    assert scores.refresh(batches_df.where("batch_id < 20")).count() > 0
    assert scores.refresh(batches_df).count() > 0
    assert scores.refresh(batches_df).count() == 0
    expected = run_sql(
        f"SELECT station_id, ts, roll_z FROM {rolling_stats_sql(MERGED_READINGS)}",
        awkward_dir,
    )
    assert_same_rows(scores.table.read().select(*expected.column_names), expected)


def create_historical_readings(spark, n_per_station):
    """Create readings for ten stations at ten-minute intervals, ending at ``START``."""
    minutes_ago = 10 * floor(col("id") / 10)
    return spark.range(10 * n_per_station, numPartitions=2).select(
        (-col("id") - 1).alias("reading_id"),
        (col("id") % 10).cast("string").alias("station_id"),
        timestamp_seconds(int(START.timestamp()) - 60 * minutes_ago).alias("ts"),
        *[(col("id") % 7 * 1.0).alias(name) for name in MEASURES],
    )


def merging(spark, folder, past):
    history = History(spark, folder).start_from(past)
    return lambda batch_df: history.insert_new(batch_df, ARRIVAL_ORDER_COLUMNS), history


def rescoring(spark, folder, past):
    scores = RollingScoresTable(spark, folder)
    scores.build(past)
    scores.table.upsert(scores.table.read().where("station_id = '1'").limit(1))
    arrival_columns = {"batch_id": lit(0), "record_no": col("reading_id")}
    return (
        lambda batch_df: scores.refresh(batch_df.withColumns(arrival_columns)),
        scores.table,
    )


def make_stream_starter(stream_cls):
    def start_stream(spark, folder, past):
        job = stream_cls(spark, folder)
        job.process(past, 0)
        return lambda batch_df: job.process(batch_df, 1), job.kept

    return start_stream


@pytest.mark.parametrize(
    "start",
    [
        merging,
        rescoring,
        make_stream_starter(HourlyMeansStream),
        make_stream_starter(RollingScoreStream),
    ],
    ids=["merge", "refresh", "hourly stream", "rolling stream"],
)
def test_batch_shuffle_size_does_not_scale_with_history_length(spark, folder, start):
    shuffled_row_counts = []
    for history_length in (300, 3000):
        process_batch, target_table = start(
            spark,
            f"{folder}/{history_length}",
            create_historical_readings(spark, history_length),
        )
        late_reading = ("9", 205 - 10 * history_length, 1.0)
        batch_df = make_feed(
            spark, *[(str(n), m, 1.0) for n in range(9) for m in (0, 10)], late_reading
        )
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            shuffled_row_counts.append(
                count_shuffled_rows(spark, lambda: process_batch(batch_df))
            )
        assert target_table.read().count() == 10 * history_length + 10
    assert 0 < shuffled_row_counts[1] < 1.5 * shuffled_row_counts[0]


def test_upsert_and_replace_commits_are_auto_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr(growing_table, "FOLD_AT", 2)
    history, expected = History(spark, folder), {}
    for commit_number in range(13):
        station, minute = "AB"[commit_number % 2], commit_number % 3 * MINUTES_PER_WEEK
        batch_df = make_feed(spark, (station, minute, float(commit_number)))
        if commit_number in (5, 8):
            history.replace_series(batch_df, batch_df)
            expected = {
                key: value for key, value in expected.items() if key[0] != station
            }
        else:
            history.upsert(batch_df)
        expected[station, minute] = commit_number
        assert read_history_rows(history) == [
            (*key, value) for key, value in sorted(expected.items())
        ]
        assert len(history.commits()) == 1 + commit_number.bit_count()
    assert collect_sorted_tuples(history.read(before=1), "temperature") == [(0.0,)]


def test_compact_command_is_atomic_and_idempotent(spark, folder):
    hourly = HourlyMeansTable(spark, folder)
    hourly.build(make_feed(spark, ("A", 0, 1.0), ("A", MINUTES_PER_WEEK, 2.0)))
    hourly.table.upsert(
        hourly.table.read().limit(1).withColumn("mean_temperature", lit(5.0))
    )
    rows_before = collect_sorted_tuples(hourly.table.read())
    with stopped_before_commit():
        main(["compact", "--table", folder], spark)
    assert (
        collect_sorted_tuples(hourly.table.read()),
        len(hourly.table.commits()),
    ) == (rows_before, 2)
    for _ in range(2):
        main(["compact", "--table", folder], spark)
        assert (
            collect_sorted_tuples(hourly.table.read()),
            len(hourly.table.commits()),
        ) == (rows_before, 1)


def test_finding_latest_manifest_needs_few_file_lookups(spark, tmp_path, folder):
    (tmp_path / "_manifests").mkdir()
    for version in range(5000):
        manifest_json = f'{{"commits": [[{version}, "append", []]]}}'
        (tmp_path / f"_manifests/{version}.json").write_text(manifest_json)
    manifest_log = ManifestLog(Folder(spark, folder))
    for max_lookups in (30, 1):
        with patch.object(
            Folder, "find", autospec=True, side_effect=Folder.find
        ) as mock_find:
            assert manifest_log.latest()["commits"][0].number == 4999
        assert mock_find.call_count <= max_lookups


def test_unmatched_stations_are_filtered_before_merging_upserts(spark, folder, capsys):
    history = History(spark, folder)
    for value in (1.0, 2.0):
        history.upsert(
            make_feed(
                spark,
                ("A", 0, value),
                ("B", 0, value),
                ("A", 5 * MINUTES_PER_WEEK, value),
            )
        )
    matched_df = history.read(matching=make_feed(spark, ("A", 0, 9.0)))
    matched_df.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Aggregate") < plan.index("BroadcastHashJoin")
    assert plan.count("partial_min_by") == 1
    assert len({file.split("/")[-2] for file in matched_df.inputFiles()}) == 1
    assert collect_sorted_tuples(matched_df, "station_id", "ts", "temperature") == [
        ("A", 0, 2.0)
    ]
