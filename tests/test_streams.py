"""Tests that stream results do not depend on micro-batch boundaries, failures or restarts."""

import random
from datetime import timedelta

import pytest

from gaugewatch.cli import main
from gaugewatch.operators.cleaning import to_station_series
from gaugewatch.operators.forest import score_with_models
from gaugewatch.plans.models import load_models, train_and_save_models
from gaugewatch.queries import streams_sql
from gaugewatch.queries.shared_sql import READINGS_WITH_LATENESS
from gaugewatch.sources.history import History
from gaugewatch.sources.tables import read_table
from gaugewatch.streaming.accumulating import (
    CollectorStream,
    CoverageStream,
    HourlyMeansStream,
)
from gaugewatch.streaming.monitor import MonitorStream
from gaugewatch.streaming.ordered import (
    ForestScoreStream,
    HourlyScoreStream,
    RollingScoreStream,
)
from gaugewatch.streaming.replay import replay
from tests.building import (
    make_response_body,
    make_feed,
    responses,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import stopped_before_commit


@pytest.fixture
def inbox(folder):
    return f"{folder}/inbox"


def append_to_inbox(df, inbox):
    df.write.mode("append").parquet(inbox)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (RollingScoreStream, streams_sql.STREAM_ROLLING_ZSCORE),
        (HourlyScoreStream, streams_sql.STREAM_HOURLY_ZSCORE),
    ],
    ids=["rolling", "hourly"],
)
def test_scores_from_small_micro_batches_match_reference_sql(
    spark, awkward_dir, folder, kind, sql
):
    job = kind(spark, folder)
    scores_df = replay(job, read_table(spark, awkward_dir, "readings"), deliveries=6)
    assert_same_rows(scores_df, run_sql(sql, awkward_dir))
    late_readings_sql = f"SELECT station_id, ts, late_us FROM {READINGS_WITH_LATENESS} WHERE late_us > 3600e6"
    expected = run_sql(late_readings_sql, awkward_dir)
    assert_same_rows(job.late.read().select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("kind", "stopped_at", "sql"),
    [
        (RollingScoreStream, "/scores", streams_sql.STREAM_ROLLING_ZSCORE),
        (RollingScoreStream, "/late_readings", streams_sql.STREAM_ROLLING_ZSCORE),
        (HourlyMeansStream, "/hourly_means", streams_sql.STREAM_HOURLY_MEANS),
        (CoverageStream, "/kept_readings", streams_sql.STREAM_STATION_COVERAGE),
        (CollectorStream, "/rejected_responses", streams_sql.STREAM_COLLECT_HISTORY),
    ],
    ids=[
        "scores",
        "late readings",
        "hourly means",
        "kept readings",
        "rejected responses",
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, awkward_dir, folder, inbox, kind, stopped_at, sql
):
    source_df = read_table(spark, awkward_dir, kind.source)
    append_to_inbox(source_df.where(f"{kind.arrival} < 200"), inbox)
    kind(spark, folder).catch_up(inbox)
    append_to_inbox(source_df.where(f"{kind.arrival} >= 200"), inbox)
    with stopped_before_commit(stopped_at):
        kind(spark, folder).catch_up(inbox)
    resumed_job = kind(spark, folder)
    resumed_job.catch_up(inbox, input_ended=True)
    assert_same_rows(resumed_job.result(), run_sql(sql, awkward_dir))


def test_one_hour_watermark_is_tracked_per_station(spark, folder, inbox):
    job = RollingScoreStream(spark, folder)

    def collect_scored_keys():
        return collect_sorted_tuples(job.result(), "station_id", "ts")

    append_to_inbox(
        make_feed(spark, ("A", 0, 1.0), ("A", 100, 1.0), ("B", 5, 1.0)), inbox
    )
    job.catch_up(inbox)
    assert collect_scored_keys() == [("A", 0)]

    out_of_order_readings = [
        ("A", 40, 1.0),
        ("A", 39, 1.0),
        ("A", 0, 2.0),
        ("B", 0, 1.0),
    ]
    append_to_inbox(make_feed(spark, *out_of_order_readings, first_id=10), inbox)
    job.catch_up(inbox, input_ended=True)
    assert collect_scored_keys() == [
        ("A", 0),
        ("A", 40),
        ("A", 100),
        ("B", 0),
        ("B", 5),
    ]
    assert collect_sorted_tuples(job.late.read(), "station_id", "ts") == [("A", 39)]

    append_to_inbox(make_feed(spark, ("A", 200, 1.0), first_id=20), inbox)
    job.catch_up(inbox, input_ended=True)
    assert collect_scored_keys() == [
        ("A", 0),
        ("A", 40),
        ("A", 100),
        ("A", 200),
        ("B", 0),
        ("B", 5),
    ]


def test_collector_records_rejected_responses_and_keeps_running(spark, folder, inbox):
    append_to_inbox(responses(spark, ("A", 200, "<html>"), ("A", None, None)), inbox)
    job = CollectorStream(spark, folder)
    query = job.start(inbox, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_to_inbox(
            responses(spark, ("A", 200, make_response_body((0, 1))), first_id=2), inbox
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result(), "station_id", "ts", "fetch_id") == [
        ("A", 0, 2)
    ]
    assert collect_sorted_tuples(job.rejected.read(), "fetch_id", "reason") == [
        (0, "malformed"),
        (1, "no_answer"),
    ]


def test_models_trained_via_cli_score_a_stream(spark, folder, inbox):
    rng = random.Random(0)
    training_readings = [("A", 10 * n, rng.gauss(10.3, 0.5)) for n in range(100)]
    History(spark, f"{folder}/history").start_from(make_feed(spark, *training_readings))
    main(["train", "--history", f"{folder}/history", "--output", folder], spark)
    append_to_inbox(
        make_feed(spark, ("A", 2000, 10.3), ("A", 2010, 50.0), ("A", 2100, 10.3)), inbox
    )
    stream_args = ["stream", "--inbox", inbox, "--learned-from"]
    main([*stream_args, folder, "--output", f"{folder}/forest", "forest-scores"], spark)
    main(
        [*stream_args, f"{folder}/history", "--output", f"{folder}/baseline", "alerts"],
        spark,
    )
    scores_df = spark.read.parquet(f"{folder}/forest/scores")
    assert collect_sorted_tuples(scores_df, "ts", "iso_anom") == [
        (2000, False),
        (2010, True),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{folder}/baseline/alerts"), "ts"
    ) == [(2010,)]


def test_retraining_between_restarts_does_not_change_scores(spark, folder, inbox):
    for run, mean in enumerate((10, 40)):
        rng = random.Random(run)
        train_and_save_models(
            make_feed(spark, *[("A", n, rng.gauss(mean, 1)) for n in range(100)]),
            folder,
        )
        append_to_inbox(
            make_feed(spark, ("A", 1000 * (run + 1), 10.0), first_id=run), inbox
        )
        job = ForestScoreStream(
            spark, f"{folder}/job", load_models(spark, folder), timedelta(0)
        )
        job.catch_up(inbox)
    first_score, second_score = collect_sorted_tuples(job.result(), "iso_score")
    assert first_score == second_score


@pytest.mark.parametrize("deliveries", [1, 3])
def test_monitor_scores_readings_as_of_response_arrival(
    spark, awkward_dir, folder, split_above, deliveries
):
    baseline_df = read_table(spark, awkward_dir, "stored_history")
    job = MonitorStream(spark, folder, baseline_df)
    split_above(100 if deliveries == 1 else 100_000)
    scores_df = replay(job, read_table(spark, awkward_dir, "api_responses"), deliveries)
    expected = run_sql(streams_sql.RULES_ON_ARRIVAL, awkward_dir)
    assert_same_rows(scores_df.select(*expected.column_names), expected)
    forest_scores_df = score_with_models(
        to_station_series(scores_df.drop("iso_anom")), job.models.read()
    ).rows
    assert_same_rows(forest_scores_df.select(*scores_df.columns), scores_df)
    assert_same_rows(job.alerts.read().drop("tier"), scores_df.where("votes > 0"))


def test_monitor_resumes_with_original_baseline(spark, folder, inbox):
    baseline_df = make_feed(spark, *[("A", 10 * n, 10.0 + n % 2) for n in range(40)])
    api_responses = [
        ("A", 200, make_response_body((400, 10), (410, 50))),
        ("B", 200, make_response_body((0, 9))),
    ]
    append_to_inbox(responses(spark, *api_responses), inbox)
    job = MonitorStream(spark, folder, baseline_df)
    with stopped_before_commit("/alerts"):
        job.catch_up(inbox)
    resumed_job = MonitorStream(spark, folder, make_feed(spark))
    resumed_job.catch_up(inbox)
    assert collect_sorted_tuples(resumed_job.result(), "station_id", "ts") == [
        ("A", 400),
        ("A", 410),
        ("B", 0),
    ]
    assert collect_sorted_tuples(resumed_job.alerts.read(), "ts", "rate", "tier") == [
        (410, 40.0, "high")
    ]


def test_backlog_is_processed_in_batches_and_commits_are_compacted(
    spark, folder, inbox
):
    for i in range(10):
        append_to_inbox(make_feed(spark, ("A", i, 1.0), first_id=i).coalesce(1), inbox)
    main(
        [
            "stream",
            "coverage",
            "--inbox",
            inbox,
            "--output",
            folder,
            "--max-batch-bytes=1",
        ],
        spark,
    )
    job = CoverageStream(spark, folder)
    assert [commit.number for commit in job.status.commits()] == [0, 8, 9]
    assert collect_sorted_tuples(job.result(), "n_rows", "first_ts", "last_ts") == [
        (10, 0, 9)
    ]
