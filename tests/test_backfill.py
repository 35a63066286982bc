"""Test that a backfill commits one day at a time. All API responses are synthetic."""

from pyspark.sql.functions import datediff, lit

from gaugewatch.plans.collector import backfill_by_day
from gaugewatch.sources.history import History
from tests.building import (
    ts_at,
    make_response_body,
    make_feed,
    table,
    collect_sorted_tuples,
)
from tests.shuffles import count_rows_read
from tests.stopping import stopped_before_commit

MINUTES_PER_DAY = 24 * 60


def create_responses_df(spark, *response_specs):
    """Build an API responses DataFrame from (fetch_id, station_id, day, body) tuples."""
    rows = [
        {
            "fetch_id": fetch_id,
            "station_id": station_id,
            "fetched_at": None if day is None else ts_at(day * MINUTES_PER_DAY),
            "http_status": 200,
            "body": body,
        }
        for fetch_id, station_id, day, body in response_specs
    ]
    return table(spark, "api_responses", rows)


def read_history_rows(history):
    history_df = history.read().withColumn(
        "day", datediff("run_day", lit(ts_at(0).date()))
    )
    return collect_sorted_tuples(history_df, "ts", "temperature", "day")


def test_backfill_scans_history_once_for_all_days(spark, folder):
    n_existing = 5000
    existing_df = make_feed(spark, *[("A", n / 10, 1.0) for n in range(n_existing)])
    history = History(spark, folder).start_from(existing_df)
    responses_df = create_responses_df(
        spark,
        *[
            (day, "A", day, make_response_body((0, 9), (600 + day, 2)))
            for day in range(4)
        ],
    )
    assert (
        n_existing
        <= count_rows_read(spark, lambda: backfill_by_day(responses_df, history))
        < 2 * n_existing
    )
    assert history.read().count() == n_existing + 4


def test_each_day_commits_only_new_readings(spark, folder):
    history = History(spark, folder).start_from(make_feed(spark, ("A", 0, 1.0)))
    responses_df = create_responses_df(
        spark,
        (8, "A", 0, make_response_body((10, 9))),
        *[(7, "A", 0, make_response_body((0, 9), (10, 2), (10, 9), (20, None)))] * 2,
        (6, None, 0, make_response_body((40, 9))),
        (5, "A", 1, "<html>"),
        (4, "A", 1, None),
        (3, "A", 2, make_response_body((10, 9), (20, 3), (-30 * MINUTES_PER_DAY, 4))),
        (7, "A", 2, make_response_body((30, 5))),
        (1, "A", None, make_response_body((10, 9), (50, 9))),
    )
    expected = [
        (-30 * MINUTES_PER_DAY, 4.0, 2),
        (0, 1.0, None),
        (10, 2.0, 0),
        (20, 3.0, 2),
        (30, 5.0, 2),
    ]
    with stopped_before_commit():
        backfill_by_day(responses_df, history)
    backfill_by_day(responses_df, history)
    assert read_history_rows(history) == expected
    assert [commit.number for commit in history.commits()] == [-1, 0, 1, 2]
    inserted_rows = collect_sorted_tuples(history.changes_after(-1), "commit", "ts")
    assert inserted_rows == [(0, 10), (2, -30 * MINUTES_PER_DAY), (2, 20), (2, 30)]

    history.compact()
    backfill_by_day(responses_df, history)
    assert read_history_rows(history) == expected


def test_new_history_handles_empty_input_and_rejected_responses(spark, folder):
    history = History(spark, folder)
    backfill_by_day(create_responses_df(spark), history)
    assert history.commits() == []
    backfill_by_day(create_responses_df(spark, (0, "A", 0, "[]")), history)
    assert (len(history.commits()), read_history_rows(history)) == (1, [])
