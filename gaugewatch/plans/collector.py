"""Collector jobs: validate API responses, store their new readings and sync the mirror."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, lit

from gaugewatch.frames import alias_columns, union_by_name
from gaugewatch.functions.times import utc_day
from gaugewatch.operators.cleaning import READING_KEY, STATION_KEY
from gaugewatch.operators.quality import period_aggregates
from gaugewatch.runtime import run_concurrently
from gaugewatch.sources.api import Api
from gaugewatch.sources.history import History
from gaugewatch.sources.mirror import Mirror
from gaugewatch.sources.responses import (
    CALL_COLUMNS,
    FETCH_ARRIVAL,
    get_accepted_responses,
    digest,
    get_valid_readings,
    get_latest_responses,
    get_outcomes,
    rejected,
)
from gaugewatch.sources.tables import write_result


def store_responses(
    responses_df: DataFrame, history: History, output: str, overwrite: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write the responses' readings to the history and return the parsed responses and new rows.

    By default, new readings are inserted and existing ones are left unchanged. With ``overwrite``,
    each station's latest non-empty response replaces its entire history. Rejected responses are
    written to ``<output>/rejected_responses``.
    """
    parsed_df = digest(responses_df.select(*CALL_COLUMNS))
    readings_df = get_valid_readings(parsed_df)
    if overwrite:
        latest_df = get_latest_responses(get_accepted_responses(parsed_df))
        readings_df = readings_df.join(
            latest_df, ["station_id", "fetch_id"], "left_semi"
        )
        write_history = partial(
            history.replace_stations, latest_df, readings_df, FETCH_ARRIVAL
        )
    else:
        write_history = partial(history.insert_new, readings_df, FETCH_ARRIVAL)
    write_rejected = partial(
        write_result, rejected(parsed_df), output, "rejected_responses"
    )
    return parsed_df, run_concurrently(history.spark, write_history, write_rejected)[0]


def collect(
    responses_df: DataFrame,
    history: History,
    output: str,
    *,
    stations: Sequence[str] | None = None,
    overwrite: bool = False,
    mirror: Mirror | None = None,
) -> DataFrame:
    """Store recorded responses for ``stations`` (default: all) and return the updated history.

    Also writes each station's fetched count, stored total and time span to
    ``<output>/collection_summary``, and syncs the mirror if one is given.
    """
    station_filter = (
        lit(True) if stations is None else col("station_id").isin(list(stations))
    )
    parsed_df, inserted_df = store_responses(
        responses_df.where(station_filter), history, output, overwrite
    )
    stored_df = history.read()
    summary_df = _build_collection_summary(
        inserted_df if overwrite else get_valid_readings(parsed_df),
        stored_df.where(station_filter),
    )
    actions = [partial(write_result, summary_df, output, "collection_summary")]
    if mirror:
        filtered_mirror = mirror._replace(
            settings=mirror.settings.where(station_filter)
        )
        actions.append(partial(filtered_mirror.catch_up, history))
    run_concurrently(history.spark, *actions)
    return stored_df


def build_requests(
    stations: DataFrame, settings_df: DataFrame, limit: int | None = None
) -> DataFrame:
    """Build one request per station, configured or not; ``limit`` overrides its ``fetch_limit``."""
    station_keys_df = stations.select(*STATION_KEY).distinct()
    if limit is not None:
        return station_keys_df.withColumn("fetch_limit", lit(limit))
    return station_keys_df.join(
        settings_df.select(*STATION_KEY, "fetch_limit"), list(STATION_KEY), "left"
    )


def collect_live(
    api: Api,
    requests_df: DataFrame,
    history: History,
    output: str,
    *,
    overwrite: bool = False,
    mirror: Mirror | None = None,
) -> DataFrame:
    """Make each request once, store the answers, and return ``<output>/collection_summary``.

    It has each station's ``sent_limit`` and ``outcome``, the instants fetched and added, and the
    size and span of its history afterwards. One station's failure affects no other.
    """
    responses_df = api.fetch(requests_df)
    parsed_df, inserted_df = store_responses(responses_df, history, output, overwrite)
    requested_df = responses_df.select(
        *STATION_KEY, col("fetch_limit").alias("sent_limit")
    )
    if mirror:
        mirror_settings_df = mirror.settings.join(
            requested_df, list(STATION_KEY), "left_semi"
        )
        mirror._replace(settings=mirror_settings_df).catch_up(history)
    totals_df = _build_collection_summary(
        get_valid_readings(parsed_df), history.read(matching=requested_df)
    )
    summary_df = (
        requested_df.join(
            get_outcomes(parsed_df).select(*STATION_KEY, "outcome"), "station_id"
        )
        .join(
            inserted_df.groupBy(*STATION_KEY).agg(count("*").alias("n_new")),
            "station_id",
            "left",
        )
        .join(totals_df, "station_id", "left")
        .fillna(0, ["n_fetched", "n_new", "n_stored"])
    )
    return write_result(summary_df, output, "collection_summary")


def backfill_by_day(responses_df: DataFrame, history: History) -> None:
    """Backfill recorded responses as one collector run per UTC day, identified by ``run_day``."""
    calls_df = responses_df.select(
        *CALL_COLUMNS, utc_day("fetched_at").alias("run_day")
    )
    run_days = calls_df.agg(collect_set("run_day")).first()[0]
    readings_df = get_valid_readings(digest(calls_df), "run_day").where(
        col("run_day").isNotNull()
    )
    history.insert_new(readings_df, ("run_day", *FETCH_ARRIVAL), runs=run_days)


def _build_collection_summary(
    incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    fetched_df = incoming_df.select(
        "station_id", col("ts").alias("fetched_ts")
    ).distinct()
    aggregates = {
        "n_fetched": count("fetched_ts"),
        "n_stored": count("ts"),
        **period_aggregates(),
    }
    return (
        union_by_name([fetched_df, stored_df.select(*READING_KEY)])
        .groupBy("station_id")
        .agg(*alias_columns(aggregates))
    )
