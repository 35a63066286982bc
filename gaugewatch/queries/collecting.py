"""Queries that fetch, validate and store API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugewatch.frames import deduplicate_keep_first, union_by_name
from gaugewatch.operators.cleaning import READING_KEY, usable
from gaugewatch.operators.collection import build_run_log
from gaugewatch.plans.collector import (
    backfill_by_day,
    collect,
    collect_live,
    build_requests,
    store_responses,
)
from gaugewatch.plans.csv_collector import collect_as_csv, start_from_files
from gaugewatch.queries.inputs import load_stored_readings, create_working_history
from gaugewatch.runtime import checkpoint, get_job_folder
from gaugewatch.schemas import ALL_MEASURES, MEASURES
from gaugewatch.sources import responses
from gaugewatch.sources.api import RecordedApi
from gaugewatch.sources.csv_input import read_csv_folder
from gaugewatch.sources.mirror import Mirror
from gaugewatch.sources.stations import LOAD_ARRIVAL, load_stations, list_station_files
from gaugewatch.sources.tables import read_table, write_result


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses").select(*responses.CALL_COLUMNS)


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API call as no answer, HTTP error, malformed, empty, or ok with a record count."""
    classified = responses.classify_responses(_read_responses(spark, data_dir))
    return classified.select("fetch_id", "station_id", "outcome", "n_records")


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of successful responses as typed, uncleaned rows with their array index."""
    parsed = responses.parse_responses(_read_responses(spark, data_dir), ALL_MEASURES)
    columns = ["fetch_id", "record_no", "station_id", "ts_text", *ALL_MEASURES]
    return responses.get_raw_records(parsed).select(*columns)


def fetch_station_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each configured station's latest batch by replaying the recorded API responses."""
    api = RecordedApi(_read_responses(spark, data_dir))
    stations = read_table(spark, data_dir, "station_settings").select(
        "station_id", "fetch_limit"
    )
    parsed = checkpoint(responses.parse_responses(api.fetch(stations)))
    write_result(
        responses.rejected(parsed), get_job_folder(spark, "fetch"), "failed_stations"
    )
    sent_limit = col("fetch_limit").alias("sent_limit")
    columns = ["station_id", "record_no", sent_limit, "ts_text", *MEASURES]
    return responses.get_raw_records(parsed).select(*columns)


def collect_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new readings from the responses into the history, then mirror and return it."""
    folder = get_job_folder(spark, "collect")
    history = create_working_history(spark, data_dir, folder)
    mirror = Mirror(f"{folder}/mirror", read_table(spark, data_dir, "station_settings"))
    stored = collect(_read_responses(spark, data_dir), history, folder, mirror=mirror)
    return stored.select("station_id", "ts", *MEASURES)


def collect_history_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each fetched station's history with its latest batch, and return the history."""
    folder = get_job_folder(spark, "overwrite")
    history = create_working_history(spark, data_dir, folder)
    store_responses(_read_responses(spark, data_dir), history, folder, overwrite=True)
    return history.read().select("station_id", "ts", *MEASURES)


def collect_into_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the responses into the stations' local CSV files, and return the updated CSV history."""
    folder = get_job_folder(spark, "csv")
    start_from_files(read_table(spark, data_dir, "history_files"), folder)
    collect_as_csv(_read_responses(spark, data_dir), folder)
    readings = usable(read_csv_folder(spark, folder, ALL_MEASURES)).drop("location")
    return deduplicate_keep_first(readings, READING_KEY, *LOAD_ARRIVAL).select(
        *READING_KEY, *ALL_MEASURES
    )


def collect_mirror_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect into CSV files on disk, mirror them, and load each station from its configured source."""
    folder = get_job_folder(spark, "files")
    api_responses = _read_responses(spark, data_dir)
    settings = read_table(spark, data_dir, "station_settings")
    local_folder = f"{folder}/local"
    mirror = Mirror(f"{folder}/buckets", settings)
    start_from_files(read_table(spark, data_dir, "history_files"), local_folder, mirror)
    collect_as_csv(api_responses, local_folder, mirror)
    files = list_station_files(settings, local_folder, mirror.root)
    loaded = load_stations(
        settings, files, RecordedApi(api_responses), ALL_MEASURES, ["remark"]
    )
    write_result(loaded.failures, folder, "failed_stations")
    readings = deduplicate_keep_first(loaded.deliveries, READING_KEY, *LOAD_ARRIVAL)
    return readings.select(*READING_KEY, "source", *ALL_MEASURES, "remark")


def collect_live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector once for all stations in the input tables, and return each one's outcome."""
    folder = get_job_folder(spark, "live")
    api_responses = _read_responses(spark, data_dir)
    settings = read_table(spark, data_dir, "station_settings")
    known_stations = union_by_name(
        [settings, api_responses, read_table(spark, data_dir, "stored_history")]
    )
    history = create_working_history(spark, data_dir, folder)
    summary = collect_live(
        RecordedApi(api_responses),
        build_requests(known_stations, settings),
        history,
        folder,
    )
    count_columns = ["n_fetched", "n_new", "n_stored"]
    return summary.select(
        "station_id", "sent_limit", "outcome", *count_columns, "first_ts", "last_ts"
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the responses with one commit per day, then compact all commits into one snapshot."""
    history = create_working_history(spark, data_dir, get_job_folder(spark, "compact"))
    backfill_by_day(read_table(spark, data_dir, "api_responses"), history)
    history.compact()
    stored = history.read()
    run_day = col("run_day") if "run_day" in stored.columns else lit(None).cast("date")
    return stored.select(*READING_KEY, *MEASURES, run_day.alias("run_day"))


def collector_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched, new and stored counts and the stored time range after each successful call."""
    parsed = responses.digest(_read_responses(spark, data_dir), ("temperature",))
    accepted = responses.get_accepted_responses(parsed)
    fetched = responses.get_valid_readings(parsed)
    return build_run_log(load_stored_readings(spark, data_dir), accepted, fetched)
