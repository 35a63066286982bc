"""Load each station's readings from its configured source."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from gaugewatch.frames import broadcast_if_small, union_by_name
from gaugewatch.functions.numbers import finite_or_null, null_to_false
from gaugewatch.operators.cleaning import READING_KEY, usable
from gaugewatch.runtime import checkpoint, run_concurrently
from gaugewatch.schemas import MEASURES
from gaugewatch.sources.api import Api
from gaugewatch.sources.csv_input import read_csv_files, read_csv_texts
from gaugewatch.sources.responses import digest, get_valid_readings, rejected
from gaugewatch.sources.station_files import find_files, mirror_files, station_file

LOAD_ARRIVAL = ("line_no",)


class LoadResult(NamedTuple):
    """Usable readings with their ``source`` and ``line_no``, and stations that failed to load."""

    deliveries: DataFrame
    failures: DataFrame


def list_station_files(
    settings_df: DataFrame, folder: str | None, mirror_root: str | None
) -> DataFrame:
    """List station files in the local ``folder`` and in the buckets under ``mirror_root``."""
    location_dfs = []
    if folder:
        local_df = settings_df.select("station_id", station_file(folder))
        location_dfs.append(local_df.withColumn("store", lit("local")))
    if mirror_root:
        mirror_df = mirror_files(settings_df, mirror_root).drop("target")
        location_dfs.append(mirror_df.withColumn("store", lit("s3")))
    return find_files(union_by_name(location_dfs))


def choose_sources(settings_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Resolve each station's ``source``, with a failure ``reason`` if it is unavailable.

    Stations configured for ``s3`` use their mirrored file and have no fallback. All others use
    their local file if it exists, even when empty, and otherwise fall back to the API.
    """
    availability_df = files_df.groupBy("station_id").agg(
        bool_or(col("store") == "local").alias("has_local"),
        bool_or(col("store") == "s3").alias("has_s3"),
    )
    uses_s3 = null_to_false(col("data_source") == "s3")
    source = when(uses_s3, "s3").when(col("has_local"), "local").otherwise("api")
    reason = when(uses_s3 & ~null_to_false(col("s3_bucket") != ""), "no_bucket").when(
        uses_s3 & ~null_to_false(col("has_s3")), "no_file"
    )
    return settings_df.join(availability_df, "station_id", "left").select(
        "station_id", "fetch_limit", source.alias("source"), reason.alias("reason")
    )


def load_stations(
    settings_df: DataFrame,
    files_df: DataFrame,
    api: Api,
    measures: tuple[str, ...] = MEASURES,
    text_cols: Sequence[str] = (),
) -> LoadResult:
    """Load every configured station. Only the selected files are parsed, once each.

    ``files_df`` is either a file listing, as returned by :func:`list_station_files`, or holds the
    file contents in a ``csv_text`` column.
    """
    read_csv = read_csv_texts if "csv_text" in files_df.columns else read_csv_files
    sources_df = checkpoint(choose_sources(settings_df, files_df))
    columns = [*READING_KEY, "source", "line_no", *measures]

    def read_files() -> DataFrame:
        readable_df = broadcast_if_small(sources_df.where(col("reason").isNull()))
        candidates_df = files_df.withColumnRenamed("store", "source")
        selected_df = candidates_df.join(
            readable_df, ["station_id", "source"], "left_semi"
        )
        return checkpoint(
            usable(read_csv(selected_df, measures, text_cols)).select(
                *columns, *text_cols
            )
        )

    def fetch_from_api() -> DataFrame:
        requests_df = sources_df.where(col("source") == "api").select(
            "station_id", "fetch_limit"
        )
        return digest(api.fetch(requests_df), measures)

    file_readings_df, parsed_df = run_concurrently(
        settings_df.sparkSession, read_files, fetch_from_api
    )
    api_readings_df = get_valid_readings(parsed_df).withColumns(
        {
            "source": lit("api"),
            "line_no": col("record_no").cast("long"),
            **{name: finite_or_null(col(name)) for name in measures},
        }
    )
    failures_df = union_by_name(
        [sources_df.where(col("reason").isNotNull()), rejected(parsed_df)]
    )
    return LoadResult(
        union_by_name([file_readings_df, api_readings_df.select(*columns)]),
        failures_df.select(
            "station_id", coalesce("source", lit("api")).alias("source"), "reason"
        ),
    )
