"""Collector jobs for histories stored as one CSV file per station."""

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    isnull,
    lit,
    size,
    transform,
    when,
)

from gaugewatch.frames import union_by_name
from gaugewatch.functions.text import split_csv_line, truncate_and_pad_csv_line
from gaugewatch.operators.cleaning import READING_KEY, STATION_KEY, usable
from gaugewatch.runtime import checkpoint, run_concurrently
from gaugewatch.schemas import ALL_MEASURES
from gaugewatch.sources.csv_input import header_line, parse_pieces
from gaugewatch.sources.csv_output import format_csv_cells, sort_for_export
from gaugewatch.sources.mirror import Mirror
from gaugewatch.sources.responses import (
    CALL_COLUMNS,
    FETCH_ARRIVAL,
    get_accepted_responses,
    digest,
    get_valid_readings,
    rejected,
)
from gaugewatch.sources.station_files import (
    find_files,
    read_files,
    restore_files,
    station_file,
    write_files,
)
from gaugewatch.sources.tables import write_result


def start_from_files(
    files_df: DataFrame, folder: str, mirror: Mirror | None = None
) -> None:
    """Seed missing station files from a table of ``local`` and ``s3`` CSV contents."""
    seed_files_df = files_df.where(col("store") == "local").select(
        station_file(folder), "csv_text"
    )
    if mirror:
        mirrored_df = files_df.where(col("store") == "s3").join(
            mirror.files, list(STATION_KEY)
        )
        seed_files_df = seed_files_df.union(mirrored_df.select("location", "csv_text"))
    restore_files(seed_files_df)


def collect_as_csv(
    responses_df: DataFrame, folder: str, mirror: Mirror | None = None
) -> DataFrame:
    """Merge responses into the folder's files and return the stations with an accepted response.

    Only those stations' files are read and replaced, in the folder and in the mirror. Stored lines
    take precedence over fetched records and keep all their cells; columns missing from a file are
    appended. Rejected responses are written to ``<folder>/rejected_responses``.
    """
    parsed_df = digest(responses_df.select(*CALL_COLUMNS), ALL_MEASURES)
    files_df = checkpoint(
        get_accepted_responses(parsed_df)
        .select(*STATION_KEY, station_file(folder))
        .distinct()
    )
    chunks_df = checkpoint(
        read_files(find_files(files_df)).withColumn("header", header_line("csv_text"))
    )

    # Stored lines have a null fetch_id, so they sort first and are kept during deduplication.
    lines_df = usable(
        parse_pieces(chunks_df.drop("header", "location"), ["temperature"])
    )
    stored_df = lines_df.select(*READING_KEY, "line", col("line_no").alias("record_no"))
    cells = format_csv_cells(ALL_MEASURES)
    cells_by_name = create_map(*map(lit, chain(*cells.items())))
    fetched_line = array_join(
        transform("names", lambda name: cells_by_name[name]), ",", ""
    )
    stored_line = truncate_and_pad_csv_line(col("line"), col("n_stored"), size("names"))
    merged = (
        sort_for_export(
            union_by_name([stored_df, get_valid_readings(parsed_df)]), files_df
        )
        .first_copies(*FETCH_ARRIVAL)
        .join(
            checkpoint(
                _resolve_file_layouts(files_df, chunks_df, lit(list(cells)), mirror)
            )
        )
        .with_columns(
            line=when(isnull("fetch_id"), stored_line).otherwise(fetched_line)
        )
    )
    run_concurrently(
        responses_df.sparkSession,
        partial(write_files, merged),
        partial(write_result, rejected(parsed_df), folder, "rejected_responses"),
    )
    return files_df.select(*STATION_KEY)


def _resolve_file_layouts(
    files_df: DataFrame,
    chunks_df: DataFrame,
    required_columns: Column,
    mirror: Mirror | None,
) -> DataFrame:
    """Return each station's new ``header``, column ``names``, stored column count and ``locations``."""
    headers_df = chunks_df.where("piece = 0 AND header != ''").select(
        *STATION_KEY, "header"
    )
    files_df = files_df.join(headers_df, list(STATION_KEY), "left")
    locations = array("location")
    if mirror:
        mirror_files_df = mirror.files.select(
            *STATION_KEY, col("location").alias("copy")
        )
        files_df = files_df.join(mirror_files_df, list(STATION_KEY), "left")
        locations = array_distinct(array_compact(array("location", "copy")))
    stored_columns = coalesce(split_csv_line(col("header")), array())
    missing_columns = array_except(required_columns, stored_columns)
    return files_df.select(
        *STATION_KEY,
        concat_ws(",", "header", missing_columns).alias("header"),
        concat(stored_columns, missing_columns).alias("names"),
        size(stored_columns).alias("n_stored"),
        locations.alias("locations"),
    )
