"""Write exports and reports as CSV files with headers that round-trip losslessly.

Exports are partitioned by station as ``station=weather_<id>``, with the id URL-encoded. A large
station is split across multiple files, each sorted by timestamp.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    struct,
    substr,
    to_csv,
    try_url_decode,
    unix_micros,
    url_encode,
    when,
)

from gaugewatch.frames import union_by_name
from gaugewatch.operators.cleaning import STATION_KEY, replace_nan_with_null
from gaugewatch.runtime import session_setting, choose_task_count
from gaugewatch.schemas import MEASURES, double_fields_ddl
from gaugewatch.series import Series
from gaugewatch.sources.folder import Folder, get_task_file_system
from gaugewatch.sources.station_files import NAME_PREFIX, Batches

_MIN_SORT_KEY = -(2**63)
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_CSV_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def extract_station_id(path: Column) -> Column:
    """Extract the station id from a partition directory or ``weather_<id>.csv`` name, else null."""

    def url_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    def extract_match(pattern: str) -> Column:
        return when(path.rlike(pattern), url_decode(regexp_extract(path, pattern, 1)))

    id_from_dir = try_url_decode(
        extract_match(rf"/station={NAME_PREFIX}([^/]*)/[^/]*\z")
    )
    return coalesce(
        id_from_dir, extract_match(rf"/{NAME_PREFIX}([^/]*?)(@\d+)?\.csv\z")
    )


def format_csv_cells(measures: Sequence[str]) -> dict[str, Column]:
    """Format the timestamp and measures as CSV cells, keyed by column name. Nulls become empty."""
    cells = {"timestamp": when(isnotnull("ts"), to_csv(struct("ts"), _CSV_OPTIONS))}
    cells |= {name: col(name).cast("string") for name in measures}
    return {name: coalesce(cell, lit("")) for name, cell in cells.items()}


def sort_for_export(readings_df: DataFrame, stations_df: DataFrame) -> Series:
    """Sort each station's readings by timestamp, nulls first.

    Each station in ``stations_df`` starts with a sentinel row (``is_reading`` is false), so
    stations without readings are still included.
    """
    sort_key = coalesce(unix_micros("ts"), lit(_MIN_SORT_KEY + 1))
    sentinel_df = stations_df.select(*STATION_KEY, lit(_MIN_SORT_KEY).alias("at"))
    df = union_by_name([readings_df.withColumn("at", sort_key), sentinel_df])
    return Series.of(df, STATION_KEY, "at").with_columns(
        is_reading=col("at") > _MIN_SORT_KEY
    )


def write_station_csv(
    readings_df: DataFrame, folder: str, measures: Sequence[str] = MEASURES
) -> None:
    """Export readings to ``<folder>/stations``, overwriting the previous export.

    A ``_SUCCESS`` file marks the export as complete.
    """
    output_uri = Folder(readings_df.sparkSession, f"{folder}/stations").full_uri
    station = concat(lit(NAME_PREFIX), url_encode("station_id")).alias("station")
    df = (
        replace_nan_with_null(readings_df)
        .select(station, "ts", *measures)
        .orderBy("station", "ts")
    )
    if output_uri.startswith("file:"):
        df = _write_from_tasks(df, output_uri, measures)
    writer = df.withColumnRenamed("ts", "timestamp").write.partitionBy("station")
    writer = writer.options(partitionOverwriteMode="static", **_CSV_OPTIONS)
    # Opening a file per station is costly even for little data, so keep partitions small enough
    # to use every core.
    with session_setting(df.sparkSession, _MIN_PARTITION_SIZE_KEY, "16k"):
        writer.csv(output_uri, mode="overwrite")


def _write_from_tasks(
    df: DataFrame, output_uri: str, measures: Sequence[str]
) -> DataFrame:
    """Write sorted rows directly from each task, passing no rows on to Spark's writer.

    On a mounted file system, Hadoop without its native library spawns a ``chmod`` process for each
    directory, file and checksum, and the job commit then moves the directories sequentially.
    """
    cells = format_csv_cells(measures)
    header = ",".join(cells) + "\n"

    def iter_station_chunks(batches: Batches) -> Iterator[tuple[str, str]]:
        for stations, lines in (batch.columns for batch in batches):
            runs = pc.run_end_encode(stations)
            spans = pairwise([0, *runs.run_ends.to_pylist()])
            for station, (start, end) in zip(runs.values.to_pylist(), spans):
                yield station or _HIVE_DEFAULT_PARTITION, "\n".join(
                    [*lines[start:end].to_pylist(), ""]
                )

    def write_partition(batches: Batches) -> Batches:
        fs, base_path = get_task_file_system(output_uri)
        # Task retries are idempotent: each attempt moves identical, complete files to the same paths.
        file_name = f"part-{TaskContext.get().partitionId():05}.csv"
        temp_name = f".{uuid.uuid4().hex}.draft"
        for station, chunks in groupby(iter_station_chunks(batches), itemgetter(0)):
            path = (
                f"{base_path}/station={station.replace('%', '%25').replace('*', '%2A')}"
            )
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{temp_name}") as file:
                file.write(header.encode())
                for _, chunk in chunks:
                    file.write(chunk.encode())
            fs.move(f"{path}/{temp_name}", f"{path}/{file_name}")
        yield from ()

    line = concat_ws(",", *cells.values()).alias("line")
    return df.select("station", line).mapInArrow(write_partition, df.schema)


def read_station_csv(
    spark: SparkSession, folder: str, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Read the readings exported to ``folder`` by :func:`write_station_csv`."""
    schema = f"timestamp timestamp, {double_fields_ddl(measures)}, station string"
    # By default, partition discovery launches one listing task per station directory.
    with session_setting(spark, _LISTING_PARALLELISM_KEY, choose_task_count(spark)):
        df = spark.read.options(**_CSV_OPTIONS).csv(f"{folder}/stations", schema=schema)
    station_id = F.url_decode(substr("station", lit(len(NAME_PREFIX) + 1))).alias(
        "station_id"
    )
    return df.select(station_id, col("timestamp").alias("ts"), *measures)


def write_report_csv(report: DataFrame, folder: str, *order: str | Column) -> DataFrame:
    """Overwrite ``<folder>/anomalies`` with the report sorted by ``order``, and read it back.

    The sort order holds across part files when they are read in file name order.
    """
    path = f"{folder}/anomalies"
    report.orderBy(*order).write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    reader = report.sparkSession.read.options(multiLine="true", **_CSV_OPTIONS)
    # Spark reads empty strings back as null. Reported station ids are never null, so restore them.
    return reader.csv(path, schema=report.schema).fillna({"station_id": ""})
