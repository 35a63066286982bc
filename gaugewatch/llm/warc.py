"""Write web pages to WARC archives, and read archives of any size in parallel byte ranges.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore lists every candidate record with its successor, and pointer jumping selects the
chain that starts at byte 0: in numpy within a range, and by iterative self-joins across ranges.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gaugewatch.llm.corpus import (
    Batches,
    prepare_lookup_table,
    checkpoint_and_clean_shuffle,
)
from gaugewatch.llm.warc_records import (
    ArchiveRangeReader,
    serialize_page_record,
    compute_payload_digest,
)
from gaugewatch.sources.folder import qualify_location, get_task_file_system

_RANGES_PER_TASK = 16
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compress: bool = True,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to new files in ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the others become revisit records. A null ``html`` is written
    as empty and a null ``url`` as ``about:blank``. Rows with a null id are dropped, duplicate rows
    are each written, and other columns are ignored.

    Returns a manifest with the ``path`` and ``length`` of each file, empty if the input is empty.
    Files roll over after the record that reaches ``file_bytes``. Read from the manifest, as it
    excludes the output of failed task attempts. ``folder`` may be on any file system that pyarrow
    supports.
    """
    html = coalesce("html", lit("")).cast("binary").alias("html")
    url = coalesce("url", lit("about:blank")).alias("url")
    pages = pages.select("page_id", url, html).where(col("page_id").isNotNull())
    large_pages = pages.where(octet_length("html") >= min_revisit_bytes)
    digests = checkpoint_and_clean_shuffle(
        large_pages.select("page_id", unhex(sha2("html", 256)).alias("digest"))
    )
    id_bounds = F.min("page_id").alias("first_id"), F.max("page_id").alias(
        "original_id"
    )
    originals = checkpoint_and_clean_shuffle(
        digests.groupBy("digest").agg(*id_bounds).where("first_id < original_id")
    )
    revisits = digests.join(originals, "digest").where("page_id != original_id")
    revisits = prepare_lookup_table(
        revisits.select("page_id", "original_id").distinct()
    )
    folder, date = qualify_location(folder), datetime.now(UTC).strftime(
        "%Y-%m-%dT%H:%M:%S.%fZ"
    )

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in batch[start : start + 256].to_pylist()
        )
        records = (serialize_page_record(*row.values(), date, compress) for row in rows)
        for first_record in records:
            uri = f"{folder}/{uuid.uuid4().hex}.warc{'.gz' if compress else ''}"
            fs, path = get_task_file_system(uri)
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if (length := file.tell()) >= file_bytes:
                        break
            yield pa.record_batch({"path": [uri], "length": [length]})

    pages_with_original_id = pages.join(revisits, "page_id", "left")
    return checkpoint_and_clean_shuffle(
        pages_with_original_id.mapInArrow(write_partition, "path string, length long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of the ``.warc`` and ``.warc.gz`` files in a folder."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path", "length")


def read_archives(
    files: DataFrame, range_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read all records from the listed files. A record may span any number of byte ranges.

    Returns ``path``, ``offset``, the header ``fields`` keyed by lowercase name, the stored
    ``payload`` and the ``payload_digest`` computed from it. A corrupt or truncated record raises an
    error if ``strict``; otherwise only the records that precede it in its file are returned.
    """
    files = files.select("path", "length").where("length > 0").distinct()
    max_length, total_bytes = files.agg(F.max("length"), F.sum("length")).first()
    n_ranges = (total_bytes or 0) // range_bytes
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, n_ranges // _RANGES_PER_TASK
    )
    starts = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.withColumn("offset", explode(starts)).repartition(
        n_tasks, "path", "offset"
    )

    @contextmanager
    def open_range(path: str, length: int, offset: int) -> Iterator[ArchiveRangeReader]:
        fs, fs_path = get_task_file_system(path)
        with fs.open_input_file(fs_path) as file:
            end = min(length, (offset // range_bytes + 1) * range_bytes)
            yield ArchiveRangeReader(file, offset, end, path.endswith(".gz"))

    def scan_candidates(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_range(**row) as reader:
                links = np.array(list(reader.candidates()))
            if len(links):
                file_columns = {
                    name: pa.repeat(row[name], len(links))
                    for name in ("path", "length")
                }
                yield pa.record_batch(
                    file_columns
                    | {"offset": links[:, 0], "exit": _find_exit_offsets(*links.T)}
                )

    def read_records(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            path = row["path"]
            offset = row["offset"]
            records = []
            with open_range(**row) as reader:
                while offset < reader.end and (record := reader.record(offset)):
                    digest = compute_payload_digest(record.payload)
                    records.append(
                        (path, offset, record.fields, record.payload, digest)
                    )
                    offset = record.successor
            if strict and offset < reader.end:
                raise ValueError(f"{path} has no whole record at byte {offset}.")
            if records:
                yield pa.record_batch(list(zip(*records)), schema=_RECORD_SCHEMA)

    links = checkpoint_and_clean_shuffle(
        ranges.mapInArrow(
            scan_candidates, "path string, length long, offset long, exit long"
        )
    )
    entries = _find_entry_offsets(
        files, links, math.ceil((max_length or 1) / range_bytes)
    )
    entries = entries.select("path", "length", "offset").repartition(
        n_tasks, "path", "offset"
    )
    return entries.mapInArrow(read_records, from_arrow_schema(_RECORD_SCHEMA))


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset in each candidate's chain that is not a candidate in this range."""
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    last_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        last_idx = last_idx[last_idx]
    return successors[last_idx]


def _find_entry_offsets(
    files: DataFrame, links: DataFrame, max_ranges: int
) -> DataFrame:
    """Return the offsets at which the record chain from byte 0 of each file enters a range."""
    join_keys = ["path", "length", "offset"]
    reached = files.withColumn("offset", lit(0).cast("long"))
    targets = links.select("path", "length", col("exit").alias("offset")).distinct()
    jumps = links.where("exit < length").join(
        targets.union(reached), join_keys, "left_semi"
    )
    for _ in range((max_ranges - 1).bit_length()):
        jumps = checkpoint_and_clean_shuffle(jumps)
        newly_reached = reached.join(jumps, join_keys).select("path", "length", "exit")
        reached = checkpoint_and_clean_shuffle(reached.union(newly_reached))
        next_jumps = jumps.withColumnRenamed("exit", "beyond").withColumnRenamed(
            "offset", "exit"
        )
        doubled_jumps = jumps.join(next_jumps, ["path", "length", "exit"])
        jumps = doubled_jumps.select(*join_keys, col("beyond").alias("exit"))
    return reached
