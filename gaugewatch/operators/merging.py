"""Merge fetched batches into the stored history, keeping the entire first record for each reading key.

The stored row takes precedence, then the lowest batch ID, then the earliest record in that batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from gaugewatch.frames import union_by_name
from gaugewatch.operators.cleaning import (
    READING_KEY,
    clean_feed,
    usable,
    with_parsed_time,
)
from gaugewatch.series import Series

BATCH_ARRIVAL_ORDER = ("batch_id", "record_no")


def parse_batch_readings(records_df: DataFrame) -> DataFrame:
    """Parse the timestamps of fetched records and keep the usable ones. Duplicates are not removed."""
    return usable(with_parsed_time(records_df))


def merge_batches_into_series(stored_df: DataFrame, batches_df: DataFrame) -> Series:
    """Return each station's merged, deduplicated temperatures. ``batch_id`` is null for stored rows."""
    return clean_feed(
        union_by_name([stored_df, batches_df]), "batch_id", arrival=BATCH_ARRIVAL_ORDER
    )


def find_merge_conflicts(stored_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return the batch records dropped as duplicates whose temperature differs from the retained record's."""
    records_df = union_by_name([stored_df, batches_df]).select(
        *READING_KEY, *BATCH_ARRIVAL_ORDER, "temperature"
    )
    records_df = records_df.withColumn("arrival", struct(*BATCH_ARRIVAL_ORDER))
    return (
        Series.of(records_df, READING_KEY, "arrival")
        .with_summary(
            kept_temperature=min_by("temperature", "arrival"),
            kept_batch_id=min_by("batch_id", "arrival"),
        )
        .rows.where(col("temperature") != col("kept_temperature"))
        .select(
            *BATCH_ARRIVAL_ORDER,
            *READING_KEY,
            col("temperature").alias("sent_temperature"),
            "kept_temperature",
            "kept_batch_id",
        )
        .distinct()
    )
