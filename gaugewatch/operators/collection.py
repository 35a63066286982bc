"""Audit data collection: the rows each API call added, and drift between local and S3 copies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, min_by, when

from gaugewatch.frames import deduplicate_keep_first, union_by_name
from gaugewatch.functions.times import micros_between
from gaugewatch.operators.cleaning import READING_KEY, STATION_KEY
from gaugewatch.runtime import checkpoint
from gaugewatch.series import Series, running_max, running_min, running_sum

_MIN_FETCH_ID = -(2**63)


def build_run_log(stored: DataFrame, calls: DataFrame, fetched: DataFrame) -> DataFrame:
    """Summarise a station's stored history after each of ``calls``, applied in ``fetch_id`` order.

    ``fetched`` holds the calls' usable records. Instead of replaying the calls sequentially, each
    new timestamp is attributed to the first call that returned it, and the state after each call
    is derived from running aggregates.
    """
    stored_keys = stored.select(*READING_KEY, lit(_MIN_FETCH_ID).alias("fetch_id"))
    fetched_keys = fetched.select(*READING_KEY, "fetch_id").distinct()
    first_seen = deduplicate_keep_first(
        union_by_name([stored_keys, fetched_keys]), READING_KEY, "fetch_id"
    )
    log_entries = union_by_name(
        [
            calls.select(*STATION_KEY, "fetch_id"),
            fetched_keys.withColumnRenamed("ts", "fetched_ts"),
            first_seen.withColumnRenamed("ts", "new_ts"),
        ]
    )
    call_stats = log_entries.groupBy(*STATION_KEY, "fetch_id").agg(
        count("fetched_ts").alias("n_fetched"),
        count("new_ts").alias("n_new"),
        F.min("new_ts").alias("first_new"),
        F.max("new_ts").alias("last_new"),
    )
    return (
        Series.of(checkpoint(call_stats), STATION_KEY, "fetch_id")
        .with_running(
            n_stored=running_sum("n_new"),
            first_ts=running_min("first_new"),
            last_ts=running_max("last_new"),
        )
        .rows.where(col("fetch_id") != _MIN_FETCH_ID)
        .select(
            "fetch_id",
            *STATION_KEY,
            "n_fetched",
            "n_new",
            "n_stored",
            "first_ts",
            "last_ts",
        )
        .withColumn("span_us", micros_between("first_ts", "last_ts"))
    )


def compute_mirror_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the differences between each station's cleaned ``local`` and ``s3`` files.

    ``lines`` holds the files' usable lines. The row count is null for a missing file and 0 for an
    empty one.
    """

    def in_store(store: str) -> Column:
        return col("store") == store

    def first_temperature(store: str) -> Column:
        return min_by("temperature", when(in_store(store), col("line_no"))).alias(store)

    def count_if_present(store: str) -> Column:
        return when(bool_or(in_store(store)), count(store)).alias(f"n_{store}")

    readings = lines.groupBy(*READING_KEY).agg(
        first_temperature("local"), first_temperature("s3")
    )
    local, s3 = col("local"), col("s3")
    both_exist = col("n_local").isNotNull() & col("n_s3").isNotNull()
    n_differences = col("n_only_local") + col("n_only_s3") + col("n_changed")
    return (
        union_by_name([readings, files.select(*STATION_KEY, "store")])
        .groupBy(*STATION_KEY)
        .agg(
            count_if_present("local"),
            count_if_present("s3"),
            count_if(local.isNotNull() & s3.isNull()).alias("n_only_local"),
            count_if(local.isNull() & s3.isNotNull()).alias("n_only_s3"),
            count_if(local != s3).alias("n_changed"),
        )
        .withColumn("in_sync", both_exist & (n_differences == 0))
    )
