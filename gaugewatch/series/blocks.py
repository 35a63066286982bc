"""Detect series that are too long for one task and split them into consecutive blocks.

Fixed time buckets are not enough, because a high-frequency sensor can skew any bucket. Series
lengths and block boundaries are estimated from a sample instead. They only affect partitioning:
every row is processed, and exact results do not depend on the boundaries. Sketches keep their
error bounds, but their estimates depend on how they were merged.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    get,
    grouping_id,
    lit,
    size,
    sort_array,
    when,
)

from gaugewatch.runtime import choose_task_count

BLOCK = "_block"

LONG_SERIES_SETTING = "spark.gaugewatch.longSeriesRows"
DEFAULT_LONG_SERIES_ROWS = 100_000

# These limits bound the data that is collected and broadcast, regardless of input size. A long
# series holds more than 1/100,000 of all rows, which caps the number of long series. The block
# size grows once the block count reaches its limit.
MAX_LONG_SERIES = 100_000
MAX_BLOCKS = 250_000

_SAMPLES_TO_COUNT_AS_LONG = 200
_SAMPLES_PER_BLOCK = 16
_FEWEST_BLOCKS_PER_SERIES = 10
_MAX_KEYS_IN_FILTER = 100


class LongSeries:
    """Keys of up to ``MAX_LONG_SERIES`` long series, with their total row count and block size."""

    def __init__(self, key_table: pa.Table, total_rows: float, limit: int) -> None:
        self._listed = key_table
        self.total_rows = total_rows
        self.block_rows = max(
            limit / _FEWEST_BLOCKS_PER_SERIES, total_rows / MAX_BLOCKS
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to these series."""
        return self._select(rows, members=True)

    def excluded_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not belong to these series."""
        return self._select(rows, members=False)

    def _select(self, rows: DataFrame, members: bool) -> DataFrame:
        """Use a pushdown filter for a few single-column keys, or a broadcast join otherwise."""
        keys = self._listed.column_names
        if len(keys) == 1 and len(self._listed) <= _MAX_KEYS_IN_FILTER:
            is_member = col(keys[0]).isin(self._listed[0].to_pylist())
            return rows.where(is_member if members else ~is_member)
        keys_df = rows.sparkSession.createDataFrame(
            self._listed, rows.select(*keys).schema
        )
        return rows.join(
            broadcast(keys_df), keys, "left_semi" if members else "left_anti"
        )


class SizeEstimate(NamedTuple):
    """The estimated total row count (0 for small inputs) and the long series, if any."""

    total_rows: float
    long_series: LongSeries | None


def get_long_series_threshold(spark: SparkSession) -> int:
    """Return the row count that a series must exceed to be considered long."""
    return int(spark.conf.get(LONG_SERIES_SETTING, str(DEFAULT_LONG_SERIES_ROWS)))


def measure(rows: DataFrame, keys: Sequence[str]) -> SizeEstimate:
    """Estimate the row count and detect long series in a single pass over the key columns.

    A long series exceeds the session's threshold. Unless the threshold is set explicitly, it must
    also exceed the average row count per task, so a dataset of many equal-sized series has none.
    """
    spark = rows.sparkSession
    threshold = get_long_series_threshold(spark)
    max_series = MAX_LONG_SERIES
    if spark.conf.get(LONG_SERIES_SETTING, None) is None:
        max_series = min(max_series, choose_task_count(spark, float("inf")))
    fraction = min(1.0, _SAMPLES_TO_COUNT_AS_LONG / threshold)
    sample_df = rows.select(*keys).sample(fraction, seed=0)
    lengths_df = sample_df.groupingSets([keys, []], *keys).agg(
        (count("*") / fraction).alias("_length"), grouping_id().alias("_is_total")
    )
    length = col("_length")
    largest = (
        lengths_df.where(length > threshold)
        .withColumn(
            "_total", F.max(length).over(Window.partitionBy(length > threshold))
        )
        .where(length >= col("_total") / max_series)
        .toArrow()
        .sort_by([("_is_total", "descending")])
    )
    total, *long_lengths = largest["_length"].to_pylist() or [0]
    if not long_lengths:
        return SizeEstimate(total, None)
    return SizeEstimate(
        total,
        LongSeries(largest.slice(1).select(list(keys)), sum(long_lengths), threshold),
    )


class BlockBoundaries:
    """The sorted order values at which a new block starts, for each long series.

    ``has_crowded_value`` is true when the duplicates of a single order value fill more than one
    block. No boundary can split such rows.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: str, block_rows: float
    ) -> None:
        self._keys = list(keys)
        self._order = order
        fraction = min(1.0, _SAMPLES_PER_BLOCK / block_rows)
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
        boundaries_df = (
            rows.select(*keys, order)
            .sample(fraction, seed=0)
            .withColumn("_place", row_number)
            .where(col("_place") % max(1, round(block_rows * fraction)) == 0)
            .groupBy(*keys)
            .agg(sort_array(collect_list(order)).alias("_cuts"))
            .withColumn("_repeats", size("_cuts") - size(array_distinct("_cuts")))
        )
        # Collect to materialize the sample, so retried tasks see the same boundaries as the rest.
        collected = boundaries_df.toArrow()
        self._table = rows.sparkSession.createDataFrame(
            collected, boundaries_df.schema
        ).drop("_repeats")
        self._most_cuts = pc.max(pc.list_value_length(collected["_cuts"])).as_py() or 0
        self.has_crowded_value = bool(pc.max(collected["_repeats"]).as_py())

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's block number using a binary search over its series' boundaries."""
        rows = rows.join(broadcast(self._table), self._keys, "left").withColumn(
            BLOCK, lit(0)
        )
        block = col(BLOCK)
        for bit in reversed(range(max(1, self._most_cuts.bit_length()))):
            reached_boundary = get("_cuts", block + (2**bit - 1)) <= col(self._order)
            rows = rows.withColumn(
                BLOCK, when(reached_boundary, block + 2**bit).otherwise(block)
            )
        return rows.drop("_cuts")
