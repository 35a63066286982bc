"""Iterative sigma clipping: repeat the global z-score test to find outliers masked by larger ones.

Each pass runs on the value counts of a series, which are small for a fixed-precision sensor. The
readings are then scanned once more to look up the pass that removes each outlier.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    first,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from gaugewatch.frames import union_by_name
from gaugewatch.functions.numbers import EPSILON, abs_exceeds, zscore
from gaugewatch.runtime import checkpoint
from gaugewatch.series import Series

_PASS_SCHEMA = "pass_no int, mean double, std double"


def find_sigma_clipped_outliers(
    series: Series, value_col: str = "temperature", k: float = 3.0
) -> DataFrame:
    """Return outlier rows with the 1-based ``pass_no`` that removed them and that pass's ``z``."""

    def count_values(df: DataFrame) -> DataFrame:
        return df.groupBy(*series.keys, value_col).agg(F.count("*").alias("n"))

    def pass_zscore(pass_stats: Column) -> Column:
        return zscore(col(value_col), pass_stats["mean"], pass_stats["std"])

    value_counts = series.regroup(count_values, by=[], order=value_col)
    passes = [_run_passes_in_single_task(value_counts.short, k)]
    if value_counts.long:
        passes += _run_passes_distributed(value_counts.long, k)
    sorted_passes = sort_array(collect_list(struct("pass_no", "mean", "std")))
    passes_per_series = (
        union_by_name(passes).groupBy(*series.keys).agg(sorted_passes.alias("_passes"))
    )
    outlier_passes = F.filter(
        "_passes", lambda pass_stats: abs_exceeds(pass_zscore(pass_stats), k)
    )
    # The arrays grow with each pass, so let Spark pick the join strategy from their stored size.
    return (
        series.rows.join(checkpoint(passes_per_series), list(series.keys))
        .withColumn("_pass", explode(F.slice(outlier_passes, 1, 1)))
        .withColumns({"pass_no": col("_pass.pass_no"), "z": pass_zscore(col("_pass"))})
        .drop("_passes", "_pass")
    )


def _run_passes_in_single_task(value_counts: Series, k: float) -> DataFrame:
    """Return statistics for each pass that removes values, for series that fit in one task."""
    keys = value_counts.keys
    value_col = value_counts.order

    def clip_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(value_col)
        values = group[value_col].to_numpy()
        weights = group["n"].to_numpy()
        means, stds = [], []
        while len(values) > 1:
            mean = np.average(values, weights=weights)
            std = np.sqrt(np.sum(weights * (values - mean) ** 2) / (weights.sum() - 1))
            if std < EPSILON:
                break
            is_outlier = np.abs((values - mean) / std) > k
            if not is_outlier.any():
                break
            means.append(mean)
            stds.append(std)
            values = values[~is_outlier]
            weights = weights[~is_outlier]
        return pa.table(
            {
                **{key: pa.repeat(group[key][0], len(means)) for key in keys},
                "pass_no": pa.array(range(1, len(means) + 1), pa.int32()),
                "mean": pa.array(means, pa.float64()),
                "std": pa.array(stds, pa.float64()),
            }
        )

    counts_df = value_counts.rows
    schema = StructType(
        [*counts_df.select(*keys).schema, *StructType.fromDDL(_PASS_SCHEMA)]
    )
    return counts_df.groupBy(*keys).applyInArrow(clip_group, schema)


def _run_passes_distributed(value_counts: Series, k: float) -> list[DataFrame]:
    """Return pass statistics for high-cardinality series, using one distributed step per pass."""
    value = col(value_counts.order)
    weight = col("n")
    deviation = value - col("mean")
    variance = try_divide(F.sum(weight * deviation * deviation), F.sum(weight) - 1)

    def is_outlier(candidate: Column) -> Column:
        return abs_exceeds(zscore(candidate, col("mean"), col("std")), k)

    passes = []
    for pass_no in count(1):
        counts_with_mean = value_counts.with_summary(
            mean=F.sum(weight * value) / F.sum(weight)
        )
        stats = counts_with_mean.summary(
            mean=first("mean"), std=sqrt(variance), low=F.min(value), high=F.max(value)
        )
        has_outliers = is_outlier(col("low")) | is_outlier(col("high"))
        active_stats = checkpoint(stats.where(has_outliers).drop("low", "high"))
        if active_stats.isEmpty():
            return passes
        passes.append(active_stats.withColumn("pass_no", lit(pass_no)))
        value_counts = (
            value_counts.join(active_stats)
            .where(~is_outlier(value))
            .keep("n")
            .checkpointed()
        )
