"""Aggregate scored series into anomaly lists, counts and chart data for reports."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from gaugewatch.frames import alias_columns, explode_records
from gaugewatch.functions.times import utc_day
from gaugewatch.operators.rules import consensus_conditions, fence_columns
from gaugewatch.runtime import checkpoint
from gaugewatch.series import Series, running_sum
from gaugewatch.settings import RuleSettings

HISTOGRAM_BINS = 30
PREVIEW_ROWS = 10
N_LARGEST_STEPS = 5


def get_method_name(flag: str) -> str:
    """Return the detector name for a flag column, such as ``iqr`` for ``iqr_anom``."""
    return flag.removesuffix("_anom")


def detection_flag_columns(flags: Sequence[str]) -> dict[str, Column]:
    """Return each detector's flag keyed by method name, followed by the two consensus levels."""
    return {get_method_name(name): col(name) for name in flags} | consensus_conditions()


def flag_count_aggregates(flags: Sequence[str]) -> dict[str, Column]:
    """Return the count aggregates ``n_<method>``, ``n_any`` and ``n_high``."""
    return {
        f"n_{method}": count_if(is_flagged)
        for method, is_flagged in detection_flag_columns(flags).items()
    }


def count_flags_by_method(scored: Series, flags: Sequence[str]) -> DataFrame:
    """Return the count ``n`` per series, with one row for each flag and consensus level."""
    methods = [*flags, *consensus_conditions()]
    method_counts = explode_records(
        {"method": name, "n": col(f"n_{get_method_name(name)}")} for name in methods
    )
    return scored.summary(**flag_count_aggregates(flags)).select(
        *scored.keys, method_counts
    )


def select_anomalies(scored: Series, flags: Sequence[str]) -> DataFrame:
    """Return every reading with at least one vote."""
    columns = [
        *scored.keys,
        scored.order,
        "temperature",
        "rate",
        "roll_z",
        "votes",
        *flags,
    ]
    return scored.rows.where("anomaly_any").select(*columns)


def add_report_rank(anomalies_df: DataFrame) -> DataFrame:
    """Add a global 1-based ``report_rank``, ordered by votes descending, then station and time.

    All anomalies are treated as a single series, so a large input is ranked block by block.
    """
    sort_key = struct((-col("votes")).alias("fewer_votes"), "station_id", "ts")
    keyed_df = checkpoint(
        anomalies_df.withColumns({"_list": lit(0), "_severity": sort_key})
    )
    ranked_df = Series.of(keyed_df, ["_list"], "_severity").with_position().rows
    return ranked_df.select(
        *anomalies_df.columns, (col("pos") + 1).alias("report_rank")
    )


def get_top_anomalies(scored: Series, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the anomalies with the most votes per series, breaking ties by earliest time."""
    return scored.where("anomaly_any").top(count, desc("votes"), scored.order)


def largest_steps(series: Series, count: int = N_LARGEST_STEPS) -> DataFrame:
    """Return the largest absolute steps per series, whether or not they are flagged."""
    steps = series.where(col("rate").isNotNull()).keep(F.abs("rate").alias("abs_rate"))
    largest_df = steps.top(count, desc("abs_rate"), series.order)
    return largest_df.select(*series.keys, "place", series.order, "abs_rate")


def control_band_columns(settings: RuleSettings = RuleSettings()) -> dict[str, Column]:
    """Return ``band_low`` and ``band_high``, the range that the rolling rule does not flag."""
    half_width = settings.roll_k * col("roll_std")
    return {
        "band_low": col("roll_mean") - half_width,
        "band_high": col("roll_mean") + half_width,
    }


def compute_histogram(
    series: Series,
    value: str = "temperature",
    settings: RuleSettings = RuleSettings(),
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    The input must have the quartile and min/max columns added by the IQR rule, run alone or
    with the other rules. A constant series is given a range of one unit.
    """
    padding = when(col("lowest") == col("highest"), 0.5).otherwise(0.0)
    low = col("lowest") - padding
    high = col("highest") + padding
    # Compare against each edge: dividing by the width could round an edge value into either bin.
    edge_count_sql = " + ".join(
        f"int(low + {n} * width <= `{value}`)" for n in range(bins)
    )
    group_keys = [*series.keys, "low", "high", "width", "q1", "q3"]
    bin_counts_df = (
        series.rows.withColumns(
            {"low": low, "high": high, "width": (high - low) / bins}
        )
        .groupBy(*group_keys, (expr(edge_count_sql) - 1).alias("bin"))
        .count()
    )
    bin_index = col("bin")
    start, end = (
        col("low") + edge * col("width") for edge in (bin_index, bin_index + 1)
    )
    columns = {
        "bin_low": start,
        "bin_high": when(bin_index == bins - 1, col("high")).otherwise(end),
        "n": zeroifnull(try_element_at("counts", bin_index)),
        **fence_columns(settings),
    }
    return (
        bin_counts_df.groupBy(*group_keys)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(*series.keys, "bin", *alias_columns(columns))
    )


def compute_detector_agreement(scored_df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return the shared and exclusive flag counts and Jaccard index for each pair of detectors."""
    pair_stats = []
    for flag_a, flag_b in combinations(sorted(flags), 2):
        a, b = col(flag_a), col(flag_b)
        pair_stats.append(
            {
                "method_a": get_method_name(flag_a),
                "method_b": get_method_name(flag_b),
                "n_both": count_if(a & b),
                "n_only_a": count_if(a & ~b),
                "n_only_b": count_if(~a & b),
                "jaccard": try_divide(count_if(a & b), count_if(a | b)),
            }
        )
    return scored_df.agg(explode_records(pair_stats))


def compute_daily_counts(scored: Series) -> DataFrame:
    """Return the row count, flag counts and largest absolute step per series and UTC day."""
    return scored.rows.groupBy(*scored.keys, utc_day(scored.order).alias("day")).agg(
        F.count("*").alias("n_rows"),
        *alias_columns(flag_count_aggregates(())),
        F.max(F.abs("rate")).alias("max_abs_rate"),
    )


def find_anomaly_episodes(scored: Series) -> DataFrame:
    """Return one row per run of consecutive flagged readings. Only an unflagged reading ends a run."""
    is_normal = (~col("anomaly_any")).cast("long")
    time_col = scored.order
    return (
        scored.keep("votes", "anomaly_any")
        .with_running(quiet_so_far=running_sum(is_normal))
        .rows.where("anomaly_any")
        .groupBy(*scored.keys, "quiet_so_far")
        .agg(
            F.min(time_col).alias("start_ts"),
            F.max(time_col).alias("end_ts"),
            F.count("*").alias("n_rows"),
            F.max("votes").alias("max_votes"),
            min_by(time_col, struct(-col("votes"), time_col)).alias("peak_ts"),
        )
        .drop("quiet_so_far")
    )
