"""Measure the recall and false-positive rate of the detectors on labelled series.

Each evaluation scores the series once and computes metrics for all its settings in one aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    count_if,
    expr,
    floor,
    inline,
    lit,
    min_by,
    transform,
    try_divide,
    when,
)

from gaugewatch.frames import alias_columns
from gaugewatch.functions.numbers import EPSILON, zscore
from gaugewatch.operators.forest import with_forest_scores
from gaugewatch.operators.reporting import detection_flag_columns
from gaugewatch.operators.resampling import (
    to_hourly_series,
    aggregate_hourly,
    with_hourly_zscore,
)
from gaugewatch.operators.rolling import (
    rolling_columns,
    with_rolling_zscore,
    with_steps,
)
from gaugewatch.operators.spikes import SpikeGenerator
from gaugewatch.series import Lookback, Series
from gaugewatch.settings import ForestSettings, RuleSettings, SpikeSettings

# Default parameter grids for the sweeps: z-score thresholds, window sizes and contamination rates.
THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)
HOURLY_THRESHOLDS = (1.6, 1.8, 2.0, 3.0)
WINDOW_SIZES = (6, 12, 18, 36, 72)
CONTAMINATIONS = (0.01, 0.02, 0.05)

MAX_FALSE_POSITIVE_RATE = 0.005

# The parameter values that identify a trial, and the predicate it uses to flag a row.
Trial = tuple[Mapping[str, object], Column]


def score_trials(
    labelled_df: DataFrame, trials: Sequence[Trial], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute true positives, false positives and their rates per group and trial.

    Rows that a detector cannot score yet count as not flagged.
    """
    flags = {f"flagged_{i}": predicate for i, (_, predicate) in enumerate(trials)}

    def count_flagged(condition: str) -> Column:
        return array(
            *[expr(f"count_if({condition} AND {flag_col})") for flag_col in flags]
        )

    class_counts = {"n_spikes": count_if("truth"), "n_clean": count_if(~col("truth"))}
    counts_df = (
        labelled_df.withColumns(flags)
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                class_counts
                | {
                    "n_hits": count_flagged("truth"),
                    "n_false": count_flagged("NOT truth"),
                }
            )
        )
    )
    param_columns = {
        name: lit([params[name] for params, _ in trials]) for name in trials[0][0]
    }
    per_trial = inline(arrays_zip(*alias_columns(param_columns), "n_hits", "n_false"))
    return counts_df.select(*group_cols, *class_counts, per_trial).select(
        *group_cols,
        *param_columns,
        *class_counts,
        "n_hits",
        "n_false",
        try_divide("n_hits", "n_spikes").alias("recall"),
        try_divide("n_false", "n_clean").alias("fp_rate"),
    )


def _build_threshold_trials(
    z_col: str, thresholds: Sequence[float], margin: float = 0.0
) -> list[Trial]:
    abs_z = F.abs(z_col)
    return [({"k": float(k)}, abs_z > k + margin) for k in thresholds]


def sweep_thresholds(
    labelled: Series,
    thresholds: Sequence[float] = THRESHOLDS,
    rules: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Evaluate the rolling detector per series and threshold ``k``."""
    scored_df = with_rolling_zscore(labelled, "spiked", rules).rows
    return score_trials(
        scored_df, _build_threshold_trials("roll_z", thresholds), labelled.keys
    )


def sweep_random_spikes(
    series: Series,
    thresholds: Sequence[float] = THRESHOLDS,
    spike_settings: SpikeSettings = SpikeSettings(),
    rules: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Sweep the thresholds over seeded random spikes, and include the spikes for reproducibility.

    A series that is too short for any spike gets empty arrays and a null recall.
    """
    generator = SpikeGenerator(
        series.keys, spike_settings, first_position=rules.roll_window
    )
    return (
        sweep_thresholds(generator.applied_to(series), thresholds, rules)
        .withColumn("spike_pos", generator.positions(col("n_spikes") + col("n_clean")))
        .withColumn("spike_delta", transform("spike_pos", generator.delta))
    )


def find_most_sensitive_threshold(
    labelled: Series,
    thresholds: Sequence[float] = THRESHOLDS,
    max_fp_rate: float = MAX_FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return each series' lowest threshold with a false-positive rate under the limit, or nulls if none."""
    acceptable_k = when(col("fp_rate") < max_fp_rate, col("k"))
    best_trial = {
        name: min_by(name, acceptable_k) for name in ("k", "recall", "fp_rate")
    }
    sweep_df = sweep_thresholds(labelled, thresholds).where(col("n_clean") > 0)
    return sweep_df.groupBy(*labelled.keys).agg(*alias_columns(best_trial))


def compute_recall_by_spike_size(
    labelled: Series, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the rolling detector's recall per threshold and spike size in whole degrees."""
    spikes_df = with_rolling_zscore(labelled, "spiked").rows.where("truth")
    binned_df = spikes_df.withColumn("size_class", floor(F.abs("delta")).cast("int"))
    metrics_df = score_trials(
        binned_df, _build_threshold_trials("roll_z", thresholds), ["size_class"]
    )
    return metrics_df.select("size_class", "k", "n_spikes", "n_hits", "recall")


def sweep_window_sizes(
    labelled: Series,
    window_sizes: Sequence[int] = WINDOW_SIZES,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Evaluate the rolling detector across all series, per window size and threshold."""

    def build_zscore_columns(lookback: Lookback) -> dict[str, Column]:
        columns = {}
        for window_size in window_sizes:
            rolling_stats = rolling_columns(lookback, "spiked", window_size)
            z = zscore(
                col("spiked"), rolling_stats["roll_mean"], rolling_stats["roll_std"]
            )
            columns[f"z_{window_size}"] = z
        return columns

    # In a small window z can equal a threshold exactly; the margin stops rounding error from flagging it.
    trials = [
        ({"roll_window": window_size, **params}, predicate)
        for window_size in window_sizes
        for params, predicate in _build_threshold_trials(
            f"z_{window_size}", thresholds, margin=EPSILON
        )
    ]
    return score_trials(
        labelled.with_trailing(max(window_sizes), build_zscore_columns).rows, trials
    )


def compare_methods(series_with_votes: Series, flag_cols: Sequence[str]) -> DataFrame:
    """Evaluate each voting detector and each consensus level across all series."""
    trials = [
        ({"method": name}, predicate)
        for name, predicate in detection_flag_columns(flag_cols).items()
    ]
    return score_trials(series_with_votes.rows, trials)


def sweep_hourly_thresholds(
    labelled: Series, thresholds: Sequence[float] = HOURLY_THRESHOLDS
) -> DataFrame:
    """Evaluate the hourly detector per threshold. An hour is labelled positive if it contains a spike."""
    spiked_df = labelled.rows.withColumn("temperature", col("spiked"))
    hourly_series = to_hourly_series(
        aggregate_hourly(spiked_df, truth=bool_or("truth"))
    )
    return score_trials(
        with_hourly_zscore(hourly_series).rows, _build_threshold_trials("z", thresholds)
    )


def sweep_contaminations(
    labelled: Series,
    contaminations: Sequence[float] = CONTAMINATIONS,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate the Isolation Forest across all series per contamination rate, fitting each series once."""
    cutoffs = {
        f"cutoff_{i}": contamination for i, contamination in enumerate(contaminations)
    }
    series_with_steps = with_steps(labelled.keep("spiked", "truth"), "spiked")
    trials = [
        ({"contamination": contamination}, col("iso_score") > col(cutoff_col))
        for cutoff_col, contamination in cutoffs.items()
    ]
    return score_trials(
        with_forest_scores(series_with_steps, "spiked", forest, cutoffs).rows, trials
    )
