"""Detection studies: raw readings versus hourly means, and threshold sensitivity."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, first

from gaugewatch.operators.evaluation import THRESHOLDS, sweep_random_spikes
from gaugewatch.operators.resampling import (
    to_hourly_series,
    compute_noise_profile,
    noise_aggregates,
    aggregate_hourly,
    with_hourly_zscore,
)
from gaugewatch.operators.rolling import with_steps
from gaugewatch.runtime import checkpoint, run_concurrently
from gaugewatch.series import Series
from gaugewatch.settings import RuleSettings, SpikeSettings
from gaugewatch.sources.tables import write_result


def compare_raw_with_hourly(series: Series, output: str) -> DataFrame:
    """Write ``<output>/hourly_scores``; return the raw and hourly standard deviation and median step.

    The raw statistics are carried on the hourly rows, so the readings are processed only once.
    """
    median_step, spread_aggs = noise_aggregates("temperature")
    with_stats = with_steps(series).with_summary(median_step, **spread_aggs).rows
    raw_columns = {"n_raw": "n_points", "raw_std": "std", "raw_step": "median_step"}
    hourly = aggregate_hourly(
        with_stats, **{name: first(source) for name, source in raw_columns.items()}
    )
    columns = [*hourly.columns, "z", "hourly_anom"]
    scored = with_hourly_zscore(to_hourly_series(hourly)).rows.select(*columns)
    stored = write_result(scored, output, "hourly_scores")

    outlier_aggs = {
        "max_abs_z": F.max(F.abs("z")),
        "n_hourly_anomalies": count_if("hourly_anom"),
    }
    raw_aggs = {name: first(name) for name in raw_columns}
    return compute_noise_profile(
        to_hourly_series(stored), "mean_temperature", **raw_aggs, **outlier_aggs
    ).select(
        *series.keys,
        *raw_columns,
        col("n_points").alias("n_hours"),
        col("std").alias("hourly_std"),
        col("median_step").alias("hourly_step"),
        *outlier_aggs,
    )


@dataclass(frozen=True)
class StudyPipeline:
    """Run both studies on the same series. Each run overwrites these tables under ``output``:

    - ``raw_vs_hourly``: standard deviation and median step at both grains, and hourly outlier counts;
    - ``hourly_scores``: the hourly means with their z-scores;
    - ``sensitivity``: recall and false positives by threshold, for series long enough for a spike.
    """

    output: str
    thresholds: Sequence[float] = THRESHOLDS
    spikes: SpikeSettings = SpikeSettings()
    rules: RuleSettings = RuleSettings()

    def of(self, series: Series) -> DataFrame:
        """Run both studies and return their joined results, one row per series and threshold."""
        series = series.keep("temperature").checkpointed()
        sweep = sweep_random_spikes(series, self.thresholds, self.spikes, self.rules)

        def run_comparison() -> DataFrame:
            comparison = compare_raw_with_hourly(series, self.output)
            return write_result(comparison, self.output, "raw_vs_hourly")

        comparison, sweep = run_concurrently(
            sweep.sparkSession, run_comparison, partial(checkpoint, sweep)
        )
        write_result(sweep.where("n_spikes > 0"), self.output, "sensitivity")
        return sweep.join(comparison, list(series.keys))
