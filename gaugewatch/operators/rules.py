"""The four rule-based detectors and their voting. Comparisons are strict; null scores never flag."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    stddev_samp,
    when,
)

from gaugewatch.functions.numbers import (
    EPSILON,
    abs_exceeds,
    null_to_false,
    round_to_hundredths,
    zscore,
)
from gaugewatch.operators.rolling import (
    rolling_columns,
    rolling_zscore_columns,
    step_column,
    with_steps,
)
from gaugewatch.series import Lookback, Quantiles, Series
from gaugewatch.settings import RuleSettings

RULE_FLAGS = ("globalz_anom", "rollz_anom", "iqr_anom", "jump_anom")
HIGH_CONFIDENCE_VOTES = 2

_TUNABLE_PARAMS = ("roll_window", "roll_k", "global_k", "jump_quantile")


def moment_aggregates(value: str) -> dict[str, Column]:
    """Return aggregates for a series' ``mean`` and sample standard deviation ``std``."""
    return {"mean": avg(value), "std": stddev_samp(value)}


def min_max_aggregates(value: str) -> dict[str, Column]:
    """Return aggregates for a series' ``lowest`` and ``highest`` value."""
    return {"lowest": F.min(value), "highest": F.max(value)}


def quartile_spec(value: str) -> Quantiles:
    """Return the quantile spec for a series' ``q1`` and ``q3``."""
    return Quantiles(col(value), q1=0.25, q3=0.75)


def large_step(settings: RuleSettings) -> Quantiles:
    """Return the spec for ``large_step``, the absolute-step quantile that sets the jump threshold."""
    return Quantiles(F.abs("rate"), large_step=settings.jump_quantile)


def fence_columns(settings: RuleSettings) -> dict[str, Column]:
    """Return the IQR fences ``fence_low`` and ``fence_high``, computed from the quartiles."""
    margin = settings.iqr_multiplier * (col("q3") - col("q1"))
    return {"fence_low": col("q1") - margin, "fence_high": col("q3") + margin}


def global_zscore_columns(value: str, settings: RuleSettings) -> dict[str, Column]:
    """Return ``global_z`` and its flag ``globalz_anom``, computed from ``mean`` and ``std``."""
    z = zscore(col(value), col("mean"), col("std"))
    return {"global_z": z, "globalz_anom": abs_exceeds(z, settings.global_k)}


def iqr_flag_columns(value: str, settings: RuleSettings) -> dict[str, Column]:
    """Return the IQR fences and the flag ``iqr_anom``. A value equal to a fence is not flagged."""
    fences = fence_columns(settings)
    is_below = col(value) < fences["fence_low"] - EPSILON
    is_above = col(value) > fences["fence_high"] + EPSILON
    return {**fences, "iqr_anom": null_to_false(is_below | is_above)}


def jump_flag_columns(settings: RuleSettings) -> dict[str, Column]:
    """Return the rounded ``jump_threshold``, and ``jump_anom`` for unrounded steps above it."""
    threshold = round_to_hundredths(col("large_step"))
    is_jump = abs_exceeds(col("rate"), threshold + settings.jump_margin)
    return {"jump_threshold": threshold, "jump_anom": is_jump}


def vote_columns(flags: Sequence[str]) -> dict[str, Column]:
    """Return ``votes``, ``anomaly_any`` and the confidence ``tier`` from equally weighted flags."""
    votes = sum(col(name).cast("long") for name in flags)
    tier = when(votes >= HIGH_CONFIDENCE_VOTES, "high").when(votes > 0, "candidate")
    return {"votes": votes, "anomaly_any": votes > 0, "tier": tier.otherwise("normal")}


def consensus_conditions() -> dict[str, Column]:
    """Return the conditions on ``votes`` for the two consensus levels, ``any`` and ``high``."""
    return {"any": col("votes") > 0, "high": col("votes") >= HIGH_CONFIDENCE_VOTES}


def with_global_zscore(
    series: Series, value: str = "temperature", settings: RuleSettings = RuleSettings()
) -> Series:
    """Flag values whose absolute z-score over the whole series exceeds the threshold."""
    return series.with_summary(**moment_aggregates(value)).with_columns(
        **global_zscore_columns(value, settings)
    )


def with_iqr_flags(
    series: Series, value: str = "temperature", settings: RuleSettings = RuleSettings()
) -> Series:
    """Flag values outside their series' interquartile fences."""
    with_stats = series.with_summary(quartile_spec(value), **min_max_aggregates(value))
    return with_stats.with_columns(**iqr_flag_columns(value, settings))


def with_jump_flags(
    series: Series, value: str = "temperature", settings: RuleSettings = RuleSettings()
) -> Series:
    """Flag steps that exceed their series' quantile-based jump threshold."""
    with_rate = with_steps(series, value)
    return with_rate.with_summary(large_step(settings)).with_columns(
        **jump_flag_columns(settings)
    )


def with_rule_votes(
    series: Series, value: str = "temperature", settings: RuleSettings = RuleSettings()
) -> Series:
    """Run all four rules in one window pass and one statistics pass, and count their flags."""

    def build_window_columns(lookback: Lookback) -> dict[str, Column]:
        return step_column(lookback, value) | rolling_columns(
            lookback, value, settings.roll_window
        )

    return (
        series.with_trailing(settings.roll_window, build_window_columns)
        .with_summary(
            quartile_spec(value),
            large_step(settings),
            **moment_aggregates(value),
            **min_max_aggregates(value),
        )
        .with_columns(
            **global_zscore_columns(value, settings),
            **rolling_zscore_columns(value, settings.roll_k),
            **iqr_flag_columns(value, settings),
            **jump_flag_columns(settings),
        )
        .with_columns(**vote_columns(RULE_FLAGS))
    )


def with_tuned_rule_votes(
    series: Series,
    tuning_df: DataFrame,
    value: str = "temperature",
    defaults: RuleSettings = RuleSettings(),
) -> Series:
    """Run the rules with per-series parameters, all in one pass.

    ``tuning_df`` has at most one row per series, with ``roll_window``, ``roll_k``, ``global_k``
    and ``jump_quantile``. Series without a row use the defaults.
    """
    overrides = {
        name: coalesce(name, lit(getattr(defaults, name))) for name in _TUNABLE_PARAMS
    }
    # In a small window z can equal the threshold exactly; floating-point error must not flag it.
    overrides["roll_k"] += EPSILON
    with_params = series.join(tuning_df.select(*series.keys, *_TUNABLE_PARAMS), "left")
    return with_rule_votes(with_params, value, replace(defaults, **overrides))


def thresholds(
    series: Series, value: str = "temperature", settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return one row per series with the statistics and thresholds that the rules use."""
    stats_df = with_steps(series, value).summary(
        quartile_spec(value),
        large_step(settings),
        n_rows=count("*"),
        **moment_aggregates(value),
    )
    threshold_columns = {
        **fence_columns(settings),
        "jump_threshold": round_to_hundredths(col("large_step")),
    }
    return stats_df.withColumns(threshold_columns).drop("large_step")


def compare_subset_votes(
    series: Series,
    subset: Column,
    value: str = "temperature",
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Compare the votes from scoring all rows with those from scoring only the rows in ``subset``.

    Returns the rows flagged either way, with ``votes_all`` and ``votes_subset``. The latter is
    null outside the subset. Both versions of a series are scored together in one pass.
    """

    def duplicate_subset_rows(df: DataFrame) -> DataFrame:
        versions = when(subset, lit([False, True])).otherwise(lit([False]))
        return df.select(
            *series.keys,
            series.order,
            value,
            subset.alias("_member"),
            explode(versions).alias("_alone"),
        )

    def max_votes_where(condition: Column) -> Column:
        return F.max(when(condition, col("votes")).otherwise(0))

    scored = with_rule_votes(
        series.regroup(duplicate_subset_rows, by=["_alone"]), value, settings
    )
    return (
        scored.rows.where("anomaly_any")
        .groupBy(*series.keys, series.order)
        .agg(
            first(value).alias(value),
            max_votes_where(~col("_alone")).alias("votes_all"),
            when(first("_member"), max_votes_where(col("_alone"))).alias(
                "votes_subset"
            ),
        )
    )
