"""Estimate quartiles and jump thresholds from mergeable sketches, in one pass and bounded memory.

All series use the same sketches regardless of length, so they have the same rank error bounds.
Within those bounds, an estimate depends on how the series was partitioned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    max_by,
    percentile_approx,
    when,
)

from gaugewatch.functions.times import utc_day
from gaugewatch.operators.rolling import with_steps
from gaugewatch.operators.rules import iqr_flag_columns, jump_flag_columns
from gaugewatch.series import Series
from gaugewatch.settings import RuleSettings

# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# A KLL sketch of this size is exact up to this many values; beyond that, rank error is under 0.1%.
SKETCH_SIZE = 4096


def _approx_quantile_aggregates(
    value_col: str, settings: RuleSettings
) -> dict[str, Column]:
    return {
        "quartiles": percentile_approx(value_col, [0.25, 0.75], PERCENTILE_ACCURACY),
        "large_step": percentile_approx(
            F.abs("rate"), settings.jump_quantile, PERCENTILE_ACCURACY
        ),
    }


def _quartile_columns() -> dict[str, Column]:
    return {"q1": col("quartiles")[0], "q3": col("quartiles")[1]}


def estimate_thresholds(
    series: Series,
    value_col: str = "temperature",
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate ``q1``, ``q3`` and ``large_step`` per series."""
    summary_df = with_steps(series, value_col).summary(
        n_rows=count("*"), **_approx_quantile_aggregates(value_col, settings)
    )
    return summary_df.withColumns(_quartile_columns()).drop("quartiles")


def with_estimated_flags(
    series: Series,
    value_col: str = "temperature",
    settings: RuleSettings = RuleSettings(),
) -> Series:
    """Apply the IQR and jump rules using approximate quantiles."""
    return (
        with_steps(series, value_col)
        .with_summary(**_approx_quantile_aggregates(value_col, settings))
        .with_columns(**_quartile_columns())
        .with_columns(
            **iqr_flag_columns(value_col, settings), **jump_flag_columns(settings)
        )
        .drop("quartiles")
    )


def build_daily_sketches(
    series_with_steps: Series, value_col: str = "temperature"
) -> DataFrame:
    """Aggregate the row count, last reading, and value and step sketches per series and UTC day."""
    return series_with_steps.rows.groupBy(
        *series_with_steps.keys, utc_day(series_with_steps.order).alias("day")
    ).agg(
        count("*").alias("n_rows"),
        F.max(series_with_steps.order).alias("last_ts"),
        max_by(value_col, series_with_steps.order).alias("last_value"),
        kll_sketch_agg_double(value_col, SKETCH_SIZE).alias("value_sketch"),
        kll_sketch_agg_double(F.abs("rate"), SKETCH_SIZE).alias("step_sketch"),
    )


def compute_running_estimates(
    sketches_df: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Compute each station's cumulative estimates at the end of each day, using only its daily sketches."""
    cumulative_window = (
        Window.partitionBy("station_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merged_sketches = {
        name: kll_merge_agg_double(name, SKETCH_SIZE).over(cumulative_window)
        for name in ("value_sketch", "step_sketch")
    }

    def get_quantile(sketch_col: str, probability: float) -> Column:
        is_nonempty = kll_sketch_get_n_double(sketch_col) > 0
        return when(
            is_nonempty, kll_sketch_get_quantile_double(sketch_col, lit(probability))
        )

    return sketches_df.withColumns(
        {"n_rows": F.sum("n_rows").over(cumulative_window), **merged_sketches}
    ).select(
        "station_id",
        "day",
        "n_rows",
        get_quantile("value_sketch", 0.25).alias("q1"),
        get_quantile("value_sketch", 0.75).alias("q3"),
        get_quantile("step_sketch", settings.jump_quantile).alias("large_step"),
    )
