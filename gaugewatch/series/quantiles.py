"""Compute exact quantiles without loading a long series into a single task.

Spark's ``percentile`` holds every distinct value of a group in one task. This module counts the
values first, then uses a cumulative sum of the counts to find the two values around each quantile.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    when,
)

# Column names of the value counts DataFrame.
WHICH = "_which"
VALUE = "_value"
COUNT = "_count"
COUNT_SO_FAR = "_so_far"
TOTAL = "_total"

_SKETCH_ACCURACY = 10_000
_SKETCH_ERROR_MARGIN = 10 / _SKETCH_ACCURACY


class Quantiles:
    """Named quantiles of one column, interpolated linearly at position ``level * (n - 1)``.

    Nulls are ignored. A level may be a column that is constant within each series.
    """

    def __init__(self, column: Column, **levels: float | Column) -> None:
        self.column = column
        self.levels = levels

    @property
    def has_constant_levels(self) -> bool:
        """Whether all levels are constants, as Spark's built-in ``percentile`` requires."""
        return not any(isinstance(level, Column) for level in self.levels.values())

    def percentile(self) -> Column:
        """Return the built-in ``percentile`` aggregate, as an array with one element per level."""
        return F.percentile(
            self.column, [float(level) for level in self.levels.values()]
        )

    def named(self, percentiles: Column) -> dict[str, Column]:
        """Map each quantile name to its element of the ``percentiles`` array."""
        return {name: percentiles[index] for index, name in enumerate(self.levels)}

    def brackets(self) -> dict[str, Column]:
        """Return the bound aggregates to join onto a long series before counting its values."""
        return {}

    def bracketed(self) -> list["Quantiles"]:
        """Return the quantile specs to evaluate once the :meth:`brackets` columns are joined."""
        return [self]


class ManyValuedQuantiles(Quantiles):
    """Constant-level quantiles of a high-cardinality column, where counting saves little.

    For a long series, a sketch first bounds each quantile, with a margin of ten times its error.
    Values are clamped to those bounds before counting, which keeps the quantile exact.
    """

    def brackets(self) -> dict[str, Column]:
        def estimate_bounds(level: float) -> Column:
            bound_levels = [
                max(0.0, level - _SKETCH_ERROR_MARGIN),
                min(1.0, level + _SKETCH_ERROR_MARGIN),
            ]
            bounds = percentile_approx(self.column, bound_levels, _SKETCH_ACCURACY)
            return when(count(self.column) >= _SKETCH_ACCURACY, bounds)

        return {
            f"_around_{name}": estimate_bounds(level)
            for name, level in self.levels.items()
        }

    def bracketed(self) -> list[Quantiles]:
        def clamp(bounds: Column) -> Column:
            clamped = least(greatest(self.column, bounds[0]), bounds[1])
            return when(self.column.isNotNull(), clamped)

        levels = self.levels.items()
        return [
            Quantiles(clamp(col(f"_around_{name}")), **{name: level})
            for name, level in levels
        ]


def count_values(
    df: DataFrame, keys: Sequence[str], quantiles: Sequence[Quantiles]
) -> DataFrame:
    """Count each non-null value per series and requested column, in a single pass."""
    levels = {
        name: lit(level) for spec in quantiles for name, level in spec.levels.items()
    }
    values = posexplode(array(*[spec.column.cast("double") for spec in quantiles]))
    return (
        df.withColumns(levels)
        .select(*keys, *levels, values.alias(WHICH, VALUE))
        .where(col(VALUE).isNotNull())
        .groupBy(*keys, *levels, WHICH, VALUE)
        .agg(count("*").alias(COUNT))
    )


def quantile_aggregates(quantiles: Sequence[Quantiles]) -> Iterator[Column]:
    """Yield aggregates that compute the quantiles from cumulative and total value counts."""
    for index, spec in enumerate(quantiles):
        for name in spec.levels:
            position = when(col(WHICH) == index, (col(TOTAL) - 1) * col(name))
            yield _interpolate(*_interpolation_aggregates(col(VALUE), position)).alias(
                name
            )


def with_ranked_quantiles(
    df: DataFrame, keys: Sequence[str], spec: Quantiles
) -> DataFrame:
    """Add quantile columns to short series by ranking their rows. Levels may be columns."""
    series_window = Window.partitionBy(*keys)
    rank = row_number().over(series_window.orderBy(spec.column.asc_nulls_last()))
    columns = {}
    for name, level in spec.levels.items():
        position = when(col(TOTAL) > 0, (col(TOTAL) - 1) * level)
        columns[name] = _interpolate(
            *[
                agg.over(series_window)
                for agg in _interpolation_aggregates(spec.column, position)
            ]
        )
    ranked_df = df.withColumns(
        {COUNT_SO_FAR: rank, TOTAL: count(spec.column).over(series_window)}
    )
    return ranked_df.withColumns(columns).drop(COUNT_SO_FAR, TOTAL)


def _interpolation_aggregates(
    value: Column, position: Column
) -> tuple[Column, Column, Column]:
    """Return aggregates for the sorted values around ``position`` and the upper value's weight."""
    lower = F.min(when(col(COUNT_SO_FAR) > floor(position), value))
    upper = F.min(when(col(COUNT_SO_FAR) > ceil(position), value))
    return lower, upper, F.max(position - floor(position))


def _interpolate(lower: Column, upper: Column, weight: Column) -> Column:
    return lower + weight * (upper - lower)
