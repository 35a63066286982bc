"""Trailing and running windows, the two window types that can be computed block by block."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    count,
    desc,
    greatest,
    lag,
    least,
    row_number,
)

_TICKS_PER_WINDOW = 1 << 31


class Lookback:
    """Window frames that end at the current row of a series."""

    def __init__(self, partition_cols: Sequence[str], order: Column) -> None:
        self._group = Window.partitionBy(*partition_cols)
        self._ordered = self._group.orderBy(order)

    def previous(self, column: str | Column) -> Column:
        """Return the column's value in the previous row, or null for the first row of a series."""
        return lag(column).over(self._ordered)

    def rows_seen(self) -> Column:
        """Return the one-based row number, which is exact only up to the trailing window size."""
        return row_number().over(self._ordered)

    def rows_left(self) -> Column:
        """Count the remaining rows in this task's part of the series, including the current row."""
        unbounded_window = self._ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return count("*").over(unbounded_window) - self.rows_seen() + 1

    def last(self, size: int | Column) -> WindowSpec:
        """Return a window over the last ``size`` rows, including the current row.

        Spark requires constant frame bounds. When the size varies by series, row numbers are
        rescaled so that ``size`` rows always span the same constant range.
        """
        if not isinstance(size, Column):
            return self._ordered.rowsBetween(1 - size, Window.currentRow)
        scaled_row_number = self.rows_seen().cast("long") * _TICKS_PER_WINDOW
        tick = call_function("div", scaled_row_number, size.cast("long"))
        return self._group.orderBy(tick).rangeBetween(
            1 - _TICKS_PER_WINDOW, Window.currentRow
        )


TrailingColumns = Callable[[Lookback], Mapping[str, Column]]


class RunningAggregate(NamedTuple):
    """A cumulative aggregate and the function that merges two of its partial results."""

    column: str | Column
    aggregate: Callable[[str | Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: str | Column) -> RunningAggregate:
    """Return a cumulative sum that ignores nulls."""
    return RunningAggregate(
        column, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(column: str | Column) -> RunningAggregate:
    """Return a cumulative minimum that ignores nulls."""
    return RunningAggregate(column, F.min, least)


def running_max(column: str | Column) -> RunningAggregate:
    """Return a cumulative maximum that ignores nulls."""
    return RunningAggregate(column, F.max, greatest)


def cumulative_window(
    partition_cols: Sequence[str], order: str, reverse: bool, until: int = 0
) -> WindowSpec:
    """Return a window from the partition's start (or end, if ``reverse``) to offset ``until``."""
    sort_order = desc(order) if reverse else asc(order)
    window = Window.partitionBy(*partition_cols).orderBy(sort_order)
    return window.rowsBetween(Window.unboundedPreceding, until)
