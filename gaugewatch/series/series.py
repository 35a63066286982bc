"""Skew-tolerant operations on a DataFrame that holds many ordered series."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gaugewatch.frames import union_by_name, top_n_per_key
from gaugewatch.series.blocks import BLOCK
from gaugewatch.series.in_task import NewColumns, compute_per_series
from gaugewatch.series.parts import (
    Part,
    SplitPart,
    Transform,
    UnsplitPart,
    split_by_series_length,
)
from gaugewatch.series.quantiles import Quantiles
from gaugewatch.series.windows import RunningAggregate, TrailingColumns, running_sum


@dataclass(frozen=True)
class Series:
    """Rows that form one series per value of ``keys``, each ordered by the column ``order``.

    Most series use a plain ``Window.partitionBy(keys)``, which sends each series to a single task.
    Series detected as long are processed separately in blocks, with the same results. The key and
    order columns must not be null. Window operations require the order to be unique within a
    series, which :meth:`first_copies` and :meth:`collapse` ensure.
    """

    keys: tuple[str, ...]
    order: str
    parts: tuple[Part, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: str) -> Series:
        """Build from ``df``, detecting long series. Checkpoint expensive input, as it is reread."""
        return cls(tuple(keys), order, split_by_series_length(df, tuple(keys), order))

    @classmethod
    def bounded(cls, df: DataFrame, keys: Sequence[str], order: str) -> Series:
        """Build from series known to be short, such as those with one row per clock hour."""
        return cls(tuple(keys), order, (UnsplitPart(df, tuple(keys), order),))

    @property
    def rows(self) -> DataFrame:
        """The rows of all series as a single DataFrame."""
        return union_by_name(part.rows.drop(BLOCK) for part in self.parts)

    @property
    def columns(self) -> list[str]:
        """The column names, excluding the internal block column."""
        return [name for name in self.parts[0].rows.columns if name != BLOCK]

    @property
    def short(self) -> Series:
        """The series that each fit in a single task."""
        return replace(
            self, parts=tuple(p for p in self.parts if isinstance(p, UnsplitPart))
        )

    @property
    def long(self) -> Series | None:
        """The series that are too long for a single task, or None if there are none."""
        parts = tuple(part for part in self.parts if isinstance(part, SplitPart))
        return replace(self, parts=parts) if parts else None

    def union(self, other: Series) -> Series:
        """Union with ``other``, which must have the same columns and disjoint key values."""
        return replace(self, parts=self.parts + other.parts)

    def _each(self, operation: Callable[[Part], Part]) -> Series:
        return replace(self, parts=tuple(operation(part) for part in self.parts))

    def map(self, transform: Transform) -> Series:
        """Apply a transform that preserves keys and order and treats each series independently."""
        return self._each(lambda part: part.map(transform))

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns that are computed row by row."""
        return self.map(lambda df: df.withColumns(columns))

    def where(self, condition: str | Column) -> Series:
        """Filter rows by the given condition."""
        return self.map(lambda df: df.where(condition))

    def keep(self, *columns: str | Column) -> Series:
        """Select the key columns, the order column and the given columns."""

        def project(df: DataFrame) -> DataFrame:
            block_cols = [BLOCK] if BLOCK in df.columns else []
            return df.select(*self.keys, self.order, *columns, *block_cols)

        return self.map(project)

    def drop(self, *columns: str) -> Series:
        """Drop the given columns."""
        return self.map(lambda df: df.drop(*columns))

    def checkpointed(self) -> Series:
        """Checkpoint all series so they can be reused without recomputation."""
        return self._each(lambda part: part.checkpointed())

    def reusable(self) -> Series:
        """Prepare for repeated reads by checkpointing long series as needed, but not short ones."""
        return self._each(lambda part: part.reusable())

    def ordered_by(self, order: str) -> Series:
        """Return the same series ordered by a different column."""
        return Series(
            self.keys, order, tuple(part.ordered_by(order) for part in self.parts)
        )

    def regroup(
        self, transform: Transform, by: Sequence[str], order: str | None = None
    ) -> Series:
        """Derive finer-grained series, keyed by the current keys plus the ``by`` columns.

        ``transform`` adds those columns and may expand each row into a fixed number of rows.
        """
        keys, order = (*self.keys, *by), order or self.order
        parts = [
            new_part
            for part in self.parts
            for new_part in part.regroup(transform, keys, order)
        ]
        return Series(keys, order, tuple(parts))

    def collapse(self, **aggregates: Column) -> Series:
        """Aggregate rows with the same keys and order value into a single row."""
        return self._each(lambda part: part.collapse(aggregates))

    def first_copies(self, *tiebreakers: str) -> Series:
        """Deduplicate on keys and order value, keeping the first row by ``tiebreakers``."""
        return self._each(lambda part: part.first_copies(tiebreakers))

    def with_trailing(self, size: int | Column, columns: TrailingColumns) -> Series:
        """Add new window columns over at most the last ``size`` rows, including the current row."""
        return self._each(lambda part: part.with_trailing(size, columns))

    def with_running(
        self, *, reverse: bool = False, **aggregates: RunningAggregate
    ) -> Series:
        """Add running aggregates from the start (or end, if ``reverse``) through the current row."""
        return self._each(lambda part: part.with_running(aggregates, reverse))

    def with_position(self) -> Series:
        """Add ``pos``, the zero-based index of each row within its series."""
        return self.with_running(pos=running_sum(lit(1))).with_columns(
            pos=col("pos") - 1
        )

    def summary(self, *quantiles: Quantiles, **aggregates: Column) -> DataFrame:
        """Return one row per series with its keys and the given statistics."""
        return union_by_name(part.summary(quantiles, aggregates) for part in self.parts)

    def with_summary(self, *quantiles: Quantiles, **aggregates: Column) -> Series:
        """Add the given series-level statistics to every row."""
        return self._each(lambda part: part.with_summary(quantiles, aggregates))

    def top(self, n: int, *order_by: str | Column) -> DataFrame:
        """Return the first ``n`` rows per series by ``order_by``, numbered from 1 in ``place``."""
        return self.map(lambda df: top_n_per_key(df, self.keys, n, *order_by)).rows

    def join(self, per_series_df: DataFrame, how: str = "inner") -> Series:
        """Join on the series keys with a DataFrame that has at most one row per series."""
        return self._each(lambda part: part.join(per_series_df, how))

    def with_computed(
        self, func: Callable[[pa.Table], NewColumns], output_cols: Sequence[str]
    ) -> Series:
        """Add ``output_cols`` by applying a Python function to each complete series."""
        if self.long:
            raise ValueError("Long series cannot be handed to a function whole.")
        keys, order = self.keys, self.order
        return self.map(
            lambda df: compute_per_series(df, keys, order, func, output_cols)
        )

    def cogroup(
        self,
        per_series_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], NewColumns],
        output_cols: Sequence[str],
    ) -> Series:
        """Add ``output_cols`` by applying a Python function to bounded chunks of each series.

        ``func`` receives the chunk and its series' row of ``per_series_df``; either may be empty.
        """
        return self._each(lambda part: part.cogroup(per_series_df, func, output_cols))
