"""Two implementations of the series operations: for series that fit in one task, and longer ones.

:class:`gaugewatch.series.Series` documents the operations and applies them to each part.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    explode,
    floor,
    lag,
    least,
    lit,
    zeroifnull,
)

from gaugewatch.frames import alias_columns, deduplicate_keep_first, union_by_name
from gaugewatch.runtime import checkpoint, checkpoint_with_count, choose_task_count
from gaugewatch.series import quantiles as counts
from gaugewatch.series.blocks import (
    BLOCK,
    BlockBoundaries,
    LongSeries,
    get_long_series_threshold,
    measure,
)
from gaugewatch.series.in_task import append, add_double_fields
from gaugewatch.series.quantiles import Quantiles
from gaugewatch.series.windows import (
    Lookback,
    RunningAggregate,
    TrailingColumns,
    cumulative_window,
    running_sum,
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class UnsplitPart:
    """Series that each fit in one task. All windows share a single shuffle on the keys."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: str

    def map(self, transform: Transform) -> UnsplitPart:
        return replace(self, rows=transform(self.rows))

    def ordered_by(self, order: str) -> UnsplitPart:
        return replace(self, order=order)

    def regroup(
        self, transform: Transform, keys: tuple[str, ...], order: str
    ) -> tuple[Part, ...]:
        return (UnsplitPart(transform(self.rows), keys, order),)

    def checkpointed(self) -> UnsplitPart:
        return self.map(checkpoint)

    def reusable(self) -> UnsplitPart:
        return self

    def collapse(self, aggregates: Mapping[str, Column]) -> UnsplitPart:
        grouped = self.rows.groupBy(*self.keys, self.order)
        return replace(self, rows=grouped.agg(*alias_columns(aggregates)))

    def first_copies(self, tiebreakers: Sequence[str]) -> UnsplitPart:
        """Deduplicate by comparing adjacent rows, using a sort that later windows can reuse."""
        dedup_window = Window.partitionBy(*self.keys).orderBy(self.order, *tiebreakers)
        is_duplicate = lag(self.order).over(dedup_window).eqNullSafe(col(self.order))
        df = (
            self.rows.withColumn("_is_copy", is_duplicate)
            .where("NOT _is_copy")
            .drop("_is_copy")
        )
        return replace(self, rows=df)

    def with_trailing(
        self, size: int | Column, build_columns: TrailingColumns
    ) -> UnsplitPart:
        lookback = Lookback(self.keys, asc(self.order))
        return replace(self, rows=self.rows.withColumns(dict(build_columns(lookback))))

    def with_running(
        self, aggregates: Mapping[str, RunningAggregate], reverse: bool
    ) -> UnsplitPart:
        window = cumulative_window(self.keys, self.order, reverse)
        columns = {
            name: agg.aggregate(agg.column).over(window)
            for name, agg in aggregates.items()
        }
        return replace(self, rows=self.rows.withColumns(columns))

    def summary(
        self, quantiles: Sequence[Quantiles], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        if not all(spec.has_constant_levels for spec in quantiles):
            return _summarize_from_value_counts(self, quantiles, aggregates)
        columns = dict(aggregates)
        for spec in quantiles:
            columns |= spec.named(spec.percentile())
        return self.rows.groupBy(*self.keys).agg(*alias_columns(columns))

    def with_summary(
        self, quantiles: Sequence[Quantiles], aggregates: Mapping[str, Column]
    ) -> UnsplitPart:
        series_window = Window.partitionBy(*self.keys)
        builtin_specs = {
            f"_percentiles_{i}": q
            for i, q in enumerate(quantiles)
            if q.has_constant_levels
        }
        statistics = {
            **aggregates,
            **{name: q.percentile() for name, q in builtin_specs.items()},
        }
        df = self.rows.withColumns(
            {name: s.over(series_window) for name, s in statistics.items()}
        )
        for name, spec in builtin_specs.items():
            df = df.withColumns(spec.named(col(name)))
        for spec in quantiles:
            if not spec.has_constant_levels:
                df = counts.with_ranked_quantiles(df, self.keys, spec)
        return replace(self, rows=df.drop(*builtin_specs))

    def join(self, per_series_df: DataFrame, how: str) -> UnsplitPart:
        return replace(self, rows=self.rows.join(per_series_df, list(self.keys), how))

    def cogroup(
        self, per_series_df: DataFrame, func: Callable, output_cols: Sequence[str]
    ) -> UnsplitPart:
        def process_group(group: pa.Table, series_row: pa.Table) -> pa.Table:
            return append(group, func(group, series_row))

        # Re-alias the columns to avoid ambiguous references when both sides share lineage.
        right_df = per_series_df.toDF(*per_series_df.columns)
        cogrouped = self.rows.groupBy(*self.keys).cogroup(right_df.groupBy(*self.keys))
        return replace(
            self,
            rows=cogrouped.applyInArrow(
                process_group, add_double_fields(self.rows.schema, output_cols)
            ),
        )


@dataclass(frozen=True)
class SplitPart:
    """Long series, split into consecutive blocks.

    Each block is processed like a short series, followed by a small correction for the preceding
    blocks. The ``BLOCK`` column is added lazily, when an operation first needs it. Rows that must
    be read twice are checkpointed first, unless ``is_cheap`` indicates that they are read directly
    from storage.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    members: LongSeries
    is_cheap: bool = True

    @cached_property
    def _rereadable(self) -> SplitPart:
        return self if self.is_cheap else self.checkpointed()

    @cached_property
    def _cuts(self) -> BlockBoundaries:
        return BlockBoundaries(
            self._rereadable.rows, self.keys, self.order, self.members.block_rows
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        return (
            self.rows
            if BLOCK in self.rows.columns
            else self._cuts.assign(self._rereadable.rows)
        )

    @property
    def _blocks(self) -> UnsplitPart:
        keys = (BLOCK, *self.keys)
        num_partitions = choose_task_count(
            self.rows.sparkSession, self.members.total_rows
        )
        return UnsplitPart(
            self._numbered.repartition(num_partitions, *keys), keys, self.order
        )

    def map(self, transform: Transform) -> SplitPart:
        return replace(self, rows=transform(self.rows))

    def ordered_by(self, order: str) -> SplitPart:
        return replace(self, rows=self.rows.drop(BLOCK), order=order)

    def regroup(
        self, transform: Transform, keys: tuple[str, ...], order: str
    ) -> tuple[Part, ...]:
        df, row_count = checkpoint_with_count(transform(self.rows.drop(BLOCK)))
        if row_count <= get_long_series_threshold(df.sparkSession):
            return (UnsplitPart(df, keys, order),)
        return split_by_series_length(df, keys, order)

    def checkpointed(self) -> SplitPart:
        return replace(self, rows=checkpoint(self.rows), is_cheap=True)

    def reusable(self) -> SplitPart:
        return self._rereadable

    def collapse(self, aggregates: Mapping[str, Column]) -> SplitPart:
        """Shuffle once, by block, unless a skewed order value requires aggregating first."""
        if self._cuts.has_crowded_value:
            df = self._rereadable.rows.groupBy(*self.keys, self.order).agg(
                *alias_columns(aggregates)
            )
        else:
            df = self._blocks.collapse(aggregates).rows
        return replace(self, rows=df, is_cheap=False)

    def first_copies(self, tiebreakers: Sequence[str]) -> SplitPart:
        if self._cuts.has_crowded_value:
            df = deduplicate_keep_first(
                self._rereadable.rows, (*self.keys, self.order), *tiebreakers
            )
        else:
            df = self._blocks.first_copies(tiebreakers).rows
        return replace(self, rows=df, is_cheap=False)

    def with_trailing(
        self, size: int | Column, build_columns: TrailingColumns
    ) -> SplitPart:
        """Evaluate the window per block, then recompute the head rows with incomplete frames.

        All predecessors of a head row are among the head and tail rows of the blocks, even when a
        block is shorter than the window. These edge rows are bucketed by position into segments of
        one window length, and each segment also receives a copy of the previous segment.
        """
        blocks = self._blocks
        row_number = col("_seen")
        size = lit(size)

        def build_columns_with_positions(lookback: Lookback) -> dict[str, Column]:
            return {
                **build_columns(lookback),
                "_seen": lookback.rows_seen(),
                "_left": lookback.rows_left(),
            }

        per_block_df = checkpoint(
            blocks.with_trailing(size, build_columns_with_positions).rows
        )
        block_offset = F.sum("_left").over(
            cumulative_window(self.keys, BLOCK, reverse=False, until=-1)
        )
        offsets_df = per_block_df.where(row_number == 1).select(
            *blocks.keys, block_offset.alias("_start")
        )
        segment_id = floor((zeroifnull("_start") + row_number) / size) + col("_ahead")
        # Safe to broadcast: there is one offset per block, and the block count is bounded.
        edges_df = (
            per_block_df.where(least(row_number, "_left") < size)
            .join(broadcast(offsets_df), list(blocks.keys))
            .withColumn("_ahead", explode(lit([0, 1])))
            .select(
                *blocks.rows.columns, row_number, "_ahead", segment_id.alias("_stretch")
            )
        )
        segments = UnsplitPart(edges_df, (*self.keys, "_stretch"), self.order)
        heads_df = (
            segments.with_trailing(size, build_columns)
            .rows.where("_ahead = 0")
            .where(row_number < size)
        )
        df = union_by_name(
            [per_block_df.where(row_number >= size), checkpoint(heads_df)]
        )
        return replace(
            self, rows=df.drop("_seen", "_left", "_ahead", "_stretch"), is_cheap=True
        )

    def with_running(
        self, aggregates: Mapping[str, RunningAggregate], reverse: bool
    ) -> SplitPart:
        """Combine each block's running aggregates with the aggregates of all preceding blocks."""
        blocks = self._blocks
        block_aggs = {f"_within_{name}": agg for name, agg in aggregates.items()}
        df = checkpoint(blocks.with_running(block_aggs, reverse).rows)
        preceding_blocks = cumulative_window(self.keys, BLOCK, reverse, until=-1)
        prefix_cols = {
            f"_before_{name}": agg.aggregate(name).over(preceding_blocks)
            for name, agg in aggregates.items()
        }
        prefixes_df = (
            df.groupBy(*blocks.keys)
            .agg(
                *[
                    agg.aggregate(agg.column).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
            .select(*blocks.keys, *alias_columns(prefix_cols))
        )
        combined_cols = {
            name: agg.combine(col(f"_before_{name}"), col(f"_within_{name}"))
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: there is one prefix row per block, and the block count is bounded.
        df = df.join(broadcast(checkpoint(prefixes_df)), list(blocks.keys)).withColumns(
            combined_cols
        )
        return replace(self, rows=df.drop(*block_aggs, *prefix_cols), is_cheap=True)

    def summary(
        self, quantiles: Sequence[Quantiles], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        if quantiles:
            return _summarize_from_value_counts(self._rereadable, quantiles, aggregates)
        return self.rows.groupBy(*self.keys).agg(*alias_columns(aggregates))

    def with_summary(
        self, quantiles: Sequence[Quantiles], aggregates: Mapping[str, Column]
    ) -> SplitPart:
        part = self._rereadable
        return part.join(checkpoint(part.summary(quantiles, aggregates)), "inner")

    def join(self, per_series_df: DataFrame, how: str) -> SplitPart:
        """Broadcast-join only the rows for the long series, whose count is bounded."""
        lookup_df = broadcast(self.members.among(per_series_df))
        return replace(self, rows=self.rows.join(lookup_df, list(self.keys), how))

    def cogroup(
        self, per_series_df: DataFrame, func: Callable, output_cols: Sequence[str]
    ) -> SplitPart:
        """Replicate each series' row to all of its blocks, as it may be too large to broadcast."""
        blocks = self._rereadable._blocks
        block_keys_df = self._rereadable._numbered.select(*blocks.keys).distinct()
        replicated_df = self.members.among(per_series_df).join(
            block_keys_df, list(self.keys)
        )
        return replace(
            self,
            rows=blocks.cogroup(replicated_df, func, output_cols).rows,
            is_cheap=False,
        )


Part = UnsplitPart | SplitPart


def split_by_series_length(
    df: DataFrame, keys: tuple[str, ...], order: str
) -> tuple[Part, ...]:
    """Estimate the series lengths in ``df`` and move any long series into a separate part."""
    total_rows, long_series = measure(df, keys)
    num_partitions = choose_task_count(df.sparkSession, total_rows)
    if long_series is None:
        return (UnsplitPart(df.repartition(num_partitions, *keys), keys, order),)
    return (
        UnsplitPart(
            long_series.excluded_from(df).repartition(num_partitions, *keys),
            keys,
            order,
        ),
        SplitPart(long_series.among(df), keys, order, long_series),
    )


def _summarize_from_value_counts(
    part: Part, quantiles: Sequence[Quantiles], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Summarize each series using value counts for quantiles, splitting the counts if large."""
    brackets = {
        name: column for spec in quantiles for name, column in spec.brackets().items()
    }
    summary_df = part.summary((), {**aggregates, **brackets, "_rows": count("*")})
    if brackets:
        summary_df = checkpoint(summary_df)
        part = part.join(summary_df.select(*part.keys, *brackets), "inner")
    quantiles = [
        bracketed_spec for spec in quantiles for bracketed_spec in spec.bracketed()
    ]
    count_parts = part.regroup(
        lambda df: counts.count_values(df, part.keys, quantiles),
        (*part.keys, counts.WHICH),
        counts.VALUE,
    )
    cumulative_df = union_by_name(
        count_part.with_summary((), {counts.TOTAL: F.sum(counts.COUNT)})
        .with_running({counts.COUNT_SO_FAR: running_sum(counts.COUNT)}, reverse=False)
        .rows
        for count_part in count_parts
    )
    quantiles_df = cumulative_df.groupBy(*part.keys).agg(
        *counts.quantile_aggregates(quantiles)
    )
    # The left join keeps series whose values are all null, which have no value counts.
    return summary_df.drop("_rows", *brackets).join(
        quantiles_df, list(part.keys), "left"
    )
