"""Shared DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)

MOST_BROADCAST_ROWS = 1_000_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that emits one row per record of columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def prevent_filter_pushdown(df: DataFrame, *expensive_cols: str) -> DataFrame:
    """Block predicate pushdown on expensive columns, which would evaluate them twice."""
    other_cols = [name for name in df.columns if name not in expensive_cols]
    return df.select(*other_cols, inline(array(struct(*expensive_cols))))


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the min and max timestamps as literals, so filters on them can skip files.

    Both are null if the DataFrame is empty.
    """
    bounds = df.agg(unix_micros(F.min(time_col)), unix_micros(F.max(time_col))).first()
    return tuple(timestamp_micros(lit(bound).cast("long")) for bound in bounds)


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Keep the first row per key by ``order_by``, using partial aggregation before the shuffle.

    A single ordering column must be non-null. With multiple columns, nulls sort first.
    """
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    value_struct = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(min_by(value_struct, sort_key).alias("_row"))
        .select(*keys, "_row.*")
    )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small, narrow DataFrame. Runs a count if ``n_rows`` is omitted."""
    n_rows = df.count() if n_rows is None else n_rows
    return broadcast(df) if n_rows <= MOST_BROADCAST_ROWS else df


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: str | Column
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order_by``, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)
