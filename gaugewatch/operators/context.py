"""Load the stored readings that new readings need as context, without shuffling the full history."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from gaugewatch.frames import (
    broadcast_if_small,
    union_by_name,
    get_time_bounds,
    top_n_per_key,
)
from gaugewatch.functions.times import utc_day
from gaugewatch.operators.cleaning import READING_KEY, STATION_KEY
from gaugewatch.operators.stretches import (
    ADDED_COLUMNS,
    resolve_boundary_windows,
    build_chunk_windows,
)
from gaugewatch.runtime import checkpoint, checkpoint_with_count
from gaugewatch.series import Series, running_max, running_min

# Loads the stored readings for the stations in a DataFrame, filtered by its ``day`` column if present.
StoredReadingsLoader = Callable[[DataFrame], DataFrame]


def load_stored_context(
    new_df: DataFrame, load_stored: StoredReadingsLoader, margin_rows: int, later: bool
) -> DataFrame:
    """Return each station's stored readings within the time range of ``new_df``, plus a margin.

    The margin is ``margin_rows`` readings before the range and, if ``later`` is set, as many after
    it. The adjacent days are searched first. The rest of the history is only read for stations with
    too few readings on those days, such as stations that had a long outage.
    """
    columns = [*READING_KEY, "temperature"]
    ts = col("ts")
    side = col("side")
    ranges_df = checkpoint(
        new_df.groupBy(*STATION_KEY).agg(F.min(ts).alias("from"), F.max(ts).alias("to"))
    )
    hinted_ranges_df = broadcast_if_small(ranges_df)

    def with_side(stored_df: DataFrame) -> DataFrame:
        side_expr = when(ts < col("from"), -1).when(ts > col("to"), 1).otherwise(0)
        return stored_df.join(hinted_ranges_df, list(STATION_KEY)).select(
            *columns, side_expr.alias("side")
        )

    def select_margin_rows(df: DataFrame) -> DataFrame:
        out_of_range_df = df.where(side != 0 if later else side < 0)
        return top_n_per_key(
            out_of_range_df, [*STATION_KEY, "side"], margin_rows, side * unix_micros(ts)
        )

    days = explode(sequence(utc_day("from") - 1, utc_day("to") + int(later))).alias(
        "day"
    )
    nearby_df = with_side(load_stored(ranges_df.select(*STATION_KEY, days)))
    nearby_df = checkpoint(
        union_by_name([nearby_df.where(side == 0), select_margin_rows(nearby_df)])
    )
    fallback_dfs = []
    for direction, bound_col in [(-1, "from"), (1, "to")] if later else [(-1, "from")]:
        complete_df = nearby_df.where(
            (side == direction) & (col("place") == margin_rows)
        )
        incomplete_df, n_incomplete = checkpoint_with_count(
            ranges_df.join(complete_df, list(STATION_KEY), "left_anti")
        )
        if n_incomplete:
            min_ts, max_ts = get_time_bounds(incomplete_df, bound_col)
            history_df = load_stored(incomplete_df).where(
                ts < max_ts if direction < 0 else ts > min_ts
            )
            fallback_dfs.append(
                select_margin_rows(with_side(history_df).where(side == direction))
            )
    if not fallback_dfs:
        return nearby_df.select(*columns)
    return checkpoint(
        union_by_name([nearby_df, *fallback_dfs]).select(*columns).distinct()
    )


def build_windows_as_of_arrival(
    stored_df: DataFrame, new_df: DataFrame, arrival_col: str, window_size: int
) -> DataFrame:
    """Return each new reading with ``recent``, its trailing window as of its arrival.

    The window holds the last ``window_size`` temperatures up to the reading, newest first, among
    the readings that were stored or had already arrived.

    A single sort splits the rows into bounded chunks, and nearly every window fits in one chunk.
    Only windows that cross the start of a chunk need a second pass over the boundary rows.
    """
    columns = [*READING_KEY, arrival_col, "temperature"]
    readings_df = union_by_name(
        [stored_df.select(*READING_KEY, "temperature"), new_df]
    ).select(*columns)

    def build_partition_windows(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in filter(len, chunks):
            yield from build_chunk_windows(chunk, arrival_col, window_size).to_batches()

    schema = StructType([*readings_df.schema, *StructType.fromDDL(ADDED_COLUMNS)])
    windowed_df = checkpoint(
        readings_df.orderBy(*READING_KEY).mapInArrow(build_partition_windows, schema)
    )
    complete_df = windowed_df.where(isnull("is_open")).select(*columns, "recent")
    boundaries = Series.of(
        windowed_df.where(isnotnull("is_open")).drop("recent"), STATION_KEY, "ts"
    )
    if boundaries.long:
        min_open_arrival = running_min(when(col("is_open"), col(arrival_col)))
        is_visible = isnull("hidden_from") | (col("asking") < col("hidden_from"))
        visible = (
            boundaries.long.with_running(reverse=True, asking=min_open_arrival)
            .where(is_visible)
            .drop("asking")
        )
        boundaries = boundaries.short.union(
            Series.of(checkpoint(visible.rows), STATION_KEY, "ts")
        )

    def resolve_station_windows(station_rows: pa.Table) -> pa.Table:
        return resolve_boundary_windows(station_rows, arrival_col, window_size).select(
            [*columns, "recent"]
        )

    window_dfs = [
        complete_df,
        boundaries.short.rows.groupBy(*STATION_KEY).applyInArrow(
            resolve_station_windows, complete_df.schema
        ),
    ]
    if boundaries.long:
        long_df = boundaries.long.rows.select(*columns)
        is_new = isnotnull(arrival_col)
        long_windows_df = _build_windows_distributed(
            long_df.where(~is_new), long_df.where(is_new), arrival_col, window_size
        )
        window_dfs.append(
            long_windows_df.join(
                windowed_df.where("is_open"), list(READING_KEY), "left_semi"
            )
        )
    return union_by_name(window_dfs)


def _build_windows_distributed(
    stored_df: DataFrame, new_df: DataFrame, arrival_col: str, window_size: int
) -> DataFrame:
    """Build as-of-arrival windows for stations too large for one task. Each reading fans out to several rows.

    A station's arrivals are ranked, with the stored readings at rank 0. As in a Fenwick tree, any
    prefix of the ranks splits into a few aligned groups of 1, 2, 4, ... ranks. Each group is a regular
    series with a trailing window, and a reading merges the latest window from each of its groups.
    """
    arrivals = Series.of(
        new_df.select(*STATION_KEY, arrival_col), STATION_KEY, arrival_col
    ).collapse(n=count("*"))
    ranks_df = arrivals.with_position().keep((col("pos") + 1).alias("rank")).rows
    ranked_df = checkpoint(
        union_by_name(
            [stored_df, new_df.join(ranks_df, [*STATION_KEY, arrival_col])]
        ).fillna({"rank": 0})
    )
    rank = col("rank")
    point = struct("ts", "temperature")

    def explode_groups(index: Column, limit: Column, bit_set: bool) -> Column:
        """Emit each level where the bit of ``index`` equals ``bit_set``, with that level's even group."""
        levels = sequence(lit(0), length(F.bin(limit)) - 1)
        candidates = transform(
            levels,
            lambda level: struct(
                level.alias("level"),
                (call_function("shiftright", index, level) - int(bit_set)).alias(
                    "group"
                ),
            ),
        )
        return inline(F.filter(candidates, lambda x: x["group"] % 2 == 0))

    keys = (*STATION_KEY, "level", "group")
    group_windows_df = (
        Series.of(ranked_df, STATION_KEY, "ts")
        .with_summary(n_ranks=F.max(rank))
        .regroup(
            lambda df: df.select("*", explode_groups(rank, col("n_ranks") + 1, False)),
            keys[1:],
        )
        .with_trailing(
            window_size,
            lambda lookback: {
                "window": collect_list(point).over(lookback.last(window_size))
            },
        )
        .rows.select(*keys, (2 * unix_micros("ts")).alias("at"), "window")
    )
    queries_df = ranked_df.where(rank > 0).select(
        "*",
        explode_groups(rank + 1, rank + 1, True),
        (2 * unix_micros("ts") + 1).alias("at"),
    )
    latest_window = running_max(when(isnotnull("window"), struct("at", "window")))
    matched = Series.of(
        checkpoint(union_by_name([group_windows_df, queries_df])), keys, "at"
    ).with_running(seen=latest_window)
    merged_window = sort_array(flatten(collect_list("seen.window")), asc=False)
    return (
        matched.rows.where(rank > 0)
        .groupBy(*READING_KEY, arrival_col, "temperature")
        .agg(F.slice(merged_window, 1, window_size)["temperature"].alias("recent"))
    )
