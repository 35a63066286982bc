"""As-of-arrival windows within one chunk: an Arrow batch of readings sorted by station and time.

A reading's window only includes earlier readings of its station whose arrival id is no higher
than its own.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugewatch.series.in_task import NewColumns, append

ADDED_COLUMNS = "recent array<double>, is_open boolean, hidden_from bigint"

_FIRST_ID, _LAST_ID = -(2**63), 2**63 - 1


def build_chunk_windows(
    chunk: pa.RecordBatch, arrival_col: str, window_size: int
) -> pa.Table:
    """Return the new readings, plus the rows that windows crossing chunk boundaries may need.

    Stored readings have no arrival id. A row with ``recent`` has a complete window. All others
    are boundary rows: readings whose window may extend into the previous chunk (``is_open``),
    the rows of this chunk in those windows, and rows that windows in later chunks may include.
    A boundary row is excluded from all later windows once arrival ids reach ``hidden_from``.
    """
    ids = _to_arrival_ids(chunk[arrival_col])
    station_codes = pc.dictionary_encode(chunk["station_id"]).indices.to_numpy()
    new_indices = np.flatnonzero(chunk[arrival_col].is_valid())
    window_indices = _find_window_indices(ids, new_indices, window_size)
    in_window = (
        window_indices
        >= np.searchsorted(station_codes, station_codes[new_indices])[:, None]
    )
    is_open = (station_codes[new_indices] == 0) & ~in_window[:, -1]
    complete_windows = _build_recent_column(
        chunk["temperature"], window_indices[~is_open], in_window[~is_open]
    )

    is_required = np.arange(len(ids)) > len(ids) - window_size
    eviction_ids = _compute_eviction_ids(ids, window_size - 1)
    is_boundary = (is_required | (ids < eviction_ids)) & (
        station_codes == station_codes[-1]
    )
    open_window_indices = window_indices[is_open][in_window[is_open]]
    is_boundary[open_window_indices] = is_required[open_window_indices] = True
    boundary_indices = np.flatnonzero(is_boundary)
    boundary_columns = {
        "is_open": pa.array(np.isin(boundary_indices, new_indices[is_open])),
        "hidden_from": pa.array(
            eviction_ids[boundary_indices], mask=is_required[boundary_indices]
        ),
    }
    table = pa.Table.from_batches([chunk])
    parts = [
        append(table.take(new_indices[~is_open]), complete_windows),
        append(table.take(boundary_indices), boundary_columns),
    ]
    return pa.concat_tables(parts, promote_options="default")


def resolve_boundary_windows(
    boundary_rows: pa.Table, arrival_col: str, window_size: int
) -> pa.Table:
    """Given all boundary rows of one station, return the ``is_open`` readings with ``recent``."""
    boundary_rows = boundary_rows.sort_by("ts")
    open_indices = np.flatnonzero(boundary_rows["is_open"])
    window_indices = _find_window_indices(
        _to_arrival_ids(boundary_rows[arrival_col]), open_indices, window_size
    )
    recent_column = _build_recent_column(
        boundary_rows["temperature"].combine_chunks(),
        window_indices,
        window_indices >= 0,
    )
    return append(boundary_rows.take(open_indices), recent_column)


def _to_arrival_ids(arrivals: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrivals.cast(pa.int64()).fill_null(_FIRST_ID).to_numpy()


def _build_recent_column(
    values: pa.Array, window_indices: np.ndarray, in_window: np.ndarray
) -> NewColumns:
    offsets = pa.array(np.append(0, in_window.sum(axis=1).cumsum()), pa.int32())
    return {
        "recent": pa.ListArray.from_arrays(
            offsets, values.take(window_indices[in_window])
        )
    }


def _find_window_indices(
    ids: np.ndarray, query_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each query row's index, then those of the nearest earlier rows without a higher id.

    Incomplete windows are padded with -1.
    """
    # Sparse table: ``min_ids[k]`` holds the minimum id of the 2^k rows ending at each row.
    # A leading sentinel row terminates every search.
    min_ids = [np.append(_FIRST_ID, ids)]
    for level in range(len(ids).bit_length() - 1):
        min_ids.append(np.minimum(min_ids[-1], np.roll(min_ids[-1], 2**level)))
    query_ids = ids[query_indices]
    positions = [query_indices + 1]
    for _ in range(window_size - 1):
        candidates = np.maximum(positions[-1] - 1, 0)
        unresolved = np.flatnonzero(min_ids[0][candidates] > query_ids)
        cursors = candidates[unresolved]
        max_ids = query_ids[unresolved]
        for level in reversed(range(len(min_ids))):
            cursors -= (min_ids[level][cursors] > max_ids) * 2**level
        candidates[unresolved] = cursors
        positions.append(candidates)
    return np.stack(positions, axis=1) - 1


def _compute_eviction_ids(ids: np.ndarray, count: int) -> np.ndarray:
    """Return, for each row, the arrival id by which ``count`` of the rows after it had arrived."""
    eviction_ids = np.full_like(ids, _FIRST_ID)
    for _ in range(count):
        reverse_cummin = np.minimum.accumulate(np.maximum(ids, eviction_ids)[::-1])
        eviction_ids = np.append(reverse_cummin[::-1][1:], _LAST_ID)
    return eviction_ids
