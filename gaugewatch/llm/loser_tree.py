"""Merge sorted runs of byte strings with loser trees that track longest common prefixes (LCPs).

Each tree node stores a loser and its LCP with the string that beat it. Of two strings that lost to
the same winner, the one with the longer LCP is smaller, so most comparisons read no bytes and the
rest skip the common prefix (Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting",
2017). To vectorise the merge with numpy, splitters partition the runs into key ranges, each range
gets its own tree, and all trees advance in lockstep.

Strings are stored as the rows of a byte matrix that ends in ``PADDING`` zero columns.
"""

from itertools import pairwise

import numpy as np

from gaugewatch.llm.arrays import sliding_uint64_view, sizes_to_offsets

PADDING = 8
_FAN_IN = 16
_STRINGS_PER_TREE = 48
_OVERSAMPLING = 8
_RUN_EXHAUSTED = -1


def as_string_view(rows: np.ndarray) -> np.ndarray:
    """View the rows as fixed-width byte strings that numpy can sort and search."""
    return rows.view(f"S{rows.shape[1]}").ravel()


def compute_pairwise_lcp(
    rows: np.ndarray, left: np.ndarray, right: np.ndarray, known: np.ndarray | int = 0
) -> np.ndarray:
    """Return the LCP length of each pair of rows, assuming the first ``known`` bytes are equal."""
    stride = rows.shape[1]
    uint64_view = sliding_uint64_view(rows.ravel())
    lcp = np.zeros(len(left), np.int64) + known
    pending = np.arange(len(left))
    left = left * stride + lcp
    right = right * stride + lcp
    while len(pending):
        diff_bits = uint64_view[left] ^ uint64_view[right]
        lcp[pending] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        equal = np.flatnonzero(diff_bits == 0)
        equal = equal[lcp[pending[equal]] < stride - PADDING]
        pending = pending[equal]
        left = left[equal] + 8
        right = right[equal] + 8
    return np.minimum(lcp, stride - PADDING)


def compute_lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row with the previous row, or 0 for the first row."""
    indices = np.arange(1, len(rows))
    return np.concatenate(([0], compute_pairwise_lcp(rows, indices - 1, indices)))


def merge_runs(
    rows: np.ndarray, lcp_array: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs delimited by ``run_offsets``.

    ``lcp_array`` holds each row's LCP with the previous row. Returns the row indices in sorted
    order, and the LCP array for that order.
    """
    order = np.arange(len(rows))
    while len(run_offsets) > 2:
        permutation, lcp_array = _run_merge_pass(
            rows.take(order, axis=0), lcp_array, run_offsets
        )
        order = order[permutation]
        run_offsets = np.append(run_offsets[:-1:_FAN_IN], run_offsets[-1])
    return order, lcp_array


def _compute_leaf_ranges(
    rows: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the run segment that feeds each leaf of each tree."""
    strings = as_string_view(rows)
    n_runs = len(run_offsets) - 1
    fan_in = min(_FAN_IN, 1 << (n_runs - 1).bit_length())
    n_groups = -(-n_runs // fan_in)
    sample = np.sort(strings[:: _STRINGS_PER_TREE * n_groups // _OVERSAMPLING])
    splitters = sample[_OVERSAMPLING::_OVERSAMPLING].copy()
    split_points = np.full((n_groups * fan_in, len(splitters) + 2), len(rows))
    for run, (start, end) in enumerate(pairwise(run_offsets)):
        split_points[run, 0], split_points[run, -1] = start, end
        split_points[run, 1:-1] = start + np.searchsorted(strings[start:end], splitters)
    split_points = split_points.reshape(n_groups, fan_in, -1).transpose(0, 2, 1)
    return split_points[:, :-1].reshape(-1, fan_in), split_points[:, 1:].reshape(
        -1, fan_in
    )


def _play_tournament_round(
    rows: np.ndarray,
    left: np.ndarray,
    left_lcp: np.ndarray,
    right: np.ndarray,
    right_lcp: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compare pairs of strings whose LCPs are relative to the same smaller string.

    Returns the winners with their LCPs, and the losers with their LCPs relative to the winners.
    """
    right_wins = right_lcp > left_lcp
    loser_lcp = np.minimum(left_lcp, right_lcp)
    tied = np.flatnonzero((left_lcp == right_lcp) & (left_lcp != _RUN_EXHAUSTED))
    if len(tied):
        tied_left, tied_right = left[tied], right[tied]
        loser_lcp[tied] = mismatch_pos = compute_pairwise_lcp(
            rows, tied_left, tied_right, left_lcp[tied]
        )
        right_wins[tied] = (
            rows[tied_right, mismatch_pos] < rows[tied_left, mismatch_pos]
        )
    swap_delta = (right - left) * right_wins
    return (
        left + swap_delta,
        np.maximum(left_lcp, right_lcp),
        right - swap_delta,
        loser_lcp,
    )


def _run_merge_pass(
    rows: np.ndarray, lcp_array: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group of ``_FAN_IN`` adjacent runs into a single run."""
    starts, ends = _compute_leaf_ranges(rows, run_offsets)
    n_trees, fan_in = starts.shape
    leaf_by_row = np.repeat(
        np.arange(len(run_offsets) - 1) % fan_in + fan_in, np.diff(run_offsets)
    )
    successor_lcp = np.roll(lcp_array, -1).astype(np.int16)
    successor_lcp[ends[starts < ends] - 1] = _RUN_EXHAUSTED

    losers = np.zeros(starts.size, np.int64)
    loser_lcps = np.zeros(starts.size, np.int16)
    winner = starts.ravel()
    lcp = np.where(starts < ends, 0, _RUN_EXHAUSTED).ravel().astype(np.int16)
    tree_offsets = np.arange(n_trees) * fan_in
    heights = range(1, fan_in.bit_length())
    for height in heights:
        nodes = (
            tree_offsets[:, None] + np.arange(fan_in >> height, fan_in >> height - 1)
        ).ravel()
        results = _play_tournament_round(
            rows, winner[::2], lcp[::2], winner[1::2], lcp[1::2]
        )
        winner, lcp, losers[nodes], loser_lcps[nodes] = results

    order = np.empty(len(rows), np.int64)
    merged_lcp = np.empty(len(rows), np.int64)
    output_pos = sizes_to_offsets((ends - starts).sum(axis=1))[:-1]
    boundaries = output_pos[(output_pos > 0) & (lcp != _RUN_EXHAUSTED)]
    while len(active := np.flatnonzero(lcp != _RUN_EXHAUSTED)):
        tree_offsets = tree_offsets[active]
        output_pos = output_pos[active]
        winner = winner[active]
        order[output_pos], merged_lcp[output_pos] = winner, lcp[active]
        output_pos = output_pos + 1
        leaf = leaf_by_row[winner]
        lcp = successor_lcp[winner]
        winner = winner + 1
        for height in heights:
            nodes = tree_offsets + (leaf >> height)
            results = _play_tournament_round(
                rows, winner, lcp, losers[nodes], loser_lcps[nodes]
            )
            winner, lcp, losers[nodes], loser_lcps[nodes] = results
    merged_lcp[boundaries] = compute_pairwise_lcp(
        rows, order[boundaries - 1], order[boundaries]
    )
    return order, merged_lcp
