"""Build, deduplicate, front-code and merge sorted runs of suffixes.

Each window of a text is represented by the suffix at its anchor: the start of its minimizer, the
16-byte seed with the smallest hash. Equal windows have their anchors at the same offset, so this
sparse suffix array misses no matches, and adjacent windows usually share an anchor.

A suffix is stored as a row of bytes: the text from the anchor to the end of its last window, the
reversed text from the anchor back to the start of its first window, and the lengths of both parts.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from gaugewatch.llm.arrays import (
    mark_group_starts,
    sliding_uint64_view,
    group_minimum,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from gaugewatch.llm.loser_tree import (
    PADDING,
    as_string_view,
    merge_runs,
    compute_lcp_array,
)
from gaugewatch.llm.words import hash_spans

SEED_BYTES = 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_N_SEED_SLOTS = np.uint64(1 << 24)


class Run(NamedTuple):
    """Suffix rows with their document ids and anchor positions.

    ``places`` holds the flattened positions, ``n_places`` the number of positions per row, and
    ``settled`` the spans already identified as duplicates.
    """

    rows: np.ndarray
    doc_ids: np.ndarray
    n_places: np.ndarray
    places: np.ndarray
    settled: np.ndarray

    def take(self, indices: np.ndarray) -> "Run":
        """Return a run with the rows at ``indices``, in that order."""
        n_positions = self.n_places[indices]
        positions = self.places[
            concat_ranges(sizes_to_offsets(self.n_places)[indices], n_positions)
        ]
        rows = self.rows.take(indices, axis=0)
        return Run(rows, self.doc_ids[indices], n_positions, positions, self.settled)

    def spans(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return ``(doc_id, start, end)`` for the byte range around each position of each row."""
        row_indices = np.repeat(np.arange(len(self.rows)), self.n_places)
        bounds = (self.places - before[row_indices], self.places + after[row_indices])
        return np.column_stack((self.doc_ids[row_indices], *bounds))


def concatenate_runs(runs: Sequence[Run]) -> Run:
    """Concatenate runs in the given order, without sorting."""
    return Run(*map(np.concatenate, zip(*runs)))


def _hash_seed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (low * np.uint64(0x9E3779B97F4A7C15) ^ high) * np.uint64(0xD6E8FEB86659FD93)


class SuffixFormat:
    """Suffix row layout and operations for windows of ``window`` bytes.

    To mitigate skew, each window whose seed hashes to one of the ``hot_slots`` gets its own row and
    is partitioned by all of its bytes. This spreads a very common phrase across many tasks.
    """

    def __init__(self, window: int, hot_slots: Sequence[int] = ()) -> None:
        if not SEED_BYTES <= window <= 128:
            raise ValueError(f"The window must have {SEED_BYTES} to 128 bytes.")
        self.window = window
        self.reach = window - SEED_BYTES
        self.text_width = window + self.reach
        self.width = self.text_width + 2 + PADDING
        self._hot_slots = np.array(hot_slots, np.int64)

    def sizes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of bytes each row stores before and after its anchor."""
        before, after = rows[:, self.text_width : self.text_width + 2].T
        return before.astype(np.int64), after.astype(np.int64)

    def _text_mask(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        prefix_masks = np.tri(self.width, k=-1, dtype=bool)
        leading_masks = (
            prefix_masks[self.window : self.text_width + 1] & ~prefix_masks[self.window]
        )
        return prefix_masks.take(after, axis=0) | leading_masks.take(before, axis=0)

    def _coded_mask(
        self, lcps: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        tail_masks = ~np.tri(self.width, k=-1, dtype=bool)
        return self._text_mask(before, after) & tail_masks.take(lcps, axis=0)

    def suffixes(
        self, doc_ids: np.ndarray, doc_offsets: np.ndarray, texts: Sequence[bytes]
    ) -> Run:
        """Build unsorted suffix rows for texts starting ``doc_offsets`` bytes into their documents."""
        data = b"".join([bytes(self.window), *texts, bytes(self.window)])
        starts = self.window + sizes_to_offsets([len(text) for text in texts])
        uint64_view = sliding_uint64_view(data)
        minimizers = _hash_seed(uint64_view[:-8], uint64_view[8:]) & ~_POSITION_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        covered = 0
        while step := min(covered + 1, self.reach - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        boundaries = mark_group_starts(minimizers)
        stops = starts[1:] - self.window + 1
        boundaries[: self.window], boundaries[starts], boundaries[stops] = (
            False,
            True,
            True,
        )
        boundaries = np.flatnonzero(boundaries[: stops[-1] + 1])
        text_indices = np.searchsorted(starts, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < stops[text_indices]
        text_indices, first_window, n_windows = (
            text_indices[in_bounds],
            boundaries[:-1][in_bounds],
            np.diff(boundaries)[in_bounds],
        )
        anchor = (minimizers[first_window] & _POSITION_MASK).astype(np.int64)

        is_hot = np.isin(
            self._slots(_hash_seed(uint64_view[anchor], uint64_view[anchor + 8])),
            self._hot_slots,
        )
        hot_windows = concat_ranges(first_window[is_hot], n_windows[is_hot])
        text_indices = np.concatenate(
            (text_indices[~is_hot], np.repeat(text_indices[is_hot], n_windows[is_hot]))
        )
        first_window, anchor = (
            np.concatenate((column[~is_hot], hot_windows))
            for column in (first_window, anchor)
        )
        n_windows = np.concatenate((n_windows[~is_hot], np.ones_like(hot_windows)))

        rows = self._rows(
            data,
            anchor,
            anchor - first_window,
            first_window + n_windows - 1 + self.window - anchor,
        )
        positions = anchor - starts[text_indices] + doc_offsets[text_indices]
        return Run(
            rows,
            doc_ids[text_indices],
            np.ones_like(text_indices),
            positions,
            np.empty((0, 3), np.int64),
        )

    def _rows(
        self, data: bytes, anchor: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        forward = np.frombuffer(data, np.uint8)
        backward = np.frombuffer(data[::-1], np.uint8)
        rows = np.zeros((len(anchor), self.width), np.uint8)
        rows[:, : self.window] = sliding_window_view(forward, self.window)[anchor]
        leading = sliding_window_view(backward, self.reach)[len(data) - anchor]
        rows[:, self.window : self.text_width] = leading
        rows *= self._text_mask(before, after).view(np.uint8)
        rows[:, self.text_width], rows[:, self.text_width + 1] = before, after
        return rows

    @staticmethod
    def _slots(seed_hashes: np.ndarray) -> np.ndarray:
        return (mix64(seed_hashes) % _N_SEED_SLOTS).astype(np.int64)

    def _seeds(self, rows: np.ndarray) -> np.ndarray:
        uint64_view = sliding_uint64_view(rows.ravel())
        return _hash_seed(uint64_view[:: self.width], uint64_view[8 :: self.width])

    def seed_slots(self, rows: np.ndarray) -> np.ndarray:
        """Hash each row's seed to one of 2^24 slots."""
        return self._slots(self._seeds(rows))

    def _routes(self, rows: np.ndarray) -> np.ndarray:
        hashes = self._seeds(rows)
        hot_rows = np.flatnonzero(np.isin(self._slots(hashes), self._hot_slots))
        hashes[hot_rows] = hash_spans(
            rows.ravel(), hot_rows * self.width, np.full(len(hot_rows), self.window)
        )
        return mix64(hashes) >> 32

    def collapse(self, run: Run) -> Run:
        """Deduplicate equal rows in a sorted run, keeping the smallest document id.

        Spans from the other documents are added to ``settled`` as confirmed duplicates.
        """
        is_group_start = mark_group_starts(as_string_view(run.rows))
        is_duplicate = run.doc_ids > group_minimum(run.doc_ids, is_group_start)
        duplicates = run.take(np.flatnonzero(is_duplicate))
        starts = np.flatnonzero(is_group_start)
        return Run(
            run.rows.take(starts, axis=0),
            np.minimum.reduceat(run.doc_ids, starts),
            np.add.reduceat(run.n_places * ~is_duplicate, starts),
            run.places[np.repeat(~is_duplicate, run.n_places)],
            np.concatenate(
                (run.settled, duplicates.spans(*self.sizes(duplicates.rows)))
            ),
        )

    def deal(self, run: Run, n_groups: int) -> Iterator[tuple[int, bytes]]:
        """Hash-partition a sorted run into at most ``n_groups`` serialized, sorted runs."""
        groups = self._routes(run.rows) * np.uint64(n_groups) >> 32
        order = np.argsort(groups, kind="stable")
        run = run.take(order)
        is_group_start = mark_group_starts(groups[order])
        lcps = compute_lcp_array(run.rows) * ~is_group_start
        position_offsets = sizes_to_offsets(run.n_places)
        starts = np.flatnonzero(is_group_start)
        span_chunks = np.array_split(run.settled, len(starts))
        compressor = zstandard.ZstdCompressor()
        for (start, end), duplicate_spans in zip(
            pairwise([*starts, len(order)]), span_chunks
        ):
            rows = run.rows[start:end]
            group_lcps = lcps[start:end]
            sizes = self.sizes(rows)
            columns = (
                group_lcps,
                *sizes,
                run.doc_ids[start:end],
                run.n_places[start:end],
            )
            positions = run.places[position_offsets[start] : position_offsets[end]]
            metadata = np.concatenate(
                (*columns, positions, duplicate_spans.T.ravel()), dtype="<i8"
            )
            byte_planes = compressor.compress(
                metadata.view(np.uint8).reshape(-1, 8).T.tobytes()
            )
            tails = compressor.compress(
                rows[self._coded_mask(group_lcps, *sizes)].tobytes()
            )
            header = np.array(
                [len(rows), len(positions), len(byte_planes)], "<u4"
            ).tobytes()
            yield int(groups[order[start]]), header + byte_planes + tails

    def merge(self, packed_runs: Sequence[bytes]) -> tuple[Run, np.ndarray]:
        """Deserialize and merge sorted runs, returning the merged run and its LCP array."""
        decompressor = zstandard.ZstdDecompressor()
        runs = []
        lcp_arrays = []
        for packed in packed_runs:
            n_rows, total_positions, planes_size = np.frombuffer(
                packed, "<u4", 3
            ).tolist()
            byte_planes = np.frombuffer(
                decompressor.decompress(packed[12 : 12 + planes_size]), np.uint8
            )
            metadata = byte_planes.reshape(8, -1).T.copy().view("<i8").ravel()
            columns, positions, duplicate_spans = np.split(
                metadata, [5 * n_rows, 5 * n_rows + total_positions]
            )
            lcps, before, after, doc_ids, n_positions = columns.reshape(5, -1)
            rows = np.zeros((n_rows, self.width), np.uint8)
            tails = decompressor.decompress(packed[12 + planes_size :])
            rows[self._coded_mask(lcps, before, after)] = np.frombuffer(tails, np.uint8)
            rows[:, self.text_width], rows[:, self.text_width + 1] = before, after
            runs.append(
                Run(
                    rows,
                    doc_ids,
                    n_positions,
                    positions,
                    duplicate_spans.reshape(3, -1).T,
                )
            )
            lcp_arrays.append(lcps)
        run = concatenate_runs(runs)
        lcps = np.concatenate(lcp_arrays)
        runs.clear()
        self._restore_prefixes(run.rows, lcps)
        order, lcps = merge_runs(
            run.rows, lcps, sizes_to_offsets([len(part) for part in lcp_arrays])
        )
        return run.take(order), lcps

    def _restore_prefixes(self, rows: np.ndarray, lcps: np.ndarray) -> None:
        """Decode front coding in place by forward-filling the omitted prefix bytes."""
        missing_rows = np.arange(len(rows))
        for column in range(min(self.text_width, lcps.max())):
            missing_rows = missing_rows[lcps[missing_rows] > column]
            is_gap_start = mark_group_starts(
                missing_rows - np.arange(len(missing_rows))
            )
            source_rows = np.maximum.accumulate((missing_rows - 1) * is_gap_start)
            rows[missing_rows, column] = rows[source_rows, column]
