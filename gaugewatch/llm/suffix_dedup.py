"""Deduplicate substrings across documents using a distributed suffix array.

Each task sorts the suffixes of its texts into runs, which are front-coded and shuffled. Loser trees
merge the runs in each bucket and produce the longest common prefix (LCP) array used to find
duplicates. Matching compares bytes rather than hashes. A corpus with many buckets is shuffled in
several rounds of bounded fan-out, which keeps runs long and deduplicates common passages between
rounds.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, size

from gaugewatch.llm.arrays import (
    mark_group_starts,
    distinct,
    group_minimum,
    sizes_to_offsets,
)
from gaugewatch.llm.corpus import (
    Batches,
    prepare_lookup_table,
    checkpoint_and_clean_shuffle,
    select_texts,
)
from gaugewatch.llm.loser_tree import PADDING, as_string_view, compute_lcp_array
from gaugewatch.llm.suffix_runs import SEED_BYTES, Run, SuffixFormat, concatenate_runs
from gaugewatch.llm.words import iter_text_batches

_SEGMENT_BYTES = 1 << 16
_RUN_ROWS = 200_000
_BUCKETS_PER_TASK = 3
_HOT_SAMPLE = 0.01
_FEWEST_HOT_SIGHTINGS = 16
_PACKED_RUNS = "bucket long, run binary"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_SPANS = "spans array<struct<start:long,end:long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 3 << 20, fan_out: int = 512
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 offsets with exclusive
    ends, and the ``kept`` bytes, which may start or end mid-character. Substrings are matched
    against the original input, and repeats within a single document are kept. Null, empty and short
    texts have nothing removed. Long texts are processed in overlapping segments. Duplicate input
    rows produce duplicate output rows.

    Each task merges the suffixes of about ``bucket_bytes`` of text at a time, and each shuffle
    splits a run at most ``fan_out`` ways. Neither setting affects the result.
    """
    texts = select_texts(docs)
    spans = checkpoint_and_clean_shuffle(
        _find_repeated_spans(texts, window, bucket_bytes, fan_out)
    )
    spans_by_doc = spans.groupBy("doc_id").agg(collect_list("span").alias("spans"))
    merged_spans = spans_by_doc.mapInArrow(_merge_spans, f"doc_id long, {_SPANS}")
    texts_with_spans = texts.join(
        prepare_lookup_table(merged_spans, size("spans")), "doc_id", "left"
    )
    return texts_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, {_SPANS}, kept binary"
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return the possibly overlapping spans to remove, packed as ``start << 32 | end``."""
    sc = texts.sparkSession.sparkContext
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    target_buckets = max(2, sc.defaultParallelism, n_bytes / bucket_bytes)
    n_shuffles = math.ceil(math.log(target_buckets, fan_out))
    branching_factor = math.ceil(target_buckets ** (1 / n_shuffles))
    n_buckets = branching_factor**n_shuffles
    n_tasks = max(2 * sc.defaultParallelism, n_buckets // _BUCKETS_PER_TASK)
    hot_slots = sc.broadcast(
        _hot_slots(texts, SuffixFormat(window), n_bytes / n_buckets)
    )

    def make_partitioner(shuffle_round: int):
        def partition_runs(batches: Batches) -> Batches:
            fmt = SuffixFormat(window, hot_slots.value)
            if shuffle_round == 1:
                runs = _build_sorted_runs(fmt, batches)
            else:
                runs = (run for run, _ in _merge_bucket_runs(fmt, batches))
            for run in runs:
                yield _route_run_to_buckets(
                    fmt, fmt.collapse(run), branching_factor**shuffle_round, n_buckets
                )

        return partition_runs

    def find_spans(batches: Batches) -> Batches:
        fmt = SuffixFormat(window)
        for run, lcps in _merge_bucket_runs(fmt, batches):
            spans = np.concatenate((run.settled, _repeats(fmt, run, lcps)))
            doc_id, start, end = spans[np.argsort(spans[:, 0])].T
            yield pa.record_batch({"doc_id": doc_id, "span": start << 32 | end})

    df = texts
    for shuffle_round in range(1, n_shuffles + 1):
        df = df.mapInArrow(make_partitioner(shuffle_round), _PACKED_RUNS)
        df = df.repartition(n_tasks, "bucket").sortWithinPartitions("bucket")
    return df.mapInArrow(find_spans, "doc_id long, span long")


def _hot_slots(texts: DataFrame, fmt: SuffixFormat, bucket_bytes: float) -> np.ndarray:
    """Return the hash slots of skewed seeds, estimated to fill at least half a bucket.

    Sampling affects only the partitioning, not the result.
    """

    def extract_doc_slots(batches: Batches) -> Batches:
        for run in _generate_suffixes(fmt, batches):
            slots = fmt.seed_slots(run.rows)
            yield pa.record_batch(
                {"slot": distinct(run.doc_ids << 32 | slots) & 0xFFFFFFFF}
            )

    bucket_rows = 2 * bucket_bytes / (fmt.reach + 2)
    sampled_slots = texts.sample(_HOT_SAMPLE, seed=0).mapInArrow(
        extract_doc_slots, "slot long"
    )
    is_hot = col("count") >= max(_FEWEST_HOT_SIGHTINGS, _HOT_SAMPLE * bucket_rows / 2)
    return (
        sampled_slots.groupBy("slot")
        .count()
        .where(is_hot)
        .select("slot")
        .toArrow()["slot"]
        .to_numpy()
    )


def _generate_suffixes(fmt: SuffixFormat, batches: Batches) -> Iterator[Run]:
    """Yield unsorted suffix rows, processing a few text segments at a time."""
    for doc_ids, texts in iter_text_batches(batches):
        segments = [
            (doc_id, start, text[start : start + _SEGMENT_BYTES + fmt.window - 1])
            for doc_id, text in zip(doc_ids.tolist(), texts)
            for start in range(0, len(text) - fmt.window + 1, _SEGMENT_BYTES)
        ]
        starts = sizes_to_offsets([len(text) for _, _, text in segments])[:-1]
        chunk_starts = np.flatnonzero(mark_group_starts(starts // _SEGMENT_BYTES))
        for chunk_start, chunk_end in pairwise([*chunk_starts, len(segments)]):
            ids, doc_offsets, segment_texts = zip(*segments[chunk_start:chunk_end])
            yield fmt.suffixes(np.array(ids), np.array(doc_offsets), segment_texts)


def _build_sorted_runs(fmt: SuffixFormat, batches: Batches) -> Iterator[Run]:
    buffer: list[Run] = []

    def sort_and_flush() -> Run:
        run = concatenate_runs(buffer)
        buffer.clear()
        return run.take(np.argsort(as_string_view(run.rows)))

    for chunk in _generate_suffixes(fmt, batches):
        buffer.append(chunk)
        if sum(len(run.rows) for run in buffer) >= _RUN_ROWS:
            yield sort_and_flush()
    if buffer:
        yield sort_and_flush()


def _route_run_to_buckets(
    fmt: SuffixFormat, run: Run, n_groups: int, n_buckets: int
) -> pa.RecordBatch:
    """Partition a run across bucket groups. Any bucket in a group is valid, so a salt picks one."""
    buckets_per_group = n_buckets // n_groups
    salt = xxhash.xxh3_64_intdigest(run.doc_ids.tobytes() + run.places.tobytes())
    groups, packed_runs = zip(*fmt.deal(run, n_groups))
    buckets = [group * buckets_per_group + salt % buckets_per_group for group in groups]
    return pa.record_batch(
        {"bucket": buckets, "run": pa.array(packed_runs, pa.binary())}
    )


def _merge_bucket_runs(
    fmt: SuffixFormat, batches: Batches
) -> Iterator[tuple[Run, np.ndarray]]:
    bucketed_runs = (
        (bucket.as_py(), run.as_py())
        for batch in batches
        for bucket, run in zip(*batch.columns)
    )
    for _, runs in groupby(bucketed_runs, itemgetter(0)):
        yield fmt.merge([packed for _, packed in runs])


def _repeats(fmt: SuffixFormat, run: Run, lcps: np.ndarray) -> np.ndarray:
    """Return the spans in a merged run whose windows also occur in a document with a smaller id.

    Two windows with the same anchor offset are equal if their rows share an LCP interval both in
    suffix order and when sorted by the bytes before the anchor.
    """
    is_new_seed = lcps < SEED_BYTES
    in_multiple_docs = group_minimum(run.doc_ids, is_new_seed) != ~group_minimum(
        ~run.doc_ids, is_new_seed
    )
    if not in_multiple_docs.any():
        return run.settled[:0]
    run = run.take(np.flatnonzero(in_multiple_docs))
    lcps = lcps[in_multiple_docs]
    before, after = fmt.sizes(run.rows)
    leading = np.pad(run.rows[:, fmt.window : fmt.text_width], ((0, 0), (0, PADDING)))
    leading_order = np.argsort(as_string_view(leading))
    leading_lcps = compute_lcp_array(leading[leading_order])
    rank = np.argsort(leading_order)

    remove_before = np.zeros_like(before)
    remove_after = np.zeros_like(after)
    for offset in range(fmt.reach + 1):
        suffix_len = fmt.window - offset
        rows = np.flatnonzero((before >= offset) & (after >= suffix_len))
        window_keys = np.cumsum(lcps < suffix_len)[rows] << 32
        window_keys |= np.cumsum(leading_lcps < offset)[rank[rows]]
        order = np.argsort(window_keys, kind="stable")
        rows, doc_ids = rows[order], run.doc_ids[rows[order]]
        duplicates = rows[
            doc_ids > group_minimum(doc_ids, mark_group_starts(window_keys[order]))
        ]
        remove_before[duplicates], remove_after[duplicates] = offset, np.maximum(
            remove_after[duplicates], suffix_len
        )
    matched_rows = np.flatnonzero(remove_after)
    return run.take(matched_rows).spans(
        remove_before[matched_rows], remove_after[matched_rows]
    )


def _merge_spans(batches: Batches) -> Batches:
    def merge_intervals(packed: np.ndarray) -> list[tuple[int, int]]:
        packed = np.sort(packed)
        starts = packed >> 32
        ends = np.maximum.accumulate(packed & 0xFFFFFFFF)
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        return list(zip(starts[np.append(0, gaps + 1)], ends[np.append(gaps, -1)]))

    for batch in batches:
        spans = [merge_intervals(packed.values.to_numpy()) for packed in batch["spans"]]
        yield batch.set_column(1, "spans", pa.array(spans, pa.list_(_SPAN)))


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        spans_iter = iter(batch["spans"])
        for doc_ids, texts in iter_text_batches([batch], 4 << 20):
            removed_spans, deduplicated_texts = [], []
            for text, doc_spans in zip(texts, spans_iter):
                spans = [
                    (span["start"], span["end"]) for span in doc_spans.as_py() or ()
                ]
                gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
                removed_spans.append(spans)
                deduplicated_texts.append(
                    b"".join(text[left[1] : right[0]] for left, right in gaps)
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_bytes": [len(text) for text in texts],
                    "spans": pa.array(removed_spans, pa.list_(_SPAN)),
                    "kept": pa.array(deduplicated_texts, pa.binary()),
                }
            )
