"""An incrementally written Parquet table with atomic commits, safe against interrupted runs.

Overwriting Parquet in place deletes the old rows before the new ones are durable. Each change is
therefore written to a new directory, ``change=<kind>/commit=<number>``, and becomes visible only
once a new manifest lists it. Every ``FOLD_AT`` commits of the same generation are compacted into
one (a "fold"), so a table with a million changes is read from a few dozen directories. Committed
data is never modified or deleted. Assumes a single writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructType

from gaugewatch.frames import broadcast_if_small, deduplicate_keep_first, union_by_name
from gaugewatch.functions.times import utc_day, utc_week
from gaugewatch.sources.folder import Folder
from gaugewatch.sources.selection import KeyFilter

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"
FOLD = "fold"
SNAPSHOT = "snapshot"
FOLD_AT = 8

_NO_WEEK = "__HIVE_DEFAULT_PARTITION__"


class Commit(NamedTuple):
    """Metadata for a commit, including its change types (``kinds``) and partitions (``weeks``).

    A compacted commit (fold or snapshot) takes the number of the last commit it contains.
    """

    number: int
    change: str
    kinds: Sequence[str]
    generation: int = 0
    weeks: Sequence[str] = ()

    @property
    def path(self) -> str:
        """The commit directory, relative to the table root."""
        return f"change={self.change}/commit={self.number}"


class ManifestLog:
    """A table's versioned manifests. Finds the latest by exponential search, without listing."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._count = 0

    @staticmethod
    def _name(version: int) -> str:
        return f"_manifests/{version}.json"

    def _is_missing(self, version: int) -> bool:
        return not self._folder.find(self._name(version))

    def _catch_up(self) -> int:
        stride = 1
        while not self._is_missing(self._count + stride - 1):
            self._count, stride = self._count + stride, 2 * stride
        search_range = range(self._count, self._count + stride - 1)
        self._count += bisect_left(search_range, True, key=self._is_missing)
        return self._count

    def latest(self, before: int | None = None) -> dict:
        """Return the latest manifest, or the latest with all commit numbers below ``before``."""
        for version in reversed(range(self._catch_up())):
            state = json.loads(self._folder.read_text(self._name(version)))
            state["commits"] = [Commit(*commit) for commit in state["commits"]]
            if before is None or state["commits"][-1].number < before:
                return state
        return {"commits": [], "schema": StructType().jsonValue()}

    def add(self, **state: object) -> None:
        """Write ``state`` as the next manifest version."""
        self._folder.write_text(self._name(self._catch_up()), json.dumps(state))


class GrowingTable:
    """A table with ``keys`` as its primary key.

    If a ``time`` column is given, data is partitioned by week and sorted by day and key, so
    individual days can be read efficiently.

    Writers may supply increasing commit numbers; a ``number`` that is already committed is not
    written again. Combined with reading the table as of ``before`` that number, this makes retries
    idempotent: a replayed micro-batch sees the same state and produces the same result.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        keys: Sequence[str],
        time: str | None = None,
    ) -> None:
        self.spark = spark
        self.uri = uri
        self.keys = list(keys)
        self.time = time
        self._series_keys = [key for key in keys if key != time]
        self._folder = Folder(spark, uri)
        self._manifests = ManifestLog(self._folder)

    @staticmethod
    def open(spark: SparkSession, uri: str) -> "GrowingTable":
        """Open an existing table using the keys and time column recorded in its manifest."""
        state = ManifestLog(Folder(spark, uri)).latest()
        if not state["commits"]:
            raise FileNotFoundError(f"Nothing has been committed to {uri}")
        return GrowingTable(spark, uri, state["keys"], state["time"])

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the table's active commits, oldest first."""
        return self._manifests.latest(before)["commits"]

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching``.

        ``matching`` has a subset of the key columns, and may have ``day`` instead of the time
        column. Only its days are scanned. Unless it is too large to broadcast, non-matching rows
        are dropped before any shuffle.
        """
        commits = self.commits(before)
        if not commits:
            raise FileNotFoundError(f"Nothing has been committed to {self.uri}")
        if matching is None:
            return self._current(commits, self._scan(commits))
        key_filter = KeyFilter(matching, self.keys, self.time)
        week_filter = (
            None
            if key_filter.days is None
            else partial(_week_overlaps_days, set(key_filter.days))
        )
        return self._current(commits, key_filter.of(self._scan(commits, week_filter)))

    def changes_after(self, number: int) -> DataFrame:
        """Return the keys and ``commit`` of rows that may have changed after commit ``number``."""
        rows = self._scan(self.commits()).where(col("commit") > number)
        return rows.select(*self.keys, "commit")

    def append(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Append rows and return them as stored. Their keys must not already be in the table."""
        return self._commit(rows, APPEND, number)

    def upsert(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Upsert rows by key and return them as stored."""
        return self._commit(rows, UPSERT, number)

    def replace_series(self, series_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Overwrite the series listed in ``series_df`` with ``rows``, and return them as stored.

        Also commits one tombstone (a row with a null time) per series, which hides its older rows.
        """
        tombstones_df = series_df.select(*self._series_keys)
        stored_df = self._commit(union_by_name([rows, tombstones_df]), REPLACE, None)
        return stored_df.where(col(self.time).isNotNull())

    def replace_all(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Overwrite the whole table with ``rows``, and return them as stored."""
        return self._commit(rows, SNAPSHOT, number)

    def compact(self) -> None:
        """Compact all commits into one snapshot. Older directories can then be expired."""
        commits = self.commits()
        if any(commit.change != SNAPSHOT for commit in commits):
            self._fold(commits, len(commits), SNAPSHOT, generation=0)

    def _scan(
        self,
        commits: Sequence[Commit],
        week_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read the commits' raw rows, pruning week partitions with ``week_filter`` if given."""
        schema = StructType.fromJson(self._manifests.latest()["schema"])
        schema.add("change", "string").add("commit", "long")
        paths = [f"{self.uri}/{commit.path}" for commit in commits]
        if self.time:
            schema.add("week", "date")
            partitions = [
                (p, w) for p, commit in zip(paths, commits) for w in commit.weeks
            ]
            paths = [
                f"{path}/week={week}"
                for path, week in partitions
                if not week_filter or week_filter(week)
            ]
        return (
            self.spark.read.schema(schema).option("basePath", self.uri).parquet(*paths)
        )

    def _notices(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits, _NO_WEEK.__eq__).select(*self._series_keys, "commit")

    def _current(self, commits: Sequence[Commit], rows: DataFrame) -> DataFrame:
        """Apply tombstones and upserts, keeping the ``rows`` that no later commit supersedes."""
        if any(REPLACE in commit.kinds for commit in commits):
            tombstones = self._notices(commits).groupBy(self._series_keys)
            tombstones = broadcast_if_small(
                tombstones.agg(F.max("commit").alias("_restart"))
            )
            rows = rows.where(col("week").isNotNull()).join(
                tombstones, self._series_keys, "left"
            )
            rows = rows.where(col("commit") >= coalesce("_restart", "commit")).drop(
                "_restart"
            )
        rows = rows.drop("change", "week")
        if any(UPSERT in commit.kinds for commit in commits[1:]):
            rows = deduplicate_keep_first(rows, self.keys, -col("commit"))
        return rows.drop("commit")

    def _commit(
        self, rows: DataFrame, change_type: str, number: int | None
    ) -> DataFrame:
        commits = self.commits()
        next_number = commits[-1].number + 1 if commits else 0
        commit = Commit(
            next_number if number is None else number, change_type, [change_type]
        )
        if not commits or commit.number >= next_number:
            self._write(rows, commit, beside=[] if change_type == SNAPSHOT else commits)
            self._fold_piles()
        return self._scan([self._with_weeks(commit)]).select(*rows.columns)

    def _fold_piles(self) -> None:
        """Run tiered compaction on the newest commits, which keeps write amplification low.

        The first commit may be a large backfill, so it is left to :meth:`compact`.
        """
        commits, n_to_compact, generation = self.commits(), 1, 0
        while sum(c.generation == generation for c in commits[1:-1]) >= FOLD_AT - 1:
            generation += 1
            n_to_compact = sum(commit.generation < generation for commit in commits[1:])
        if generation:
            self._fold(commits, n_to_compact, FOLD, generation)

    def _fold(
        self, commits: Sequence[Commit], count: int, change_type: str, generation: int
    ) -> None:
        retained = commits[:-count]
        to_compact = commits[-count:]
        rows = self._current(to_compact, self._scan(to_compact))
        kinds = (
            sorted({kind for commit in to_compact for kind in commit.kinds})
            if retained
            else []
        )
        if REPLACE in kinds:
            rows = union_by_name(
                [rows, self._notices(to_compact).drop("commit").distinct()]
            )
        # Only compaction pays for the shuffle that produces a few large files per week.
        rebalanced_df = rows.hint("rebalance")
        if self.time:
            rebalanced_df = rows.withColumn("week", utc_week(self.time)).hint(
                "rebalance", "week"
            )
        commit = Commit(to_compact[-1].number, change_type, kinds, generation)
        self._write(rebalanced_df.drop("week"), commit, beside=retained)

    def _with_weeks(self, commit: Commit) -> Commit:
        partition_dirs = (
            self._folder.names(f"{commit.path}/week=*") if self.time else []
        )
        return commit._replace(
            weeks=[name.removeprefix("week=") for name in partition_dirs]
        )

    def _write(self, rows: DataFrame, commit: Commit, beside: Sequence[Commit]) -> None:
        schema = StructType.fromJson(self._manifests.latest()["schema"])
        merged_schema = StructType(
            [*schema, *[f for f in rows.schema if f.name not in schema.names]]
        )
        writer = rows.write
        if self.time:
            by_week_df = rows.withColumn("week", utc_week(self.time))
            by_week_df = by_week_df.sortWithinPartitions(
                "week", utc_day(self.time), *self.keys
            )
            writer = by_week_df.write.partitionBy("week")
        # Safe to overwrite: an uncommitted directory can only hold output from an interrupted
        # attempt at this same commit.
        writer.mode("overwrite").parquet(f"{self.uri}/{commit.path}")
        self._manifests.add(
            keys=self.keys,
            time=self.time,
            schema=merged_schema.jsonValue(),
            commits=[*beside, self._with_weeks(commit)],
        )


def _week_overlaps_days(days: set[int], week: str) -> bool:
    if week == _NO_WEEK:
        return False
    monday = np.datetime64(week).astype(int)
    return not days.isdisjoint(range(monday, monday + 7))
