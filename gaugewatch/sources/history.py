"""Reading history with one row per station and timestamp. Inserts never overwrite stored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugewatch.frames import deduplicate_keep_first
from gaugewatch.functions.times import utc_day
from gaugewatch.operators.cleaning import READING_KEY, STATION_KEY, usable
from gaugewatch.runtime import checkpoint
from gaugewatch.sources.growing_table import GrowingTable

_INITIAL_BATCH_ID = -1


class History(GrowingTable):
    """A table of usable readings. New columns extend the schema and are null in older rows."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        super().__init__(spark, uri, READING_KEY, time="ts")

    def start_from(self, seed_df: DataFrame) -> "History":
        """Seed the table with the usable rows of an external history, if it has no commits yet."""
        if not self.commits():
            self.append(usable(seed_df), _INITIAL_BATCH_ID)
        return self

    def insert_new(
        self,
        readings_df: DataFrame,
        arrival_cols: Sequence[str],
        commit_number: int | None = None,
        runs: Sequence[object] | None = None,
    ) -> DataFrame:
        """Deduplicate readings by first arrival, then insert and return those not yet stored.

        Late data is always accepted. Only the days present in ``readings_df`` are scanned.

        Instead of ``commit_number``, pass ``runs`` listing all values of ``arrival_cols[0]``.
        Each run gets its own commit, as if inserted sequentially, but the history is scanned once.
        """
        new_df = deduplicate_keep_first(readings_df, self.keys, *arrival_cols)
        if self.commits(commit_number):
            keys_df = readings_df if runs is None else _get_station_days(readings_df)
            new_df = new_df.join(
                self.read(commit_number, matching=keys_df), self.keys, "left_anti"
            )
        if runs is None:
            return self.append(new_df, commit_number)
        return self._append_by_run(new_df, arrival_cols[0], runs)

    def replace_stations(
        self,
        stations_df: DataFrame,
        readings_df: DataFrame,
        arrival_cols: Sequence[str],
    ) -> DataFrame:
        """Overwrite the given stations' history with ``readings_df``, leaving others unchanged."""
        return self.replace_series(
            stations_df, deduplicate_keep_first(readings_df, self.keys, *arrival_cols)
        )

    def _append_by_run(
        self, df: DataFrame, run_col: str, runs: Sequence[object]
    ) -> DataFrame:
        # Without the shuffle, every task would write a small file for every run.
        staged_df = checkpoint(df.hint("rebalance", run_col), partition_by=run_col)
        for run in sorted(runs):
            self.append(staged_df.where(col(run_col) == run))
        return staged_df


def _get_station_days(readings_df: DataFrame) -> DataFrame:
    """Return distinct (station, day) pairs; multi-run input has too many timestamps to match on."""
    return checkpoint(
        readings_df.select(*STATION_KEY, utc_day("ts").alias("day")).distinct()
    )
