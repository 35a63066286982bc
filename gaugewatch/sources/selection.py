"""Filter a large table to the keys that a small batch needs, before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, unix_date

from gaugewatch.frames import broadcast_if_small
from gaugewatch.functions.times import is_on_days, utc_day


class KeyFilter:
    """A semi-join filter that keeps the rows matching a row of ``keys_df``.

    ``keys_df`` has a subset of ``keys``, and may have ``day`` instead of the ``time`` key. Its
    distinct days are stored in ``days`` as days since the Unix epoch and pushed down to the scan.
    ``days`` is None if there is no time or day column to match on.
    """

    def __init__(
        self, keys_df: DataFrame, keys: Sequence[str], time: str | None
    ) -> None:
        self._time = time
        self._on = [key for key in keys if key in keys_df.columns]
        if time and time not in self._on and "day" in keys_df.columns:
            self._on.append("day")
        n_rows = self.days = None
        if time and self._on[-1] in (time, "day"):
            day = utc_day(time) if time in self._on else col("day")
            n_rows, self.days = keys_df.agg(
                count("*"), collect_set(unix_date(day))
            ).first()
        self._wanted = broadcast_if_small(keys_df.select(self._on), n_rows)

    def of(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match the filter."""
        columns = df.columns
        if self.days is not None:
            df = df.where(is_on_days(self._time, self.days)).withColumn(
                "day", utc_day(self._time)
            )
        return df.join(self._wanted, self._on, "left_semi").select(columns)
