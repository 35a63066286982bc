"""Inject synthetic spikes into series to evaluate detectors, as real anomalies are unlabelled.

Both seeded and planned injection keep ``temperature``, and add the perturbed value ``spiked``,
the spike size ``delta`` and the ground-truth label ``truth``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    count,
    first,
    min_by,
    pmod,
    sequence,
    sort_array,
    when,
)

from gaugewatch.frames import union_by_name
from gaugewatch.functions.numbers import seeded_hash, seeded_uniform
from gaugewatch.operators.cleaning import READING_KEY, to_station_series, usable
from gaugewatch.series import Series
from gaugewatch.settings import RuleSettings, SpikeSettings


def _label_columns() -> dict[str, Column]:
    delta = col("delta")
    spiked = coalesce(col("temperature") + delta, "temperature")
    return {"spiked": spiked, "truth": delta.isNotNull()}


@dataclass(frozen=True)
class SpikeGenerator:
    """Generates deterministic spikes from only the seed and a series' keys and length.

    Spikes are placed at ``first_position`` or later, where the rolling window is full.
    """

    keys: tuple[str, ...]
    settings: SpikeSettings = SpikeSettings()
    first_position: int = RuleSettings().roll_window

    def positions(self, length: Column) -> Column:
        """Sample distinct positions uniformly with Floyd's algorithm, sorted ascending.

        Returns all eligible positions if there are fewer than requested.
        """
        lower_bound = self.first_position

        def sample_next(sampled: Column, upper_bound: Column) -> Column:
            hash_value = seeded_hash(
                self.settings.seed, "position", *self.keys, upper_bound
            )
            candidate = lower_bound + pmod(hash_value, upper_bound - lower_bound + 1)
            is_duplicate = array_contains(sampled, candidate)
            return array_append(
                sampled, when(is_duplicate, upper_bound).otherwise(candidate)
            )

        upper_bounds = F.filter(
            sequence(length - self.settings.count, length - 1),
            lambda p: p >= lower_bound,
        )
        return sort_array(
            aggregate(upper_bounds, array().cast("array<bigint>"), sample_next)
        )

    def delta(self, position: Column) -> Column:
        """Return the signed size of the spike at a position."""
        seed = self.settings.seed
        low = self.settings.min_size
        high = self.settings.max_size
        size = low + seeded_uniform(seed, "size", *self.keys, position) * (high - low)
        return when(
            seeded_hash(seed, "sign", *self.keys, position) < 0, -size
        ).otherwise(size)

    def applied_to(self, series: Series) -> Series:
        """Add spikes, labels and ``pos``. Positions are sampled once per series, on its first row."""
        first_row_positions = when(col("pos") == 0, self.positions(col("_length")))
        is_spike = array_contains("_positions", col("pos"))
        return (
            series.with_position()
            .with_summary(_length=count("*"))
            .with_summary(_positions=first(first_row_positions, ignorenulls=True))
            .with_columns(delta=when(is_spike, self.delta(col("pos"))))
            .with_columns(**_label_columns())
            .drop("_length", "_positions")
        )


def clean_and_inject_spikes(feed_df: DataFrame, plan_df: DataFrame) -> Series:
    """Clean the feed and add each planned ``delta``; plan rows without a reading are ignored.

    The plan is unioned with the readings before the deduplication shuffle, which avoids a join.
    """
    readings_df = usable(feed_df.select(*READING_KEY, "reading_id", "temperature"))
    return (
        to_station_series(
            union_by_name([readings_df, plan_df.select(*READING_KEY, "delta")])
        )
        .collapse(temperature=min_by("temperature", "reading_id"), delta=F.max("delta"))
        .where(col("temperature").isNotNull())
        .with_columns(**_label_columns())
    )
