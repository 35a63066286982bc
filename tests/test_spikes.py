"""Test seeded spike injection, and recompute the sweep in pandas from the spikes it reports."""

import numpy as np
import pandas as pd
import pytest

from gaugewatch.operators.spikes import SpikeGenerator
from gaugewatch.queries.sensitivity import inject_spikes, sensitivity_sweep
from gaugewatch.queries.shared_sql import CLEAN_READINGS
from gaugewatch.settings import SpikeSettings
from tests.building import make_series, collect_sorted_tuples
from tests.comparing import assert_same_rows, to_sorted_pandas, run_sql


def test_injects_up_to_twelve_spikes_per_station(spark, awkward_dir):
    labelled = to_sorted_pandas(inject_spikes(spark, awkward_dir))
    by_station = labelled.groupby("station_id")
    assert labelled["pos"].equals(by_station.cumcount())
    assert by_station["truth"].sum().equals((by_station.size() - 18).clip(0, 12))
    magnitude = (labelled["spiked"] - labelled["temperature"]).abs()
    assert magnitude[labelled["truth"]].between(4, 8).all()
    assert (magnitude[~labelled["truth"]] == 0).all()
    assert labelled.loc[labelled["truth"], "pos"].min() >= 18


def test_spikes_do_not_depend_on_block_splitting(spark, awkward_dir, split_above):
    unsplit_result = inject_spikes(spark, awkward_dir).toArrow()
    split_above(100)
    assert_same_rows(inject_spikes(spark, awkward_dir), unsplit_result)


def get_injected_spikes(series, seed=42):
    generator = SpikeGenerator(series.keys, SpikeSettings(seed=seed))
    return generator.applied_to(series).rows.where("truth")


def test_spikes_depend_on_seed_but_not_on_other_stations(spark):
    baseline = collect_sorted_tuples(
        get_injected_spikes(make_series(spark, A=range(80)))
    )
    assert (
        collect_sorted_tuples(
            get_injected_spikes(make_series(spark, A=range(80), B=range(50)))
        )[:12]
        == baseline
    )
    assert (
        collect_sorted_tuples(
            get_injected_spikes(make_series(spark, A=range(80)), seed=1)
        )
        != baseline
    )


def test_spike_positions_signs_and_magnitudes_are_uniform(spark):
    spikes = to_sorted_pandas(
        get_injected_spikes(
            make_series(spark, **{f"S{n}": range(48) for n in range(500)})
        )
    )
    assert len(spikes) == 500 * 12
    assert np.bincount(spikes["pos"])[18:] == pytest.approx([200] * 30, abs=45)
    bin_counts, _ = np.histogram(spikes["delta"], [-8, -6, -4, 4, 6, 8])
    assert bin_counts == pytest.approx([1500, 1500, 0, 1500, 1500], rel=0.1)


@pytest.mark.parametrize("limit", [100_000, 100])
def test_sweep_metrics_match_pandas_reference(spark, awkward_dir, split_above, limit):
    split_above(limit)
    sweep = to_sorted_pandas(sensitivity_sweep(spark, awkward_dir))
    clean_readings = to_sorted_pandas(
        run_sql(
            f"SELECT station_id, ts, temperature FROM {CLEAN_READINGS}", awkward_dir
        )
    )
    readings_by_station = {
        name: group
        for name, group in clean_readings.groupby("station_id")
        if len(group) > 18
    }
    assert len(sweep) == 5 * len(readings_by_station)
    for result in sweep.itertuples():
        spiked = pd.Series(
            readings_by_station[result.station_id]["temperature"].to_list()
        )
        spiked[result.spike_pos] += result.spike_delta
        z_scores = spiked.rolling(18, min_periods=9).apply(
            lambda w: (w[-1] - w.mean()) / w.std(ddof=1) if np.ptp(w) else np.nan,
            raw=True,
        )
        flagged = z_scores.abs() > result.k
        assert result.n_spikes + result.n_clean == len(spiked)
        assert result.recall == pytest.approx(flagged[result.spike_pos].mean())
        assert result.fp_rate == pytest.approx(flagged.drop(result.spike_pos).mean())
