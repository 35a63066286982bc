"""Test the Isolation Forest against a recursive reference implementation and as a Spark job."""

import math

import numpy as np
import pandas as pd
import pytest

from gaugewatch.operators import isolation_trees
from gaugewatch.operators.forest import (
    ALL_FLAGS,
    score_with_models,
    train_forests,
    unpack_forest,
    with_forest_flags,
)
from gaugewatch.operators.rolling import with_steps
from gaugewatch.operators.rules import RULE_FLAGS
from gaugewatch.queries import forests, sensitivity, streams
from gaugewatch.queries.inputs import load_spiked_temperatures, train_and_load_models
from gaugewatch.queries.sensitivity_sql import DETECTOR_RECALL
from gaugewatch.queries.shared_sql import (
    GLOBAL_Z,
    MERGED_READINGS,
    STORED_READINGS,
    SCORED_READINGS,
    rolling_stats_sql,
)
from gaugewatch.queries.streams_sql import ON_TIME_READINGS
from gaugewatch.settings import ForestSettings
from tests.building import make_series, collect_sorted_tuples
from tests.comparing import assert_same_rows, to_sorted_pandas, run_sql


def average_path_length(size):
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def reference_path_lengths(sample, points, remaining_depth, rng):
    """Compute each point's path length in one random tree, using the recursive definition."""
    splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
    if remaining_depth == 0 or not len(splittable_features):
        return np.full(len(points), average_path_length(len(sample)), float)
    feature = rng.choice(splittable_features)
    low = sample[:, feature].min()
    high = sample[:, feature].max()
    split_value = min(rng.uniform(low, high), np.nextafter(high, low))
    path_lengths = np.ones(len(points))
    for compare in (np.less_equal, np.greater):
        mask = compare(points[:, feature], split_value)
        subsample = sample[compare(sample[:, feature], split_value)]
        path_lengths[mask] += reference_path_lengths(
            subsample, points[mask], remaining_depth - 1, rng
        )
    return path_lengths


def reference_anomaly_scores(points, n_trees, rng):
    sample_size = min(256, len(points))
    max_depth = math.ceil(math.log2(sample_size))
    samples = (rng.permutation(points)[:sample_size] for _ in range(n_trees))
    path_lengths = [
        reference_path_lengths(sample, points, max_depth, rng) for sample in samples
    ]
    return 2 ** (-np.mean(path_lengths, axis=0) / average_path_length(sample_size))


def generate_noisy_values(count, seed=0):
    values = np.random.default_rng(seed).normal(15, 2, count).round(1)
    values[count // 2] = 60
    return values


@pytest.mark.parametrize("count", [2, 3, 9, 200, 700])
def test_scores_match_reference_implementation(count):
    values = generate_noisy_values(count)
    points = np.array([values, np.diff(values, prepend=values[0])])
    rng = np.random.default_rng(5)
    expected = reference_anomaly_scores(points.T, 600, rng)
    large_forest_scores = isolation_trees.score(
        isolation_trees.build_forest(points, 3000, 256, rng), points
    )
    default_forest_scores = isolation_trees.score(
        isolation_trees.build_forest(points, 100, 256, rng), points
    )
    assert np.abs(large_forest_scores - expected).max() < 0.02
    assert np.mean(np.abs(default_forest_scores - expected) < 0.05) >= 0.99


def test_trees_split_adjacent_floats():
    points = np.array([[1.0, np.nextafter(1.0, 2.0)], [0.0, 0.0]])
    forest = isolation_trees.build_forest(points, 50, 256, np.random.default_rng(0))
    assert forest.feature[:50].tolist() == [0] * 50
    assert isolation_trees.score(forest, points).tolist() == [0.5, 0.5]


def test_flags_spike_but_not_constant_series(spark):
    series = make_series(
        spark, noisy=generate_noisy_values(500), flat=[3] * 20, single=[1]
    )
    scored = to_sorted_pandas(with_forest_flags(with_steps(series)).rows).set_index(
        "station_id"
    )
    noisy = scored.loc["noisy"]
    constant = scored.drop("noisy")
    assert noisy["iso_anom"].sum() == 10
    assert noisy.nlargest(1, "iso_score")["temperature"].tolist() == [60]
    assert set(zip(constant["iso_score"], constant["iso_anom"])) == {(0.5, False)}


def test_trees_sample_from_entire_series():
    indices = isolation_trees.draw_sample_indices(
        10**9, 100, 256, np.random.default_rng(0)
    )
    assert len(set(indices)) > 25_590 and indices.max() > 0.99e9


def test_block_splitting_preserves_scores_and_models(spark, split_above):
    def compute_scores_and_models():
        series = with_steps(
            make_series(
                spark,
                long=generate_noisy_values(30_000),
                short=generate_noisy_values(50, 1),
            )
        )
        scored_df = with_forest_flags(series).rows
        return scored_df.toArrow(), train_forests(series).toArrow()

    unsplit_results = compute_scores_and_models()
    split_above(10_000)
    for actual, expected in zip(compute_scores_and_models(), unsplit_results):
        assert_same_rows(actual, expected)


def test_saved_models_reproduce_training_scores(spark):
    series = with_steps(make_series(spark, A=generate_noisy_values(300), single=[1]))
    rescored_df = score_with_models(series, train_forests(series)).rows
    training_scores_df = with_forest_flags(series).rows
    assert_same_rows(
        rescored_df.where("station_id = 'A'"),
        training_scores_df.where("station_id = 'A'"),
    )
    no_model_df = rescored_df.where("station_id = 'single'")
    assert collect_sorted_tuples(
        no_model_df, "iso_score", "iso_cutoff", "iso_anom"
    ) == [(None, None, False)]


def test_different_seeds_give_slightly_different_scores(spark):
    series = with_steps(make_series(spark, A=generate_noisy_values(100)))
    first, second = (
        to_sorted_pandas(
            with_forest_flags(series, settings=ForestSettings(seed=seed)).rows
        )
        for seed in (1, 2)
    )
    assert 0 < (first["iso_score"] - second["iso_score"]).abs().max() < 0.1


def test_flags_scores_above_per_station_quantile(spark, data_dir):
    scored = to_sorted_pandas(forests.isolation_forest_scores(spark, data_dir))
    cutoff = scored.groupby("station_id")["iso_score"].transform("quantile", 0.98)
    assert scored["iso_anom"].equals(scored["iso_score"] > cutoff)
    by_features = scored.fillna({"rate": 0}).groupby(
        ["station_id", "temperature", "rate"]
    )
    assert by_features["iso_score"].nunique().max() == 1


def test_votes_combine_four_rules_and_forest(spark, awkward_dir, split_above):
    forest_scores = to_sorted_pandas(
        forests.isolation_forest_scores(spark, awkward_dir)
    )
    split_above(100)
    scored = forests.five_detector_scores(spark, awkward_dir).toArrow()
    rules_sql = f"""SELECT station_id, ts, temperature, {GLOBAL_Z} AS global_z, roll_mean, roll_std,
        roll_z, rate, {", ".join(RULE_FLAGS)} FROM {SCORED_READINGS}"""
    expected = run_sql(rules_sql, awkward_dir)
    assert_same_rows(scored.select(expected.column_names), expected)
    scored_pdf = to_sorted_pandas(scored)
    assert scored_pdf["iso_anom"].equals(forest_scores["iso_anom"])
    assert scored_pdf["votes"].equals(scored_pdf[list(ALL_FLAGS)].sum(axis=1))
    assert scored_pdf["anomaly_any"].equals(scored_pdf["votes"] > 0)


def score_in_memory(readings: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    scored = readings.assign(iso_score=np.nan, iso_cutoff=np.nan)
    for model in models.itertuples():
        station_mask = scored["station_id"] == model.station_id
        forest = unpack_forest(model._asdict())
        points = scored.loc[station_mask, ["temperature", "rate"]].to_numpy().T
        scored.loc[station_mask, "iso_score"] = isolation_trees.score(forest, points)
        scored.loc[station_mask, "iso_cutoff"] = model.iso_cutoff
    return scored.assign(iso_anom=scored["iso_score"] > scored["iso_cutoff"])


def features(source: str, data_dir: str, condition: str = "true") -> pd.DataFrame:
    columns = "station_id, ts, temperature, coalesce(rate, 0) AS rate"
    return to_sorted_pandas(
        run_sql(
            f"SELECT {columns} FROM {rolling_stats_sql(source)} WHERE {condition}",
            data_dir,
        )
    )


def test_model_cutoff_is_98th_percentile_of_training_scores(
    spark, awkward_dir, split_above
):
    models = to_sorted_pandas(train_and_load_models(spark, awkward_dir))
    history = score_in_memory(features(STORED_READINGS, awkward_dir), models).groupby(
        "station_id"
    )
    expected = pd.DataFrame(
        {"n_rows": history.size(), "iso_cutoff": history["iso_score"].quantile(0.98)}
    )
    split_above(100)
    model_summary = to_sorted_pandas(forests.train_forest_models(spark, awkward_dir))
    actual = model_summary.set_index("station_id")[["n_rows", "iso_cutoff"]]
    pd.testing.assert_frame_equal(
        actual, expected[expected["n_rows"] >= 2], atol=1e-12, rtol=0
    )


@pytest.mark.parametrize("few", [0, 10**6], ids=["shuffled", "broadcast"])
def test_scores_new_batches_with_saved_models(spark, awkward_dir, monkeypatch, few):
    monkeypatch.setattr("gaugewatch.frames.MOST_BROADCAST_ROWS", few)
    models = to_sorted_pandas(train_and_load_models(spark, awkward_dir))
    expected = score_in_memory(
        features(MERGED_READINGS, awkward_dir, "batch_id IS NOT NULL"), models
    )
    actual = to_sorted_pandas(forests.forest_score_new_batches(spark, awkward_dir))
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)
    assert expected["iso_score"].isna().any()


def test_scores_stream_with_saved_models(spark, awkward_dir, split_above):
    models = to_sorted_pandas(train_and_load_models(spark, awkward_dir))
    expected = score_in_memory(features(ON_TIME_READINGS, awkward_dir), models)
    split_above(100)
    actual = to_sorted_pandas(streams.stream_forest_scores(spark, awkward_dir))
    pd.testing.assert_frame_equal(
        actual, expected.dropna(ignore_index=True), check_exact=True
    )


def test_recall_matches_scores_of_spiked_series(spark, small_dir):
    series = with_steps(load_spiked_temperatures(spark, small_dir), "spiked")
    scored = to_sorted_pandas(with_forest_flags(series, "spiked").rows)
    results = to_sorted_pandas(sensitivity.forest_spike_recall(spark, small_dir))
    assert results["contamination"].tolist() == [0.01, 0.02, 0.05]
    for result in results.itertuples():
        quantile_level = 1 - result.contamination
        cutoff = scored.groupby("station_id")["iso_score"].transform(
            "quantile", quantile_level
        )
        flagged = scored["iso_score"] > cutoff
        assert result.recall == pytest.approx(flagged[scored["truth"]].mean())
        assert result.fp_rate == pytest.approx(flagged[~scored["truth"]].mean())
        assert result.recall > 5 * result.fp_rate

    with_forest = to_sorted_pandas(
        sensitivity.five_detector_recall(spark, small_dir)
    ).set_index("method")
    rules_only = to_sorted_pandas(run_sql(DETECTOR_RECALL, small_dir)).set_index(
        "method"
    )
    consensus = ["any", "high"]
    pd.testing.assert_frame_equal(
        with_forest.drop(["iso", *consensus]), rules_only.drop(consensus)
    )
    assert (
        with_forest.loc["iso", "n_hits"] == (scored["iso_anom"] & scored["truth"]).sum()
    )
    assert (with_forest.loc[consensus] >= rules_only.loc[consensus]).all(axis=None)
