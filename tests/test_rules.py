"""Test cleaning and the rule-based detectors on series small enough to verify by hand."""

from datetime import timedelta
from math import nan, sqrt

import pytest
from pyspark.sql.functions import col

from gaugewatch.operators import quality, reporting, rules
from gaugewatch.operators.cleaning import clean_feed, find_dropped_rows
from gaugewatch.operators.clipping import find_sigma_clipped_outliers
from gaugewatch.operators.resampling import aggregate_hourly
from gaugewatch.operators.rolling import compute_time_window_scores, with_rolling_zscore
from gaugewatch.settings import ForestSettings, RuleSettings, SpikeSettings
from tests.building import make_feed, make_series, table, collect_sorted_tuples
from tests.comparing import assert_same_rows, to_sorted_pandas


def test_deduplication_keeps_first_complete_record_per_station(spark):
    raw_df = make_feed(
        spark,
        ("A", 0, None),
        ("A", 0, 5.0),
        ("A", 0, 6.0),
        ("A", 0, 5.0),
        ("a", 0, 7.0),
    )
    assert collect_sorted_tuples(clean_feed(raw_df).rows) == [
        ("A", 0, 5.0),
        ("a", 0, 7.0),
    ]
    reasons = collect_sorted_tuples(find_dropped_rows(raw_df), "reading_id", "reason")
    assert reasons == [(0, "no_temperature"), (2, "other_copy"), (3, "same_copy")]


def test_cleaning_is_idempotent(spark):
    cleaned_df = clean_feed(
        make_feed(spark, ("A", 10, 1.0), ("A", 0, nan), ("A", 10, 2.0)), "reading_id"
    ).rows
    assert_same_rows(clean_feed(cleaned_df, "reading_id").rows, cleaned_df)


def test_range_validation_is_inclusive_and_rejects_missing_values(spark):
    low = {"temperature": -50.0, "humidity": 0.0, "pressure": 870.0, "wind_speed": 0.0}
    high = {
        "temperature": 60.0,
        "humidity": 100.0,
        "pressure": 1085.0,
        "wind_speed": 1e9,
    }
    invalid_overrides = [
        {"temperature": 60.01},
        {"humidity": None},
        {"pressure": 869.9},
        {"wind_speed": nan},
    ]
    df = table(
        spark,
        "readings",
        [low, high, *[low | override for override in invalid_overrides]],
    )
    is_valid = quality.with_validity(df).toArrow()["is_valid"].to_pylist()
    assert is_valid == [True, True, False, False, False, False]


def test_rolling_zscore_is_bounded_because_window_includes_current_row(spark):
    values_by_station = {f"after_{n:02}": [10] * n + [20] for n in (7, 9, 10, 17, 40)}
    scored_df = with_rolling_zscore(make_series(spark, **values_by_station)).rows.where(
        "temperature = 20"
    )
    assert collect_sorted_tuples(scored_df, "station_id", "roll_z", "rollz_anom") == [
        ("after_07", None, False),
        ("after_09", pytest.approx(9 / sqrt(10)), False),
        ("after_10", pytest.approx(10 / sqrt(11)), True),
        ("after_17", pytest.approx(17 / sqrt(18)), True),
        ("after_40", pytest.approx(17 / sqrt(18)), True),
    ]


def test_constant_and_single_row_series_have_null_scores_and_no_votes(spark):
    scored_df = rules.with_rule_votes(
        make_series(spark, flat=[0.1] * 30, single=[4])
    ).rows
    distinct_scores_df = scored_df.select(
        "global_z", "roll_z", "votes", "tier"
    ).distinct()
    assert collect_sorted_tuples(distinct_scores_df) == [(None, None, 0, "normal")]


def test_value_on_iqr_fence_is_not_flagged(spark):
    scored_df = rules.with_iqr_flags(
        make_series(spark, on=[1, 2, 3, 4, 7], past=[1, 2, 3, 4, 7.01])
    ).rows
    flagged = collect_sorted_tuples(
        scored_df.where("iqr_anom"), "station_id", "fence_low", "fence_high"
    )
    assert flagged == [("past", -1.0, 7.0)]


def test_only_steps_above_rounded_threshold_are_flagged_as_jumps(spark):
    scored_df = rules.with_jump_flags(make_series(spark, A=[10, 11, 13, 16, 26])).rows
    assert collect_sorted_tuples(scored_df, "rate", "jump_threshold", "jump_anom") == [
        (None, 9.79, False),
        (1.0, 9.79, False),
        (2.0, 9.79, False),
        (3.0, 9.79, False),
        (10.0, 9.79, True),
    ]


def test_iterative_sigma_clipping_finds_masked_outlier(spark):
    outliers_df = find_sigma_clipped_outliers(
        make_series(spark, A=[0, 1] * 20 + [8, 500])
    )
    assert collect_sorted_tuples(outliers_df, "temperature", "pass_no") == [
        (8.0, 2),
        (500.0, 1),
    ]


def test_three_hour_window_matches_18_row_window_without_gaps(spark):
    series = make_series(
        spark, A=[1000 + (n * n % 7) / 100 for n in range(40)] + [1000.3] * 30
    )
    time_window_df = compute_time_window_scores(series, timedelta(hours=3))
    assert to_sorted_pandas(time_window_df)["n_window"].tolist() == [
        min(n + 1, 18) for n in range(70)
    ]
    row_window_df = with_rolling_zscore(series).rows
    assert_same_rows(
        time_window_df.select("ts", "roll_z"), row_window_df.select("ts", "roll_z")
    )


def test_histogram_includes_max_in_last_bin_and_pads_constant_range(spark):
    bins = to_sorted_pandas(
        reporting.compute_histogram(
            rules.with_iqr_flags(make_series(spark, even=range(31), flat=[2, 2]))
        )
    )
    even, flat = (group for _, group in bins.groupby("station_id"))
    assert even["n"].tolist() == [1] * 29 + [2]
    assert (flat["bin_low"].min(), flat["bin_high"].max(), flat["n"].iloc[15]) == (
        1.5,
        2.5,
        2,
    )


def test_hourly_buckets_are_left_closed_and_omit_empty_hours(spark):
    last_microsecond = 60 - 1 / 60e6
    raw_df = make_feed(
        spark,
        ("A", 0, 1.0),
        ("A", last_microsecond, 2.0),
        ("A", 60, 4.0),
        ("A", 330, 8.0),
    )
    assert collect_sorted_tuples(aggregate_hourly(raw_df)) == [
        ("A", 0, 2, 1.5),
        ("A", 60, 1, 4.0),
        ("A", 300, 1, 8.0),
    ]


def test_stations_are_scored_independently(spark):
    values = [n * n % 11 for n in range(40)] + [90]
    single_station_df = rules.with_rule_votes(make_series(spark, A=values)).rows
    multi_station_df = rules.with_rule_votes(
        make_series(spark, A=values, B=[500, -500] * 30)
    ).rows
    assert_same_rows(
        multi_station_df.where(col("station_id") == "A"), single_station_df
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: RuleSettings(roll_window=2),
        lambda: RuleSettings(jump_quantile=1.5),
        lambda: ForestSettings(contamination=0),
        lambda: SpikeSettings(min_size=9),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
