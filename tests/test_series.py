"""Test that Series operations match pandas groupby results regardless of block splitting."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sin, when

from gaugewatch.runtime import session_setting
from gaugewatch.series import (
    ManyValuedQuantiles,
    Quantiles,
    Series,
    blocks,
    running_max,
    running_min,
    running_sum,
)
from gaugewatch.series.blocks import BLOCK, BlockBoundaries, measure
from tests.building import collect_sorted_tuples
from tests.comparing import assert_same_rows, to_sorted_pandas
from tests.shuffles import count_shuffled_rows

parametrize_layouts = pytest.mark.parametrize(
    "limit", [100_000, 150, 20], ids=["whole", "blocks", "tiny"]
)


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(1)
    groups = []
    for key, length, size in [
        ("hot", 600, 40),
        ("warm", 180, 3),
        ("cool", 15, 5),
        ("one", 1, 4),
    ]:
        order_values = np.cumsum(
            rng.choice([1, 2, 1_000_000], length, p=[0.6, 0.38, 0.02])
        )
        values = rng.normal(size=length)
        sparse = np.where(rng.random(length) < 0.1, values.round(0), np.nan)
        columns = {
            "key": key,
            "at": order_values,
            "value": values,
            "sparse": sparse,
            "size": size,
        }
        groups.append(pd.DataFrame(columns))
    return pd.concat(groups, ignore_index=True)


@pytest.fixture
def series(spark, points, split_above, limit):
    split_above(limit)
    shuffled = pa.Table.from_pandas(
        points.sample(frac=1, random_state=0), preserve_index=False
    )
    result = Series.of(spark.createDataFrame(shuffled), ["key"], "at")
    assert (result.long is None) == (limit > len(points))
    return result


def assert_matches_pandas(df, expected: pd.DataFrame):
    assert_same_rows(df, pa.Table.from_pandas(expected, preserve_index=False))


@parametrize_layouts
def test_trailing_windows_span_multiple_blocks(series, points):
    def build_columns(window):
        return {
            "before": window.previous("value"),
            "total": F.sum("value").over(window.last(25)),
        }

    values = points.groupby("key")["value"]
    total = values.transform(lambda group: group.rolling(25, min_periods=1).sum())
    expected = points.assign(before=values.shift(), total=total)
    assert_matches_pandas(series.with_trailing(25, build_columns).rows, expected)


@parametrize_layouts
def test_supports_per_series_window_size(series, points):
    size = col("size")
    summed = series.with_trailing(
        size, lambda w: {"total": F.sum("value").over(w.last(size))}
    )
    total = pd.concat(
        group["value"].rolling(group["size"].iloc[0], min_periods=1).sum()
        for _, group in points.groupby("key")
    )
    assert_matches_pandas(summed.rows, points.assign(total=total))


@parametrize_layouts
def test_windows_skip_blocks_emptied_by_filter(series, points):
    filtered = series.with_position().where(col("sparse").isNotNull())
    lagged = filtered.with_trailing(
        2, lambda window: {"before": window.previous("pos")}
    )
    expected = points.assign(pos=points.groupby("key").cumcount()).dropna()
    previous_pos = expected.groupby("key")["pos"].shift().astype("Int64")
    assert to_sorted_pandas(lagged.rows)["before"].astype("Int64").tolist() == (
        expected.assign(before=previous_pos)
        .sort_values(["key", "at"])["before"]
        .tolist()
    )


@parametrize_layouts
@pytest.mark.parametrize("reverse", [False, True])
def test_running_aggregates_span_blocks_and_skip_nulls(series, points, reverse):
    totals = series.with_running(
        reverse=reverse,
        total=running_sum("sparse"),
        low=running_min("sparse"),
        high=running_max("value"),
    )
    groups = (points[::-1] if reverse else points).groupby("key")
    expected = points.assign(
        total=groups["sparse"].transform(lambda group: group.expanding().sum()),
        low=groups["sparse"].transform(lambda group: group.expanding().min()),
        high=groups["value"].cummax(),
    )
    assert_matches_pandas(totals.rows, expected)


@parametrize_layouts
def test_quantiles_are_exact_for_distinct_tied_and_missing_values(series, points):
    summary_df = series.summary(
        Quantiles(col("value"), least=0.0, third=1 / 3, most=1.0),
        Quantiles(col("sparse"), tied=0.5),
        n=count("*"),
    )
    groups = points.groupby("key")
    expected = pd.DataFrame(
        {
            "n": groups.size(),
            "least": groups["value"].min(),
            "third": groups["value"].quantile(1 / 3),
            "most": groups["value"].max(),
            "tied": groups["sparse"].median(),
        }
    )
    assert_matches_pandas(summary_df, expected.reset_index())


@parametrize_layouts
def test_supports_per_series_quantile_level(series, points):
    result = series.with_summary(Quantiles(col("value"), cut=1 / col("size")))
    quantile_by_key = {
        k: g["value"].quantile(1 / g["size"].iloc[0]) for k, g in points.groupby("key")
    }
    assert_matches_pandas(
        result.rows, points.assign(cut=points["key"].map(quantile_by_key))
    )


@pytest.mark.parametrize("limit", [500])
@pytest.mark.parametrize("batch_rows", [1, 15, 10_000])
def test_with_computed_passes_complete_short_series_for_any_batch_size(
    spark, series, points, batch_rows
):
    def compute_running_total(group):
        return {"total": np.cumsum(group["value"].to_numpy())}

    with pytest.raises(ValueError, match="Long series"):
        series.with_computed(compute_running_total, ["total"])
    short_pdf = points[points["key"] != "hot"]
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        computed_df = series.short.with_computed(compute_running_total, ["total"]).rows
        assert_matches_pandas(
            computed_df,
            short_pdf.assign(total=short_pdf.groupby("key")["value"].cumsum()),
        )


def test_block_size_is_bounded_for_skewed_order_values(spark):
    order_col = when(col("id") < 10, col("id") * -(10**12)).otherwise(col("id"))
    df = spark.range(200_000).select(lit("hot").alias("key"), order_col.alias("at"))
    boundaries = BlockBoundaries(df, ["key"], "at", block_rows=2000)
    block_stats = to_sorted_pandas(
        boundaries.assign(df).groupBy(BLOCK).agg(F.min("at"), F.max("at"), count("*"))
    )
    assert not boundaries.has_crowded_value
    assert block_stats["count(1)"].max() < 3 * 2000
    assert (block_stats["max(at)"].shift() < block_stats["min(at)"])[1:].all()


def test_high_cardinality_quantiles_are_exact_without_full_shuffle(spark):
    df = spark.range(200_000).select(
        lit(0).alias("key"), "id", sin("id").alias("value")
    )
    levels = {"least": 0.0, "third": 1 / 3, "high": 0.98, "most": 1.0}
    long_series = Series.of(df, ["key"], "id")
    actual = []
    quantiles = ManyValuedQuantiles(col("value"), **levels)
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.extend(
                collect_sorted_tuples(long_series.summary(quantiles), *levels)
            ),
        )
        < 5000
    )
    expected = np.quantile(to_sorted_pandas(df)["value"], list(levels.values()))
    assert actual[0] == pytest.approx(expected, abs=1e-15)


def test_hot_order_value_is_deduplicated_before_shuffle(spark, split_above):
    split_above(1000)
    order_col = when(col("id") % 3 == 1, 7).otherwise(col("id"))
    df = spark.range(9000).select(lit("hot").alias("key"), order_col.alias("at"), "id")
    assert BlockBoundaries(df, ["key"], "at", block_rows=100).has_crowded_value
    deduplicated_ids = to_sorted_pandas(
        Series.of(df, ["key"], "at").first_copies("id").rows
    ).set_index("at")["id"]
    assert (len(deduplicated_ids), deduplicated_ids[7]) == (6001, 1)


def test_broadcast_tables_respect_size_limits(spark, split_above, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_LONG_SERIES", 120)
    monkeypatch.setattr(blocks, "MAX_BLOCKS", 300)
    split_above(20)
    key = when(col("id") < 5500, col("id") % 110).otherwise(col("id") % 20 + 110)
    df = spark.range(5940).select(key.alias("key"), col("id").alias("at"))
    long_series = measure(df, ["key"]).long_series
    assert collect_sorted_tuples(long_series.among(df).select("key").distinct()) == [
        (n,) for n in range(110)
    ]
    assert long_series.total_rows / long_series.block_rows <= 300
    numbered_df = Series.of(df, ["key"], "at").with_position().rows
    assert (
        numbered_df.where("pos = if(at < 5500, at div 110, (at - 5500) div 20)").count()
        == 5940
    )


def test_only_skewed_keys_are_long_series_by_default(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 10).alias("key")
    df = spark.range(3_000_000).select(key)
    assert collect_sorted_tuples(
        measure(df, ["key"]).long_series.among(df).distinct()
    ) == [(-1,)]
    assert measure(df.where("key >= 0"), ["key"]).long_series is None


@pytest.mark.parametrize("limit", [150])
@pytest.mark.parametrize("left", [0, 1])
def test_handles_long_series_filtered_to_zero_or_one_row(series, points, left):
    upper_bound = points.loc[points["key"] == "hot", "at"].iloc[left]
    filtered = (
        series.where(f"key = 'hot' AND at < {upper_bound}")
        .first_copies("value")
        .with_position()
    )
    lagged = filtered.with_trailing(
        2, lambda window: {"before": window.previous("value")}
    )
    result_df = lagged.with_summary(Quantiles(col("before"), middle=0.5)).rows
    assert (
        collect_sorted_tuples(result_df, "pos", "before", "middle")
        == [(0, None, None)] * left
    )


def test_empty_input_gives_empty_summary(spark):
    empty = Series.of(spark.range(0).withColumn("key", lit("none")), ["key"], "id")
    assert empty.with_position().summary(Quantiles(col("pos"), middle=0.5)).count() == 0
