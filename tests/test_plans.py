"""Test physical query plans and checkpointing to the cluster's shared folder."""

from types import SimpleNamespace

import pytest

from gaugewatch.queries import detection, forests, hourly, reports, sensitivity
from gaugewatch.runtime import (
    checkpoint,
    checkpoint_scope,
    run_concurrently,
    get_shared_folder,
)
from gaugewatch.sources.folder import Folder


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        detection.rule_votes,
        detection.rolling_zscore_three_hours,
        detection.all_measures_rolling_outliers,
        hourly.hourly_rule_votes,
        reports.anomaly_episodes,
        reports.range_filter_impact,
        reports.temperature_histogram,
        reports.top_anomalies,
        sensitivity.choose_threshold,
    ],
)
def test_unskewed_data_needs_one_shuffle_and_no_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert not any(
        keyword in plan for keyword in ("Join", "Python", "Arrow", "SinglePartition")
    )


def test_forest_and_rules_share_one_shuffle(spark, small_dir, plan_of):
    plan = plan_of(forests.five_detector_scores(spark, small_dir))
    assert (plan.count("Exchange"), plan.count("MapInArrow")) == (1, 1)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(detection.rule_votes(spark, small_dir))
    assert "humidity" not in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_checkpoints_are_written_to_shared_folder(spark):
    (file,) = checkpoint(spark.range(3).coalesce(1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_checkpoint_scope_deletes_only_its_own_checkpoints(spark):
    def create_checkpoint():
        (file,) = checkpoint(spark.range(3).coalesce(1)).inputFiles()
        return Folder(spark, file.rpartition("/")[0])

    unscoped_folder = create_checkpoint()
    with checkpoint_scope():
        scoped_folders = [
            create_checkpoint(),
            *run_concurrently(spark, create_checkpoint),
        ]
        assert all(folder.find("*.parquet") for folder in scoped_folders)
    assert unscoped_folder.find("*.parquet") and create_checkpoint().find("*.parquet")
    assert not any(folder.find("*.parquet") for folder in scoped_folders)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
