"""Ingest readings and detect anomalies in a single streaming job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugewatch.operators import rules as rule
from gaugewatch.operators.cleaning import (
    READING_KEY,
    STATION_KEY,
    to_station_series,
    usable,
)
from gaugewatch.operators.context import (
    load_stored_context,
    build_windows_as_of_arrival,
)
from gaugewatch.operators.forest import ALL_FLAGS, train_forests
from gaugewatch.operators.rolling import (
    columns_from_window_values,
    rolling_zscore_columns,
    with_steps,
)
from gaugewatch.plans.models import score_readings
from gaugewatch.runtime import run_concurrently
from gaugewatch.settings import ForestSettings, RuleSettings
from gaugewatch.sources.growing_table import GrowingTable
from gaugewatch.streaming.accumulating import CollectorStream

_SCORE_COLUMNS = (
    *READING_KEY,
    "fetch_id",
    "temperature",
    "rate",
    "roll_z",
    *ALL_FLAGS,
    "votes",
)


class MonitorStream(CollectorStream):
    """Store each response's new readings, score each once with all five detectors, and write alerts.

    The ``baseline`` seeds the history. Its thresholds and forests are persisted on the first run
    and stay fixed; a station with fewer than two baseline readings has only the rolling detector.
    Each reading is scored against the series as of its own response, so results do not depend on
    micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        rules: RuleSettings = RuleSettings(),
        forest: ForestSettings = ForestSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.scores = GrowingTable(spark, f"{folder}/scores", READING_KEY)
        self.alerts = GrowingTable(spark, f"{folder}/alerts", READING_KEY)
        self.baselines = GrowingTable(spark, f"{folder}/baselines", STATION_KEY)
        self.models = GrowingTable(spark, f"{folder}/forest_models", STATION_KEY)
        if not self.history.commits():
            baseline_series = to_station_series(usable(baseline)).keep("temperature")
            thresholds_df = rule.thresholds(baseline_series, settings=rules).where(
                "n_rows >= 2"
            )
            models_df = train_forests(with_steps(baseline_series), settings=forest)
            writes = [(self.baselines, thresholds_df), (self.models, models_df)]
            run_concurrently(
                spark, *[partial(table.replace_all, df) for table, df in writes]
            )
            self.history.start_from(baseline)

    def absorb(self, new_df: DataFrame, batch_id: int) -> None:
        window = self.rules.roll_window
        new_df = new_df.select(*READING_KEY, self.arrival, "temperature")
        context_df = load_stored_context(
            new_df, partial(self.history.read, batch_id), window - 1, later=False
        )
        windows_df = build_windows_as_of_arrival(
            context_df, new_df, self.arrival, window
        )
        features_df = windows_df.withColumns(
            columns_from_window_values(col("recent"), window)
        ).drop("recent")
        scored_df = (
            score_readings(features_df, self.models.read())
            .join(self.baselines.read(matching=new_df), list(STATION_KEY), "left")
            .withColumnRenamed("jump_threshold", "large_step")
            .withColumns(
                rule.global_zscore_columns("temperature", self.rules)
                | rolling_zscore_columns("temperature", self.rules.roll_k)
                | rule.iqr_flag_columns("temperature", self.rules)
                | rule.jump_flag_columns(self.rules)
            )
            .withColumns(rule.vote_columns(ALL_FLAGS))
        )
        appended_df = self.scores.append(
            scored_df.select(*_SCORE_COLUMNS, "tier"), batch_id
        )
        self.alerts.append(appended_df.where("votes > 0"), batch_id)

    def result(self) -> DataFrame:
        return self.scores.read().select(*_SCORE_COLUMNS)
