"""Analysis pipeline: run five detectors on every station, count their votes and write reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from gaugewatch.operators import reporting
from gaugewatch.operators.cleaning import READING_KEY, clean_feed, to_station_series
from gaugewatch.operators.forest import ALL_FLAGS, with_all_votes
from gaugewatch.operators.quality import coverage_aggregates, with_validity
from gaugewatch.plans.collector import store_responses
from gaugewatch.plans.studies import compare_raw_with_hourly
from gaugewatch.runtime import run_concurrently
from gaugewatch.series import Series
from gaugewatch.settings import ForestSettings, RuleSettings
from gaugewatch.sources.api import Api
from gaugewatch.sources.csv_output import write_report_csv
from gaugewatch.sources.history import History
from gaugewatch.sources.stations import LOAD_ARRIVAL, load_stations
from gaugewatch.sources.tables import write_result

ResultTables = dict[str, DataFrame]

_CHART_COLUMNS = (
    *READING_KEY,
    "temperature",
    "is_valid",
    "global_z",
    "roll_mean",
    "roll_z",
    "band_low",
    "band_high",
    "rate",
    "iso_score",
    *ALL_FLAGS,
    "votes",
    "tier",
)


@dataclass(frozen=True)
class AnalysisPipeline:
    """A configured analysis pipeline. Each run overwrites the previous run's tables.

    A run writes these tables under ``output``, reads them back and returns them by name:

    - ``anomalies``: CSV of all readings with a vote, sorted by votes descending;
    - ``station_summary``: row count, period, out-of-range count, jump threshold and flag counts;
    - ``largest_steps``: each station's five largest changes;
    - if ``charts`` is set, also ``scored_readings``, ``histogram``, ``method_counts``,
      ``hourly_scores`` and ``raw_vs_hourly``.
    """

    output: str
    rules: RuleSettings = RuleSettings()
    forest: ForestSettings = ForestSettings()
    charts: bool = False

    def of_feed(
        self, feed_df: DataFrame, arrival: Sequence[str] = ("reading_id",)
    ) -> ResultTables:
        """Analyse a raw feed, deduplicated to the first complete record in ``arrival`` order."""
        return self._run(
            clean_feed(with_validity(feed_df), "is_valid", arrival=arrival)
        )

    def of_history(self, history: History) -> ResultTables:
        """Analyse the stored history without further cleaning."""
        readings_df = with_validity(history.read())
        return self._run(to_station_series(readings_df).keep("temperature", "is_valid"))

    def of_stations(
        self, settings_df: DataFrame, files_df: DataFrame, api: Api
    ) -> ResultTables:
        """Analyse each configured station from its own source; also writes ``failed_stations``."""
        readings_df, failures_df = load_stations(settings_df, files_df, api)
        series = clean_feed(
            with_validity(readings_df), "is_valid", arrival=LOAD_ARRIVAL
        )
        return self._run(series, failed_stations=failures_df)

    def after_collecting(
        self, responses_df: DataFrame, history: History
    ) -> ResultTables:
        """Run the scheduled cycle: ingest the responses into the history, then analyse it."""
        store_responses(responses_df, history, self.output)
        return self.of_history(history)

    def _run(self, series: Series, **tables: DataFrame) -> ResultTables:
        scored = with_all_votes(
            series, rules=self.rules, forest=self.forest
        ).checkpointed()
        tables["largest_steps"] = reporting.largest_steps(scored)
        tables["station_summary"] = scored.summary(
            **coverage_aggregates(),
            jump_threshold=F.max("jump_threshold"),
            **reporting.flag_count_aggregates(ALL_FLAGS)
        )
        if self.charts:
            chart_df = scored.rows.withColumns(
                reporting.control_band_columns(self.rules)
            )
            tables["scored_readings"] = chart_df.select(*_CHART_COLUMNS)
            tables["histogram"] = reporting.compute_histogram(
                scored, settings=self.rules
            )
            tables["method_counts"] = reporting.count_flags_by_method(scored, ALL_FLAGS)
            temperatures = scored.keep("temperature")
            tables["raw_vs_hourly"] = compare_raw_with_hourly(temperatures, self.output)
        anomalies_df = reporting.select_anomalies(scored, ALL_FLAGS)
        writers = {
            name: partial(write_result, df, self.output, name)
            for name, df in tables.items()
        }
        writers["anomalies"] = partial(
            write_report_csv, anomalies_df, self.output, desc("votes"), *READING_KEY
        )
        return dict(
            zip(writers, run_concurrently(anomalies_df.sparkSession, *writers.values()))
        )
