"""Queries for anomaly reports, summaries and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugewatch.frames import alias_columns
from gaugewatch.operators import reporting, rules
from gaugewatch.operators.cleaning import READING_KEY
from gaugewatch.operators.forest import ALL_FLAGS
from gaugewatch.operators.rolling import with_steps
from gaugewatch.operators.rules import RULE_FLAGS
from gaugewatch.plans.analysis import AnalysisPipeline
from gaugewatch.queries.inputs import (
    load_temperatures,
    load_validated_temperatures,
    create_working_history,
)
from gaugewatch.runtime import get_job_folder
from gaugewatch.series import Series
from gaugewatch.sources.api import RecordedApi
from gaugewatch.sources.csv_output import write_report_csv
from gaugewatch.sources.tables import read_table


def _load_rule_votes(spark: SparkSession, data_dir: str) -> Series:
    return rules.with_rule_votes(load_temperatures(spark, data_dir))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each station from its source, run all five detectors, and write and return anomalies."""
    results = AnalysisPipeline(get_job_folder(spark, "report")).of_stations(
        read_table(spark, data_dir, "station_settings"),
        read_table(spark, data_dir, "history_files"),
        RecordedApi(read_table(spark, data_dir, "api_responses")),
    )
    return results["anomalies"]


def analysis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the feed, write the chart data, and return summary metrics per station."""
    pipeline = AnalysisPipeline(get_job_folder(spark, "analysis"), charts=True)
    summary = pipeline.of_feed(read_table(spark, data_dir, "readings"))[
        "station_summary"
    ]
    flag_counts = reporting.flag_count_aggregates(ALL_FLAGS)
    return summary.select(
        "station_id", "n_rows", "first_ts", "last_ts", "jump_threshold", *flag_counts
    )


def collect_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses into the history, analyse it, and write and return anomalies."""
    folder = get_job_folder(spark, "cycle")
    responses = read_table(spark, data_dir, "api_responses")
    history = create_working_history(spark, data_dir, folder)
    return AnalysisPipeline(folder).after_collecting(responses, history)["anomalies"]


def rule_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomalies flagged by the four rules as a ranked CSV report and read it back."""
    ranked = reporting.add_report_rank(
        reporting.select_anomalies(_load_rule_votes(spark, data_dir), RULE_FLAGS)
    )
    return write_report_csv(ranked, get_job_folder(spark, "report"), "report_rank")


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's top ten anomalies by rule vote count."""
    ranked = reporting.get_top_anomalies(_load_rule_votes(spark, data_dir))
    return ranked.select("station_id", "place", "ts", "temperature", "votes")


def largest_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five largest temperature changes with their timestamps."""
    return reporting.largest_steps(with_steps(load_temperatures(spark, data_dir)))


def method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's readings flagged by each rule, by any rule, and by two or more."""
    return reporting.count_flags_by_method(
        _load_rule_votes(spark, data_dir), RULE_FLAGS
    )


def control_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's rolling mean, control band and confidence tier for the main chart."""
    band_columns = alias_columns(reporting.control_band_columns())
    return (
        _load_rule_votes(spark, data_dir)
        .keep("temperature", "roll_mean", *band_columns, "tier")
        .rows
    )


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's temperature histogram (30 equal-width bins) and IQR fences."""
    return reporting.compute_histogram(
        rules.with_iqr_flags(load_temperatures(spark, data_dir))
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise overlap between rules, to assess whether their votes are independent."""
    return reporting.compute_detector_agreement(
        _load_rule_votes(spark, data_dir).rows, RULE_FLAGS
    )


def anomalies_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading counts, anomaly counts and the largest change per station and UTC day."""
    return reporting.compute_daily_counts(_load_rule_votes(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalies into episodes, so a spike and its recovery count once."""
    return reporting.find_anomaly_episodes(_load_rule_votes(spark, data_dir))


def range_filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings whose votes would change if invalid ones were filtered out first."""
    votes = rules.compare_subset_votes(
        load_validated_temperatures(spark, data_dir), col("is_valid")
    )
    valid_only_votes = col("votes_subset")
    return votes.where(valid_only_votes != col("votes_all")).select(
        *READING_KEY, "temperature", "votes_all", valid_only_votes.alias("votes_valid")
    )
