"""Evaluate the detectors against synthetic spikes injected into a copy of the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from gaugewatch.operators import evaluation
from gaugewatch.operators.cleaning import clean_feed
from gaugewatch.operators.forest import ALL_FLAGS, with_all_votes
from gaugewatch.operators.rules import RULE_FLAGS, with_rule_votes
from gaugewatch.operators.spikes import SpikeGenerator
from gaugewatch.plans.studies import StudyPipeline
from gaugewatch.queries.inputs import load_spiked_temperatures, load_temperatures
from gaugewatch.runtime import get_job_folder
from gaugewatch.sources.api import RecordedApi
from gaugewatch.sources.folder import qualify_location
from gaugewatch.sources.station_files import find_files, restore_files
from gaugewatch.sources.stations import LOAD_ARRIVAL, load_stations
from gaugewatch.sources.tables import read_table, write_result


def inject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a labelled copy of each series with twelve seeded spikes of 4 to 8 degrees."""
    series = load_temperatures(spark, data_dir)
    labelled = SpikeGenerator(series.keys).applied_to(series)
    return labelled.keep("pos", "temperature", "spiked", "truth").rows


def sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling rule's recall and false positive rate per station and threshold.

    The rule is evaluated on seeded random spikes.
    """
    sweep = evaluation.sweep_random_spikes(load_temperatures(spark, data_dir))
    return sweep.where("n_spikes > 0").drop("n_hits", "n_false")


def loaded_history_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each station from its history file or the API and analyse noise and sensitivity."""
    folder = get_job_folder(spark, "studies")
    location = concat(lit(f"{qualify_location(folder)}/files/"), "file_path")
    files = read_table(spark, data_dir, "history_files").withColumn(
        "location", location
    )
    restore_files(files)
    raw_readings, failures = load_stations(
        read_table(spark, data_dir, "station_settings"),
        find_files(files.drop("csv_text")),
        RecordedApi(read_table(spark, data_dir, "api_responses")),
        measures=("temperature",),
    )
    write_result(failures, folder, "failed_stations")
    results = StudyPipeline(folder).of(clean_feed(raw_readings, arrival=LOAD_ARRIVAL))
    noise_columns = ["raw_std", "raw_step", "hourly_std", "hourly_step"]
    return results.join(
        raw_readings.select("station_id", "source").distinct(), "station_id"
    ).select(
        "station_id",
        "k",
        "source",
        *noise_columns,
        "recall",
        "fp_rate",
        "spike_pos",
        "spike_delta",
    )


def planned_spike_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold sweep on the saved spike plan, so results are comparable across runs."""
    return evaluation.sweep_thresholds(load_spiked_temperatures(spark, data_dir))


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each station's most sensitive threshold with a false positive rate below 0.5%."""
    return evaluation.find_most_sensitive_threshold(
        load_spiked_temperatures(spark, data_dir)
    )


def recall_by_spike_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling rule's recall by spike size and threshold."""
    return evaluation.compute_recall_by_spike_size(
        load_spiked_temperatures(spark, data_dir)
    )


def window_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and false positive rate across all stations by window size and threshold."""
    return evaluation.sweep_window_sizes(load_spiked_temperatures(spark, data_dir))


def detector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's recall and false positive rate with those of the voting ensemble."""
    scored = with_rule_votes(load_spiked_temperatures(spark, data_dir), "spiked")
    return evaluation.compare_methods(scored, RULE_FLAGS).drop("n_spikes", "n_clean")


def five_detector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four rules, the Isolation Forest and their ensemble, as in the anomaly report."""
    scored = with_all_votes(load_spiked_temperatures(spark, data_dir), "spiked")
    return evaluation.compare_methods(scored, ALL_FLAGS).drop("n_spikes", "n_clean")


def hourly_spike_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and false positive rate to check spike detection after hourly averaging."""
    sweep = evaluation.sweep_hourly_thresholds(
        load_spiked_temperatures(spark, data_dir)
    )
    return sweep.withColumnRenamed("n_spikes", "n_spiked")


def forest_spike_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Isolation Forest recall and false positive rate at three contamination levels."""
    return evaluation.sweep_contaminations(load_spiked_temperatures(spark, data_dir))
