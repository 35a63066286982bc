"""Run the jobs from the command line. All paths are Hadoop URIs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from gaugewatch.operators.cleaning import clean_feed, to_station_series
from gaugewatch.operators.evaluation import THRESHOLDS
from gaugewatch.plans.analysis import AnalysisPipeline
from gaugewatch.plans.collector import collect, collect_live, build_requests
from gaugewatch.plans.csv_collector import collect_as_csv, start_from_files
from gaugewatch.plans.models import load_models, train_and_save_models
from gaugewatch.plans.studies import StudyPipeline
from gaugewatch.runtime import OUTPUT_CONF_KEY, session_builder, session_setting
from gaugewatch.series import Series
from gaugewatch.settings import ForestSettings, RuleSettings, SpikeSettings
from gaugewatch.sources.api import (
    URL_CONF_KEY,
    Api,
    RecordedApi,
    WeatherApi,
    get_configured_endpoint,
)
from gaugewatch.sources.csv_input import read_csv_folder
from gaugewatch.sources.growing_table import GrowingTable
from gaugewatch.sources.history import History
from gaugewatch.sources.mirror import Mirror
from gaugewatch.sources.stations import LOAD_ARRIVAL, load_stations, list_station_files
from gaugewatch.sources.tables import read_table, write_result
from gaugewatch.streaming import accumulating, ordered
from gaugewatch.streaming.job import StreamJob
from gaugewatch.streaming.monitor import MonitorStream

_FOLDER_ARRIVAL_ORDER = ("location", "line_no")
_RULE_OPTIONS = ("roll_window", "roll_k", "global_k", "jump_quantile", "iqr_multiplier")
_FOREST_OPTIONS = ("contamination", "seed")
_STANDALONE_STREAMS = {
    "collect": accumulating.CollectorStream,
    "coverage": accumulating.CoverageStream,
    "hourly-means": accumulating.HourlyMeansStream,
    "hourly-scores": ordered.HourlyScoreStream,
    "rolling-scores": ordered.RollingScoreStream,
}
_STREAMS_WITH_BASELINE = {
    "alerts": accumulating.BaselineAlertStream,
    "monitor": MonitorStream,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(spark or session_builder().getOrCreate(), options)


def _run_collect(spark: SparkSession, options: Namespace) -> None:
    """Ingest the latest API readings into the history table and mirror it."""
    write_kwargs = {
        "overwrite": options.overwrite,
        "mirror": _build_mirror(spark, options),
    }
    destinations = _open_history(spark, options), options.output
    if not options.live:
        collect(
            _load_responses(spark, options),
            *destinations,
            stations=options.station,
            **write_kwargs,
        )
        return
    summary_df = collect_live(
        _build_api(spark, options),
        _build_requests(spark, options),
        *destinations,
        **write_kwargs,
    )
    outcome_counts = dict(summary_df.groupBy("outcome").count().collect())
    if "ok" not in outcome_counts:
        raise SystemExit(f"Nothing was fetched. Stations by outcome: {outcome_counts}")


def _run_collect_csv(spark: SparkSession, options: Namespace) -> None:
    """Ingest the latest API readings into per-station CSV history files and mirror them."""
    mirror = _build_mirror(spark, options)
    if options.start_from_files:
        start_from_files(
            read_table(spark, options.data, "history_files"), options.output, mirror
        )
    fetched_df = collect_as_csv(_load_responses(spark, options), options.output, mirror)
    if options.live and fetched_df.isEmpty():
        raise SystemExit(
            f"Nothing was fetched. See {options.output}/rejected_responses"
        )


def _run_analyse(spark: SparkSession, options: Namespace) -> None:
    """Run the five detectors and write the anomaly list and its summaries."""
    pipeline = _build_analysis(options)
    if options.source == "feed":
        pipeline.of_feed(read_table(spark, options.data, "readings"))
    elif options.source == "history":
        pipeline.of_history(History(spark, options.data))
    elif options.source == "csv":
        pipeline.of_feed(
            read_csv_folder(spark, options.data), arrival=_FOLDER_ARRIVAL_ORDER
        )
    else:
        pipeline.of_stations(*_load_station_sources(spark, options))


def _run_cycle(spark: SparkSession, options: Namespace) -> None:
    """Ingest readings into the history table, then analyse it."""
    _build_analysis(options).after_collecting(
        _load_responses(spark, options), _open_history(spark, options)
    )


def _run_sweep(spark: SparkSession, options: Namespace) -> None:
    """Evaluate the rolling detector on injected spikes and compare raw with hourly noise."""
    spike_settings = SpikeSettings(count=options.spikes, seed=options.seed)
    rule_settings = RuleSettings(roll_window=options.roll_window)
    StudyPipeline(options.output, options.thresholds, spike_settings, rule_settings).of(
        _load_series(spark, options)
    )


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Train and save one forest model per station from a history table."""
    train_and_save_models(
        History(spark, options.history).read(),
        options.output,
        _build_forest_settings(options),
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Process new files in the inbox directory, once or continuously."""
    job = _build_stream_job(spark, options)
    job.max_batch_bytes = options.max_batch_bytes
    if options.every:
        job.start(options.inbox, options.every).awaitTermination()
    else:
        job.catch_up(options.inbox, options.input_ended)


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a history table or any streaming job table into a single commit."""
    GrowingTable.open(spark, options.table).compact()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query and write its result as Parquet, alongside its auxiliary tables."""
    module_name, _, query_name = options.name.partition(".")
    try:
        query = resolve_name(f"gaugewatch.queries.{module_name}:{query_name}")
    except (ImportError, AttributeError, ValueError):
        query = None
    if not callable(query):
        raise SystemExit(f"There is no query {options.name}")
    with session_setting(spark, OUTPUT_CONF_KEY, options.output):
        write_result(query(spark, options.data), options.output, query_name)


def _read_station_settings(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_table(spark, options.data, "station_settings")


def _build_api(spark: SparkSession, options: Namespace) -> Api:
    if not options.live:
        return RecordedApi(read_table(spark, options.data, "api_responses"))
    endpoint = get_configured_endpoint(spark)
    if not endpoint.base_url:
        raise SystemExit(f"--live needs the setting {URL_CONF_KEY}")
    return WeatherApi(endpoint)


def _build_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    stations_df = settings_df = _read_station_settings(spark, options)
    if options.station:
        stations_df = spark.range(1).select(
            explode(lit(options.station)).alias("station_id")
        )
    return build_requests(stations_df, settings_df, options.limit)


def _load_responses(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.live:
        return _build_api(spark, options).fetch(_build_requests(spark, options))
    responses_df = read_table(spark, options.data, "api_responses")
    return (
        responses_df.where(col("station_id").isin(options.station))
        if options.station
        else responses_df
    )


def _build_mirror(spark: SparkSession, options: Namespace) -> Mirror | None:
    return (
        Mirror(options.mirror, _read_station_settings(spark, options))
        if options.mirror
        else None
    )


def _load_station_sources(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame, Api]:
    settings_df = _read_station_settings(spark, options)
    if options.local or options.mirror:
        files_df = list_station_files(settings_df, options.local, options.mirror)
    else:
        files_df = read_table(spark, options.data, "history_files")
    return settings_df, files_df, _build_api(spark, options)


def _load_series(spark: SparkSession, options: Namespace) -> Series:
    if options.source == "feed":
        return clean_feed(read_table(spark, options.data, "readings"))
    if options.source == "history":
        return to_station_series(History(spark, options.data).read())
    if options.source == "csv":
        return clean_feed(
            read_csv_folder(spark, options.data), arrival=_FOLDER_ARRIVAL_ORDER
        )
    raw_readings_df, failures_df = load_stations(*_load_station_sources(spark, options))
    write_result(failures_df, options.output, "failed_stations")
    return clean_feed(raw_readings_df, arrival=LOAD_ARRIVAL)


def _open_history(spark: SparkSession, options: Namespace) -> History:
    history = History(spark, options.history)
    if options.start_from_stored:
        history.start_from(read_table(spark, options.data, "stored_history"))
    return history


def _build_forest_settings(options: Namespace) -> ForestSettings:
    return ForestSettings(**{name: getattr(options, name) for name in _FOREST_OPTIONS})


def _build_analysis(options: Namespace) -> AnalysisPipeline:
    rule_settings = RuleSettings(
        **{name: getattr(options, name) for name in _RULE_OPTIONS}
    )
    return AnalysisPipeline(
        options.output, rule_settings, _build_forest_settings(options), options.charts
    )


def _build_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    if options.job in _STANDALONE_STREAMS:
        return _STANDALONE_STREAMS[options.job](spark, options.output)
    if not options.learned_from:
        raise SystemExit(f"The {options.job} stream needs --learned-from")
    if options.job in _STREAMS_WITH_BASELINE:
        history_df = History(spark, options.learned_from).read()
        return _STREAMS_WITH_BASELINE[options.job](spark, options.output, history_df)
    models = load_models(spark, options.learned_from)
    return ordered.ForestScoreStream(spark, options.output, models)


def _build_settings_parser(
    defaults: object, field_names: Sequence[str]
) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    for name in field_names:
        default = getattr(defaults, name)
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default {default}"
        )
    return parser


def _build_option_parser(flag: str, help_text: str, **kwargs: object) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(flag, help=help_text, **kwargs)
    return parser


def _build_flag_parser(flag: str, help_text: str) -> ArgumentParser:
    return _build_option_parser(flag, help_text, action="store_true")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gaugewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *options: ArgumentParser) -> None:
        subparsers.add_parser(name, parents=options, help=handler.__doc__).set_defaults(
            run=handler
        )

    data = _build_option_parser("--data", "folder of the input", required=True)
    output = _build_option_parser(
        "--output", "folder for the job's tables", required=True
    )
    history = _build_option_parser(
        "--history", "folder of the history table", required=True
    )
    live = _build_flag_parser(
        "--live", "call the API instead of replaying api_responses"
    )
    start_from_stored = _build_flag_parser(
        "--start-from-stored", "begin a new history with stored_history"
    )
    charts = _build_flag_parser("--charts", "also write the data behind the charts")
    rule_options = _build_settings_parser(RuleSettings(), _RULE_OPTIONS)
    forest_options = _build_settings_parser(ForestSettings(), _FOREST_OPTIONS)
    mirror = _build_option_parser(
        "--mirror", "root under which the buckets lie, such as s3a://"
    )
    request_options = (
        _build_option_parser(
            "--station", "collect this station only; may be repeated", action="append"
        ),
        _build_option_parser(
            "--limit", "records to ask for, whatever the station's settings", type=int
        ),
        live,
    )
    source_types = ["stations", "feed", "history", "csv"]
    source_options = (
        _build_option_parser(
            "--source", "what --data holds", choices=source_types, default="stations"
        ),
        _build_option_parser(
            "--local", "folder of the stations' CSV files, in place of history_files"
        ),
        *(mirror, live),
    )

    add_command(
        "collect",
        _run_collect,
        *(data, history, output, *request_options, start_from_stored, mirror),
        _build_flag_parser(
            "--overwrite", "replace each fetched station's history by its latest batch"
        ),
    )
    add_command(
        "collect-csv",
        _run_collect_csv,
        *(data, output, *request_options, mirror),
        _build_flag_parser(
            "--start-from-files", "begin with history_files where a station has no file"
        ),
    )
    add_command(
        "analyse",
        _run_analyse,
        data,
        output,
        *source_options,
        charts,
        rule_options,
        forest_options,
    )
    add_command(
        "cycle",
        _run_cycle,
        data,
        history,
        output,
        *request_options,
        start_from_stored,
        charts,
        rule_options,
        forest_options,
    )
    add_command(
        "sweep",
        _run_sweep,
        *(
            data,
            output,
            *source_options,
            _build_settings_parser(RuleSettings(), ["roll_window"]),
        ),
        _build_option_parser(
            "--thresholds",
            "z thresholds to try",
            type=float,
            nargs="+",
            default=THRESHOLDS,
        ),
        _build_option_parser(
            "--spikes", "spikes per station", type=int, default=SpikeSettings().count
        ),
        _build_option_parser(
            "--seed", "seed of the spikes", type=int, default=SpikeSettings().seed
        ),
    )
    add_command("train", _run_train, history, output, forest_options)
    stream_names = [*_STANDALONE_STREAMS, *_STREAMS_WITH_BASELINE, "forest-scores"]
    add_command(
        "stream",
        _run_stream,
        _build_option_parser("job", "which job", choices=stream_names),
        _build_option_parser(
            "--inbox", "folder in which Parquet files arrive", required=True
        ),
        output,
        _build_option_parser(
            "--learned-from", "the models for forest-scores; else the baseline history"
        ),
        _build_option_parser(
            "--max-batch-bytes", "work off a backlog in batches of this size", type=int
        ),
        _build_option_parser(
            "--every", "keep running at this interval, such as '10 minutes'"
        ),
        _build_flag_parser(
            "--input-ended", "also score the readings that are still waiting"
        ),
    )
    add_command(
        "compact",
        _run_compact,
        _build_option_parser("--table", "folder of the table", required=True),
    )
    add_command(
        "query",
        _run_query,
        _build_option_parser("name", "such as detection.rule_votes"),
        data,
        output,
    )
    return parser
