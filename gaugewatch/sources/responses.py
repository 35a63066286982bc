"""Validate weather API responses and flatten the records of the successful ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    ltrim,
    posexplode_outer,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
    zip_with,
)

from gaugewatch.functions.text import STRICT_JSON_OPTIONS, is_json
from gaugewatch.operators.cleaning import usable, with_parsed_time
from gaugewatch.runtime import checkpoint, choose_task_count
from gaugewatch.schemas import ALL_MEASURES, MEASURES

CALL_COLUMNS = ("fetch_id", "station_id", "http_status", "body")
FETCH_ARRIVAL = ("fetch_id", "record_no")

_MIN_HTTP_ERROR_STATUS = 400


def _extract_records(body: Column, record_schema: str) -> Column:
    """Parse records from a valid JSON body: a top-level array or an object's ``records`` field."""
    is_array = ltrim(body, lit(" \t\r\n")).startswith("[")
    envelope = when(is_array, concat(lit('{"records":'), body, lit("}"))).otherwise(
        body
    )
    records = from_json(
        envelope, f"records array<{record_schema}>", STRICT_JSON_OPTIONS
    )["records"]
    # A single non-object element makes the typed array null, so fall back to per-element parsing.
    elements = from_json(envelope, "records array<string>", STRICT_JSON_OPTIONS)[
        "records"
    ]
    variants = try_variant_get(try_parse_json(envelope), "$.records", "array<variant>")

    def parse_object(text: Column, variant: Column) -> Column:
        is_string = schema_of_variant(variant).eqNullSafe("STRING")
        return when(~is_string, from_json(text, record_schema, STRICT_JSON_OPTIONS))

    return coalesce(
        records, zip_with(elements, coalesce(variants, array()), parse_object)
    )


def classify_responses(
    responses_df: DataFrame, measures: tuple[str, ...] = ()
) -> DataFrame:
    """Replace ``body`` with ``outcome``, ``n_records`` and the parsed ``records`` array.

    The outcome is ``ok``, ``no_answer``, ``http_error``, ``malformed`` or ``empty``.
    """
    metadata_cols = [name for name in responses_df.columns if name != "body"]
    # Bodies compress well, so even a few small files can be worth repartitioning across all cores.
    n_tasks = choose_task_count(responses_df.sparkSession)
    if len(responses_df.inputFiles()) < n_tasks:
        responses_df = responses_df.repartition(n_tasks, *metadata_cols)
    status, body = col("http_status"), col("body")
    failure_reason = (
        when(status.isNull(), "no_answer")
        .when(status >= _MIN_HTTP_ERROR_STATUS, "http_error")
        .when(~is_json(body), "malformed")
    )
    fields = ["timestamp string", *[f"{name} double" for name in measures]]
    record_schema = f"struct<{', '.join(fields)}>"
    records = when(col("failure").isNull(), _extract_records(body, record_schema))
    n_records = zeroifnull(array_size("records")).cast("long")
    outcome = coalesce("failure", when(n_records > 0, "ok").otherwise("empty"))
    return (
        responses_df.withColumn("failure", failure_reason)
        .withColumn("records", records)
        .select(
            *metadata_cols,
            outcome.alias("outcome"),
            n_records.alias("n_records"),
            "records",
        )
    )


def parse_responses(
    responses_df: DataFrame, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Explode successful responses to one row per record; others yield one row with a null record.

    Adds ``outcome``, ``n_records``, ``record_no``, ``ts_text`` and the measures, which must be
    JSON numbers.
    """
    classified_df = classify_responses(responses_df, measures)
    response_cols = [name for name in classified_df.columns if name != "records"]
    return (
        classified_df.select(
            *response_cols, posexplode_outer("records").alias("record_no", "record")
        )
        .select(*response_cols, "record_no", "record.*")
        .withColumnRenamed("timestamp", "ts_text")
    )


def digest(responses_df: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Parse responses, replace ``ts_text`` with ``ts``, and checkpoint the result for reuse."""
    return checkpoint(with_parsed_time(parse_responses(responses_df, measures)))


def get_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Return one row per response with its metadata columns, ``outcome`` and ``n_records``."""
    first_rows_df = parsed_df.where(zeroifnull("record_no") == 0)
    return first_rows_df.drop("record_no", "ts_text", "ts", *ALL_MEASURES)


def get_accepted_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that contain at least one record, whether or not it is usable."""
    return get_outcomes(parsed_df).where(col("outcome") == "ok")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the failed, malformed and empty responses with their rejection ``reason``."""
    rejected_df = get_outcomes(parsed_df).where(col("outcome") != "ok")
    return rejected_df.withColumnRenamed("outcome", "reason").drop("n_records")


def get_raw_records(parsed_df: DataFrame) -> DataFrame:
    """Return all records as received, without cleaning or deduplication."""
    return parsed_df.where(col("record_no").isNotNull()).drop("outcome", "n_records")


def get_valid_readings(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return usable records with their arrival order and ``extra_cols``, including duplicates.

    Expects the output of :func:`digest`.
    """
    measures = [name for name in ALL_MEASURES if name in parsed_df.columns]
    return usable(
        parsed_df.select("station_id", "ts", *FETCH_ARRIVAL, *measures, *extra_cols)
    )


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return each station's response with the highest ``fetch_id``, without aggregating bodies."""
    latest_ids_df = responses_df.groupBy("station_id").agg(
        F.max("fetch_id").alias("fetch_id")
    )
    return responses_df.join(latest_ids_df, ["station_id", "fetch_id"], "left_semi")
