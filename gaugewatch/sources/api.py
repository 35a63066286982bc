"""Fetch each station's latest records from the weather API. Requests run on the executors."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from urllib import error, parse, request

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp, lit, unix_micros
from pyspark.sql.pandas.types import from_arrow_schema

from gaugewatch.runtime import checkpoint, choose_task_count
from gaugewatch.sources.responses import get_latest_responses

# API path for a station's latest records, default record limit, and request timeout.
BATCH_PATH = "/weather/batch"
DEFAULT_FETCH_LIMIT = 500
TIMEOUT_SECONDS = 30

URL_CONF_KEY = "spark.gaugewatch.api.url"
TOKEN_CONF_KEY = "spark.gaugewatch.api.token"

_RESPONSE_SCHEMA = pa.schema(
    [
        ("station_id", pa.string()),
        ("fetch_limit", pa.int32()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class ApiRequest:
    """A GET request and the station row it was built from."""

    url: str
    headers: Mapping[str, str] = field(repr=False)
    timeout: float
    station: Mapping[str, object] = field(repr=False)


# Returns the HTTP status and body, both None if no response was received.
Transport = Callable[[ApiRequest], tuple[int | None, str | None]]


def over_http(api_request: ApiRequest) -> tuple[int | None, str | None]:
    """Send the request over HTTP once, without retries or pagination."""
    http_request = request.Request(api_request.url)
    for name, value in api_request.headers.items():
        http_request.add_unredirected_header(name, value)
    try:
        with request.urlopen(http_request, timeout=api_request.timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except error.HTTPError as exc:
        return exc.code, None
    except (OSError, HTTPException):
        return None, None


def from_recording(api_request: ApiRequest) -> tuple[int | None, str | None]:
    """Replay the response recorded for the request's station."""
    return api_request.station["http_status"], api_request.station["body"]


@dataclass(frozen=True)
class Endpoint:
    """The API's base URL, bearer token and request timeout."""

    base_url: str
    token: str = field(repr=False)
    timeout: float = TIMEOUT_SECONDS

    def call_for(self, station: Mapping[str, object]) -> ApiRequest:
        """Build the request for a station's latest batch of records."""
        query = {"station_id": station["station_id"], "limit": station["fetch_limit"]}
        url = f"{self.base_url.rstrip('/')}{BATCH_PATH}?{parse.urlencode(query)}"
        return ApiRequest(
            url, {"Authorization": f"Bearer {self.token}"}, self.timeout, station
        )


def get_configured_endpoint(spark: SparkSession) -> Endpoint:
    """Build the endpoint from the session's ``URL_CONF_KEY`` and ``TOKEN_CONF_KEY`` settings."""
    return Endpoint(
        spark.conf.get(URL_CONF_KEY, ""), spark.conf.get(TOKEN_CONF_KEY, "")
    )


@dataclass(frozen=True)
class WeatherApi:
    """Weather API client with a pluggable transport."""

    endpoint: Endpoint
    transport: Transport = over_http

    def fetch(self, stations_df: DataFrame) -> DataFrame:
        """Fetch one response per input row of ``station_id`` and ``fetch_limit``.

        The run timestamp is used as ``fetch_id``. Responses are checkpointed so that downstream
        actions never repeat the requests.
        """
        limit = coalesce("fetch_limit", lit(DEFAULT_FETCH_LIMIT))
        num_partitions = choose_task_count(stations_df.sparkSession)
        requests_df = stations_df.withColumn("fetch_limit", limit).repartition(
            num_partitions, "station_id"
        )
        fetch_partition = partial(_execute_requests, self.endpoint, self.transport)
        responses_df = requests_df.mapInArrow(
            fetch_partition, from_arrow_schema(_RESPONSE_SCHEMA)
        )
        return checkpoint(
            responses_df.withColumn("fetch_id", unix_micros(current_timestamp()))
        )


def _execute_requests(
    endpoint: Endpoint, transport: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RESPONSES_PER_BATCH):
            rows = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
            for row in rows:
                row["http_status"], row["body"] = transport(endpoint.call_for(row))
            yield pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)


@dataclass(frozen=True)
class RecordedApi:
    """API stub that replays each station's latest recorded response."""

    responses: DataFrame

    def fetch(self, stations_df: DataFrame) -> DataFrame:
        """Like :meth:`WeatherApi.fetch`, but uses a join to distribute the recordings to tasks."""
        recorded_df = get_latest_responses(self.responses).select(
            "station_id", "http_status", "body"
        )
        replay_api = WeatherApi(
            get_configured_endpoint(stations_df.sparkSession), from_recording
        )
        return replay_api.fetch(stations_df.join(recorded_df, "station_id", "left"))


Api = WeatherApi | RecordedApi
