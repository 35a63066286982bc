"""Test weather API requests and response parsing. The URL and token are dummy values."""

import io
import json
from urllib import error, request

import pytest

from gaugewatch.sources.api import Endpoint, RecordedApi, WeatherApi, over_http
from gaugewatch.sources.responses import (
    get_outcomes,
    parse_responses,
    get_raw_records,
    rejected,
)
from tests.building import make_response_body, responses, table, collect_sorted_tuples

WEATHER_ENDPOINT = Endpoint("https://weather.invalid/v1/", token="made-up-token")


def create_stations_df(spark, **fetch_limits):
    rows = [
        {"station_id": station_id, "fetch_limit": limit}
        for station_id, limit in fetch_limits.items()
    ]
    return table(spark, "station_id string, fetch_limit int", rows)


def test_sends_one_request_per_station_with_token_and_timeout(spark):
    call_count = spark.sparkContext.accumulator(0)

    def echo_transport(call):
        call_count.add(1)
        return 200, json.dumps([call.url, dict(call.headers), call.timeout])

    api = WeatherApi(WEATHER_ENDPOINT, transport=echo_transport)
    responses_df = api.fetch(create_stations_df(spark, **{"A&B ": None, "C": 20}))
    sent_requests = [
        json.loads(body) for (body,) in collect_sorted_tuples(responses_df, "body")
    ]
    url = "https://weather.invalid/v1/weather/batch"
    headers = {"Authorization": "Bearer made-up-token"}
    assert sent_requests == [
        [f"{url}?station_id=A%26B+&limit=500", headers, 30],
        [f"{url}?station_id=C&limit=20", headers, 30],
    ]
    assert (responses_df.count(), call_count.value) == (2, 2)


def test_repr_omits_token():
    call = WEATHER_ENDPOINT.call_for({"station_id": "A", "fetch_limit": 1})
    assert WEATHER_ENDPOINT.token not in repr(WeatherApi(WEATHER_ENDPOINT)) + repr(call)


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("happens", "expected"),
    [
        (FakeResponse("[°]".encode()), (200, "[°]")),
        (error.HTTPError("", 401, "refused", None, None), (401, None)),
        (TimeoutError(), (None, None)),
        (error.URLError("unreachable"), (None, None)),
    ],
)
def test_http_failures_are_returned_as_responses_without_retry(
    monkeypatch, happens, expected
):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(
            (
                http_request.get_method(),
                http_request.get_header("Authorization"),
                timeout,
            )
        )
        if isinstance(happens, Exception):
            raise happens
        return happens

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    assert (
        over_http(WEATHER_ENDPOINT.call_for({"station_id": "A", "fetch_limit": 1}))
        == expected
    )
    assert sent_requests == [("GET", "Bearer made-up-token", 30)]


def test_replay_returns_latest_response_even_if_it_failed(spark):
    recorded_df = responses(
        spark,
        ("A", 200, make_response_body((0, 1))),
        ("B", 200, make_response_body((0, 2))),
        ("A", 200, make_response_body((0, 3))),
        ("B", 503, make_response_body((0, 4))),
    )
    parsed_df = parse_responses(
        RecordedApi(recorded_df).fetch(create_stations_df(spark, A=1, B=1, C=1))
    )
    assert collect_sorted_tuples(
        get_raw_records(parsed_df), "station_id", "temperature"
    ) == [("A", 3.0)]
    failures = collect_sorted_tuples(rejected(parsed_df), "station_id", "reason")
    assert failures == [("B", "http_error"), ("C", "no_answer")]


def test_outcomes_are_classified_in_precedence_order(spark):
    cases = [
        (None, make_response_body((0, 1)), "no_answer", 0),
        (400, make_response_body((0, 1)), "http_error", 0),
        (200, None, "malformed", 0),
        (200, '[{"temperature": NaN}]', "malformed", 0),
        (200, '{"records": []}', "empty", 0),
        (200, '{"records": {"temperature": 1}}', "empty", 0),
        (200, '{"records": "[{}]"}', "empty", 0),
        (200, ' [{}, null, 3, [], "x"] ', "ok", 5),
    ]
    parsed_df = parse_responses(responses(spark, *[("A", *case[:2]) for case in cases]))
    actual = collect_sorted_tuples(
        get_outcomes(parsed_df), "fetch_id", "outcome", "n_records"
    )
    assert actual == [(fetch_id, *case[2:]) for fetch_id, case in enumerate(cases)]


def test_double_encoded_json_object_is_not_parsed_as_record(spark):
    record = {"timestamp": "2025-03-06 00:00:00", "temperature": 1}
    body = json.dumps([json.dumps(record), record, 7])
    records_df = get_raw_records(parse_responses(responses(spark, ("A", 200, body))))
    assert collect_sorted_tuples(records_df, "record_no", "temperature") == [
        (0, None),
        (1, 1.0),
        (2, None),
    ]
