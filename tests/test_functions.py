"""Test edge cases of the column expressions. The malformed inputs are synthetic."""

import csv
import io
import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, regexp_replace, transform

from gaugewatch.functions.numbers import (
    finite_or_null,
    parse_number,
    round_to_hundredths,
    seeded_uniform,
)
from gaugewatch.functions.text import split_csv_line, is_json
from gaugewatch.functions.times import (
    HOUR,
    floor_time,
    parse_instant,
    utc_day,
    utc_hour_of_day,
    utc_week,
)
from tests.building import table

fast_hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def apply(spark, function, data_type, values):
    df = table(spark, f"value {data_type}", [{"value": value} for value in values])
    return df.select(function(F.col("value"))).toArrow()[0].to_pylist()


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    timestamps = [
        "2025-03-09T02:30:00.5",
        "2025-03-09 02:30:00.500000Z",
        "  2025-03-09T04:30:00.50+02:00 ",
        "2025-03-08T23:00:00.5-03:30",
    ]
    expected = datetime(2025, 3, 9, 2, 30, 0, 500_000, UTC)
    assert apply(spark, parse_instant, "string", timestamps) == [expected] * 4


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        *(None, "", "now", "2025", "2025-03-09", "1741234567", "2025-03-09T02:30"),
        *("2025-02-29T00:00:00", "2025-03-09T24:00:00", "2025-03-09T23:59:60Z"),
        *("2025-3-9T02:30:00", "2025-03-09T02:30:00.1234567", "2025-03-09T02:30:00."),
        *(
            "2025-03-09T02:30:00+0200",
            "2025-03-09T02:30:00 UTC",
            "2025-03-09T02:30:00\n",
        ),
    ]
    assert apply(spark, parse_instant, "string", invalid) == [None] * len(invalid)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (lambda ts: floor_time(ts, HOUR), datetime(1969, 12, 28, 23, tzinfo=UTC)),
        (utc_day, date(1969, 12, 28)),
        (utc_week, date(1969, 12, 22)),
        (utc_hour_of_day, 23),
    ],
)
def test_date_parts_are_floored_in_utc(spark, function, expected):
    ts = datetime(1969, 12, 28, 23, 59, 59, 999_999, UTC)
    assert apply(spark, function, "timestamp", [ts]) == [expected]


def test_parses_only_finite_decimal_numbers(spark):
    valid = {"1": 1.0, " -2.50 ": -2.5, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01}
    invalid = [None, "", "NaN", "inf", "1e999", "5F", "12d", "0x10", "1,5", "-"]
    parsed = apply(
        spark,
        lambda col: finite_or_null(parse_number(col)),
        "string",
        [*valid, *invalid],
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_rounds_half_to_even_despite_floating_point_error(spark):
    values = [1.015, 1.0149999999999, 8.345, 8.3450000000001, 8.3451, None]
    expected = [1.02, 1.02, 8.34, 8.34, 8.35, None]
    assert apply(spark, round_to_hundredths, "double", values) == expected


def test_seeded_uniform_is_uniformly_distributed(spark):
    bucket = floor(seeded_uniform(1, "test", "id") * 10).alias("tenth")
    counts = dict(spark.range(20_000).groupBy(bucket).count().collect())
    assert sorted(counts) == list(range(10))
    assert all(1800 < count < 2200 for count in counts.values())


def test_is_json_validates_entire_string(spark):
    valid = ["[]", " {}\n", "7", "null", '"text"', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "[1] x",
        "[1],[2]",
        '1,"a":2',
        "[1,]",
        "[NaN]",
        "['a']",
        "{}}",
        "[]]",
    ]
    actual = apply(spark, is_json, "string", valid + invalid)
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_is_json_rejects_truncated_documents(spark):
    document = json.dumps(
        {"records": [{"timestamp": 'a"]}', "temperature": -1.5}, {}], "n": 2}
    )
    prefixes = [document[:end] for end in range(len(document))]
    assert not any(apply(spark, is_json, "string", prefixes))


@fast_hypothesis_settings
@given(st.lists(st.lists(st.text('a1,"ż '), min_size=2), min_size=10))
def test_split_csv_line_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)

    def parse_fields(line):
        return transform(
            split_csv_line(line), lambda field: regexp_replace(field, '""', '"')
        )

    assert apply(spark, parse_fields, "string", buffer.getvalue().splitlines()) == rows
