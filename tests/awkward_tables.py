"""Generate small input tables that cover edge cases. All data is synthetic, including the
deliberately malformed JSON and CSV."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugewatch.schemas import BATCH_MEASURES, MEASURES

# The series cross the Unix epoch to expose differences between truncating and flooring.
START = datetime(1969, 12, 31, 19, 0, tzinfo=UTC)
NOISY_STATIONS = ["A", "a", "A ", "", 'say "x", y', "Łeba ❄", "p/q=r%20+*", "null"]
FAST_STATION = "FAST"

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["fetch_limit", "http_status", "record_no", "roll_window"], pa.int32()
    ),
    **dict.fromkeys([*MEASURES, "dew_point"], pa.float64()),
    "fetched_at": _TIMESTAMP_TYPE,
}


def write_edge_case_tables(folder: Path) -> None:
    """Write every input table to the folder as Parquet."""
    rng = random.Random(7)
    ground_truth = _make_ground_truth(rng)
    tables = {
        "readings": _make_readings(ground_truth, rng),
        "stored_history": _make_stored_history(ground_truth),
        "api_responses": _make_api_responses(ground_truth, rng),
        "batch_records": _make_batch_records(ground_truth, rng),
        "history_files": _make_history_files(ground_truth, rng),
        "station_settings": _make_station_settings(),
        "spike_plan": _make_spike_plan(ground_truth, rng),
        "detector_profiles": _make_detector_profiles(),
        "events": _make_events(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        column_names = dict.fromkeys(column for row in rows for column in row)
        columns = {
            c: pa.array([row.get(c) for row in rows], _COLUMN_TYPES.get(c))
            for c in column_names
        }
        pq.write_table(
            pa.table(columns), folder / f"{name}.parquet", row_group_size=200
        )


def _make_ground_truth(rng: random.Random) -> dict[str, list[dict]]:
    def make_rows(temperatures: list[float], intervals_s: list[float]) -> list[dict]:
        rows, ts = [], START
        for temperature in temperatures:
            rows.append(
                {
                    "ts": ts,
                    "temperature": temperature,
                    "humidity": rng.choice([0, 100, 100.01, None, nan, *range(40, 70)]),
                    "pressure": rng.choice(
                        [870, 1085, 869.9, None, *[1000.1, 1000.2] * 15]
                    ),
                    "wind_speed": rng.choice([0, -0.1, nan, *range(1, 30)]),
                    "wind_direction": rng.randrange(360),
                    "rain_mm": rng.choice([0, 1e-7, 0.1 + 0.2]),
                    "cloud_cover": rng.choice([None, 50]),
                }
            )
            ts += timedelta(seconds=rng.choice(intervals_s))
        return rows

    def sample_values(count: int) -> list[float]:
        spikes = [0] * 40 + [9, -20, -110]
        return [round(rng.gauss(10, 1) + rng.choice(spikes), 2) for _ in range(count)]

    default_intervals_s = [600] * 12 + [600.000001, 1200, 10_800]
    ground_truth = {
        station: make_rows(sample_values(rng.randint(20, 70)), default_intervals_s)
        for station in NOISY_STATIONS
    }
    return ground_truth | {
        FAST_STATION: make_rows(
            sample_values(400) + [7.7] * 60 + sample_values(200),
            [0.000001, 20, 20, 60, 200],
        ),
        "FLAT": make_rows([0.1] * 40, [600]),
        "ONE": make_rows([5.0], [600]),
        "TWO": make_rows([5.0, 6.015], [600]),
    }


def _make_readings(ground_truth: dict, rng: random.Random) -> list[dict]:
    deliveries = []
    for station, rows in ground_truth.items():
        for row in rows:
            temperatures = [row["temperature"]]
            if rng.random() < 0.1 and station != "FLAT":
                temperatures.append(
                    rng.choice([row["temperature"], 3.5, None, nan, inf, -inf])
                )
            for value in temperatures:
                delay = timedelta(minutes=rng.choice([0] * 12 + [30, 60, 61, 600]))
                delivery = row | {"station_id": station, "temperature": value}
                deliveries.append((row["ts"] + delay, delivery))
    hot_key_row = ground_truth[FAST_STATION][100] | {"station_id": FAST_STATION}
    deliveries += [
        (hot_key_row["ts"], hot_key_row | {"temperature": n % 2}) for n in range(150)
    ]
    deliveries += [
        (START, hot_key_row | null_key)
        for null_key in ({"station_id": None}, {"ts": None})
    ]
    deliveries += [
        (START, hot_key_row | {"station_id": "UNUSABLE", "temperature": None})
    ]
    deliveries += [
        (
            START,
            hot_key_row | {"station_id": "GALE", "wind_speed": inf, "rain_mm": -inf},
        )
    ]
    deliveries.sort(key=lambda delivery: delivery[0])
    rows = [{"reading_id": 3 * n - 500, **row} for n, (_, row) in enumerate(deliveries)]
    return rows + rng.sample(rows, 30)


def _make_stored_history(ground_truth: dict) -> list[dict]:
    rows = [
        row | {"station_id": station}
        for station, series in ground_truth.items()
        for index, row in enumerate(series[: len(series) // 2 + 1])
        if station != "a" and index % 25 != 24
    ]
    rows[3]["temperature"], rows[4]["temperature"], rows[5]["ts"] = None, nan, None
    return rows


def _random_timestamp_text(ts: datetime, rng: random.Random) -> str | None:
    naive = ts.replace(tzinfo=None).isoformat(rng.choice("T "))
    with_offset = ts.astimezone(timezone(timedelta(minutes=-210))).isoformat()
    invalid = rng.choice(
        [None, "", "1970", "1970-01-01", "1970-02-30T00:00:00Z", "now"]
    )
    return rng.choice(
        [naive, f"{naive}Z", f" {naive}+00:00 ", with_offset] * 6 + [invalid]
    )


def _make_fetched_batches(
    ground_truth: dict, rng: random.Random
) -> list[tuple[str, list[dict]]]:
    """Return overlapping slices of each series, with some duplicate timestamps and changed values."""
    batches = []
    for station, rows in ground_truth.items():
        for _ in range(130 if station == FAST_STATION else 3):
            start = rng.randrange(len(rows))
            records = [
                row
                | {
                    "ts": _random_timestamp_text(row["ts"], rng),
                    "temperature": rng.choice([row["temperature"]] * 12 + [None, 21]),
                    "dew_point": rng.choice([None, -2.5]),
                }
                for row in [*rows[start : start + rng.randint(1, 20)], rows[start]]
            ]
            batches.append((station, records))
    rng.shuffle(batches)
    return batches


def _make_api_responses(ground_truth: dict, rng: random.Random) -> list[dict]:
    def to_api_record(record: dict) -> dict:
        non_numeric = rng.choice(["n/a", "12.5", True, [1], {"value": 1}])
        fields = {name: non_numeric if v != v else v for name, v in record.items()}
        return {"timestamp": fields.pop("ts"), "Temperature": 99, **fields}

    responses = []
    for station, records in _make_fetched_batches(ground_truth, rng):
        api_records = [to_api_record(record) for record in records]
        text = json.dumps(
            rng.choice([api_records, {"units": "metric", "records": api_records}])
        )
        body = rng.choice([text] * 8 + [f"\n\t {text} \r\n", text[:-1], f"{text} ]"])
        responses.append((station, rng.choice([200] * 8 + [399, 400, None]), body))
    bodies = [
        None,
        "",
        "[]",
        "7",
        "null",
        '{"records": {}}',
        '{"data": [{}]}',
        "<html>",
    ]
    responses += [("A", 200, body) for body in bodies]
    responses += [
        ("FLAT", 200, '[{"timestamp": "soon"}, {}, null, 4]'),
        ("NEW", 200, "[{}]"),
    ]
    metadata = {"fetched_at": START, "fetch_limit": 500}
    return [
        {
            "fetch_id": 2 * n - 9,
            "station_id": station,
            "http_status": status,
            "body": body,
            **metadata,
        }
        for n, (station, status, body) in enumerate(responses)
    ]


def _make_batch_records(ground_truth: dict, rng: random.Random) -> list[dict]:
    large_batch = [
        row | {"ts": row["ts"].isoformat()}
        for row in ground_truth[FAST_STATION][250:420]
    ]
    batches = [*_make_fetched_batches(ground_truth, rng), (FAST_STATION, large_batch)]
    rows = [
        {
            "batch_id": batch_id,
            "record_no": index,
            "station_id": station,
            "ts_text": record["ts"],
        }
        | {name: record.get(name) for name in BATCH_MEASURES}
        for batch_id, (station, records) in enumerate(batches)
        for index, record in enumerate(records)
    ]
    return rows + rng.sample(rows, 200)


def _make_history_files(ground_truth: dict, rng: random.Random) -> list[dict]:
    def format_field(row: dict, name: str) -> str:
        if name == "remark":
            return rng.choice(["", '"iced, ""badly"""', '","'])
        value = (
            _random_timestamp_text(row["ts"], rng)
            if name == "timestamp"
            else row.get(name, 1.5)
        )
        text = "" if value is None else str(value)
        return rng.choice([text] * 25 + [f'"{text}"', "5F", "inf", "1e1"])

    def to_csv(rows: list[dict]) -> str:
        extra_columns = rng.sample(
            [*MEASURES[1:], "dew_point", "remark", "Temperature"], 6
        )
        header = rng.sample(["timestamp", "temperature", *extra_columns], 8)
        lines = [
            ",".join(format_field(row, name) for name in header)
            for row in [*rows, *rows[:2]]
        ]
        lines.insert(1, "")
        line_ending = rng.choice(["\n", "\r\n"])
        return line_ending.join([",".join(header), *lines, "3"]) + rng.choice(
            ["", line_ending]
        )

    csv_texts = {
        (station, store): to_csv(rows[rng.randrange(2) :])
        for station, rows in ground_truth.items()
        for store in ("local", "s3")
    }
    csv_texts |= {("ONE", "local"): "", ("ONE", "s3"): "timestamp,temperature\n"}
    for missing_key in (("a", "local"), ("A ", "s3"), ("", "local"), ("null", "local")):
        del csv_texts[missing_key]
    return [
        {
            "file_path": f"{store}/{station}",
            "station_id": station,
            "store": store,
            "csv_text": text,
        }
        for (station, store), text in csv_texts.items()
    ]


def _make_station_settings() -> list[dict]:
    columns = (
        "station_id",
        "data_source",
        "s3_bucket",
        "s3_prefix",
        "fetch_limit",
        "profile_id",
    )
    rows = [
        ("A", "s3", "bucket-1", None, None, 1),
        ("a", None, None, None, 10, 2),
        ("A ", "s3", "bucket-1", "x/y", None, 99),
        ("", "local", "007", "", None, None),
        ('say "x", y', "S3", "bucket-2", None, None, 2),
        ("Łeba ❄", "local", "bucket-2", "żółty katalog", None, 3),
        ("p/q=r%20+*", "s3", "bucket-2", None, None, 1),
        ("null", "local", "", None, None, None),
        (FAST_STATION, "local", "bucket-1", None, None, 3),
        ("FLAT", "s3", "", None, None, 1),
        ("ONE", "local", None, None, None, 1),
        ("SILENT", "local", "bucket-1", None, None, 1),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _make_spike_plan(ground_truth: dict, rng: random.Random) -> list[dict]:
    spikes = [
        {
            "station_id": station,
            "ts": row["ts"],
            "delta": rng.choice([-1, 1]) * rng.uniform(4, 8),
        }
        for station, rows in ground_truth.items()
        for row in rows
        if station == "ONE" or rng.random() < 0.05
    ]
    return [*spikes, {"station_id": "SILENT", "ts": START, "delta": 4.0}]


def _make_detector_profiles() -> list[dict]:
    columns = (
        "profile_id",
        "profile_name",
        "roll_window",
        "roll_k",
        "global_k",
        "jump_quantile",
    )
    rows = [
        (1, "tiny", 3, 1.1, 1.0, 0.5),
        (2, "odd", 7, 2.0, 2.0, 1.0),
        (3, "long", 50, 2.5, 3.0, 0.9),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _make_events(rng: random.Random) -> list[dict]:
    def make_event() -> dict:
        ts = datetime(2024, 3, 10, 1) + timedelta(seconds=30 * rng.randrange(400))
        return {
            "event_id": rng.randrange(5),
            "ts": rng.choice([ts] * 30 + [None]),
            "event_type": rng.choice(["click"] * 8 + ["Click", "view", None]),
            "value": rng.choice(
                [round(rng.expovariate(0.02), 2)] * 30 + [None, nan, inf]
            ),
        }

    return [make_event() for _ in range(600)]
