"""DuckDB reference SQL for the queries in :mod:`gaugewatch.queries.quality`."""

from gaugewatch.queries.shared_sql import (
    BATCH_RECORDS,
    IS_VALID,
    CLEAN_READINGS,
    READINGS_WITH_LATENESS,
    NAN_TO_NULL,
    format_select_list,
    first_copies,
)
from gaugewatch.schemas import BATCH_MEASURES

PARSE_TIMESTAMPS = (
    f"SELECT batch_id, record_no, ts, epoch_us(ts) AS epoch_us FROM {BATCH_RECORDS}"
)

CLEAN_BATCHES = f"""
SELECT batch_id, station_id, ts, record_no,
    row_number() OVER (PARTITION BY batch_id, station_id ORDER BY ts) - 1 AS pos,
    {format_select_list(NAN_TO_NULL, BATCH_MEASURES)}
FROM {first_copies(BATCH_RECORDS, "record_no", keys="batch_id, station_id")}"""

SILVER_READINGS = f"""
SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS pos,
    reading_id, {format_select_list(NAN_TO_NULL)}
FROM {CLEAN_READINGS}"""

CLEANING_AUDIT = """
WITH ranked AS (
    SELECT *, row_number() OVER copies AS copy_no, first(temperature) OVER copies AS kept
    FROM readings
    WINDOW copies AS (PARTITION BY station_id, ts, isfinite(temperature) ORDER BY reading_id)
), classified AS (
    SELECT station_id,
        CASE WHEN station_id IS NULL THEN 'no_station' WHEN ts IS NULL THEN 'no_time'
            WHEN isfinite(temperature) IS NOT TRUE THEN 'no_temperature'
            WHEN copy_no = 1 THEN 'kept' WHEN temperature = kept THEN 'same' ELSE 'other'
        END AS fate
    FROM ranked
)
SELECT station_id, count(*) AS n_raw,
    count(*) FILTER (fate = 'no_station') AS n_no_station,
    count(*) FILTER (fate = 'no_time') AS n_no_time,
    count(*) FILTER (fate = 'no_temperature') AS n_no_temperature,
    count(*) FILTER (fate = 'kept') AS n_kept,
    count(*) FILTER (fate = 'same') AS n_same_copy,
    count(*) FILTER (fate = 'other') AS n_other_copy
FROM classified GROUP BY station_id"""

RANGE_VALIDATION = f"""
SELECT station_id, ts, temperature BETWEEN -50 AND 60 AS temperature_ok,
    coalesce(humidity BETWEEN 0 AND 100, false) AS humidity_ok,
    coalesce(pressure BETWEEN 870 AND 1085, false) AS pressure_ok,
    coalesce(wind_speed >= 0 AND NOT isnan(wind_speed), false) AS wind_speed_ok,
    {IS_VALID} AS is_valid
FROM {CLEAN_READINGS}"""

STATION_COVERAGE = f"""
SELECT station_id, count(*) AS n_rows, count(*) FILTER (NOT {IS_VALID}) AS n_invalid,
    min(ts) AS first_ts, max(ts) AS last_ts, epoch_us(max(ts)) - epoch_us(min(ts)) AS span_us
FROM {CLEAN_READINGS} GROUP BY station_id"""

CADENCE_GAPS = f"""
SELECT station_id, gap_start, ts AS gap_end, epoch_us(ts) - epoch_us(gap_start) AS gap_us,
    ceil(gap_us / 600e6)::BIGINT - 1 AS n_missed
FROM (SELECT *, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_start FROM {CLEAN_READINGS})
WHERE gap_us > 600e6"""

STUCK_SENSOR_RUNS = f"""
SELECT station_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows, temperature
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts)
        - row_number() OVER (PARTITION BY station_id, temperature ORDER BY ts) AS run
    FROM {CLEAN_READINGS})
GROUP BY station_id, temperature, run HAVING n_rows >= 6"""

LATE_ARRIVAL_PROFILE = f"""
SELECT station_id, count(*) AS n_rows, count(*) FILTER (late_us > 0) AS n_late,
    count(*) FILTER (late_us > 3600e6) AS n_over_hour, max(late_us) AS max_late_us
FROM {READINGS_WITH_LATENESS} GROUP BY station_id"""
