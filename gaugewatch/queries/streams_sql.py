"""DuckDB reference SQL for the final results of :mod:`gaugewatch.queries.streams`."""

from gaugewatch.queries.hourly_sql import HOURLY_MEANS
from gaugewatch.queries.shared_sql import (
    GLOBAL_Z,
    IS_VALID,
    CLEAN_READINGS,
    MEASURE_LIST,
    OUTSIDE_FENCES,
    RECORDS,
    STORED_READINGS,
    READINGS_WITH_LATENESS,
    first_copies,
    hours,
    rolling_stats_sql,
    station_stats_sql,
    zscore_sql,
)

ON_TIME_READINGS = f"(FROM {READINGS_WITH_LATENESS} WHERE late_us <= 3600e6)"

STREAM_COLLECT_HISTORY = f"""
SELECT station_id, ts, fetch_id, {MEASURE_LIST}
FROM {first_copies(RECORDS, "fetch_id, record_no")}"""

STREAM_HOURLY_MEANS = HOURLY_MEANS

STREAM_STATION_COVERAGE = f"""
SELECT station_id, count(*) AS n_rows, count(*) FILTER (NOT {IS_VALID}) AS n_invalid,
    min(ts) AS first_ts, max(ts) AS last_ts, arg_max(temperature, ts) AS last_temperature
FROM {CLEAN_READINGS} GROUP BY station_id"""

STREAM_BASELINE_ALERTS = f"""
SELECT station_id, ts, temperature, {GLOBAL_Z} AS global_z,
    coalesce(abs(global_z) > 3, false) AS globalz_anom, {OUTSIDE_FENCES} AS iqr_anom
FROM {CLEAN_READINGS} JOIN {station_stats_sql(rolling_stats_sql(STORED_READINGS))} USING (station_id)
WHERE globalz_anom OR iqr_anom"""

STREAM_ROLLING_ZSCORE = f"""
SELECT station_id, ts, temperature, roll_z, coalesce(abs(roll_z) > 3, false) AS rollz_anom
FROM {rolling_stats_sql(ON_TIME_READINGS)}"""

STREAM_HOURLY_ZSCORE = f"""
SELECT station_id, ts AS hour_start, temperature AS mean_temperature, roll_z AS z,
    coalesce(abs(z) > 1.8, false) AS sensitive_anom
FROM {rolling_stats_sql(hours(ON_TIME_READINGS), window=6)}"""

# Covers only the monitoring stream columns that do not depend on Isolation Forest sampling.
RULES_ON_ARRIVAL = f"""
WITH copies AS (FROM {STORED_READINGS} UNION ALL BY NAME FROM {RECORDS}),
series AS MATERIALIZED {first_copies("copies", "fetch_id NULLS FIRST, record_no")},
windows AS (
    SELECT added.station_id, added.ts, added.fetch_id, added.temperature,
        max_by(seen.temperature, seen.ts, 18) AS recent
    FROM series AS added JOIN series AS seen
        ON seen.station_id = added.station_id AND seen.ts <= added.ts
        AND coalesce(seen.fetch_id, added.fetch_id) <= added.fetch_id
    GROUP BY ALL
)
SELECT station_id, ts, fetch_id, temperature, temperature - recent[2] AS rate,
    if(len(recent) >= 9, {zscore_sql("temperature", "list_avg(recent)", "list_stddev_samp(recent)")}, NULL)
        AS roll_z,
    coalesce(abs({GLOBAL_Z}) > 3, false) AS globalz_anom,
    coalesce(abs(roll_z) > 3, false) AS rollz_anom,
    coalesce({OUTSIDE_FENCES}, false) AS iqr_anom,
    coalesce(abs(rate) > jump_threshold, false) AS jump_anom
FROM windows LEFT JOIN (FROM {station_stats_sql(rolling_stats_sql(STORED_READINGS))} WHERE n_rows >= 2) USING (station_id)"""
