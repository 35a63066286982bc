"""DuckDB reference SQL for the queries in :mod:`gaugewatch.queries.hourly`."""

from gaugewatch.queries.shared_sql import (
    FLAG_LIST,
    CLEAN_READINGS,
    time_bucket_sql,
    hours,
    rolling_stats_sql,
    rule_votes_sql,
)

_HOURLY_AGGREGATES = hours(CLEAN_READINGS)

HOURLY_MEANS = f"""
SELECT station_id, ts AS hour_start, n_readings, temperature AS mean_temperature FROM {_HOURLY_AGGREGATES}"""

HOURLY_ZSCORE = f"""
SELECT station_id, ts AS hour_start, temperature AS mean_temperature, roll_z AS z,
    coalesce(abs(z) > 3, false) AS hourly_anom, coalesce(abs(z) > 1.8, false) AS sensitive_anom
FROM {rolling_stats_sql(_HOURLY_AGGREGATES, window=6)}"""

HOURLY_RULE_VOTES = f"""
SELECT station_id, ts AS hour_start, temperature AS mean_temperature, {FLAG_LIST}, votes
FROM {rule_votes_sql(_HOURLY_AGGREGATES, jump_margin=1e-9)}"""

NOISE_BY_WIDTH = f"""
WITH widths AS (SELECT *, unnest([0, 30, 60, 180, 360, 1440]) AS width_minutes FROM {CLEAN_READINGS}),
means AS (
    SELECT station_id, width_minutes,
        CASE WHEN width_minutes = 0 THEN ts ELSE {time_bucket_sql("width_minutes")} END AS start,
        avg(temperature) AS temperature
    FROM widths GROUP BY ALL
), series AS (SELECT * RENAME (start AS ts) FROM means)
SELECT station_id, width_minutes, count(*) AS n_points, stddev_samp(temperature) AS std,
    median(abs(rate)) AS median_step
FROM {rolling_stats_sql("series", keys="station_id, width_minutes")} GROUP BY ALL"""

RAW_VS_HOURLY_STUDY = f"""
SELECT * FROM (
    SELECT station_id, count(*) AS n_raw, stddev_samp(temperature) AS raw_std,
        median(abs(rate)) AS raw_step
    FROM {rolling_stats_sql(CLEAN_READINGS)} GROUP BY ALL
) JOIN (
    SELECT station_id, count(*) AS n_hours, stddev_samp(temperature) AS hourly_std,
        median(abs(rate)) AS hourly_step, max(abs(roll_z)) AS max_abs_z,
        count(*) FILTER (abs(roll_z) > 3) AS n_hourly_anomalies
    FROM {rolling_stats_sql(_HOURLY_AGGREGATES, window=6)} GROUP BY ALL
) USING (station_id)"""
