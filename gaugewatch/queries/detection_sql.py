"""DuckDB reference SQL for the queries in :mod:`gaugewatch.queries.detection`."""

from gaugewatch.queries.shared_sql import (
    FLAG_LIST,
    GLOBAL_Z,
    CLEAN_READINGS,
    SCORED_READINGS,
    VOTE_COUNT,
    first_copies,
    round_hundredths_sql,
    rolling_stats_sql,
    station_stats_sql,
    rule_votes_sql,
    zscore_sql,
)

_READING_COLUMNS = "station_id, ts, temperature"


def _zscore_over(window: str) -> str:
    return zscore_sql(
        "temperature",
        f"avg(temperature) OVER {window}",
        f"stddev(temperature) OVER {window}",
    )


GLOBAL_ZSCORE = f"SELECT {_READING_COLUMNS}, {GLOBAL_Z} AS global_z, globalz_anom FROM {SCORED_READINGS}"

ROLLING_ZSCORE = f"SELECT {_READING_COLUMNS}, roll_mean, roll_std, roll_z, rollz_anom FROM {SCORED_READINGS}"

IQR_OUTLIERS = f"SELECT {_READING_COLUMNS}, fence_low, fence_high FROM {SCORED_READINGS} WHERE iqr_anom"

JUMP_OUTLIERS = (
    f"SELECT {_READING_COLUMNS}, rate, jump_threshold, jump_anom FROM {SCORED_READINGS}"
)

STATION_THRESHOLDS = (
    f"SELECT * FROM {station_stats_sql(rolling_stats_sql(CLEAN_READINGS))}"
)

RULE_VOTES = f"SELECT {_READING_COLUMNS}, {FLAG_LIST}, votes, votes > 0 AS anomaly_any, tier FROM {SCORED_READINGS}"

TUNED_RULE_VOTES = f"""
WITH tuned AS (
    SELECT {_READING_COLUMNS}, rate, iqr_anom, {GLOBAL_Z} AS global_z,
        coalesce(roll_window, 18) AS size, coalesce(roll_k, 3) AS recent_k,
        coalesce(global_k, 3) AS overall_k, coalesce(jump_quantile, 0.99) AS level
    FROM {SCORED_READINGS}
    LEFT JOIN station_settings USING (station_id) LEFT JOIN detector_profiles USING (profile_id)
), steps AS (
    SELECT station_id, list(abs(rate) ORDER BY abs(rate)) AS sizes,
        (count(*) - 1) * any_value(level) AS place
    FROM tuned WHERE rate IS NOT NULL GROUP BY station_id
), limits AS (
    SELECT station_id, sizes[floor(place)::BIGINT + 1] AS below,
        sizes[ceil(place)::BIGINT + 1] AS above,
        {round_hundredths_sql("below + (above - below) * (place - floor(place))")} AS jump_threshold
    FROM steps
), flagged AS (
    SELECT {_READING_COLUMNS}, coalesce(abs(global_z) > overall_k, false) AS globalz_anom,
        count(*) OVER recent >= greatest(3, size // 2)
            AND coalesce(abs({_zscore_over("recent")}) > recent_k + 1e-9, false) AS rollz_anom,
        iqr_anom, coalesce(abs(rate) > jump_threshold, false) AS jump_anom
    FROM tuned LEFT JOIN limits USING (station_id)
    WINDOW recent AS (PARTITION BY station_id ORDER BY ts ROWS (size - 1) PRECEDING)
)
SELECT *, {VOTE_COUNT} AS votes FROM flagged WHERE votes > 0"""

ROLLING_ZSCORE_THREE_HOURS = f"""
SELECT {_READING_COLUMNS}, n_window,
    CASE WHEN n_window >= 9 THEN {zscore_sql("temperature", "mean", "deviation")} END AS roll_z,
    coalesce(abs(roll_z) > 3, false) AS rollz_anom
FROM (
    SELECT *, count(*) OVER recent AS n_window, avg(temperature) OVER recent AS mean,
        stddev_samp(temperature) OVER recent AS deviation
    FROM {CLEAN_READINGS}
    WINDOW recent AS (PARTITION BY station_id ORDER BY epoch_us(ts) RANGE 10799999999 PRECEDING))"""

DAILY_PATTERN_OUTLIERS = f"""
SELECT {_READING_COLUMNS}, hour_of_day, n_peers, expected,
    {zscore_sql("temperature", "expected", "deviation")} AS pattern_z
FROM (
    SELECT *, count(*) OVER peers AS n_peers, avg(temperature) OVER peers AS expected,
        stddev_samp(temperature) OVER peers AS deviation
    FROM (SELECT *, hour(make_timestamp(epoch_us(ts)))::INTEGER AS hour_of_day FROM {CLEAN_READINGS})
    WINDOW peers AS (PARTITION BY station_id, hour_of_day))
WHERE n_peers >= 9 AND abs(pattern_z) > 3"""

ALL_MEASURES_ROLLING_OUTLIERS = f"""
WITH unpivoted AS (
    UNPIVOT {CLEAN_READINGS} ON temperature, humidity, pressure, wind_speed INTO NAME measure VALUE amount
), series AS (
    SELECT station_id, measure, ts, amount AS temperature FROM unpivoted WHERE isfinite(amount)
)
SELECT station_id, measure, ts, temperature AS value, roll_z
FROM {rolling_stats_sql("series", keys="station_id, measure")} WHERE abs(roll_z) > 3"""

EVENT_SERIES_VOTES = f"""
WITH series AS (SELECT event_id, event_type AS station_id, ts, value AS temperature FROM events)
SELECT station_id AS event_type, ts, temperature AS value, {FLAG_LIST}, votes
FROM {rule_votes_sql(first_copies("series", "event_id, temperature"))} WHERE votes > 0"""

ITERATED_GLOBAL_ZSCORE = f"""
WITH RECURSIVE passes AS (
    SELECT {_READING_COLUMNS}, 0 AS round_no, NULL::DOUBLE AS z, true AS removed_any FROM {CLEAN_READINGS}
    UNION ALL
    SELECT *, bool_or(abs(z) > 3) OVER (PARTITION BY station_id) FROM (
        SELECT {_READING_COLUMNS}, round_no + 1,
            {_zscore_over("rest")} AS z
        FROM passes WHERE removed_any AND coalesce(abs(passes.z) <= 3, true)
        WINDOW rest AS (PARTITION BY station_id))
)
SELECT {_READING_COLUMNS}, round_no, z FROM passes WHERE abs(z) > 3"""
