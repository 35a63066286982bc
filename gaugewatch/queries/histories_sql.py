"""DuckDB reference SQL for the queries in :mod:`gaugewatch.queries.histories`."""

from gaugewatch.queries.shared_sql import (
    BATCH_RECORDS,
    CSV_LINES,
    CLEAN_READINGS,
    LATEST_RECORDS,
    MEASURE_LIST,
    MERGED_READINGS,
    STORED_READINGS,
    NAN_TO_NULL,
    format_select_list,
    first_copies,
    hours,
    rolling_stats_sql,
    rule_votes_sql,
)
from gaugewatch.schemas import ALL_MEASURES

READ_HISTORY_CSV = (
    f"SELECT file_path, line_no, station_id, ts, {MEASURE_LIST} FROM {CSV_LINES}"
)

LOAD_WITH_FALLBACK = f"""
WITH chosen AS (
    SELECT station_id,
        CASE WHEN data_source = 's3' THEN CASE WHEN s3_bucket <> '' THEN 's3' END
            WHEN station_id IN (SELECT station_id FROM history_files WHERE store = 'local')
            THEN 'local' ELSE 'api'
        END AS source
    FROM station_settings
), offered AS (
    SELECT *, store AS source FROM {CSV_LINES}
    UNION ALL BY NAME
    SELECT *, 'api' AS source, record_no AS line_no FROM {LATEST_RECORDS}
), loaded AS (FROM offered JOIN chosen USING (station_id, source))
SELECT station_id, ts, source, {MEASURE_LIST} FROM {first_copies("loaded", "line_no")}"""

EXPORT_HISTORY_CSV = (
    f"SELECT station_id, ts, {format_select_list(NAN_TO_NULL)} FROM {CLEAN_READINGS}"
)

MIRROR_HISTORY = f"""
SELECT s3_bucket || '/' || coalesce(s3_prefix, 'bronze/weather') AS target,
    station_id, ts, {format_select_list(NAN_TO_NULL)}
FROM stored_history JOIN station_settings USING (station_id) WHERE s3_bucket <> ''"""

MIRROR_DRIFT = f"""
WITH clean AS {first_copies(CSV_LINES, "line_no", keys="file_path")},
paired AS (
    SELECT station_id, here.temperature AS here, there.temperature AS there
    FROM (FROM clean WHERE store = 'local') AS here
    FULL JOIN (FROM clean WHERE store = 's3') AS there USING (station_id, ts)
), files AS (
    SELECT station_id, bool_or(store = 'local') AS has_local, bool_or(store = 's3') AS has_s3
    FROM history_files GROUP BY ALL
)
SELECT station_id,
    CASE WHEN has_local THEN count(here) END AS n_local,
    CASE WHEN has_s3 THEN count(there) END AS n_s3,
    count(here) FILTER (there IS NULL) AS n_only_local,
    count(there) FILTER (here IS NULL) AS n_only_s3,
    count(*) FILTER (here <> there) AS n_changed,
    has_local AND has_s3 AND n_only_local + n_only_s3 + n_changed = 0 AS in_sync
FROM files LEFT JOIN paired USING (station_id) GROUP BY station_id, has_local, has_s3"""

MERGE_BATCHES = f"SELECT station_id, ts, {format_select_list(NAN_TO_NULL, ALL_MEASURES)}, batch_id FROM {MERGED_READINGS}"

MERGE_CONFLICTS = f"""
SELECT sent.batch_id, sent.record_no, station_id, ts, sent.temperature AS sent_temperature,
    kept.temperature AS kept_temperature, kept.batch_id AS kept_batch_id
FROM {BATCH_RECORDS} AS sent JOIN {MERGED_READINGS} AS kept USING (station_id, ts)
WHERE isfinite(sent.temperature) AND sent.temperature <> kept.temperature"""

REFRESH_HOURLY_MEANS = f"""
SELECT station_id, ts AS hour_start, n_readings, temperature AS mean_temperature, n_added
FROM {hours(MERGED_READINGS, also="count(batch_id) AS n_added")}"""

REFRESH_ROLLING_SCORES = f"""
SELECT station_id, ts, temperature, batch_id IS NOT NULL AS inserted, roll_z,
    coalesce(abs(roll_z) > 3, false) AS rollz_anom
FROM {rolling_stats_sql(MERGED_READINGS)}
QUALIFY count(batch_id) OVER (PARTITION BY station_id ORDER BY ts ROWS 17 PRECEDING) > 0"""

REPORT_CHANGES_AFTER_MERGE = f"""
SELECT station_id, ts, later.temperature, earlier.votes AS votes_before, later.votes AS votes_after
FROM {rule_votes_sql(MERGED_READINGS)} AS later LEFT JOIN {rule_votes_sql(STORED_READINGS)} AS earlier USING (station_id, ts)
WHERE later.votes <> coalesce(earlier.votes, 0)"""
