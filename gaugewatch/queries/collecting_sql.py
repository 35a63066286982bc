"""DuckDB reference SQL for the queries in :mod:`gaugewatch.queries.collecting`."""

from gaugewatch.queries.shared_sql import (
    CSV_LINES,
    LATEST_RECORDS,
    MEASURE_LIST,
    RECORDS,
    RESPONSES,
    STORED_READINGS,
    first_copies,
)

FETCH_OUTCOMES = f"""
SELECT fetch_id, station_id,
    CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
        WHEN document IS NULL THEN 'malformed' WHEN n_records = 0 THEN 'empty' ELSE 'ok'
    END AS outcome,
    n_records
FROM {RESPONSES}"""

RESPONSE_RECORDS = f"SELECT * EXCLUDE (ts) FROM {RECORDS}"

FETCH_STATION_BATCHES = f"""
SELECT station_id, record_no, coalesce(fetch_limit, 500) AS sent_limit, ts_text, {MEASURE_LIST}
FROM station_settings JOIN {LATEST_RECORDS} USING (station_id)"""

_COLLECTED = first_copies(
    f"(FROM {STORED_READINGS} UNION ALL BY NAME FROM {RECORDS})",
    "fetch_id NULLS FIRST, record_no",
)

COLLECT_HISTORY = f"SELECT station_id, ts, {MEASURE_LIST} FROM {_COLLECTED}"

COLLECT_HISTORY_OVERWRITE = f"""
WITH latest AS (
    SELECT station_id, max(fetch_id) AS fetch_id FROM {RESPONSES} WHERE n_records > 0 GROUP BY ALL
), sent AS (FROM {RECORDS} SEMI JOIN latest USING (fetch_id))
SELECT station_id, ts, {MEASURE_LIST} FROM {first_copies("sent", "record_no")}
UNION ALL
SELECT station_id, ts, {MEASURE_LIST} FROM {STORED_READINGS} ANTI JOIN latest USING (station_id)"""

COLLECT_INTO_CSV = f"""
WITH copies AS (FROM {CSV_LINES} WHERE store = 'local' UNION ALL BY NAME FROM {RECORDS})
SELECT station_id, ts, {MEASURE_LIST}, dew_point
FROM {first_copies("copies", "line_no NULLS LAST, fetch_id, record_no")}"""

COLLECTOR_RUN_LOG = f"""
WITH fetched AS (
    SELECT fetch_id, count(DISTINCT ts) FILTER (isfinite(temperature)) AS n_fetched
    FROM {RECORDS} GROUP BY ALL
)
SELECT call.fetch_id, call.station_id, n_fetched,
    count(*) FILTER (held.fetch_id = call.fetch_id) AS n_new, count(ts) AS n_stored,
    min(ts) AS first_ts, max(ts) AS last_ts, epoch_us(max(ts)) - epoch_us(min(ts)) AS span_us
FROM api_responses AS call JOIN fetched USING (fetch_id)
LEFT JOIN {_COLLECTED} AS held
    ON held.station_id = call.station_id AND coalesce(held.fetch_id <= call.fetch_id, true)
GROUP BY call.fetch_id, call.station_id, n_fetched"""

COLLECT_MIRROR_AND_LOAD = f"""
WITH chosen AS (
    SELECT station_id, if(data_source = 's3', 's3', 'local') AS source,
        if(station_id IN (SELECT station_id FROM {RESPONSES} WHERE n_records > 0), 'local', source)
            AS store
    FROM station_settings WHERE source = 'local' OR s3_bucket <> ''
), copies AS (
    FROM {CSV_LINES} JOIN chosen USING (station_id, store)
    UNION ALL BY NAME FROM {RECORDS} JOIN chosen USING (station_id)
)
SELECT station_id, ts, source, {MEASURE_LIST}, dew_point, remark
FROM {first_copies("copies", "line_no NULLS LAST, fetch_id, record_no")}"""

COLLECT_LIVE_RUN = f"""
WITH known AS (
    SELECT station_id FROM station_settings UNION SELECT station_id FROM api_responses
    UNION SELECT station_id FROM stored_history
), answers AS (
    SELECT station_id, arg_max(outcome, fetch_id) AS answer FROM ({FETCH_OUTCOMES}) GROUP BY ALL
), held AS (
    SELECT station_id, ts, sent.temperature AS sent, stored.temperature AS stored
    FROM {first_copies(LATEST_RECORDS, "record_no")} AS sent
    FULL JOIN {STORED_READINGS} AS stored USING (station_id, ts)
)
SELECT station_id, coalesce(fetch_limit, 500) AS sent_limit,
    coalesce(answer, 'no_answer') AS outcome, count(sent) AS n_fetched,
    count(ts) - count(stored) AS n_new, count(ts) AS n_stored,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM known LEFT JOIN station_settings USING (station_id) LEFT JOIN answers USING (station_id)
LEFT JOIN held USING (station_id) GROUP BY ALL"""

COMPACT_HISTORY = f"""
WITH runs AS (
    SELECT fetch_id, make_timestamp(epoch_us(fetched_at))::DATE AS run_day FROM api_responses
), copies AS (FROM {STORED_READINGS} UNION ALL BY NAME FROM {RECORDS} JOIN runs USING (fetch_id))
SELECT station_id, ts, {MEASURE_LIST}, run_day
FROM {first_copies("copies", "run_day NULLS FIRST, fetch_id, record_no")}"""
