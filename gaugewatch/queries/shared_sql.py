"""Shared fragments for the DuckDB reference SQL.

The reference statements define each query's expected output and favour clarity over scalability.
They expect each input table to be registered as a view with the same name.
"""

from collections.abc import Sequence

from gaugewatch.schemas import ALL_MEASURES, MEASURES


def format_select_list(template: str, columns: Sequence[str] = MEASURES) -> str:
    """Build a select list, substituting each column for ``@`` and aliasing it to its own name."""
    return ", ".join(
        f"{template.replace('@', column)} AS {column}" for column in columns
    )


def parse_timestamp_sql(text_expr: str) -> str:
    """Build an expression that parses an ISO 8601 string to a timestamp, or null if malformed."""
    naive_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""try_cast(CASE
        WHEN regexp_full_match(trim({text_expr}), '{naive_pattern}') THEN trim({text_expr}) || 'Z'
        WHEN regexp_full_match(trim({text_expr}), '{naive_pattern}(Z|[+-]\d\d:\d\d)') THEN trim({text_expr})
    END AS TIMESTAMPTZ)"""


def time_bucket_sql(minutes: int | str) -> str:
    """Build an expression that floors ``ts`` to the start of its ``minutes``-wide UTC bucket."""
    width_us = f"({minutes} * 60000000::BIGINT)"
    return f"make_timestamptz(epoch_us(ts) - (epoch_us(ts) % {width_us} + {width_us}) % {width_us})"


def round_hundredths_sql(value: str) -> str:
    """Build an expression that rounds half to even, first to eight decimal places, then to two."""
    return f"round_even(round_even(({value}) * 1e8, 0) / 1e6, 0) / 100"


def zscore_sql(value: str, mean: str, stddev: str) -> str:
    """Build a z-score expression that is null when the standard deviation is near zero."""
    return f"CASE WHEN {stddev} >= 1e-9 THEN ({value} - {mean}) / {stddev} END"


def rolling_stats_sql(source: str, window: int = 18, keys: str = "station_id") -> str:
    """Build a subquery that adds ``rate``, ``roll_mean``, ``roll_std`` and ``roll_z``."""
    has_min_periods = f"count(*) OVER recent >= {max(3, window // 2)}"
    return f"""(
    SELECT *, {zscore_sql("temperature", "roll_mean", "roll_std")} AS roll_z
    FROM (
        SELECT *,
            temperature - lag(temperature) OVER (PARTITION BY {keys} ORDER BY ts) AS rate,
            CASE WHEN {has_min_periods} THEN avg(temperature) OVER recent END AS roll_mean,
            CASE WHEN {has_min_periods} THEN stddev_samp(temperature) OVER recent END AS roll_std
        FROM {source}
        WINDOW recent AS (PARTITION BY {keys} ORDER BY ts ROWS {window - 1} PRECEDING)
    ))"""


def station_stats_sql(rolling_source: str) -> str:
    """Build a subquery for each station's moments, quartiles, IQR fences and jump threshold."""
    return f"""(
    SELECT station_id, count(*) AS n_rows,
        avg(temperature) AS mean_temperature, stddev_samp(temperature) AS std_temperature,
        quantile_cont(temperature, 0.25) AS q1, quantile_cont(temperature, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
        {round_hundredths_sql("quantile_cont(abs(rate), 0.99)")} AS jump_threshold
    FROM {rolling_source} GROUP BY station_id)"""


GLOBAL_Z = zscore_sql("temperature", "mean_temperature", "std_temperature")
OUTSIDE_FENCES = "(temperature < fence_low - 1e-9 OR temperature > fence_high + 1e-9)"
FLAG_LIST = "globalz_anom, rollz_anom, iqr_anom, jump_anom"
VOTE_COUNT = (
    "globalz_anom::BIGINT + rollz_anom::BIGINT + iqr_anom::BIGINT + jump_anom::BIGINT"
)


def rule_votes_sql(source: str, jump_margin: float = 0) -> str:
    """Build a subquery that adds the four rules' scores and flags, ``votes`` and ``tier``."""
    return f"""(
    WITH steps AS {rolling_stats_sql(source)}
    SELECT *,
        coalesce(abs({GLOBAL_Z}) > 3, false) AS globalz_anom,
        coalesce(abs(roll_z) > 3, false) AS rollz_anom,
        {OUTSIDE_FENCES} AS iqr_anom,
        coalesce(abs(rate) > jump_threshold + {jump_margin}, false) AS jump_anom,
        {VOTE_COUNT} AS votes,
        CASE votes WHEN 0 THEN 'normal' WHEN 1 THEN 'candidate' ELSE 'high' END AS tier
    FROM steps JOIN {station_stats_sql("steps")} USING (station_id))"""


def hours(source: str, also: str = "") -> str:
    """Build a subquery for hourly means as ``ts``, ``temperature`` and ``n_readings``."""
    return f"""(
    SELECT * RENAME (hour_start AS ts) FROM (
        SELECT station_id, {time_bucket_sql(60)} AS hour_start, count(*) AS n_readings,
            avg(temperature) AS temperature, {also}
        FROM {source} GROUP BY ALL
    ))"""


def first_copies(source: str, order_by: str, keys: str = "station_id") -> str:
    """Build a subquery that drops incomplete rows and keeps the first per key and timestamp."""
    return f"""(
    SELECT * FROM {source}
    WHERE station_id IS NOT NULL AND ts IS NOT NULL AND isfinite(temperature)
    QUALIFY row_number() OVER (PARTITION BY {keys}, ts ORDER BY {order_by}) = 1)"""


NAN_TO_NULL = "CASE WHEN NOT isnan(@) THEN @ END"
MEASURE_LIST = ", ".join(MEASURES)
UTC_DAY = "make_timestamp(epoch_us(ts))::DATE"
IS_VALID = """coalesce(
    temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100
    AND pressure BETWEEN 870 AND 1085 AND wind_speed >= 0 AND NOT isnan(wind_speed), false)"""

CLEAN_READINGS = first_copies("readings", "reading_id")
SCORED_READINGS = rule_votes_sql(CLEAN_READINGS)
STORED_READINGS = f"""(
    SELECT station_id, ts, {format_select_list(NAN_TO_NULL)} FROM stored_history
    WHERE ts IS NOT NULL AND isfinite(temperature))"""
READINGS_WITH_LATENESS = f"""(
    SELECT *, max(epoch_us(ts)) OVER (PARTITION BY station_id ORDER BY reading_id)
        - epoch_us(ts) AS late_us
    FROM {CLEAN_READINGS})"""

BATCH_RECORDS = (
    f"(SELECT DISTINCT *, {parse_timestamp_sql('ts_text')} AS ts FROM batch_records)"
)
MERGED_READINGS = first_copies(
    f"(FROM {STORED_READINGS} UNION ALL BY NAME FROM {BATCH_RECORDS})",
    "batch_id NULLS FIRST, record_no",
)

_JSON_NUMBER = """CASE WHEN json_type(record, '$.@') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    THEN (record ->> '$.@')::DOUBLE END"""
RESPONSES = """(
    SELECT *, coalesce(len(records), 0) AS n_records FROM (
        SELECT fetch_id, station_id, http_status,
            CASE WHEN json_valid(body) THEN body END AS document,
            CASE WHEN http_status < 400 THEN
                CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]')
                ELSE json_extract(document, '$.records[*]') END
            END AS records
        FROM api_responses))"""
RECORDS = f"""(
    SELECT fetch_id, record_no, station_id, record ->> '$.timestamp' AS ts_text,
        {format_select_list(_JSON_NUMBER, ALL_MEASURES)}, {parse_timestamp_sql("ts_text")} AS ts
    FROM (
        SELECT fetch_id, station_id, unnest(records) AS record,
            (generate_subscripts(records, 1) - 1)::INTEGER AS record_no
        FROM {RESPONSES}))"""
LATEST_RECORDS = f"""(
    FROM {RECORDS}
    WHERE fetch_id IN (SELECT max(fetch_id) FROM api_responses GROUP BY station_id))"""


def _split_csv_line(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell))"""


_CSV_NUMBER = "try_cast(cells[list_position(names, '@')] AS DOUBLE)"
CSV_LINES = rf"""(
    SELECT file_path, line_no, station_id, store,
        {parse_timestamp_sql("cells[list_position(names, 'timestamp')]")} AS ts,
        {format_select_list(f"CASE WHEN isfinite({_CSV_NUMBER}) THEN {_CSV_NUMBER} END", ALL_MEASURES)},
        nullif(cells[list_position(names, 'remark')], '') AS remark
    FROM (
        SELECT *, {_split_csv_line("line")} AS cells FROM (
            SELECT file_path, station_id, store, names,
                unnest(body) AS line, generate_subscripts(body, 1) - 1 AS line_no
            FROM (
                SELECT *, {_split_csv_line("lines[1]")} AS names,
                    list_filter(lines[2:], lambda line: line <> '') AS body
                FROM (
                    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines
                    FROM history_files)))))"""
