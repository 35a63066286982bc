"""DuckDB reference SQL for the queries in :mod:`gaugewatch.queries.reports`."""

from gaugewatch.queries.shared_sql import (
    FLAG_LIST,
    IS_VALID,
    CLEAN_READINGS,
    UTC_DAY,
    SCORED_READINGS,
    rule_votes_sql,
)

RULE_ANOMALY_REPORT = f"""
SELECT station_id, ts, temperature, rate, roll_z, votes, {FLAG_LIST},
    row_number() OVER (ORDER BY votes DESC, station_id, ts) AS report_rank
FROM {SCORED_READINGS} WHERE votes > 0"""

TOP_ANOMALIES = f"""
SELECT station_id,
    (row_number() OVER (PARTITION BY station_id ORDER BY votes DESC, ts))::INTEGER AS place,
    ts, temperature, votes
FROM {SCORED_READINGS} WHERE votes > 0 QUALIFY place <= 10"""

LARGEST_JUMPS = f"""
SELECT station_id,
    (row_number() OVER (PARTITION BY station_id ORDER BY abs(rate) DESC, ts))::INTEGER AS place,
    ts, abs(rate) AS abs_rate
FROM {SCORED_READINGS} WHERE rate IS NOT NULL QUALIFY place <= 5"""

METHOD_COUNTS = f"""
WITH verdicts AS (
    UNPIVOT (SELECT station_id, {FLAG_LIST}, votes > 0 AS "any", votes > 1 AS high FROM {SCORED_READINGS})
    ON {FLAG_LIST}, "any", high INTO NAME method VALUE raised
)
SELECT station_id, method, count(*) FILTER (raised) AS n FROM verdicts GROUP BY ALL"""

CONTROL_BAND = f"""
SELECT station_id, ts, temperature, roll_mean, roll_mean - 3 * roll_std AS band_low,
    roll_mean + 3 * roll_std AS band_high, tier
FROM {SCORED_READINGS}"""

TEMPERATURE_HISTOGRAM = f"""
WITH scored AS {SCORED_READINGS},
ranges AS (
    SELECT station_id, fence_low, fence_high,
        CASE WHEN min(temperature) = max(temperature) THEN 0.5 ELSE 0 END AS padding,
        min(temperature) - padding AS low, max(temperature) + padding AS high
    FROM scored GROUP BY station_id, fence_low, fence_high
), bins AS (
    SELECT *, low + bin * ((high - low) / 30) AS bin_low,
        CASE WHEN bin = 29 THEN high ELSE low + (bin + 1) * ((high - low) / 30) END AS bin_high
    FROM (SELECT *, unnest(range(30))::INTEGER AS bin FROM ranges)
)
SELECT bins.station_id, bin, bin_low, bin_high, count(temperature) AS n,
    bins.fence_low, bins.fence_high
FROM bins LEFT JOIN scored ON scored.station_id = bins.station_id
    AND temperature >= bin_low AND (temperature < bin_high OR bin = 29)
GROUP BY ALL"""

DETECTOR_AGREEMENT = f"""
WITH verdicts AS (UNPIVOT {SCORED_READINGS} ON {FLAG_LIST} INTO NAME method VALUE raised)
SELECT replace(a.method, '_anom', '') AS method_a, replace(b.method, '_anom', '') AS method_b,
    count(*) FILTER (a.raised AND b.raised) AS n_both,
    count(*) FILTER (a.raised AND NOT b.raised) AS n_only_a,
    count(*) FILTER (b.raised AND NOT a.raised) AS n_only_b,
    n_both / nullif(n_both + n_only_a + n_only_b, 0) AS jaccard
FROM verdicts AS a JOIN verdicts AS b USING (station_id, ts)
WHERE a.method < b.method GROUP BY a.method, b.method"""

ANOMALIES_BY_DAY = f"""
SELECT station_id, {UTC_DAY} AS day, count(*) AS n_rows, count(*) FILTER (votes > 0) AS n_any,
    count(*) FILTER (votes > 1) AS n_high, max(abs(rate)) AS max_abs_rate
FROM {SCORED_READINGS} GROUP BY ALL"""

ANOMALY_EPISODES = f"""
SELECT station_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
    max(votes) AS max_votes, first(ts ORDER BY votes DESC, ts) AS peak_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts)
        - row_number() OVER (PARTITION BY station_id, votes > 0 ORDER BY ts) AS run
    FROM {SCORED_READINGS})
WHERE votes > 0 GROUP BY station_id, run"""

RANGE_FILTER_IMPACT = f"""
WITH plausible AS (FROM {CLEAN_READINGS} WHERE {IS_VALID})
SELECT station_id, ts, whole.temperature, whole.votes AS votes_all, filtered.votes AS votes_valid
FROM {SCORED_READINGS} AS whole JOIN {rule_votes_sql("plausible")} AS filtered USING (station_id, ts)
WHERE whole.votes <> filtered.votes"""
