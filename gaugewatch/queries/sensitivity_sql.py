"""DuckDB reference SQL for the queries in :mod:`gaugewatch.queries.sensitivity`."""

from gaugewatch.queries.shared_sql import (
    FLAG_LIST,
    CLEAN_READINGS,
    hours,
    rolling_stats_sql,
    rule_votes_sql,
)

_SPIKED_READINGS = f"""(
    SELECT station_id, ts, temperature + coalesce(delta, 0) AS temperature, delta,
        delta IS NOT NULL AS truth
    FROM {CLEAN_READINGS} LEFT JOIN spike_plan USING (station_id, ts))"""
_UNNEST_K = "unnest([2, 2.5, 3, 3.5, 4]::DOUBLE[]) AS k"


def _detection_metrics(flag_expr: str) -> str:
    return f"""count(*) FILTER (truth) AS n_spikes, count(*) FILTER (NOT truth) AS n_clean,
    count(*) FILTER (truth AND {flag_expr}) AS n_hits,
    count(*) FILTER (NOT truth AND {flag_expr}) AS n_false,
    n_hits / nullif(n_spikes, 0) AS recall, n_false / nullif(n_clean, 0) AS fp_rate"""


PLANNED_SPIKE_SWEEP = f"""
SELECT station_id, k, {_detection_metrics("abs(roll_z) > k")}
FROM (SELECT *, {_UNNEST_K} FROM {rolling_stats_sql(_SPIKED_READINGS)}) GROUP BY station_id, k"""

CHOOSE_THRESHOLD = f"""
WITH sweep AS ({PLANNED_SPIKE_SWEEP}),
best AS (
    FROM sweep WHERE fp_rate < 0.005
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY k) = 1
)
SELECT station_id, k, recall, fp_rate
FROM (SELECT DISTINCT station_id FROM sweep WHERE n_clean > 0) LEFT JOIN best USING (station_id)"""

RECALL_BY_SPIKE_SIZE = f"""
SELECT floor(abs(delta))::INTEGER AS size_class, k, count(*) AS n_spikes,
    count(*) FILTER (abs(roll_z) > k) AS n_hits, n_hits / n_spikes AS recall
FROM (SELECT *, {_UNNEST_K} FROM {rolling_stats_sql(_SPIKED_READINGS)}) WHERE truth GROUP BY size_class, k"""

_SCORES_BY_WINDOW = " UNION ALL ".join(
    f"SELECT {window} AS roll_window, truth, roll_z, {_UNNEST_K} FROM {rolling_stats_sql('spiked', window)}"
    for window in (6, 12, 18, 36, 72)
)

WINDOW_THRESHOLD_GRID = f"""
WITH spiked AS {_SPIKED_READINGS}
SELECT roll_window, k, {_detection_metrics("abs(roll_z) > k + 1e-9")}
FROM ({_SCORES_BY_WINDOW}) GROUP BY roll_window, k"""

DETECTOR_RECALL = f"""
WITH verdicts AS (
    UNPIVOT (SELECT truth, {FLAG_LIST}, votes > 0 AS "any", votes > 1 AS high FROM {rule_votes_sql(_SPIKED_READINGS)})
    ON {FLAG_LIST}, "any", high INTO NAME flag VALUE raised
)
SELECT * EXCLUDE (n_spikes, n_clean) FROM (
    SELECT replace(flag, '_anom', '') AS method, {_detection_metrics("raised")}
    FROM verdicts GROUP BY flag)"""

HOURLY_SPIKE_SWEEP = f"""
WITH means AS {hours(_SPIKED_READINGS, also="bool_or(truth) AS truth")}
SELECT * RENAME (n_spikes AS n_spiked) FROM (
    SELECT k, {_detection_metrics("abs(roll_z) > k")}
    FROM (SELECT *, unnest([1.6, 1.8, 2, 3]::DOUBLE[]) AS k FROM {rolling_stats_sql("means", window=6)})
    GROUP BY k)"""
