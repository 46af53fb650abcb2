"""DuckDB reference query for the write-volume model."""

CHANGE_VOLUME_ANOMALIES = """
WITH grid AS (
    SELECT table_name, n, TIMESTAMP '2025-06-02 12:00:00' + to_hours(n) AS hour_start
    FROM (SELECT table_name, unnest(range(336)) AS n FROM (SELECT DISTINCT table_name FROM change_log))
), hours AS (
    SELECT grid.*, count(DISTINCT seq) AS entries
    FROM grid LEFT JOIN change_log e ON e.table_name = grid.table_name AND date_trunc('hour', changed_at) = hour_start
    GROUP BY ALL
), baseline AS (
    SELECT table_name, n % 24 AS slot, avg(entries) AS expected,
           greatest(stddev_pop(entries), sqrt(avg(entries)), 1) AS spread
    FROM hours WHERE n < 168 GROUP BY ALL
)
SELECT table_name, hour_start, entries, expected, (entries - expected) / spread AS score
FROM hours JOIN baseline USING (table_name) WHERE n >= 168 AND n % 24 = slot
"""
