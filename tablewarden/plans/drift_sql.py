"""DuckDB reference queries for the exact and approximate drift reports."""

from tablewarden.plans.common_sql import ENTRIES, HOSPITAL, columns, live, union_all


def _table_diff_sql(table: str) -> str:
    diff_exprs = ", ".join(
        f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
        for name in columns(table)
    )
    return f"""
        SELECT '{table}' AS table_name, coalesce(a.id, b.id) AS row_id,
               CASE WHEN a.id IS NULL THEN 'INSERT' WHEN b.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
               CASE WHEN a.id = b.id THEN concat_ws(',', {diff_exprs}) END AS changed_columns
        FROM (SELECT DISTINCT * FROM {table}) a FULL JOIN {live(table)} b ON a.id = b.id
        WHERE concat_ws(',', {diff_exprs}) <> ''
    """


SNAPSHOT_DIFF = union_all(_table_diff_sql(table) for table in HOSPITAL)

KEYLESS_DIFF = f"""
WITH a AS (SELECT * EXCLUDE (id) FROM (SELECT DISTINCT * FROM prescriptions)),
     b AS (SELECT * EXCLUDE (id) FROM {live("prescriptions")})
SELECT *, 'INSERT' AS operation, count(*) AS copies FROM (FROM b EXCEPT ALL FROM a) GROUP BY ALL
UNION ALL
SELECT *, 'DELETE', count(*) FROM (FROM a EXCEPT ALL FROM b) GROUP BY ALL
"""

# Exact equivalent of the sample-based estimate.
EXACT_STALE_SHARES = union_all(f"""
    SELECT '{table}' AS table_name, count(DISTINCT id) AS backup_rows,
           (SELECT count(*) FROM (FROM {table} EXCEPT FROM {live(table)})) / count(DISTINCT id) AS stale_share
    FROM {table}
    """ for table in HOSPITAL)

# Exact equivalent of the sketch-based estimate.
EXACT_DIFFERENTIAL_SIZES = f"""
WITH hours AS (SELECT table_name, row_id, date_trunc('hour', changed_at) AS hour_start FROM {ENTRIES}),
     marked AS (
         SELECT *, row_number() OVER (PARTITION BY table_name, row_id ORDER BY hour_start) = 1 AS is_new FROM hours
     )
SELECT table_name, hour_start, count(*) AS entries,
       CAST(sum(count_if(is_new)) OVER (PARTITION BY table_name ORDER BY hour_start) AS BIGINT) AS rows_so_far
FROM marked GROUP BY table_name, hour_start
"""

BACKUP_SCHEDULE_EXPOSURE = f"""
WITH span AS (SELECT min(changed_at) AS first, max(changed_at) AS last FROM change_log),
     hours AS (
         SELECT *, unnest(generate_series(date_trunc('hour', first) - INTERVAL 1 DAY, last, INTERVAL 1 HOUR)) AS start
         FROM span
     ), schedule AS (
         SELECT start AS last_backup, lead(start, 1, 'infinity') OVER (ORDER BY start) AS next_backup FROM hours
         WHERE hour(start) = 2 OR isodow(start) <= 5 AND hour(start) BETWEEN 9 AND 18 QUALIFY next_backup > first
     )
SELECT last_backup, count(seq) AS entries, count(DISTINCT table_name || ' ' || row_id) AS rows_touched,
       count(DISTINCT batch_id) AS batches, max(changed_at) AS last_change
FROM schedule LEFT JOIN {ENTRIES} ON changed_at >= last_backup AND changed_at < next_backup GROUP BY last_backup
"""
