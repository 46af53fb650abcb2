"""DuckDB reference queries for the incident reports."""

from tablewarden.plans.common_sql import ENTRIES, HOSPITAL, in_state_at, union_all

_TABLE_SIZES = union_all(
    f"SELECT '{table}' AS table_name, count(DISTINCT id) AS table_rows FROM {table}"
    for table in HOSPITAL
)

MASS_CHANGE_ALERTS = f"""
SELECT table_name, operation, date_trunc('minute', changed_at) AS minute_start,
       count(DISTINCT row_id) AS rows_touched, table_rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM change_log JOIN ({_TABLE_SIZES}) USING (table_name) WHERE operation IN ('UPDATE', 'DELETE')
GROUP BY ALL HAVING rows_touched >= 3 AND rows_touched * 50 >= table_rows
"""

RECOVERY_LOSS_REPORT = f"""
SELECT table_name, changed_by, count(*) FILTER (operation = 'INSERT') AS inserts,
       count(*) FILTER (operation = 'UPDATE') AS updates, count(*) FILTER (operation = 'DELETE') AS deletes,
       count(DISTINCT row_id) AS rows_touched, count(DISTINCT batch_id) AS batches, max(changed_at) AS last_change
FROM {ENTRIES} WHERE NOT {in_state_at("2025-06-12 14:00:00")} GROUP BY ALL
"""

UNDO_BAD_WRITES = f"""
WITH spans AS (
    SELECT table_name, row_id, min(seq) AS first_seq, max(seq) AS last_seq
    FROM change_log WHERE changed_by = 'migration_tool' GROUP BY ALL
), counted AS (
    SELECT *, (
        SELECT count(DISTINCT seq) FROM change_log e
        WHERE e.table_name = spans.table_name AND e.row_id = spans.row_id
          AND seq > first_seq AND changed_by <> 'migration_tool'
    ) AS later_writes
    FROM spans
)
SELECT counted.table_name, counted.row_id, first_seq, later_writes,
       CASE WHEN later_writes > 0 THEN 'conflict'
            WHEN a.operation = 'INSERT' THEN if(z.operation = 'DELETE', 'none', 'delete')
            ELSE if(z.operation = 'DELETE', 'reinsert', 'revert') END AS remedy,
       a.old_data AS restore_image
FROM counted JOIN {ENTRIES} a ON a.seq = first_seq JOIN {ENTRIES} z ON z.seq = last_seq
"""

TAINTED_BATCHES = """
WITH RECURSIVE tainted(batch_id, hops) USING KEY (batch_id) AS (
    SELECT DISTINCT batch_id, 0 FROM change_log WHERE changed_by = 'migration_tool'
    UNION ALL
    SELECT DISTINCT later.batch_id, spoiled.hops + 1
    FROM (
        SELECT table_name, row_id, hops, min(seq) AS since FROM tainted JOIN change_log USING (batch_id) GROUP BY ALL
    ) spoiled
    JOIN change_log later USING (table_name, row_id)
    WHERE later.seq > since AND later.batch_id NOT IN (SELECT batch_id FROM recurring.tainted)
)
SELECT batch_id, hops, count(DISTINCT seq) AS entries FROM tainted JOIN change_log USING (batch_id) GROUP BY ALL
"""
