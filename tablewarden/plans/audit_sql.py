"""DuckDB reference queries for the audit jobs."""

from tablewarden.plans.common_sql import AUDITED, ENTRIES, USABLE, field

AUDIT_SUMMARY = f"""
SELECT seq, table_name, operation, changed_by, changed_at,
       CASE operation
           WHEN 'INSERT' THEN 'Added: ' || coalesce({field("new_data", "email")}, {field("new_data", "username")}, '?')
           WHEN 'UPDATE' THEN 'Updated: ' || coalesce({field("new_data", "email")}, '?')
           WHEN 'DELETE' THEN
               'Deleted: ' || coalesce({field("old_data", "email")}, {field("old_data", "username")}, '?')
       END AS summary
FROM {ENTRIES} WHERE table_name IN {AUDITED}
"""

LATEST_AUDIT_ENTRIES = f"""
SELECT CAST(row_number() OVER (ORDER BY changed_at DESC, seq DESC) AS INTEGER) AS place, *
FROM ({AUDIT_SUMMARY}) QUALIFY place <= 10
"""

ROW_HISTORY = f"""
WITH events AS (
    SELECT id, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMP) AS changed_at, true AS starts, phone, address
    FROM patients
    UNION ALL
    SELECT row_id, seq, changed_at, operation <> 'DELETE', {field("new_data", "phone")}, {field("new_data", "address")}
    FROM {ENTRIES} WHERE table_name = 'patients' AND {USABLE}
)
SELECT id, count(*) FILTER (starts) OVER by_seq AS version_no, seq AS from_seq, lead(seq) OVER by_seq AS to_seq,
       changed_at AS valid_from, lead(changed_at) OVER by_seq AS valid_to, phone, address
FROM events WINDOW by_seq AS (PARTITION BY id ORDER BY seq NULLS FIRST) QUALIFY starts
"""

LOG_CONTINUITY_CHECK = f"""
WITH linked AS (
    SELECT *, lag(seq) OVER (PARTITION BY batch_id ORDER BY seq) AS before_in_batch,
           lag(seq) OVER by_row AS before_on_row, lag(new_data) OVER by_row AS image_before
    FROM {ENTRIES} WINDOW by_row AS (PARTITION BY table_name, row_id ORDER BY seq)
)
SELECT seq, 'gap' AS problem, table_name, row_id, before_in_batch AS previous_seq
FROM linked WHERE seq - before_in_batch > 1
UNION ALL
SELECT seq, 'unusable', table_name, row_id, NULL FROM linked WHERE NOT {USABLE}
UNION ALL
SELECT seq, 'broken_chain', table_name, row_id, before_on_row
FROM linked WHERE before_on_row IS NOT NULL AND old_data IS DISTINCT FROM image_before
"""

LOG_COMPACTION = f"""
WITH spans AS (
    SELECT table_name, row_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS entries
    FROM {ENTRIES} WHERE {USABLE} GROUP BY ALL
)
SELECT spans.table_name, spans.row_id,
       CASE WHEN z.operation = 'DELETE' THEN 'DELETE' WHEN a.operation = 'INSERT' THEN 'INSERT' ELSE 'UPDATE' END
           AS operation,
       a.old_data, z.new_data, first_seq, last_seq, entries
FROM spans JOIN {ENTRIES} a ON a.seq = first_seq JOIN {ENTRIES} z ON z.seq = last_seq
"""
