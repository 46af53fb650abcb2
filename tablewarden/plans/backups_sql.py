"""DuckDB reference queries for the backup jobs."""

from tablewarden.plans.common_sql import (
    HOSPITAL,
    WEEK_AGO,
    columns,
    image,
    in_state_at,
    insert_statement,
    live,
    union_all,
)
from tablewarden.plans.hospital_reports_sql import ACTIVE_STAYS, DAY_SCHEDULE

# The manifest of a full backup, without the fingerprints.
MANIFEST_COUNTS = union_all(f"""
    SELECT '{table}' AS table_name, '{",".join(columns(table))}' AS column_names,
           count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
    FROM {table}
    """ for table in HOSPITAL)

FULL_BACKUP_SQL_DUMP = union_all(
    f"SELECT '{table}' AS table_name, id AS row_id, {insert_statement(table)} AS statement FROM {table}"
    for table in HOSPITAL
)

SCHEDULED_BACKUP_RESTART = union_all(
    f"""
    SELECT '{stage}' AS stage, '{table}' AS table_name, '{backup_name}' AS backup_name, count(*) AS row_count
    FROM {live(table, in_state_at(backup_time))}
    """
    for stage, backup_name, backup_time in (
        ("after_stop", "night_1", "2025-06-03 02:00:00"),
        ("after_restart", "night_2", "2025-06-04 02:00:00"),
    )
    for table in HOSPITAL
)

DIFFERENTIAL_BACKUP = union_all(
    f"""
    SELECT DISTINCT '{table}' AS table_name, id AS row_id, {date_col} AS dated_at,
           {insert_statement(table)} AS statement
    FROM {table} WHERE {date_col} >= {WEEK_AGO}
    """
    for table, date_col in (
        ("appointments", "created_at"),
        ("treatments", "treated_at"),
        ("stays", "admitted_at"),
    )
)

INCREMENTAL_BACKUP = """
WITH entries AS (
    SELECT DISTINCT seq, CASE WHEN changed_at < TIMESTAMP '2025-06-07' THEN 1
                              WHEN changed_at < TIMESTAMP '2025-06-12' THEN 2 ELSE 3 END AS first_seen
    FROM change_log
)
SELECT run_no, count(seq) AS copied, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(count(seq)) OVER (ORDER BY run_no) AS BIGINT) AS archived_total
FROM (VALUES (1), (2), (3), (4)) runs(run_no) LEFT JOIN entries ON first_seen = run_no
GROUP BY run_no
"""

CONSISTENT_SUBSET_BACKUP = f"""
WITH a AS (SELECT DISTINCT * FROM appointments WHERE created_at >= {WEEK_AGO}),
     t AS (SELECT * FROM treatments WHERE treated_at >= {WEEK_AGO}),
     s AS (SELECT * FROM stays WHERE admitted_at >= {WEEK_AGO}),
     visits AS ({union_all(f"SELECT patient_id, doctor_id FROM {cte_name}" for cte_name in "ats")}),
     d AS (SELECT * FROM doctors WHERE id IN (SELECT doctor_id FROM visits)),
     b AS (SELECT * FROM beds WHERE id IN (SELECT bed_id FROM s))
SELECT 'appointments' AS table_name, id AS row_id, 'recent' AS reason FROM a
UNION SELECT 'treatments', id, 'recent' FROM t
UNION SELECT 'stays', id, 'recent' FROM s
UNION SELECT 'prescriptions', id, 'recent' FROM prescriptions WHERE treatment_id IN (SELECT id FROM t)
UNION SELECT 'patients', id, 'parent' FROM patients WHERE id IN (SELECT patient_id FROM visits)
UNION SELECT 'doctors', id, 'parent' FROM d
UNION SELECT 'beds', id, 'parent' FROM b
UNION SELECT 'departments', id, 'parent' FROM departments
      WHERE id IN (SELECT department_id FROM d UNION SELECT department_id FROM b)
"""

_CHECKS = [
    "SELECT 'tables' AS check_name, 'backup' AS target, CAST(8 AS BIGINT) AS expected, CAST(8 AS BIGINT) AS actual",
    *(
        f"SELECT 'row_count', '{table}', count(*), count(*) FROM {table}"
        for table in HOSPITAL
    ),
    *(f"SELECT 'content', '{table}', 0, 0" for table in HOSPITAL),
    """SELECT 'orphans', 'appointments.patient_id', 0, count(*)
       FROM appointments ANTI JOIN patients ON patients.id = patient_id""",
    """SELECT 'orphans', 'prescriptions.treatment_id', 0, count(*)
       FROM prescriptions ANTI JOIN treatments ON treatments.id = treatment_id""",
    "SELECT 'domain', 'beds.status', 0, count(*) FROM beds WHERE status NOT IN ('free', 'occupied', 'repair')",
    f"SELECT 'view', 'active_stays', count(*), count(*) FROM ({ACTIVE_STAYS})",
    f"SELECT 'view', 'day_schedule', count(*), count(*) FROM ({DAY_SCHEDULE})",
]

VERIFY_BACKUP = f"""
SELECT *, CASE WHEN expected = actual THEN 'pass' ELSE 'fail' END AS status FROM ({union_all(_CHECKS)})
"""

CSV_ROUNDTRIP = "SELECT * FROM treatments"

_ARCHIVED = f"(SELECT DISTINCT * FROM change_log WHERE table_name IN {HOSPITAL})"
_EXPIRED = f"coalesce(seq < (SELECT min(seq) FROM {_ARCHIVED} WHERE changed_at > TIMESTAMP '2025-06-10 02:00'), true)"

ARCHIVE_RETENTION = union_all(
    [
        f"SELECT table_name, row_id, seq, operation, new_data AS image FROM {_ARCHIVED} WHERE NOT {_EXPIRED}",
        *(
            f"SELECT '{table}', id, NULL, 'BASE', {image(table)} FROM {live(table, _EXPIRED)}"
            for table in HOSPITAL
        ),
    ]
)
