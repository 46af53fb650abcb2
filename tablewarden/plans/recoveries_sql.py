"""DuckDB reference queries for the recovery drills."""

from itertools import pairwise

from tablewarden.plans.common_sql import (
    FOREIGN_KEYS,
    HOSPITAL,
    image,
    in_state_at,
    live,
    union_all,
)
from tablewarden.plans.hospital_reports_sql import ACTIVE_STAYS, DAY_SCHEDULE
from tablewarden.plans.incidents_sql import TAINTED_BATCHES

_RESTORED_TABLES = ("treatments", "prescriptions")
_PATIENT_RECORDS = ("patients", "appointments", "stays", "treatments", "prescriptions")


def _row_images_sql(table: str, source: str) -> str:
    return f"SELECT '{table}' AS table_name, id AS row_id, {image(table)} AS image FROM {source}"


def _backup_or_live_sql(table: str, restored_tables: tuple[str, ...]) -> str:
    return (
        f"(SELECT DISTINCT * FROM {table})" if table in restored_tables else live(table)
    )


def _partial_restore_counts_sql(table: str) -> str:
    orphan_predicates = [
        f"({column} IS NOT NULL AND {column} NOT IN (SELECT id FROM mixed_{parent}))"
        for child, column, parent in FOREIGN_KEYS
        if child == table
    ]
    return f"""
        SELECT '{table}' AS table_name, '{"backup" if table in _RESTORED_TABLES else "live"}' AS origin,
               count(*) AS row_count, count(*) FILTER ({" OR ".join(orphan_predicates) or "false"}) AS orphan_rows
        FROM mixed_{table}
    """


RESTORE_FULL = union_all(_row_images_sql(table, table) for table in HOSPITAL)

RECOVER_DROPPED_TABLES = f"""
WITH {", ".join(f"mixed_{table} AS {_backup_or_live_sql(table, _RESTORED_TABLES)}" for table in HOSPITAL)}
{union_all(_partial_restore_counts_sql(table) for table in HOSPITAL)}
"""

RECOVER_DELETED_ROWS = f"""
WITH lost_patients AS (SELECT * FROM patients WHERE id NOT IN (SELECT id FROM {live("patients")})),
     lost_appointments AS (SELECT DISTINCT * FROM appointments WHERE patient_id IN (SELECT id FROM lost_patients)),
     lost_stays AS (SELECT * FROM stays WHERE patient_id IN (SELECT id FROM lost_patients)),
     lost_treatments AS (SELECT * FROM treatments WHERE patient_id IN (SELECT id FROM lost_patients)),
     lost_prescriptions AS (SELECT DISTINCT * FROM prescriptions WHERE treatment_id IN (SELECT id FROM lost_treatments))
{union_all(_row_images_sql(table, f"lost_{table} ANTI JOIN {live(table)} USING (id)") for table in _PATIENT_RECORDS)}
"""

REPAIR_STATUSES_FROM_CSV = f"""
SELECT id, damaged.status AS status_before, coalesce(saved.status, damaged.status) AS status_after,
       saved.status IS NOT NULL AS matched
FROM {live("appointments")} damaged
LEFT JOIN (SELECT DISTINCT id, status FROM appointments WHERE status <> 'cancelled') saved USING (id)
"""

TRUNCATE_RELOAD = union_all(f"""
    SELECT '{table}' AS table_name, {table in _PATIENT_RECORDS} AS reloaded,
           (SELECT count(*) FROM {live(table)}) AS rows_before,
           count(*) AS rows_after, coalesce(max(id), 0) + 1 AS next_id
    FROM {_backup_or_live_sql(table, _PATIENT_RECORDS)}
    """ for table in HOSPITAL)

POINT_IN_TIME_RECOVERY = union_all(
    _row_images_sql(table, live(table, in_state_at("2025-06-12 14:00:00")))
    for table in HOSPITAL
)

RECOVER_TO_LOG_POSITION = f"""
WITH target AS (
    SELECT coalesce(min(seq) FILTER (table_name = 'patients' AND operation = 'DELETE'), max(seq)) FROM change_log
), whole_batches AS (
    SELECT batch_id FROM change_log GROUP BY batch_id HAVING max(seq) <= (FROM target)
)
SELECT * FROM {live("patients", "batch_id IN (FROM whole_batches)")}
"""

RECOVER_TO_RESTORE_POINT = union_all(
    f"""
    SELECT '{point_name}' AS point_name, '{table}' AS table_name,
           (SELECT max(seq) FROM change_log WHERE {in_state_at(point_time)}) AS point_seq,
           count(*) AS baseline_rows, count(*) AS recovered_rows,
           count(*) FILTER ({"notes = 'LOAD_TEST_ROW'" if table == "appointments" else "false"}) AS marker_rows
    FROM {live(table, in_state_at(point_time))}
    """
    for point_name, point_time in (
        ("week_one", "2025-06-09 12:00:00"),
        ("before_migration", "2025-06-12 14:00:00"),
        ("after_migration", "2025-06-12 15:00:00"),
    )
    for table in ("departments", "doctors", "patients", "appointments", "treatments")
)

RESTORE_INCREMENTAL_CHAIN = f"SELECT * FROM {live('appointments')}"

RESTORE_DIFFERENTIAL = f"""
WITH restored AS {live("stays", in_state_at("2025-06-13 18:00:00"))}
SELECT *, 'full' AS origin FROM (FROM restored INTERSECT FROM stays)
UNION ALL
SELECT *, 'differential' FROM (FROM restored EXCEPT FROM stays)
"""

_CATALOG_TIMES = {
    1: "2025-06-08 03:00",
    3: "2025-06-12 13:00",
    4: "2025-06-12 15:00",
    5: "2025-06-13 04:00",
}


def _chain_restore_sql(table: str, target_time: str, chain: tuple[int, ...]) -> str:
    """Build a restore query that attributes each row to the latest backup in the chain that added or changed it."""
    state_ctes = (
        f"state_{n} AS ({_row_images_sql(table, live(table, in_state_at(_CATALOG_TIMES[n])))})"
        for n in chain
    )
    when_clauses = (
        f"WHEN image NOT IN (SELECT image FROM state_{parent_no}) THEN {backup_no}"
        for backup_no, parent_no in pairwise(chain[::-1])
    )
    return f"""
        WITH {", ".join(state_ctes)}
        SELECT TIMESTAMP '{target_time}' AS target, table_name, row_id,
               CASE {" ".join(when_clauses)} ELSE {chain[0]} END AS backup_no, image
        FROM state_{chain[-1]}
    """


RESTORE_FROM_BACKUP_CATALOG = union_all(
    _chain_restore_sql(table, target_time, chain)
    for table in HOSPITAL
    for target_time, chain in {
        "2025-06-12 14:00": (1, 3),
        "2025-06-13 04:00": (1, 3, 4, 5),
    }.items()
)

QUERY_RESTORED_VIEWS = f"""
SELECT 'active_stays' AS view_name, stay_id AS row_id, patient, doctor, department, bed, NULL AS speciality,
       NULL AS status, admitted_at AS starts_at, elapsed_micros + 20 * 3600000000 AS elapsed_micros
FROM ({ACTIVE_STAYS})
UNION ALL
SELECT 'day_schedule', id, patient, doctor, NULL, NULL, speciality, status, scheduled_at, NULL
FROM ({DAY_SCHEDULE.replace("06-03", "06-04").replace("06-02", "06-03")})
"""


def _repairs_sql(table: str) -> str:
    return f"""
        SELECT table_name, row_id,
               CASE WHEN a.image IS NULL THEN 'restored' WHEN b.image IS NULL THEN 'removed' ELSE 'reverted' END
               AS repair, b.image
        FROM ({_row_images_sql(table, live(table))}) a
        FULL JOIN ({_row_images_sql(table, live(table, "batch_id NOT IN (SELECT batch_id FROM left_out)"))}) b
        USING (table_name, row_id)
        WHERE a.image IS DISTINCT FROM b.image
    """


RECOVER_WITHOUT_TAINTED_BATCHES = (
    f"WITH left_out AS ({TAINTED_BATCHES}) {union_all(map(_repairs_sql, HOSPITAL))}"
)
