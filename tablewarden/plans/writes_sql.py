"""DuckDB reference queries for the output of the write jobs."""

from tablewarden.plans.common_sql import (
    ENTRIES,
    HOSPITAL,
    NOW,
    USABLE,
    breaks_row_rule,
    clean_email,
    field,
    image,
    new_row,
    union_all,
)

CLOSE_OVERDUE_APPOINTMENTS = f"""
WITH marked AS (
    SELECT DISTINCT *, status = 'pending' AND scheduled_at < {NOW} - INTERVAL 24 HOURS AS overdue FROM appointments
)
SELECT id, patient_id, doctor_id, scheduled_at, CASE WHEN overdue THEN 'done' ELSE status END AS status,
       notes, created_at, CASE WHEN overdue THEN 'UPDATE' END AS operation
FROM marked
UNION ALL
SELECT coalesce(max(id), 0) + 1, (SELECT min(id) FROM patients), (SELECT min(id) FROM doctors),
       {NOW} + INTERVAL 2 HOURS, 'pending', 'follow-up', {NOW}, 'INSERT'
FROM appointments
"""

CAPTURE_CHANGES = f"""
WITH original AS (SELECT *, {image("employees")} AS image FROM employees),
     retitled AS (
         SELECT *, {image("employees")} AS image
         FROM (SELECT * REPLACE (if(department = 'Help Desk', 'Planner', job_title) AS job_title) FROM employees)
     ),
     changes AS (
         SELECT 1 AS step, 'UPDATE' AS operation, employee_id, original.image AS old_data, retitled.image AS new_data
         FROM original JOIN retitled USING (employee_id) WHERE original.department = 'Help Desk'
         UNION ALL
         SELECT 2, 'DELETE', employee_id, image, NULL FROM retitled WHERE hire_date < DATE '2010-01-01'
     )
SELECT row_number() OVER (ORDER BY step, employee_id) AS seq, 'employees' AS table_name, operation,
       employee_id AS row_id, old_data, new_data,
       'hr_manager' AS changed_by, TIMESTAMP '2025-06-02 12:00:00' AS changed_at
FROM changes
"""

GUARDED_EMPLOYEE_WRITES = f"""
WITH parsed AS (
    SELECT seq, batch_id, operation, changed_by, changed_at, {USABLE} AS usable, {new_row("employees")}
    FROM {ENTRIES} WHERE table_name = 'employees'
), cleaned AS (
    SELECT * REPLACE (
        {clean_email("email")} AS email,
        if(operation = 'INSERT', coalesce(hire_date, CAST(changed_at AS DATE)), hire_date) AS hire_date
    ) FROM parsed
), winners AS (
    SELECT * FROM cleaned
    WHERE batch_id NOT IN (
        SELECT batch_id FROM cleaned
        WHERE changed_by NOT IN ('admin', 'hr_manager') OR NOT usable
           OR operation <> 'DELETE' AND {breaks_row_rule("employees")}
    )
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY seq DESC) = 1
)
SELECT *, CAST(NULL AS BIGINT) AS last_seq FROM employees ANTI JOIN winners USING (employee_id)
UNION ALL
SELECT employee_id, first_name, last_name, email, department, job_title, salary, hire_date, seq
FROM winners WHERE operation <> 'DELETE'
"""

_VALIDATED_ENTRIES = union_all(f"""
    SELECT batch_id, table_name, NOT usable OR operation <> 'DELETE' AND {breaks_row_rule(table)} AS bad
    FROM (
        SELECT batch_id, table_name, operation, {USABLE} AS usable, {new_row(table)}
        FROM {ENTRIES} WHERE table_name = '{table}'
    )
    """ for table in HOSPITAL)

ATOMIC_BATCHES = f"""
SELECT batch_id, count(*) AS entries, CAST(count(DISTINCT table_name) AS INTEGER) AS tables_touched,
       count(*) FILTER (bad) AS bad_entries, NOT bool_or(bad) AS committed
FROM ({_VALIDATED_ENTRIES}) GROUP BY batch_id
"""

CASCADE_DELETE = """
WITH purged AS (SELECT id FROM patients WHERE birth_date < DATE '1940-01-01')
SELECT 'patients' AS table_name, id AS row_id, id AS patient_id, 0 AS depth FROM purged
UNION SELECT 'appointments', id, patient_id, 1 FROM appointments WHERE patient_id IN (FROM purged)
UNION SELECT 'stays', id, patient_id, 1 FROM stays WHERE patient_id IN (FROM purged)
UNION SELECT 'treatments', id, patient_id, 1 FROM treatments WHERE patient_id IN (FROM purged)
UNION SELECT 'prescriptions', p.id, t.patient_id, 2
      FROM prescriptions p JOIN treatments t ON t.id = p.treatment_id WHERE t.patient_id IN (FROM purged)
"""

RESTRICTED_DELETE = """
WITH old AS (SELECT id FROM treatments WHERE treated_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'),
     broken AS (SELECT id FROM beds WHERE status = 'repair'),
     blocking AS (SELECT id FROM stays WHERE bed_id IN (FROM broken))
SELECT 'old_treatments' AS statement, 'treatments' AS table_name, id AS row_id, 'deleted' AS outcome FROM old
UNION SELECT 'old_treatments', 'prescriptions', id, 'deleted' FROM prescriptions WHERE treatment_id IN (FROM old)
UNION SELECT 'repair_beds', 'stays', id, 'blocks' FROM blocking
UNION SELECT 'repair_beds', 'beds', id, 'deleted' FROM broken WHERE NOT EXISTS (FROM blocking)
"""

ASSIGN_IDS = """
SELECT id AS old_id, row_number() OVER (ORDER BY treated_at NULLS LAST, id) AS new_id,
       (SELECT count(DISTINCT p.id) FROM prescriptions p WHERE p.treatment_id = t.id) AS prescription_count
FROM treatments t
"""

_DELETED_IMAGES = union_all(
    f"""
    SELECT DISTINCT {step} AS step, '{table}' AS table_name, id, {image(table)} AS image FROM {table}
    WHERE id IN (SELECT row_id FROM deleted WHERE table_name = '{table}')
    """
    for step, table in enumerate(
        ("prescriptions", "treatments", "stays", "appointments", "patients")
    )
)

AUDITED_CASCADE_DELETE = f"""
WITH deleted AS ({CASCADE_DELETE})
SELECT row_number() OVER (ORDER BY step, id) AS seq, CAST(1 AS BIGINT) AS batch_id, table_name, 'DELETE' AS operation,
       id AS row_id, image AS old_data, CAST(NULL AS VARCHAR) AS new_data, 'admin' AS changed_by,
       TIMESTAMP '2025-06-02 12:00:00' AS changed_at
FROM ({_DELETED_IMAGES})
"""

# Audited customer writes. Row images are excluded because their ciphertext is non-deterministic.
APPLIED_CUSTOMER_WRITES = f"""
WITH writes AS (
    SELECT *, coalesce(lag(operation) OVER earlier, 'DELETE') <> 'DELETE' AS existed,
           if(operation = 'DELETE', lag(new_data) OVER earlier, new_data) AS shown
    FROM {ENTRIES} WHERE table_name = 'customers' AND {USABLE} WINDOW earlier AS (PARTITION BY row_id ORDER BY seq)
)
SELECT seq, CASE WHEN operation = 'DELETE' THEN 'DELETE' WHEN existed THEN 'UPDATE' ELSE 'INSERT' END AS operation,
       row_id, changed_by, changed_at, {clean_email(field("shown", "email"))} AS email,
       {field("shown", "credit_card")} AS credit_card, {field("shown", "national_id")} AS national_id
FROM writes WHERE existed OR writes.operation <> 'DELETE'
"""
