"""DuckDB reference queries for the synthetic data jobs."""

from tablewarden.plans.common_sql import NOW

_FREE_BEDS = "(SELECT id, label, row_number() OVER (ORDER BY id) - 1 AS place FROM beds WHERE status = 'free')"


def _visits_sql(table: str) -> str:
    return f"""(
        SELECT s AS id, 1 + s % (SELECT count(*) FROM patients) AS patient_id,
               1 + s % (SELECT count(*) FROM doctors) AS doctor_id
        FROM (SELECT row_number() OVER () AS s FROM {table})
        WHERE EXISTS (FROM patients) AND EXISTS (FROM doctors)
    )"""


SYNTHESIZE_PATIENTS = """
SELECT s AS id, CAST(10000000000 + s AS VARCHAR) AS national_id,
       printf('Given%02d', s % 14) AS first_name, printf('Family%02d', s % 14) AS last_name,
       DATE '2025-06-02' - CAST((18 + 7 * s % 65) * 365 + s % 365 AS INTEGER) AS birth_date,
       if(s % 2 = 0, 'E', 'K') AS sex,
       ['A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', '0+', '0-'][s % 8 + 1] AS blood_type
FROM (SELECT row_number() OVER () AS s FROM patients)
"""

SYNTHESIZE_APPOINTMENTS = f"""
SELECT *, {NOW} + to_hours(id % 8 - 24 * (id % 90)) AS scheduled_at,
       CASE id % 6 WHEN 0 THEN 'pending' WHEN 4 THEN 'cancelled' WHEN 5 THEN 'no_show' ELSE 'done' END AS status,
       CASE WHEN id % 5 = 0 THEN 'routine' END AS notes, {NOW} AS created_at
FROM {_visits_sql("appointments")}
"""

# Synthetic beds, excluding the randomly generated status column.
BED_LAYOUT = """
WITH share AS (SELECT greatest(5, (SELECT count(*) FROM beds) // greatest(1, count(*))) FROM departments),
     slots AS (SELECT id, name, unnest(generate_series(1, (FROM share))) AS n FROM departments)
SELECT id AS department_id, CAST(n AS INTEGER) AS bed_no, left(name, 3) || printf('-%02d', n) AS label FROM slots
"""

SYNTHESIZE_PRESCRIPTIONS = """
WITH numbered AS (SELECT id, (id % 420 + 420) % 420 AS t FROM treatments)
SELECT id AS treatment_id, 'main' AS kind, 'drug_' || (1 + t % 15) AS drug,
       CAST([7, 10, 14, 21, 30, 60, 90][t % 7 + 1] AS SMALLINT) AS days
FROM numbered WHERE t % 3 <> 0
UNION ALL
SELECT id, 'support', 'support_' || (1 + t % 5), CAST(30 AS SMALLINT) FROM numbered WHERE t % 4 = 0
"""

FREE_BED_PICK = f"""
SELECT s.id AS stay_id, b.id AS picked_bed_id, b.label
FROM stays s JOIN {_FREE_BEDS} b ON b.place = (s.id % 10 + 10) % 10
"""
