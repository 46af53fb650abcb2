"""DuckDB reference queries for the hospital reports."""

from tablewarden.plans.common_sql import NOW

ACTIVE_STAYS = f"""
SELECT s.id AS stay_id, p.first_name || ' ' || p.last_name AS patient, d.first_name || ' ' || d.last_name AS doctor,
       w.name AS department, b.label AS bed, s.admitted_at,
       epoch_us({NOW}) - epoch_us(s.admitted_at) AS elapsed_micros
FROM stays s, patients p, doctors d, beds b, departments w
WHERE s.discharged_at IS NULL AND p.id = s.patient_id AND d.id = s.doctor_id
  AND b.id = s.bed_id AND w.id = b.department_id
"""

DAY_SCHEDULE = """
SELECT DISTINCT a.id, p.first_name || ' ' || p.last_name AS patient, d.first_name || ' ' || d.last_name AS doctor,
       d.speciality, a.scheduled_at, a.status
FROM appointments a, patients p, doctors d
WHERE p.id = a.patient_id AND d.id = a.doctor_id
  AND a.scheduled_at >= TIMESTAMPTZ '2025-06-02 00:00:00+00' AND a.scheduled_at < TIMESTAMPTZ '2025-06-03 00:00:00+00'
"""

BED_DOUBLE_BOOKINGS = """
WITH valid AS (
    SELECT * FROM stays WHERE admitted_at IS NOT NULL AND (discharged_at IS NULL OR discharged_at > admitted_at)
)
SELECT own.id AS stay_id, own.bed_id, own.admitted_at, count(*) AS holders
FROM valid own JOIN valid other USING (bed_id)
WHERE (other.admitted_at, other.id) < (own.admitted_at, own.id)
  AND (other.discharged_at IS NULL OR other.discharged_at > own.admitted_at)
GROUP BY ALL
"""

MASKED_PREVIEW = """
SELECT id, concat('patient ', patient_id, ', doctor ', doctor_id) AS caption,
       left(diagnosis, 29) || '...' AS diagnosis_preview, left(notes, 40) || '...' AS notes_preview
FROM treatments
"""

# Exact stay durations, used to validate the approximate quantiles.
SORTED_STAY_LENGTHS = """
SELECT w.id AS department_id, w.name AS department,
       list_sort(list((epoch_us(discharged_at) - epoch_us(admitted_at)) // 1000000)) AS lengths
FROM stays s, beds b, departments w
WHERE discharged_at > admitted_at AND b.id = s.bed_id AND w.id = b.department_id
GROUP BY ALL
"""
