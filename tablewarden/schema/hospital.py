"""Hospital database schema: departments, staff, patients and patient records."""

from tablewarden.schema.spec import (
    ColumnSpec,
    TableSpec,
    choice_column,
    key_column,
    foreign_key_column,
    text_column,
)
from tablewarden.schema.view import View

# Allowed values for the categorical columns. Blood type "0" uses the digit zero, not the letter O.
SEXES = ("E", "K")
BLOOD_TYPES = ("A+", "A-", "B+", "B-", "AB+", "AB-", "0+", "0-")
BED_STATUSES = ("free", "occupied", "repair")
APPOINTMENT_STATUSES = ("pending", "done", "cancelled", "no_show")

DEPARTMENTS = TableSpec(
    "departments",
    (
        key_column("id"),
        text_column("name", 100, required=True, unique=True),
        ColumnSpec("floor", "smallint", required=True, check="floor BETWEEN -2 AND 20"),
        ColumnSpec("capacity", "smallint", required=True, check="capacity > 0"),
    ),
)

DOCTORS = TableSpec(
    "doctors",
    (
        key_column("id"),
        text_column("national_id", 11, required=True, unique=True),
        text_column("first_name", 50, required=True),
        text_column("last_name", 50, required=True),
        text_column("speciality", 100, required=True),
        foreign_key_column("department_id", "departments"),
        text_column("phone", 20),
        text_column("email", 150, unique=True),
        ColumnSpec("created_at", "timestamp", required=True, default_now=True),
    ),
)

PATIENTS = TableSpec(
    "patients",
    (
        key_column("id"),
        text_column("national_id", 11, required=True, unique=True),
        text_column("first_name", 50, required=True),
        text_column("last_name", 50, required=True),
        ColumnSpec("birth_date", "date", required=True),
        choice_column("sex", 1, SEXES, required=True),
        choice_column("blood_type", 3, BLOOD_TYPES),
        text_column("phone", 20),
        text_column("address"),
        ColumnSpec("created_at", "timestamp", required=True, default_now=True),
    ),
)

BEDS = TableSpec(
    "beds",
    (
        key_column("id"),
        foreign_key_column("department_id", "departments"),
        text_column("label", 10, required=True),
        choice_column("status", 10, BED_STATUSES, required=True, default="free"),
    ),
    unique_together=(("department_id", "label"),),
)

APPOINTMENTS = TableSpec(
    "appointments",
    (
        key_column("id"),
        foreign_key_column("patient_id", "patients"),
        foreign_key_column("doctor_id", "doctors"),
        ColumnSpec("scheduled_at", "timestamp", required=True),
        choice_column(
            "status", 20, APPOINTMENT_STATUSES, required=True, default="pending"
        ),
        text_column("notes"),
        ColumnSpec("created_at", "timestamp", required=True, default_now=True),
    ),
)

STAYS = TableSpec(
    "stays",
    (
        key_column("id"),
        foreign_key_column("patient_id", "patients"),
        foreign_key_column("doctor_id", "doctors"),
        foreign_key_column("bed_id", "beds"),
        ColumnSpec("admitted_at", "timestamp", required=True, default_now=True),
        ColumnSpec("discharged_at", "timestamp", check="discharged_at > admitted_at"),
        text_column("notes"),
    ),
)

TREATMENTS = TableSpec(
    "treatments",
    (
        key_column("id"),
        foreign_key_column("patient_id", "patients"),
        foreign_key_column("doctor_id", "doctors"),
        text_column("diagnosis", required=True),
        ColumnSpec("treated_at", "timestamp", required=True, default_now=True),
        text_column("notes"),
    ),
)

PRESCRIPTIONS = TableSpec(
    "prescriptions",
    (
        key_column("id"),
        foreign_key_column("treatment_id", "treatments", cascade=True),
        text_column("drug", 200, required=True),
        text_column("dose", 100, required=True),
        ColumnSpec("days", "smallint", required=True, check="days > 0"),
        text_column("notes"),
    ),
)

HOSPITAL_TABLES = (
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    BEDS,
    APPOINTMENTS,
    STAYS,
    TREATMENTS,
    PRESCRIPTIONS,
)
PATIENT_RECORDS = (PATIENTS, APPOINTMENTS, STAYS, TREATMENTS, PRESCRIPTIONS)

# Frequently updated tables, and the timestamp column for each table that has one.
HIGH_CHURN_TABLES = ("appointments", "stays", "treatments", "prescriptions")
DATE_COLUMN_BY_TABLE = {
    "appointments": "created_at",
    "treatments": "treated_at",
    "stays": "admitted_at",
}

# Open stays with a matching patient, doctor, bed and department. The department is the bed's, not the doctor's.
ACTIVE_STAYS = View("""
    SELECT s.id AS stay_id, p.first_name || ' ' || p.last_name AS patient, d.first_name || ' ' || d.last_name AS doctor,
           w.name AS department, b.label AS bed, s.admitted_at,
           unix_micros(timestamp(:now)) - unix_micros(s.admitted_at) AS elapsed_micros
    FROM {stays} s
    JOIN {patients} p ON p.id = s.patient_id
    JOIN {doctors} d ON d.id = s.doctor_id
    JOIN ({beds} b JOIN {departments} w ON w.id = b.department_id) ON b.id = s.bed_id
    WHERE s.discharged_at IS NULL
""")

# Appointments of any status on the current UTC day with a matching patient and doctor, ordered by scheduled time.
DAY_SCHEDULE = View("""
    SELECT a.id, p.first_name || ' ' || p.last_name AS patient, d.first_name || ' ' || d.last_name AS doctor,
           d.speciality, a.scheduled_at, a.status
    FROM (
        SELECT DISTINCT id, patient_id, doctor_id, scheduled_at, status FROM {appointments}
        WHERE scheduled_at >= timestamp(left(:now, 10) || 'T00:00:00Z')
          AND scheduled_at <= timestamp(left(:now, 10) || 'T23:59:59.999999Z')
    ) a
    JOIN {patients} p ON p.id = a.patient_id
    JOIN {doctors} d ON d.id = a.doctor_id
    ORDER BY a.scheduled_at, a.id
""")

HOSPITAL_VIEWS = {"active_stays": ACTIVE_STAYS, "day_schedule": DAY_SCHEDULE}
