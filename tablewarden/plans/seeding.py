"""Jobs that seed a test database with synthetic data sized to match the source tables.

Every value is derived deterministically from a row number, or from a key and a seed, so reruns are reproducible.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.hashing import uniform_draw, weighted_choice
from tablewarden.functions.logic import all_not_null
from tablewarden.functions.text import cyclic_element_at, zero_padded
from tablewarden.functions.times import timestamp_lit, to_microseconds
from tablewarden.operators.census import row_counts
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.ordered import (
    RunningSum,
    add_row_numbers,
    get_page,
    add_window_measures,
)
from tablewarden.operators.sampling import sample_from_pool
from tablewarden.plans.defaults import EXTRACTED_AT
from tablewarden.schema import Database, TableSpec
from tablewarden.schema.hospital import (
    APPOINTMENTS,
    BEDS,
    BLOOD_TYPES,
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    SEXES,
    STAYS,
    TREATMENTS,
)
from tablewarden.sources.extracts import read_database, read_table
from tablewarden.sources.literals import generate_series
from tablewarden.workspace import materialize, get_output_store

# The values that synthetic rows cycle through, and the probability of each bed status.
STATUS_CYCLE = ("pending", "done", "done", "done", "cancelled", "no_show")
COURSE_DAYS = (7, 10, 14, 21, 30, 60, 90)
BED_STATUS_CHANCES = {"free": 0.60, "occupied": 0.34, "repair": 0.06}

FIRST_NATIONAL_ID = 10_000_000_000
MIN_BEDS_PER_DEPARTMENT = 5
FREE_BED_POOL = 10
BED_TURNOVER = timedelta(hours=3)


def synthesize_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Generate valid synthetic patients aged 18 to 82, matching the source row count."""
    row_id = F.col("id")
    name_suffix = zero_padded(row_id % 14, 2)
    age_in_days = (18 + row_id * 7 % 65) * 365 + row_id % 365
    patients = generate_series(
        spark, 1, read_table(spark, data_dir, PATIENTS).rows.count()
    ).select(
        "id",
        (row_id + FIRST_NATIONAL_ID).cast("string").alias("national_id"),
        F.concat(F.lit("Given"), name_suffix).alias("first_name"),
        F.concat(F.lit("Family"), name_suffix).alias("last_name"),
        F.date_sub(F.lit(now.date()), age_in_days.cast("int")).alias("birth_date"),
        cyclic_element_at(SEXES, row_id).alias("sex"),
        cyclic_element_at(BLOOD_TYPES, row_id).alias("blood_type"),
    )
    return _publish_test_table(PATIENTS.name, patients, output)


def synthesize_appointments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Generate synthetic appointments over the last 90 days, matching the source row count."""
    row_id = F.col("id")
    appointments = _generate_visits(spark, data_dir, APPOINTMENTS).withColumns(
        {
            "scheduled_at": _add_hours(now, row_id % 8 - row_id % 90 * 24),
            "status": cyclic_element_at(STATUS_CYCLE, row_id),
            "notes": F.when(row_id % 5 == 0, "routine"),
            "created_at": timestamp_lit(now),
        }
    )
    return _publish_test_table(APPOINTMENTS.name, appointments, output)


def synthesize_treatments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
    seed: int = 0,
) -> DataFrame:
    """Generate one synthetic treatment per source row, following the source distributions of diagnoses and times.

    Patient, doctor, diagnosis and time are sampled independently to avoid reproducing real patient histories.
    The result is empty if there are no patients or no doctors.
    """
    db = read_database(spark, data_dir, (TREATMENTS, PATIENTS, DOCTORS))
    source_df = db[TREATMENTS.name].rows
    synthetic_df = _with_random_patient_and_doctor(db, TREATMENTS.name, seed)
    for column, fallback in {
        "diagnosis": F.lit("unspecified"),
        "treated_at": timestamp_lit(now),
    }.items():
        sampled_df = sample_from_pool(
            synthetic_df,
            source_df.where(all_not_null(column)),
            "id",
            {column: F.col(column)},
            seed,
        )
        synthetic_df = sampled_df.withColumn(column, F.coalesce(column, fallback))
    return _publish_test_table(
        TREATMENTS.name,
        synthetic_df.withColumn("notes", F.lit(None).cast("string")),
        output,
    )


def synthesize_stays(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
    seed: int = 0,
) -> DataFrame:
    """Generate one synthetic stay per source row, distributed across all free beds with no overlap within a bed.

    Each duration comes from a randomly sampled source stay. A bed's stays run consecutively up to ``now``,
    and the last is left open if its sampled stay is open. Falls back to all beds if none is free. The
    result is empty if there are no beds, no patients or no doctors.
    """
    db = read_database(spark, data_dir, (STAYS, PATIENTS, DOCTORS, BEDS))
    beds = db[BEDS.name].rows
    free_beds = beds.where(F.col("status") == "free")
    stays = _with_random_patient_and_doctor(db, STAYS.name, seed)
    stays = sample_from_pool(
        stays,
        beds if free_beds.isEmpty() else free_beds,
        "id",
        {"bed_id": F.col("id")},
        seed,
    )

    duration_micros = F.unix_micros(
        F.coalesce("discharged_at", timestamp_lit(now))
    ) - F.unix_micros("admitted_at")
    sampled_columns = {
        "length": duration_micros,
        "is_open": F.col("discharged_at").isNull(),
    }
    stays = sample_from_pool(
        stays.where(all_not_null("bed_id")),
        db[STAYS.name].rows.where(duration_micros > 0),
        "id",
        sampled_columns,
        seed,
    )
    stays = stays.fillna(
        {"length": to_microseconds(timedelta(days=1)), "is_open": False}
    )
    stays = materialize(
        stays.withColumn("span", F.col("length") + to_microseconds(BED_TURNOVER))
    )
    admitted_micros = F.unix_micros(timestamp_lit(now)) - F.col("before_now")
    is_discharged = ~F.col("is_open") | (F.col("before_now") > F.col("span"))
    scheduled_stays = add_window_measures(
        stays, ["bed_id"], ["id"], before_now=RunningSum("span")
    ).select(
        *("id", "patient_id", "doctor_id", "bed_id"),
        F.timestamp_micros(admitted_micros).alias("admitted_at"),
        F.when(
            is_discharged, F.timestamp_micros(admitted_micros + F.col("length"))
        ).alias("discharged_at"),
        F.lit(None).cast("string").alias("notes"),
    )
    return _publish_test_table(STAYS.name, scheduled_stays, output)


def synthesize_beds(
    spark: SparkSession, data_dir: str, *, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate synthetic beds with seeded random statuses, splitting the source row count evenly across departments.

    The beds are generated from a single distributed range joined to the departments, so parallelism
    is not limited by the number of departments.
    """
    db = read_database(spark, data_dir, (DEPARTMENTS, BEDS))
    counts = row_counts(db)
    beds_per_department = max(
        counts[BEDS.name] // max(counts[DEPARTMENTS.name], 1), MIN_BEDS_PER_DEPARTMENT
    )
    slots = generate_series(
        spark, 0, beds_per_department * counts[DEPARTMENTS.name] - 1, "slot"
    ).select(
        F.expr(f"slot DIV {beds_per_department}").alias("ward_no"),
        (F.col("slot") % beds_per_department + 1).cast("int").alias("bed_no"),
    )
    departments = add_row_numbers(db[DEPARTMENTS.name].rows, ["id"], "ward_no", start=0)
    beds = lookup_join(slots, departments, ["ward_no"], "inner").select(
        F.col("id").alias("department_id"),
        "bed_no",
        F.concat(
            F.left("name", F.lit(3)), F.lit("-"), zero_padded(F.col("bed_no"), 2)
        ).alias("label"),
        weighted_choice(BED_STATUS_CHANCES, uniform_draw(seed, "id", "bed_no")).alias(
            "status"
        ),
    )
    return _publish_test_table(BEDS.name, beds, output)


def synthesize_prescriptions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Generate a main prescription for two thirds of treatments and a supporting prescription for one quarter."""
    treatments = read_table(spark, data_dir, TREATMENTS).rows
    treatment_id = F.col("id")

    def build_prescriptions(
        condition: Column, kind: str, drug: Column, days: Column
    ) -> DataFrame:
        df = treatments.where(condition).select(
            treatment_id, F.lit(kind), drug, days.cast("smallint")
        )
        return df.toDF("treatment_id", "kind", "drug", "days")

    main_df = build_prescriptions(
        treatment_id % 3 != 0,
        "main",
        _numbered_label("drug_", treatment_id, 15),
        cyclic_element_at(COURSE_DAYS, treatment_id),
    )
    support_df = build_prescriptions(
        treatment_id % 4 == 0,
        "support",
        _numbered_label("support_", treatment_id, 5),
        F.lit(30),
    )
    return _publish_test_table("prescriptions", main_df.unionByName(support_df), output)


def free_bed_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stay one of the first ten free beds by its id modulo ten, dropping stays with no matching bed."""
    db = read_database(spark, data_dir, (STAYS, BEDS))
    free_beds = (
        db[BEDS.name]
        .rows.where(F.col("status") == "free")
        .select(F.col("id").alias("picked_bed_id"), "label")
    )
    bed_pool = get_page(free_beds, [F.col("picked_bed_id")], FREE_BED_POOL)
    assignments = db[STAYS.name].rows.join(
        F.broadcast(bed_pool), F.pmod("id", F.lit(FREE_BED_POOL)) + 1 == F.col("place")
    )
    return assignments.select(F.col("id").alias("stay_id"), "picked_bed_id", "label")


def _with_random_patient_and_doctor(db: Database, name: str, seed: int) -> DataFrame:
    """Return the table's ids, each with a randomly sampled existing patient and doctor."""
    df = db[name].rows.select("id")
    for parent, column in ((PATIENTS, "patient_id"), (DOCTORS, "doctor_id")):
        df = sample_from_pool(
            df, db[parent.name].rows, "id", {column: F.col("id")}, seed
        ).where(all_not_null(column))
    return df


def _generate_visits(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Generate one id per source row with round-robin patient and doctor ids, or no rows if either table is empty."""
    counts = row_counts(read_database(spark, data_dir, (spec, PATIENTS, DOCTORS)))
    return generate_series(
        spark, 1, counts[spec.name] if all(counts.values()) else 0
    ).select(
        "id",
        (F.col("id") % counts[PATIENTS.name] + 1).alias("patient_id"),
        (F.col("id") % counts[DOCTORS.name] + 1).alias("doctor_id"),
    )


def _add_hours(now: datetime, hours: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_lit(now)) + hours * 3_600_000_000)


def _numbered_label(prefix: str, number: Column, num_labels: int) -> Column:
    return F.concat(
        F.lit(prefix), (F.pmod(number, F.lit(num_labels)) + 1).cast("string")
    )


def _publish_test_table(name: str, rows: DataFrame, output: str | None) -> DataFrame:
    return get_output_store(rows.sparkSession, output, "test-database").publish_rows(
        name, rows
    )
