"""Operational reports on the hospital tables."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.logic import all_not_null
from tablewarden.functions.text import fill_template, preview
from tablewarden.operators.sweeps import count_earlier_overlaps
from tablewarden.plans.defaults import EXTRACTED_AT
from tablewarden.schema import Database
from tablewarden.schema.hospital import (
    ACTIVE_STAYS,
    APPOINTMENTS,
    BEDS,
    DAY_SCHEDULE,
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    STAYS,
    TREATMENTS,
)
from tablewarden.sources.extracts import read_database, read_table

DIAGNOSIS_PREVIEW = 29
NOTES_PREVIEW = 40

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def active_stays(
    spark: SparkSession, data_dir: str, *, now: datetime = EXTRACTED_AT
) -> DataFrame:
    """Return the open admissions with their durations and register them as the temp view ``active_stays``."""
    stays = ACTIVE_STAYS.over(
        read_database(spark, data_dir, (STAYS, PATIENTS, DOCTORS, BEDS, DEPARTMENTS)),
        now,
    )
    stays.createOrReplaceTempView("active_stays")
    return stays


def day_schedule(
    spark: SparkSession, data_dir: str, *, day: date = EXTRACTED_AT.date()
) -> DataFrame:
    """Return one day's appointments with patient and doctor and register them as the temp view ``day_schedule``."""
    db = read_database(spark, data_dir, (APPOINTMENTS, PATIENTS, DOCTORS))
    schedule = DAY_SCHEDULE.over(db, datetime.combine(day, time()))
    schedule.createOrReplaceTempView("day_schedule")
    return schedule


def bed_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that began while their bed was still occupied, which no declared constraint prevents."""
    stays = read_table(spark, data_dir, STAYS).rows.where(all_not_null("bed_id"))
    overlap_counts = count_earlier_overlaps(
        stays, "id", ["bed_id"], "admitted_at", "discharged_at"
    )
    conflicts = overlap_counts.where(F.col("overlaps") > 0)
    return conflicts.select(
        F.col("id").alias("stay_id"),
        "bed_id",
        "admitted_at",
        F.col("overlaps").alias("holders"),
    )


def approx_stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile length of completed stays per department.

    Mergeable sketches avoid a sort, so data skew toward one department adds no cost.
    """
    db = read_database(spark, data_dir, (STAYS, BEDS, DEPARTMENTS))
    stay_seconds = F.expr(
        "(unix_micros(discharged_at) - unix_micros(admitted_at)) DIV 1000000"
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        stay_seconds,
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    completed_stays = db["stays"].rows.where(
        F.col("discharged_at") > F.col("admitted_at")
    )
    return (
        completed_stays.join(_join_beds_to_departments(db), "bed_id")
        .groupBy("department_id", "department")
        .agg(F.count(F.lit(1)).alias("stay_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percentile}_seconds": F.col("quantiles")[i]
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def masked_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a caption and truncated previews of the diagnosis and notes for each treatment."""
    return read_table(spark, data_dir, TREATMENTS).rows.select(
        "id",
        fill_template(
            "patient %s, doctor %s", F.col("patient_id"), F.col("doctor_id")
        ).alias("caption"),
        preview("diagnosis", DIAGNOSIS_PREVIEW).alias("diagnosis_preview"),
        preview("notes", NOTES_PREVIEW).alias("notes_preview"),
    )


def _join_beds_to_departments(db: Database) -> DataFrame:
    beds = db["beds"].rows.select(
        F.col("id").alias("bed_id"), "department_id", F.col("label").alias("bed")
    )
    departments = db["departments"].rows.select(
        F.col("id").alias("department_id"), F.col("name").alias("department")
    )
    return beds.join(departments, "department_id")
