"""Tests on small databases with hand-calculated expected results. All names and passwords are synthetic test data."""

import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tablewarden.functions.times import to_microseconds
from tablewarden.operators.lineage import find_descendants
from tablewarden.plans import backups, hospital_reports, quality, seeding, writes
from tablewarden.schema import hospital
from tablewarden.sources.extracts import read_database, read_table
from tests.helpers import T0, column, records, rows
from tests.odd_extract import TICK, write_table

WEEK = timedelta(days=7)


@pytest.fixture(scope="module")
def small_hospital(spark, tmp_path_factory):
    """Write 12 doctors, 50 synthetic patients with 120 appointments, and hand-written stays and treatments (4 each)."""
    folder = str(tmp_path_factory.mktemp("hospital"))
    write_table(folder, hospital.DEPARTMENTS, [{"id": n} for n in range(1, 11)])
    write_table(
        folder, hospital.DOCTORS, [{"id": n, "department_id": 1} for n in range(1, 13)]
    )
    write_table(
        folder,
        hospital.BEDS,
        [{"id": n, "department_id": 2, "status": "free"} for n in range(1, 51)],
    )
    visits = [
        {"id": n, "patient_id": patient_id, "doctor_id": 1}
        for n, patient_id in enumerate((5, 6, 10, 10), 1)
    ]
    start_times = [
        T0 - offset for offset in (timedelta(hours=5), WEEK, WEEK + TICK, 3 * WEEK)
    ]
    stays = [
        {**visit, "bed_id": visit["id"], "admitted_at": start_time}
        for visit, start_time in zip(visits, start_times)
    ]
    stays[2]["discharged_at"] = T0
    write_table(folder, hospital.STAYS, stays)
    write_table(
        folder,
        hospital.TREATMENTS,
        [
            {**visit, "treated_at": start_time}
            for visit, start_time in zip(visits, start_times)
        ],
    )
    for spec, row_count, synthesize in [
        (hospital.PATIENTS, 50, seeding.synthesize_patients),
        (hospital.APPOINTMENTS, 120, seeding.synthesize_appointments),
        (hospital.PRESCRIPTIONS, 0, seeding.synthesize_prescriptions),
    ]:
        write_table(folder, spec, [{"id": n} for n in range(row_count)])
        # Synthetic prescriptions have no primary key, so supply a default id.
        write_table(
            folder,
            spec,
            [
                {"id": n, **row}
                for n, row in enumerate(records(synthesize(spark, folder)))
            ],
        )
    return folder


def counts_by(df, column_name):
    return dict(rows(df.groupBy(column_name).count()))


def test_synthetic_rows_satisfy_referential_integrity(spark, small_hospital):
    assert quality.check_foreign_keys(spark, small_hospital).isEmpty()
    assert quality.check_rules(spark, small_hospital).isEmpty()
    assert sum(column(backups.full_backup(spark, small_hospital), "row_count")) == 254


def test_synthetic_stays_and_treatments_are_complete_and_pass_quality_checks(
    spark, data_dir, tmp_path
):
    folder = str(
        shutil.copytree(data_dir, tmp_path / "copy", copy_function=shutil.copyfile)
    )
    jobs = {
        hospital.STAYS: seeding.synthesize_stays,
        hospital.TREATMENTS: seeding.synthesize_treatments,
    }
    for spec, synthesize in jobs.items():
        synthetic_df = synthesize(spark, data_dir)
        assert column(synthetic_df, "id") == column(
            read_table(spark, data_dir, spec).rows, "id"
        )
        write_table(folder, spec, records(synthetic_df))
    assert hospital_reports.bed_double_bookings(spark, folder).isEmpty()
    for check in (
        quality.check_foreign_keys,
        quality.check_rules,
        quality.check_columns,
    ):
        assert (
            check(spark, folder)
            .where("table_name IN ('stays', 'treatments')")
            .isEmpty()
        )
    db = read_database(spark, folder, hospital.HOSPITAL_TABLES)
    used_bed_ids = set(column(db["stays"].rows, "bed_id"))
    free_bed_ids = set(column(db["beds"].rows.where("status = 'free'"), "id"))
    assert used_bed_ids <= free_bed_ids and len(used_bed_ids) > 0.8 * len(free_bed_ids)


def test_reports_three_active_stays_and_one_appointment_today(spark, small_hospital):
    elapsed_df = hospital_reports.active_stays(spark, small_hospital).select(
        "stay_id", "elapsed_micros"
    )
    assert dict(rows(elapsed_df)) == {
        1: to_microseconds(timedelta(hours=5)),
        2: to_microseconds(WEEK),
        4: to_microseconds(3 * WEEK),
    }
    assert column(hospital_reports.day_schedule(spark, small_hospital), "id") == [90]


def test_differential_backup_includes_rows_on_one_week_boundary(spark, small_hospital):
    recent_df = backups.differential_backup(spark, small_hospital)
    assert counts_by(recent_df, "table_name") == {
        "appointments": 120,
        "treatments": 2,
        "stays": 2,
    }


def test_pending_appointments_before_today_are_closed_as_overdue(spark, small_hospital):
    result_df = writes.close_overdue_appointments(spark, small_hospital)
    assert counts_by(result_df, "operation") == {"UPDATE": 19, "INSERT": 1, None: 101}


def test_purging_every_fifth_patient_cascades_to_dependent_rows(spark, small_hospital):
    db = read_database(spark, small_hospital, hospital.HOSPITAL_TABLES)
    purge_counts = counts_by(
        find_descendants(db, db["patients"].where(F.col("id") % 5 == 0)).members,
        "table_name",
    )
    assert purge_counts == {
        "patients": 10,
        "appointments": 24,
        "stays": 3,
        "treatments": 3,
        "prescriptions": 3,
    }
