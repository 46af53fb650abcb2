"""Tests for job side effects and the CLI. The encryption key is a dummy test value."""

import json
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tablewarden import cli
from tablewarden.operators import protection
from tablewarden.operators.census import row_counts
from tablewarden.plans import (
    backups,
    hospital_reports,
    operations,
    writes,
)
from tablewarden.plans.writes_sql import ATOMIC_BATCHES
from tablewarden.sources.backups import get_latest_backup
from tests.helpers import T0, row_multiset, column, rows, sql

KEY = bytes(range(65, 97))


@pytest.fixture
def run(spark):
    return lambda *argv: cli.main([str(arg) for arg in argv], spark)


@pytest.mark.parametrize(
    "job", [hospital_reports.active_stays, hospital_reports.day_schedule]
)
def test_views_can_be_queried_by_name(spark, odd_dir, job):
    assert row_multiset(job(spark, odd_dir)) == row_multiset(
        spark.sql(f"SELECT * FROM {job.__name__}")
    )


@pytest.mark.parametrize(
    "job, order, descending",
    [
        (hospital_reports.day_schedule, ["scheduled_at", "id"], False),
    ],
)
def test_ordered_reports_return_sorted_rows(spark, sample_dir, job, order, descending):
    actual = rows(job(spark, sample_dir).select(*order))
    assert len(actual) > 1 and actual == sorted(actual, reverse=descending)


@pytest.mark.parametrize(
    "job, options",
    [
        (writes.guarded_employee_writes, {}),
        (writes.close_overdue_appointments, {}),
        (writes.capture_changes, {}),
        (writes.audited_cascade_delete, {}),
        (writes.audited_encrypted_writes, {"key": KEY}),
    ],
)
def test_write_jobs_are_idempotent(spark, odd_dir, store, job, options):
    def run_and_snapshot():
        report = row_multiset(job(spark, odd_dir, output=store.root.path, **options))
        return report, {
            table.name: row_multiset(table.rows) for table in store.latest().database()
        }

    assert run_and_snapshot() == run_and_snapshot()


def test_schema_restore_recreates_views_and_data_restore_populates_them(
    spark, run, odd_dir, folder, store
):
    backups.full_backup(spark, odd_dir, output=folder.path)
    restore_args = [
        "restore_backup",
        get_latest_backup(folder).root,
        "--output",
        store.root,
        "--part",
    ]
    assert (run(*restore_args, "data"), run(*restore_args, "schema")) == (1, 0)
    assert operations.show_view(spark, store.root.path, view="active_stays").isEmpty()
    assert (
        run(*restore_args, "data"),
        run("show_view", store.root, "--view", "unheard_of"),
    ) == (0, 1)
    restored_df = operations.show_view(
        spark, store.root.path, view="day_schedule", now=T0
    )
    assert (
        rows(restored_df) == rows(hospital_reports.day_schedule(spark, odd_dir)) != []
    )


def test_failed_checks_return_nonzero_exit_code(run, odd_dir):
    assert run("verify_backup", odd_dir) == 1


def test_query_binds_parameters_to_prevent_sql_injection(spark, odd_dir):
    injection = "' oR 1=1"
    statement = "SELECT DISTINCT username FROM login_attempts WHERE username = ?"
    assert rows(
        operations.query(spark, odd_dir, statement, role="admin", values=[injection])
    ) == [(injection,)]


@pytest.mark.parametrize(
    "source",
    ["* FROM audit_log", "salary FROM employees", "* FROM parquet.`{}/beds.parquet`"],
)
def test_query_enforces_role_grants(spark, odd_dir, source):
    with pytest.raises(AnalysisException):
        operations.query(
            spark, odd_dir, f"SELECT {source.format(odd_dir)}", role="readonly_user"
        )


def test_cli_help_and_readme_list_all_jobs():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
