"""Tests for scan and shuffle counts, and that avoiding extra passes drops no edge-case rows and skips no checks."""

import json

import pytest

from tablewarden.errors import VerificationError
from tablewarden.operators.catalog import BackupCatalog
from tablewarden.operators.integrity import run_with_integrity_check
from tablewarden.schema import Database
from tablewarden.schema.hospital import HOSPITAL_TABLES
from tablewarden.sources.backups import Backup, take_backup
from tablewarden.streaming.change_log import AuditStream
from tests.helpers import (
    OWNERS,
    PETS,
    T0,
    row_multiset,
    make_log_entry,
    make_change_log_df,
    at_minute,
    rows,
    table,
    work_done,
)
from tests.test_backup_safety import change_a_value, empty, lose, owners, corrupt_backup

LARGE_ROW_COUNT = 1000
RESTORED_ROW = (1, "restored", "old")


def cut_short(path):
    """Simulate corruption by truncating the file, which removes its Parquet footer."""
    path.write_bytes(path.read_bytes()[:20])


def test_catalog_scans_full_backup_once_per_command(spark, folder, store):
    catalog = BackupCatalog(folder)
    catalog.take(owners(spark, *range(LARGE_ROW_COUNT)), "full", T0)
    with work_done(spark) as backup_metrics:
        catalog.take(
            owners(spark, *range(1, LARGE_ROW_COUNT + 1)), "incremental", at_minute(1)
        )
    with work_done(spark) as restore_metrics:
        catalog.restore(at_minute(1), store)
    assert LARGE_ROW_COUNT <= backup_metrics["read"] < 1.1 * LARGE_ROW_COUNT
    assert LARGE_ROW_COUNT <= restore_metrics["read"] < 1.1 * LARGE_ROW_COUNT


def test_catalog_restores_null_keys_duplicate_rows_and_empty_tables(
    spark, folder, store
):
    edge_case_owners = table(
        spark, OWNERS, [(None, "n@x"), (1, None), (2, "b@x"), (2, "b@x")]
    )
    catalog = BackupCatalog(folder)
    catalog.take(Database([edge_case_owners, table(spark, PETS, [])]), "full", T0)
    restored = catalog.restore(T0, store)
    assert (
        row_multiset(restored.rows("owners")),
        row_multiset(restored.rows("pets")),
    ) == (row_multiset(edge_case_owners.rows), {})


@pytest.mark.parametrize("damage", [change_a_value, empty, lose, cut_short])
def test_catalog_rejects_restore_and_differential_from_corrupt_full_backup(
    spark, folder, store, damage
):
    catalog = BackupCatalog(folder)
    corrupt_backup(
        Backup.open(folder / catalog.take(owners(spark, 7, 8), "full", T0).name), damage
    )
    with pytest.raises(VerificationError, match="damaged"):
        catalog.restore(T0, store)
    with pytest.raises(VerificationError, match="damaged"):
        catalog.take(owners(spark, 7), "differential", at_minute(1))
    assert (store.version_number(), len(catalog.entries())) == (0, 1)


@pytest.mark.parametrize(
    "work", [lambda backup: None, lambda backup: backup.rows("owners").isEmpty()]
)
def test_integrity_check_verifies_tables_that_were_not_fully_scanned(
    spark, folder, work
):
    backup = take_backup(owners(spark, *range(10)), folder, T0)
    run_with_integrity_check(work, [backup])
    corrupt_backup(backup, change_a_value)
    with pytest.raises(VerificationError, match="content_mismatch"):
        run_with_integrity_check(work, [backup])


def make_bed_log_entry(seq, operation, row_id, label=None, **kwargs):
    return make_log_entry(
        seq, operation, row_id, {"label": label}, table_name="beds", **kwargs
    )


def audit(job, entries):
    job.absorb(job.prepare(make_change_log_df(job.root.spark, entries)), 0)


def test_audit_and_quarantine_share_one_write_per_batch(folder):
    job = AuditStream(folder, (OWNERS,))
    audit(
        job,
        [
            make_log_entry(1, "INSERT", 1, {"email": "a@x"}),
            make_log_entry(2, "INSERT", 2, {}),
        ],
    )
    audit_folders, quarantine_folders = (
        [file.split("/")[-2] for file in log.read().inputFiles()]
        for log in (job.audit, job.quarantine)
    )
    assert len(audit_folders) == 1 and audit_folders == quarantine_folders


def test_audit_and_quarantine_deduplicate_independently(folder):
    job = AuditStream(folder, (OWNERS,))
    valid_entry = make_log_entry(1, "DELETE", 1)
    invalid_entry = make_log_entry(9000, "INSERT", 2, {"email": None})
    null_seq_entry = (None, *valid_entry[1:])
    audit(job, [])
    audit(
        job,
        [
            valid_entry,
            valid_entry,
            invalid_entry,
            invalid_entry,
            null_seq_entry,
            null_seq_entry,
        ],
    )
    audit(
        job,
        [
            valid_entry,
            invalid_entry,
            null_seq_entry,
            make_log_entry(1, "UPDATE", 1),
            make_log_entry(9000, "DELETE", None),
        ],
    )
    assert row_multiset(job.audit.read().select("seq", "new_data")) == {
        (1, None): 1,
        (9000, None): 1,
        (None, None): 2,
    }
    assert sorted(
        rows(
            job.quarantine.read().select(
                "seq", "verdict", "problems", "new_data", "cleaned_data"
            )
        )
    ) == [
        (1, "unusable", "unusable", None, None),
        (9000, "invalid", "not_null:email", '{"email":null}', '{"id":2,"email":null}'),
    ]
