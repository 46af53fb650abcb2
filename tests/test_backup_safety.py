"""Tests that restores reject corrupt backups and never drop late-arriving entries. Corruption is simulated."""

from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablewarden.errors import (
    RecoveryError,
    IncompleteBackupError,
    VerificationError,
    WriteRejectedError,
)
from tablewarden.operators import recovery, restore
from tablewarden.operators.backup_runs import (
    run_scheduled_backup,
    take_differential_backup,
    take_incremental_backup,
)
from tablewarden.operators.catalog import BackupCatalog
from tablewarden.operators.integrity import find_corrupt_tables
from tablewarden.operators.replay import replay
from tablewarden.operators.retention import RecoveryHistory
from tablewarden.schema import Database
from tablewarden.sources.backups import Backup, take_backup
from tablewarden.sources.store import StoredTable, TableStore
from tests.helpers import (
    OWNERS,
    T0,
    row_multiset,
    column,
    make_log_entry,
    make_change_log_df,
    at_minute,
    make_pet_shop_db,
    rows,
    table,
)

MINUTES_PER_DAY = 24 * 60


def owners(spark, *ids):
    return Database(
        [table(spark, OWNERS, [(owner_id, f"{owner_id}@x") for owner_id in ids])]
    )


def inserts(spark, *positions):
    return make_change_log_df(
        spark,
        [
            make_log_entry(seq, "INSERT", seq, {"email": f"{seq}@x"})
            for seq in positions
        ],
    )


def change_a_value(path):
    arrow_table = pq.read_table(path)
    column_name = "email" if "email" in arrow_table.column_names else "new_data"
    modified_values = pc.replace_substring(arrow_table[column_name], "@x", "@y")
    pq.write_table(
        arrow_table.set_column(
            arrow_table.column_names.index(column_name), column_name, modified_values
        ),
        path,
    )


def empty(path):
    pq.write_table(pq.read_table(path).slice(0, 0), path)


def lose(path):
    path.unlink()


def corrupt_backup(backup, corrupt_file):
    for path in Path(backup.root.path).glob("data/*/part-*"):
        path.with_name(f".{path.name}.crc").unlink()
        corrupt_file(path)


@pytest.mark.parametrize(
    "damage, verdict",
    [
        (change_a_value, "content_mismatch"),
        (empty, "count_mismatch"),
        (lose, "missing"),
    ],
)
def test_all_restore_methods_reject_corrupt_full_backup(
    spark, folder, store, damage, verdict
):
    full_backup = take_backup(owners(spark, 7, 8), folder, T0)
    log_df = inserts(spark, 1)
    differential = take_differential_backup(
        full_backup, owners(spark, 7), folder, at_minute(1)
    )
    incremental = take_incremental_backup(
        full_backup, log_df, folder, at_minute(1), None, 1
    )
    restore_points = recovery.RestorePoints(folder / "points")
    restore_points.create(full_backup, log_df, {"named": at_minute(1)})
    store.commit([StoredTable(OWNERS)])
    corrupt_backup(full_backup, damage)
    assert find_corrupt_tables(full_backup.root, full_backup.tables.values()) == {
        "owners": verdict
    }
    for run_restore in [
        lambda: restore.restore_tables(full_backup, store),
        lambda: restore.restore_schemas(full_backup, store),
        lambda: restore.restore_data(full_backup, store),
        lambda: restore.reload_with_dependents(full_backup, store, "owners"),
        lambda: restore.restore_lost_rows(full_backup, store, "owners"),
        lambda: restore.restore_with_differential(full_backup, differential, store),
        lambda: restore.restore_with_increments(
            full_backup, [incremental], store, through=1
        ),
        lambda: recovery.recover_to_time(full_backup, log_df, at_minute(1), store),
        lambda: recovery.recover_to_position(full_backup, log_df, 1, store),
        lambda: recovery.recover_excluding_writer(full_backup, log_df, "nobody", store),
        lambda: restore_points.recover("named", full_backup, log_df, store),
    ]:
        with pytest.raises(VerificationError, match="damaged"):
            run_restore()
    assert store.version_number() == 1


@pytest.mark.parametrize("damage", [change_a_value, empty, lose])
def test_restore_rejects_corrupt_incremental_or_differential_backup(
    spark, folder, store, damage
):
    catalog = BackupCatalog(folder)
    full_backup = Backup.open(folder / catalog.take(owners(spark, 7), "full", T0).name)
    catalog_incremental = Backup.open(
        folder / catalog.take(owners(spark, 1, 7), "incremental", at_minute(1)).name
    )
    differential = take_differential_backup(
        full_backup, owners(spark, 1, 7), folder, at_minute(1)
    )
    log_incremental = take_incremental_backup(
        full_backup, inserts(spark, 1), folder, at_minute(1), None, 1
    )
    for backup, run_restore in [
        (catalog_incremental, lambda: catalog.restore(at_minute(1), store)),
        (
            differential,
            lambda: restore.restore_with_differential(full_backup, differential, store),
        ),
        (
            log_incremental,
            lambda: restore.restore_with_increments(
                full_backup, [log_incremental], store, through=1
            ),
        ),
    ]:
        corrupt_backup(backup, damage)
        with pytest.raises(VerificationError, match=backup.name):
            run_restore()
    assert store.version_number() == 0


def test_restore_data_rejects_schema_mismatch(spark, folder, store):
    store.commit([StoredTable(OWNERS.without("email"))])
    with pytest.raises(RecoveryError, match="another schema"):
        restore.restore_data(take_backup(owners(spark, 1), folder, T0), store)


def test_recovery_includes_entries_arriving_after_scheduled_backup(
    spark, folder, store
):
    initial_log_df = inserts(spark, 1, 4, 5)
    base_backup = run_scheduled_backup(
        owners(spark), initial_log_df, folder, "night", at_minute(5)
    )
    late_log_df = inserts(spark, 2, 6).union(
        make_change_log_df(spark, [make_log_entry(3, "DELETE", 4)])
    )
    recovered = recovery.recover_to_time(
        base_backup, initial_log_df.union(late_log_df), at_minute(9), store
    )
    assert column(recovered.rows("owners"), "id") == [1, 2, 4, 5, 6]
    with pytest.raises(RecoveryError, match="all or none"):
        recovery.recover_to_time(base_backup, late_log_df, at_minute(9), store)


def test_restore_rejects_incremental_chain_missing_late_entry(spark, folder, store):
    full_backup = take_backup(owners(spark), folder, T0)
    first_incremental = take_incremental_backup(
        full_backup, inserts(spark, 1, 3), folder, at_minute(3), None, 3
    )
    second_incremental = take_incremental_backup(
        full_backup, inserts(spark, 1, 2, 3, 4), folder, at_minute(4), 3, 4
    )
    with pytest.raises(RecoveryError, match="arrived late"):
        restore.restore_with_increments(
            full_backup, [first_incremental, second_incremental], store, through=4
        )


def test_catalog_restore_reads_only_required_backups(spark, folder, store):
    catalog = BackupCatalog(folder)
    with pytest.raises(WriteRejectedError, match="no full backup"):
        catalog.take(owners(spark, 1), "incremental", T0)
    steps = [
        ("full", [1, 2]),
        ("incremental", [1, 2, 3]),
        ("differential", [2, 3]),
        ("incremental", [1, 3, 4]),
    ]
    backups = [
        catalog.take(owners(spark, *ids), kind, at_minute(minute))
        for minute, (kind, ids) in enumerate(steps)
    ]
    assert [backup.parent_no for backup in backups] == [None, 1, 1, 3]
    assert catalog.take(owners(spark), "incremental", at_minute(3)) == backups[3]

    Path(folder.path, backups[1].name, "manifest.json").unlink()
    with pytest.raises(IncompleteBackupError):
        catalog.restore(at_minute(1), store)
    restored = catalog.restore(at_minute(9), store)
    assert column(restored.rows("owners"), "id") == [1, 3, 4]
    assert dict(rows(restored.rows("row_origins").drop("table_name"))) == {
        1: 4,
        3: 3,
        4: 4,
    }


def test_expiry_is_crash_safe_and_rewrites_only_cutoff_day_partition(
    spark, folder, store, monkeypatch
):
    history = RecoveryHistory(folder / "history")
    positions = [1, MINUTES_PER_DAY, MINUTES_PER_DAY + 1, 2 * MINUTES_PER_DAY]
    history.begin(owners(spark), inserts(spark, *positions[:2]), T0)
    history.extend(inserts(spark, *positions))
    last_day_files = [
        file for file in history.current()[1].inputFiles() if "2025-06-04" in file
    ]
    original_commit = TableStore.commit

    def fail_expiry_commit(self, *args, **kwargs):
        if "dropped" in kwargs:
            raise OSError("power cut")
        return original_commit(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "commit", fail_expiry_commit)
        history.expire(at_minute(3 * MINUTES_PER_DAY), timedelta(days=2))
    assert column(history.current()[1], "seq") == positions
    for _ in range(2):
        history.expire(at_minute(3 * MINUTES_PER_DAY), timedelta(days=2))
    base_backup, retained_log_df = history.current()
    assert (
        column(base_backup.rows("owners"), "id"),
        base_backup.log_position,
        column(retained_log_df, "seq"),
    ) == ([1, MINUTES_PER_DAY], MINUTES_PER_DAY, positions[2:])
    assert set(last_day_files) < set(retained_log_df.inputFiles())
    # begin, extend and expire each commit one version.
    assert TableStore(folder / "history" / "archive").version_number() == 3
    assert (
        column(
            history.recover(at_minute(3 * MINUTES_PER_DAY), store).rows("owners"), "id"
        )
        == positions
    )
    with pytest.raises(RecoveryError):
        history.recover(at_minute(MINUTES_PER_DAY - 1), store)


def test_recovery_quarantines_tainted_and_unusable_entries_and_reports_orphans(
    spark, folder, store
):
    entries = [
        make_log_entry(1, "INSERT", 4, {"email": "junk"}, by="bad"),
        make_log_entry(2, "UPDATE", 4, {"email": "built@on"}),
        make_log_entry(3, "INSERT", 20, {"owner_id": 4}, table_name="pets"),
        make_log_entry(4, "UPDATE", 1, "{"),
    ]
    db = make_pet_shop_db(spark).only("owners", "pets")
    recovered = recovery.recover_excluding_writer(
        take_backup(db, folder, T0), make_change_log_df(spark, entries), "bad", store
    )
    for expected in replay(db, make_change_log_df(spark, entries[2:])):
        assert row_multiset(recovered.rows(expected.name)) == row_multiset(
            expected.rows
        )
    assert [
        column(recovered.rows(f"{kind}_entries"), "seq")
        for kind in ("tainted", "unusable")
    ] == [[1, 2], [4]]
    assert rows(recovered.rows("orphans").select("row_id", "missing_id")) == [(20, 4)]
