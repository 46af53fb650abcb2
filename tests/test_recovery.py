"""Tests for log replay, diffs, verification and all restore modes, including cases that must be rejected.

The truncated row images and corrupt files are synthetic test data.
"""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewarden.errors import (
    MissingDataError,
    RecoveryError,
    VerificationError,
    WriteRejectedError,
)
from tablewarden.operators.backup_runs import (
    run_scheduled_backup,
    take_differential_backup,
    take_incremental_backup,
)
from tablewarden.operators.diff import diff_databases
from tablewarden.operators.integrity import check_restored, find_corrupt_tables
from tablewarden.operators.log_analysis import compact_log
from tablewarden.operators.recovery import (
    RestorePoints,
    recover_to_position,
    recover_to_time,
)
from tablewarden.operators.replay import (
    NetChanges,
    apply_changes,
    positions_at,
    replay,
    row_counts_at,
)
from tablewarden.operators.restore import (
    reload_with_dependents,
    restore_data,
    restore_lost_rows,
    restore_schemas,
    restore_tables,
    restore_with_differential,
    restore_with_increments,
)
from tablewarden.operators.undo import plan_undo, reversing_batch
from tablewarden.schema.hospital import APPOINTMENTS, PATIENTS
from tablewarden.sources.backups import list_backups, take_backup
from tablewarden.sources.extracts import read_database, read_log
from tablewarden.sources.journal import Journal
from tests.helpers import (
    MEALS,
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


@pytest.fixture
def log(spark):
    entries = [
        make_log_entry(1, "DELETE", 1),
        make_log_entry(2, "INSERT", 1, {"email": "back@x"}),
        make_log_entry(3, "UPDATE", 1, '{"email":"cut'),
        make_log_entry(4, "DELETE", 2, batch=4, at=at_minute(9)),
        make_log_entry(5, "DELETE", 3, batch=4, at=at_minute(9)),
        make_log_entry(6, "UPDATE", 8, {"id": 0, "email": "new@x"}),
    ]
    return make_change_log_df(spark, entries[::-1] + entries)


@pytest.fixture
def backup(spark, folder):
    return take_backup(make_pet_shop_db(spark), folder / "backups", T0)


def list_data_files(root, stored_table):
    return sorted(Path((root / stored_table.folders[0]).path).glob("part-*"))


def append_untracked_rows(root, stored_table, extra_table):
    extra_table.rows.write.mode("append").parquet((root / stored_table.folders[0]).path)


def test_replay_applies_usable_entry_with_highest_seq(spark, log):
    changes = NetChanges(log, ["owners", "pets", "meals"])
    replayed = changes.applied_to(make_pet_shop_db(spark))
    assert sorted(rows(replayed["owners"].rows)) == [(1, "back@x"), (8, "new@x")]
    assert column(replayed["meals"].rows, "id") == [100, 101, 102]
    assert rows(changes.unusable().rows) == [
        make_log_entry(3, "UPDATE", 1, '{"email":"cut')
    ]


def test_log_position_stops_before_first_later_entry_with_out_of_order_timestamps(log):
    assert positions_at(
        log, [at_minute(0), at_minute(2), at_minute(8), at_minute(9)]
    ) == [None, 2, 3, 6]
    assert positions_at(log, [at_minute(2)], inclusive=False) == [1]


def test_counts_rows_at_multiple_log_positions(spark, log):
    counts = row_counts_at(make_pet_shop_db(spark), log, [None, 1, 3, 5, 6])
    assert counts == [
        {"owners": owner_count, "pets": 4, "meals": 3}
        for owner_count in (3, 2, 3, 1, 2)
    ]


def test_diff_and_compacted_log_both_reproduce_live_state(spark, odd_dir):
    db = read_database(spark, odd_dir, [PATIENTS, APPOINTMENTS])
    log = read_log(spark, odd_dir)
    live_db = replay(db, log)
    for changes in (diff_databases(db, live_db), compact_log(log)):
        assert [row_multiset(apply_changes(t, changes).rows) for t in db] == [
            row_multiset(t.rows) for t in live_db
        ]


def test_point_in_time_recovery_records_position_and_rejects_time_before_backup(
    backup, log, store
):
    with pytest.raises(RecoveryError):
        recover_to_time(backup, log, at_minute(-1), store)
    recovered = recover_to_time(backup, log, at_minute(1), store)
    assert (column(recovered.rows("owners"), "id"), recovered.notes["last_seq"]) == (
        [2, 3],
        1,
    )


def test_mid_batch_position_falls_back_to_previous_batch(backup, log, store):
    recovered = recover_to_position(backup, log, 4, store, "owners")
    assert (column(recovered.rows("owners"), "id"), recovered.notes["last_seq"]) == (
        [1, 2, 3],
        3,
    )


def test_restore_points_validate_names_and_row_counts(backup, log, folder, store):
    restore_points = RestorePoints(folder / "points")
    restore_points.create(backup, log, {"early": at_minute(1)})
    with pytest.raises(WriteRejectedError):
        restore_points.create(backup, log, {"early": at_minute(2)})
    with pytest.raises(MissingDataError):
        restore_points.recover("unheard of", backup, log, store)
    with pytest.raises(VerificationError):
        restore_points.recover("early", backup, log.where("seq > 1"), store)
    assert store.version_number() == 0
    assert column(
        restore_points.recover("early", backup, log, store).rows("owners"), "id"
    ) == [2, 3]


def test_incremental_restore_requires_complete_chain_and_matching_full_backup(
    spark, backup, log, folder, store
):
    chain = [
        take_incremental_backup(backup, log, folder / "chain", T0, *seq_range)
        for seq_range in [(None, 2), (2, 4), (4, 6)]
    ]
    for missing in chain:
        with pytest.raises(RecoveryError, match="missing"):
            restore_with_increments(
                backup,
                [increment for increment in chain if increment is not missing],
                store,
                through=6,
            )
    with pytest.raises(RecoveryError, match="not taken against"):
        restore_with_increments(
            take_backup(make_pet_shop_db(spark), folder, T0), chain, store, through=6
        )
    assert column(
        restore_with_increments(backup, chain[::-1], store, through=6).rows("owners"),
        "id",
    ) == [1, 8]


def test_differential_stores_only_changes_and_requires_matching_full_backup(
    spark, backup, log, folder, store
):
    differential = take_differential_backup(
        backup, replay(backup.database(), log), folder, at_minute(9)
    )
    assert differential.row_count("differences") == 4
    with pytest.raises(RecoveryError):
        restore_with_differential(
            take_backup(make_pet_shop_db(spark), folder, T0), differential, store
        )
    assert column(
        restore_with_differential(backup, differential, store).rows("owners"), "id"
    ) == [1, 8]


def test_schemas_must_be_restored_before_data(backup, store):
    with pytest.raises(RecoveryError):
        restore_data(backup, store, "owners")
    empty_table = restore_schemas(backup, store, "owners").table("owners")
    assert (empty_table.spec, empty_table.rows.count()) == (OWNERS, 0)
    assert restore_data(backup, store, "owners").rows("owners").count() == 3


def test_restore_with_row_count_mismatch_is_not_published(spark, backup, store):
    append_untracked_rows(
        backup.root, backup.tables["owners"], table(spark, OWNERS, [(9, "stray@x")])
    )
    with pytest.raises(VerificationError):
        restore_tables(backup, store)
    assert store.version_number() == 0


def test_restore_lost_rows_is_idempotent_and_preserves_existing_rows(
    spark, backup, store
):
    db = make_pet_shop_db(spark)
    updated_pets = db["pets"].with_rows(
        db["pets"].rows.where("id = 11").withColumn("kind", F.lit("wolf"))
    )
    store.publish(
        db["owners"].where(F.col("id") > 1),
        updated_pets,
        db["meals"].where(F.lit(False)),
    )
    restored = restore_lost_rows(backup, store, "owners")
    assert {t.name: column(t.rows, "id") for t in restored} == {
        "owners": [1],
        "pets": [10],
        "meals": [100],
    }
    assert all(t.rows.isEmpty() for t in restore_lost_rows(backup, store, "owners"))
    assert column(store.latest().rows("pets"), "kind") == ["cat", "wolf"]


def test_reload_includes_dependent_tables_but_not_parents(spark, backup, store):
    store.publish(*(t.where(F.lit(False)) for t in make_pet_shop_db(spark)))
    assert reload_with_dependents(backup, store, "pets") == ["pets", "meals"]
    assert [t.rows.count() for t in store.latest().database()] == [0, 4, 4]


def test_corrupt_file_does_not_abort_other_integrity_checks(backup):
    # Simulate corruption by overwriting a data file with invalid bytes.
    list_data_files(backup.root, backup.tables["pets"])[-1].write_bytes(b"not parquet")
    for file in list_data_files(backup.root, backup.tables["meals"]):
        file.unlink()
    assert find_corrupt_tables(backup.root, backup.tables.values()) == {
        "pets": "count_mismatch",
        "meals": "missing",
    }


def test_changed_value_fails_content_check_despite_matching_row_counts(spark):
    source_db = make_pet_shop_db(spark)
    restored_db = source_db.with_tables(
        table(spark, OWNERS, [(1, "a@x"), (2, "b@x"), (3, "C@x")])
    )
    assert rows(check_restored(source_db, restored_db).where("status = 'fail'")) == [
        ("content", "owners", 0, 2, "fail")
    ]


def test_counts_rows_orphans_and_domain_violations_with_duplicate_parent_keys(spark):
    owners = table(spark, OWNERS, [(1, "a@x"), (1, "b@x")])
    meals = table(
        spark,
        MEALS,
        [(100, 10, 0), (100, 10, 0), (101, 12, None), (102, 99, 5)],
        has_copies=True,
    )
    db = make_pet_shop_db(spark).with_tables(owners, meals)
    report_df = check_restored(
        db, db, foreign_keys=["pets.owner_id", "meals.pet_id"], domains=["meals.grams"]
    )
    assert sorted(rows(report_df.where("status = 'fail' OR target = 'pets'"))) == [
        ("content", "pets", 0, 0, "pass"),
        ("domain", "meals.grams", 0, 2, "fail"),
        ("orphans", "meals.pet_id", 0, 1, "fail"),
        ("orphans", "pets.owner_id", 0, 2, "fail"),
        ("row_count", "pets", 4, 4, "pass"),
    ]


def test_scheduled_backup_resumes_and_rewrites_only_tables_that_failed_verification(
    spark, log, folder
):
    db = make_pet_shop_db(spark)
    assert (
        run_scheduled_backup(db, log, folder, "night", at_minute(2), max_tables=2)
        is None
    )
    with pytest.raises(WriteRejectedError):
        run_scheduled_backup(db, log, folder, "night", at_minute(1))
    (owners_folder,) = Path(folder.path).glob("night/data/owners-*")
    db["owners"].rows.write.mode("append").parquet(str(owners_folder))
    with pytest.raises(VerificationError):
        run_scheduled_backup(db, log, folder, "night", at_minute(2))
    assert list_backups(folder) == []

    completed = run_scheduled_backup(db, log, folder, "night", at_minute(2))
    assert [row_multiset(t.rows) for t in completed.database()] == [
        row_multiset(t.rows) for t in replay(db, log.where("seq <= 2"))
    ]
    assert completed.log_position == 2
    assert (
        run_scheduled_backup(db, log, folder, "night", at_minute(2)).backup_id
        == completed.backup_id
    )
    write_attempts = [
        child.name.partition("-")[0] for child in (completed.root / "data").children()
    ]
    assert write_attempts == ["meals", "owners", "owners", "pets"]
    run_statuses = [
        Journal(folder / "runs").read(number)["status"] for number in (2, 4, 6, 8)
    ]
    assert run_statuses == ["stopped", "failed", "failed", "complete"]


def test_reversing_batch_undoes_all_changes_except_conflicts(spark):
    before_images = {
        row_id: {"id": row_id, "email": email}
        for row_id, email in [(1, "a@x"), (2, "b@x"), (3, "c@x")]
    }
    entries = [
        make_log_entry(1, "UPDATE", 1, {"email": "oops"}, before_images[1], by="bad"),
        make_log_entry(2, "DELETE", 2, None, before_images[2], by="bad"),
        make_log_entry(3, "UPDATE", 3, {"email": "oops"}, before_images[3], by="bad"),
        make_log_entry(4, "INSERT", 4, {"email": "junk"}, by="bad"),
        make_log_entry(5, "INSERT", 5, {"email": "junk"}, by="bad"),
        make_log_entry(6, "DELETE", 5, by="bad"),
        make_log_entry(7, "UPDATE", 3, {"email": "kept@x"}),
    ]
    log = make_change_log_df(spark, entries)
    reversal_df = reversing_batch(plan_undo(log, "bad"), log, "admin", T0)
    assert sorted(rows(reversal_df.select("seq", "batch_id", "row_id"))) == [
        (8, 8, 4),
        (9, 8, 2),
        (10, 8, 1),
    ]
    reverted_db = replay(make_pet_shop_db(spark), log.unionByName(reversal_df))
    assert sorted(rows(reverted_db["owners"].rows)) == [
        (1, "a@x"),
        (2, "b@x"),
        (3, "kept@x"),
    ]
