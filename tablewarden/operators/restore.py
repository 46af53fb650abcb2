"""Restore tables and rows from backups into a published database.

Every restore verifies the data it read against the backup's recorded row counts and fingerprints
before publishing anything.
"""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tablewarden.concurrency import map_concurrently
from tablewarden.errors import RecoveryError, VerificationError
from tablewarden.operators.backup_runs import DIFFERENCES
from tablewarden.operators.combine import lookup_join, union_all
from tablewarden.operators.integrity import require_intact, run_with_integrity_check
from tablewarden.operators.lineage import find_descendants
from tablewarden.operators.recovery import recover_from_entries
from tablewarden.operators.replay import apply_changes, entries_through
from tablewarden.schema import Database, Table, View
from tablewarden.schema.change_log import CHANGE_LOG
from tablewarden.sources.backups import Backup, content_metrics
from tablewarden.sources.store import Manifest, StoredTable, TableStore


def restore_tables(backup: Backup, store: TableStore, *names: str) -> Manifest:
    """Restore the named tables (all by default) and their views exactly as backed up. Other tables are unchanged."""
    staged_tables = _stage_copies(backup, store, names)
    return store.commit(
        replace=staged_tables,
        views=_get_views_for_tables(backup, names),
        restored_from=backup.backup_id,
    )


def restore_schemas(backup: Backup, store: TableStore, *names: str) -> Manifest:
    """Restore the columns, constraints and views of the named tables (all by default), without any rows."""
    require_intact(backup, *names)
    empty_tables = [StoredTable(table.spec) for table in backup.database(*names)]
    return store.commit(
        replace=empty_tables,
        views=_get_views_for_tables(backup, names),
        restored_from=backup.backup_id,
    )


def restore_data(backup: Backup, store: TableStore, *names: str) -> Manifest:
    """Append the backed-up rows, preserving their keys, to existing tables with the same schema."""
    target_specs = {name: table.spec for name, table in store.latest().tables.items()}
    backup_specs = {
        name: table.spec
        for name, table in backup.tables.items()
        if name in names or not names
    }
    incompatible_names = sorted(
        name for name, spec in backup_specs.items() if target_specs.get(name) != spec
    )
    if incompatible_names:
        raise RecoveryError(
            f"{incompatible_names} are missing or have another schema; restore the schemas before the data"
        )
    return store.commit(
        append=_stage_copies(backup, store, names), restored_from=backup.backup_id
    )


def reload_with_dependents(
    backup: Backup, store: TableStore, table_name: str
) -> list[str]:
    """Overwrite a table and all tables that reference it with their backed-up rows, and return their names."""
    names = store.latest().database().with_dependents(table_name)
    restore_tables(backup, store, *names)
    return names


def restore_lost_rows(backup: Backup, store: TableStore, table_name: str) -> Database:
    """Restore and return a table's rows that are missing from the store, along with their descendants.

    Existing rows are never overwritten, so a second run copies nothing.
    """
    live_db = store.latest().database()
    related_names = [
        name for name in live_db.with_dependents(table_name) if name in backup.tables
    ]
    require_intact(backup, *related_names)
    backup_db = backup.database(*related_names)
    lineage = find_descendants(
        backup_db, _find_missing_rows(live_db[table_name], backup_db[table_name])
    )
    missing_rows = [
        _find_missing_rows(live_db[name], lineage.included(name)).distinct()
        for name in lineage.table_names
    ]
    staged_tables = store.stage_all(missing_rows)
    restored_db = store.open_all(staged_tables)
    repaired_table = live_db[table_name].with_rows(
        live_db[table_name].rows.unionByName(restored_db[table_name].rows)
    )
    if not _find_missing_rows(repaired_table, backup_db[table_name]).rows.isEmpty():
        raise VerificationError(
            f"some {table_name} of {backup.name} would still be missing"
        )
    store.commit(append=staged_tables, restored_from=backup.backup_id)
    return restored_db


def restore_with_differential(
    full_backup: Backup, differential: Backup, store: TableStore
) -> Manifest:
    """Restore the tables to their state when the differential backup was taken."""
    _require_matching_base(full_backup, differential)
    table_names = differential.notes["covers"]

    def merge_and_stage(full_backup: Backup, differential: Backup) -> list[StoredTable]:
        changes = differential.rows(DIFFERENCES)
        return store.stage_all(
            apply_changes(table, changes)
            for table in full_backup.database(*table_names)
        )

    tables = run_with_integrity_check(
        merge_and_stage, [full_backup, differential], *table_names
    )
    return store.commit(
        tables,
        views=_get_views_for_tables(full_backup, table_names),
        restored_from=differential.backup_id,
    )


def restore_with_increments(
    full_backup: Backup,
    increments: Sequence[Backup],
    store: TableStore,
    *names: str,
    through: int,
) -> Manifest:
    """Restore the tables to log position ``through``. The incremental backup chain must reach it without gaps.

    An entry that arrived after the incremental backup covering its position was taken counts as a gap.
    """
    chain = []
    last_seq = full_backup.log_position
    entry_count = full_backup.notes.get("log_digest", [0])[0]
    for increment in sorted(
        increments, key=lambda increment: increment.notes["through"]
    ):
        _require_matching_base(full_backup, increment)
        if increment.notes["after"] != last_seq:
            break
        if increment.notes["entries_before"] > entry_count:
            raise RecoveryError(
                f"entries up to position {last_seq} arrived late and are missing from the chain"
            )
        chain.append(increment)
        last_seq = increment.notes["through"]
        entry_count = entry_count + increment.row_count(CHANGE_LOG.name)
    if not chain or last_seq < through:
        raise RecoveryError(
            f"the increment after position {last_seq} is missing, so {through} cannot be reached"
        )
    map_concurrently(store.spark, require_intact, chain)
    entries = union_all(increment.rows(CHANGE_LOG.name) for increment in chain)
    return recover_from_entries(
        full_backup, entries_through(entries, through), store, *names
    )


def _stage_copies(
    backup: Backup, store: TableStore, names: Sequence[str]
) -> list[StoredTable]:
    """Stage and verify copies of the backed-up tables. Metrics are collected during the write to avoid a second scan."""
    try:
        backup_db = backup.database(*names)
        staged_tables = map_concurrently(
            store.spark,
            lambda table: store.stage(table, content_metrics(table.spec)),
            backup_db,
        )
    except (PySparkException, Py4JJavaError):
        require_intact(backup, *names)
        raise
    corrupt_names = [
        table.spec.name
        for table in staged_tables
        if table.stats != backup.tables[table.spec.name].stats
    ]
    if corrupt_names:
        raise VerificationError(
            f"{backup.name} is damaged: {corrupt_names} no longer match its manifest"
        )
    return staged_tables


def _get_views_for_tables(backup: Backup, names: Sequence[str]) -> dict[str, View]:
    return {
        name: view
        for name, view in backup.views.items()
        if set(view.table_names) <= set(names or backup.tables)
    }


def _find_missing_rows(target: Table, source: Table) -> Table:
    existing_keys = target.distinct().rows.select(target.key)
    return source.with_rows(
        lookup_join(source.rows, existing_keys, [target.key], "left_anti")
    )


def _require_matching_base(full_backup: Backup, dependent_backup: Backup) -> None:
    if dependent_backup.notes.get("base_id") != full_backup.backup_id:
        raise RecoveryError(
            f"{dependent_backup.name} was not taken against {full_backup.name}"
        )
