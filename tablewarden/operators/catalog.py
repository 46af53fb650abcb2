"""A catalog of full, differential and incremental backups that resolves the backup chain for a restore."""

from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import functions as F

from tablewarden.errors import RecoveryError, WriteRejectedError
from tablewarden.functions.times import to_naive_utc
from tablewarden.operators.backup_runs import DIFFERENCES, compute_backup_diff
from tablewarden.operators.combine import last_per_key, union_all
from tablewarden.operators.integrity import run_with_integrity_check
from tablewarden.operators.replay import apply_changes, is_delete
from tablewarden.schema import Database, Table
from tablewarden.schema.change_log import ROW_KEY_COLUMNS
from tablewarden.sources.backups import Backup, BackupWriter
from tablewarden.sources.buckets import bucket_count
from tablewarden.sources.files import Location
from tablewarden.sources.journal import Journal
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.store import Manifest, StoredTable, TableStore
from tablewarden.workspace import materialize

KINDS = ("full", "differential", "incremental")
ROW_ORIGINS = "row_origins"

_CHANGE_SCHEMA = (
    "row_id bigint, table_name string, operation string, new_data string, seq int"
)


@dataclass(frozen=True)
class CatalogEntry:
    """Metadata for a completed backup. Row counts and fingerprints are stored in the backup's manifest."""

    backup_no: int
    kind: str
    taken_at: str
    parent_no: int | None
    name: str
    backup_id: str


class BackupCatalog:
    """Backups numbered chronologically from 1. A backup is committed once recorded in the ``catalog`` journal."""

    def __init__(self, root: Location):
        self.root = root
        self._journal = Journal(root / "catalog")

    def entries(self) -> list[CatalogEntry]:
        return [
            CatalogEntry(**self._journal.read(index + 1))
            for index in range(self._journal.last_number())
        ]

    def take(self, db: Database, kind: str, taken_at: datetime) -> CatalogEntry:
        """Back up ``db``, the snapshot at ``taken_at``. Idempotent for the same kind and timestamp.

        A differential stores the rows changed since the last full backup; an incremental stores those
        changed since the previous backup of any kind. Full backups are bucketed by each table's key,
        so that diffs and restores do not have to shuffle them.
        """
        if kind not in KINDS:
            raise ValueError(f"the kind must be one of {KINDS}")
        entries = self.entries()
        timestamp = to_naive_utc(taken_at).isoformat()
        for entry in entries:
            if (entry.kind, entry.taken_at) == (kind, timestamp):
                return entry
        if entries and timestamp < entries[-1].taken_at:
            raise WriteRejectedError(
                f"{self.root} already holds a backup of {entries[-1].taken_at}"
            )
        parents = [
            entry for entry in entries if entry.kind == "full" or kind == "incremental"
        ]
        if kind != "full" and not parents:
            raise WriteRejectedError(f"{self.root} holds no full backup to build on")

        writer = BackupWriter(self.root, taken_at, kind)
        parent_no = None if kind == "full" else parents[-1].backup_no
        if parent_no is None:
            tables = writer.copy_all(map(_with_buckets, db.distinct()))
        else:
            chain = self._chain(parent_no)

            def write_diff(*backups: Backup) -> list[StoredTable]:
                previous_db, _ = _replay_backup_chain(dict(zip(chain, backups)))
                return writer.copy_all([compute_backup_diff(previous_db, db)])

            tables = run_with_integrity_check(write_diff, [*chain.values()])
        backup = writer.finish(tables, parent_no=parent_no)
        entry = CatalogEntry(
            len(entries) + 1, kind, timestamp, parent_no, backup.name, backup.backup_id
        )
        self._journal.append(asdict(entry), after=len(entries))
        return entry

    def restore(self, as_of: datetime, store: TableStore) -> Manifest:
        """Restore the latest backup at or before ``as_of`` to ``store``, using only that backup and its ancestors.

        ``row_origins`` records the ``backup_no`` of every row not taken from the full backup, whose number is
        stored in the ``full_no`` note. Fails if any backup in the chain is missing, incomplete or corrupt.
        """
        eligible = [
            entry
            for entry in self.entries()
            if datetime.fromisoformat(entry.taken_at) <= to_naive_utc(as_of)
        ]
        if not eligible:
            raise RecoveryError(f"{self.root} holds no backup from {as_of} or before")
        chain = self._chain(eligible[-1].backup_no)

        def stage_tables(*backups: Backup) -> list[StoredTable]:
            db, origins = _replay_backup_chain(dict(zip(chain, backups)))
            return store.stage_all([*db, origins])

        tables = run_with_integrity_check(stage_tables, [*chain.values()])
        return store.commit(
            tables, restored_from=eligible[-1].backup_id, full_no=min(chain)
        )

    def _chain(self, backup_no: int) -> dict[int, Backup]:
        """Return a backup and its ancestors keyed by backup number, starting with the full backup."""
        chain = {}
        while backup_no is not None:
            entry = CatalogEntry(**self._journal.read(backup_no))
            chain[backup_no] = Backup.open(self.root / entry.name)
            if chain[backup_no].backup_id != entry.backup_id:
                raise RecoveryError(
                    f"{entry.name} is not the backup that the catalog lists"
                )
            backup_no = entry.parent_no
        return dict(reversed(chain.items()))


def _with_buckets(table: Table) -> Table:
    return replace(table, buckets=table.buckets or bucket_count(table.rows))


def _replay_backup_chain(chain: dict[int, Backup]) -> tuple[Database, Table]:
    """Return a chain's final tables and row origins. Changes are compacted once to the latest per key."""
    (_, full_backup), *deltas = chain.items()
    changes = create_literal_df(full_backup.root.spark, [], _CHANGE_SCHEMA)
    if deltas:
        all_changes = union_all(
            backup.rows(DIFFERENCES).withColumn("seq", F.lit(number))
            for number, backup in deltas
        )
        changes = materialize(
            last_per_key(all_changes, ROW_KEY_COLUMNS, "seq"), partition_by="table_name"
        )
    origins = changes.where(~is_delete()).select(
        *ROW_KEY_COLUMNS, F.col("seq").alias("backup_no")
    )
    return Database(
        apply_changes(table, changes) for table in full_backup.database()
    ), Table.of(ROW_ORIGINS, origins)
