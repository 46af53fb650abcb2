"""Point-in-time recovery from a base backup and the change log to a timestamp, log position or restore point."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.concurrency import run_concurrently
from tablewarden.errors import MissingDataError, RecoveryError, WriteRejectedError
from tablewarden.functions.times import to_naive_utc
from tablewarden.operators.census import require_row_counts
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.integrity import run_with_integrity_check
from tablewarden.operators.replay import (
    NetChanges,
    deduplicate_entries,
    entries_after,
    filter_entries_by_table,
    entries_through,
    is_usable,
    last_position,
    log_digest,
    positions_at,
    replay,
    row_counts_at,
    complete_batches_through,
)
from tablewarden.operators.taint import trace_taint
from tablewarden.operators.validation import find_orphan_rows
from tablewarden.schema import Database, Table
from tablewarden.schema.change_log import CHANGE_LOG, ROW_KEY_COLUMNS
from tablewarden.sources.backups import Backup
from tablewarden.sources.files import Location
from tablewarden.sources.journal import Journal
from tablewarden.sources.literals import empty_table
from tablewarden.sources.store import Manifest, StoredTable, TableStore
from tablewarden.workspace import materialize, drop_scratch_tables

TAINTED_ENTRIES = CHANGE_LOG.renamed("tainted_entries")


def stage_recovery(
    base: Backup, entries: DataFrame, store: TableStore, *table_names: str
) -> list[StoredTable]:
    """Replay the ``entries`` missing from the base backup and stage the given tables (all by default).

    The last staged table holds the unusable entries. A base backup that no longer matches its recorded
    row counts and fingerprints is rejected.
    """

    def replay_and_stage(base: Backup) -> list[StoredTable]:
        db = base.database(*table_names)
        changes = NetChanges(get_entries_to_replay(base, entries), db.names)
        return store.stage_all([*changes.applied_to(db), changes.unusable()])

    return run_with_integrity_check(replay_and_stage, [base], *table_names)


def get_entries_to_replay(base: Backup, log: DataFrame) -> DataFrame:
    """Return the entries after the base backup's position, or the full log if earlier entries arrived late.

    Replaying from the start is safe, since only each row's latest entry is applied. A log with only some
    of the earlier entries is rejected: a late-arriving entry could overwrite a newer change missing from that log.
    """
    if base.log_position is None:
        return log
    digest = log_digest(entries_through(log, base.log_position))
    recorded_digest = base.notes.get("log_digest", [0, "0"])
    if digest == recorded_digest or digest[0] == 0:
        return entries_after(log, base.log_position)
    if digest[0] < recorded_digest[0]:
        raise RecoveryError(
            f"the log must hold all or none of the entries that {base.name} already reflects"
        )
    return log


def recover_from_entries(
    base: Backup,
    entries: DataFrame,
    store: TableStore,
    *table_names: str,
    last_seq: int | None = None,
    expected_counts: Mapping[str, int] | None = None,
) -> Manifest:
    """Publish the tables staged by :func:`stage_recovery`, recording the final position in the ``last_seq`` note.

    Pass ``last_seq`` if it is known, to avoid an extra scan of the log. Nothing is published if the
    row counts do not match ``expected_counts``.
    """
    (*tables, unusable_table), recovered_seq = run_concurrently(
        store.spark,
        lambda: stage_recovery(base, entries, store, *table_names),
        lambda: last_position(entries) if last_seq is None else last_seq,
    )
    if expected_counts is not None:
        require_row_counts(expected_counts, store.open_all(tables))
    recovered_seq = base.log_position if recovered_seq is None else recovered_seq
    return store.commit(
        [*tables, unusable_table],
        views=base.views,
        restored_from=base.backup_id,
        last_seq=recovered_seq,
    )


def recover_to_time(
    base: Backup,
    log: DataFrame,
    target_time: datetime,
    store: TableStore,
    *table_names: str,
    inclusive: bool = True,
) -> Manifest:
    """Recover to the state at ``target_time``, which must not be earlier than the base backup."""
    if to_naive_utc(target_time) < base.taken_at:
        raise RecoveryError(
            f"{base.name} was taken at {base.taken_at}, after the target {target_time}"
        )
    (position,) = positions_at(log, [target_time], inclusive=inclusive)
    if position is not None:
        _require_target_not_before_base(base, position)
    return recover_from_entries(
        base, entries_through(log, position), store, *table_names, last_seq=position
    )


def recover_to_position(
    base: Backup,
    log: DataFrame,
    position: int | None,
    store: TableStore,
    *table_names: str,
) -> Manifest:
    """Recover to a log position. Any batch that extends past the position is excluded entirely."""
    _require_target_not_before_base(base, position)
    return recover_from_entries(
        base, complete_batches_through(log, position), store, *table_names
    )


def recover_excluding_writer(
    base: Backup, log: DataFrame, writer: str, store: TableStore
) -> Manifest:
    """Recover to the end of the log, excluding the batches of ``writer`` and all batches that depend on them.

    The excluded entries are published for review as ``tainted_entries``, along with the remaining
    ``unusable_entries`` and the ``orphans`` left after the exclusion.
    """
    tainted_batches = trace_taint(log, writer)
    tainted_entries = filter_entries_by_table(
        lookup_join(log, tainted_batches, ["batch_id"], "left_semi"), *base.tables
    )
    if not entries_through(tainted_entries, base.log_position).isEmpty():
        raise RecoveryError(
            f"{base.name} already holds writes that go back to {writer}"
        )
    (*tables, unusable_table), tainted_table = run_concurrently(
        store.spark,
        lambda: stage_recovery(
            base, lookup_join(log, tainted_batches, ["batch_id"], "left_anti"), store
        ),
        lambda: store.stage(
            Table(TAINTED_ENTRIES, deduplicate_entries(tainted_entries))
        ),
    )
    drop_scratch_tables(tainted_batches)
    orphans_table = store.stage(
        Table.of("orphans", find_orphan_rows(store.open_all(tables)))
    )
    return store.commit(
        [*tables, unusable_table, tainted_table, orphans_table],
        views=base.views,
        restored_from=base.backup_id,
    )


def get_tainted_rows(
    repaired_db: Database, tainted_entries: DataFrame
) -> tuple[Database, Database]:
    """Return two states of the rows written by usable tainted entries: after a full replay, and in ``repaired_db``.

    No other row can differ between the two. Once a row has a tainted write, all its later writes are tainted
    too, so these entries alone determine the first state, without the base backup or the rest of the log.
    """
    spark = repaired_db.spark
    keys = tainted_entries.where(is_usable()).select(*ROW_KEY_COLUMNS).distinct()
    replayed_db, tainted_keys = run_concurrently(
        spark,
        lambda: replay(
            Database(empty_table(spark, table.spec) for table in repaired_db),
            tainted_entries,
        ),
        lambda: materialize(keys, partition_by="table_name"),
    )

    def filter_to_tainted_keys(table: Table) -> Table:
        return table.with_rows(
            lookup_join(
                table.rows,
                filter_entries_by_table(tainted_keys, table.name),
                {table.key: "row_id"},
                "left_semi",
            )
        )

    return replayed_db, Database(map(filter_to_tainted_keys, repaired_db))


@dataclass(frozen=True)
class RestorePoint:
    """A named log position and each table's row count at that position."""

    point_name: str
    point_time: str
    point_seq: int | None
    row_counts: dict[str, int]


class RestorePoints:
    """A registry of restore points, stored as a journal in one folder."""

    def __init__(self, folder: Location):
        self._journal = Journal(folder)

    def create(
        self, base: Backup, log: DataFrame, times_by_name: Mapping[str, datetime]
    ) -> None:
        """Create a restore point for the base backup's tables at each given time. Names cannot be reused."""
        duplicate_names = self._by_name().keys() & times_by_name.keys()
        if duplicate_names:
            raise WriteRejectedError(
                f"the restore points {sorted(duplicate_names)} already exist"
            )
        positions = positions_at(log, list(times_by_name.values()))
        for position in positions:
            _require_target_not_before_base(base, position)
        entries = get_entries_to_replay(base, log)
        counts_per_position = run_with_integrity_check(
            lambda base: row_counts_at(base.database(), entries, positions), [base]
        )
        for (name, timestamp), position, row_counts in zip(
            times_by_name.items(), positions, counts_per_position
        ):
            self._journal.append(
                asdict(
                    RestorePoint(
                        name, to_naive_utc(timestamp).isoformat(), position, row_counts
                    )
                )
            )

    def recover(
        self, name: str, base: Backup, log: DataFrame, store: TableStore
    ) -> Manifest:
        """Recover the restore point's tables, publishing them only if they match its recorded row counts."""
        points = self._by_name()
        if name not in points:
            raise MissingDataError(f"no restore point {name!r} among {sorted(points)}")
        point = points[name]
        _require_target_not_before_base(base, point.point_seq)
        entries = entries_through(log, point.point_seq)
        row_counts = point.row_counts
        return recover_from_entries(
            base,
            entries,
            store,
            *row_counts,
            last_seq=point.point_seq,
            expected_counts=row_counts,
        )

    def baselines(self) -> DataFrame:
        """Return the recorded row counts as ``point_name``, ``point_seq``, ``table_name`` and ``baseline_rows``."""
        points = self._journal.read_all(
            "point_name string, point_seq bigint, row_counts map<string, bigint>"
        )
        return points.select(
            "point_name",
            "point_seq",
            F.explode("row_counts").alias("table_name", "baseline_rows"),
        )

    def _by_name(self) -> dict[str, RestorePoint]:
        points = (
            RestorePoint(**self._journal.read(n + 1))
            for n in range(self._journal.last_number())
        )
        return {point.point_name: point for point in points}


def _require_target_not_before_base(base: Backup, position: int | None) -> None:
    if base.log_position is not None and (
        position is None or position < base.log_position
    ):
        raise RecoveryError(
            f"{base.name} is already at position {base.log_position}, past the target {position}"
        )
