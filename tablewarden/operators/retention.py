"""Retention of a bounded recovery history: one base backup plus the subsequent change log entries."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.concurrency import run_concurrently
from tablewarden.errors import MissingDataError
from tablewarden.functions.times import to_naive_utc
from tablewarden.operators.backup_runs import run_scheduled_backup
from tablewarden.operators.integrity import require_intact
from tablewarden.operators.recovery import recover_to_time
from tablewarden.operators.replay import (
    deduplicate_entries,
    entries_after,
    filter_entries_by_table,
)
from tablewarden.schema import Database, Table
from tablewarden.schema.change_log import CHANGE_LOG
from tablewarden.sources.backups import Backup, take_backup
from tablewarden.sources.files import Location
from tablewarden.sources.store import Manifest, StoredTable, TableStore


class RecoveryHistory:
    """Manages base backups in ``root/bases`` and a date-partitioned log archive in ``root/archive``.

    Each archive version references its base backup, so a single commit switches both atomically.
    A run that fails before committing has no effect on recovery.
    """

    def __init__(self, root: Location):
        self._bases = root / "bases"
        self._archive = TableStore(root / "archive")

    def begin(self, db: Database, log: DataFrame, taken_at: datetime) -> None:
        """Take the initial backup and archive the tables' log entries, unless already initialized.

        No entry in ``log`` may have been applied to the tables yet.
        """
        if self._archive.version_number() == 0:
            base, staged_entries = run_concurrently(
                db.spark,
                lambda: take_backup(db.distinct(), self._bases, taken_at),
                lambda: self._stage(
                    deduplicate_entries(filter_entries_by_table(log, *db.names))
                ),
            )
            self._archive.commit([staged_entries], base=base.name)

    def extend(self, log: DataFrame) -> None:
        """Append entries for the base backup's tables that follow its log position and are not yet archived."""
        base, archived_entries = self.current()
        new_entries = entries_after(
            filter_entries_by_table(log, *base.tables), base.log_position
        ).join(archived_entries, "seq", "left_anti")
        self._archive.commit(
            append=[self._stage(deduplicate_entries(new_entries))], base=base.name
        )

    def current(self) -> tuple[Backup, DataFrame]:
        """Return the current base backup and the archived entries that follow it."""
        manifest = self._archive.latest()
        if not manifest.tables:
            raise MissingDataError(
                f"{self._archive.root.parent} holds no recovery history"
            )
        return Backup.open(self._bases / manifest.notes["base"]), manifest.rows(
            CHANGE_LOG.name
        )

    def recover(self, target: datetime, store: TableStore) -> Manifest:
        """Run a point-in-time recovery. A target before the base backup is outside retention and is rejected."""
        return recover_to_time(*self.current(), target, store)

    def expire(self, now: datetime, retention: timedelta) -> None:
        """Compact entries into a new base backup as of ``now - retention``, then drop them and the old base.

        Only date partitions with both expired and retained entries are rewritten. Dropped directories are
        left unreferenced and listed in the ``dropped`` manifest note for storage lifecycle rules to delete.
        """
        old_base, entries = self.current()
        cutoff = to_naive_utc(now) - retention
        if cutoff <= old_base.taken_at:
            return
        require_intact(old_base)
        backup_name = f"base-{cutoff:%Y%m%dT%H%M%S}"
        new_base = run_scheduled_backup(
            old_base.database(),
            entries,
            self._bases,
            backup_name,
            cutoff,
            views=old_base.views,
        )
        require_intact(new_base)

        is_expired = F.col("seq") <= F.lit(new_base.log_position)
        expiry_by_day = (
            entries.groupBy(_change_date())
            .agg(F.bool_or(is_expired), F.bool_and(is_expired))
            .collect()
        )
        affected_days = [day for day, any_expired, _ in expiry_by_day if any_expired]
        days_to_rewrite = [
            day
            for day, any_expired, all_expired in expiry_by_day
            if any_expired and not all_expired
        ]
        stored_log = self._archive.latest().tables[CHANGE_LOG.name]
        rewritten = self._stage(
            entries_after(
                self._archive.open(stored_log.only_parts(days_to_rewrite)).rows,
                new_base.log_position,
            )
        )
        dropped_paths = [
            old_base.root.path,
            *(
                (self._archive.root / folder).path
                for folder in stored_log.only_parts(affected_days).folders
            ),
        ]
        self._archive.commit(
            [stored_log.without_parts(affected_days).followed_by(rewritten)],
            base=new_base.name,
            dropped=dropped_paths,
        )

    def _stage(self, entries: DataFrame) -> StoredTable:
        return self._archive.stage_parts(
            Table(CHANGE_LOG, entries.repartitionByRange(_change_date(), "seq")),
            _change_date(),
        )


def _change_date() -> Column:
    return F.col("changed_at").cast("date")
