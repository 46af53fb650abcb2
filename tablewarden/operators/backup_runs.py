"""Backup jobs: scheduled (resumable), hourly, differential and incremental."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta, timezone
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.concurrency import map_concurrently, run_concurrently
from tablewarden.errors import VerificationError, WriteRejectedError
from tablewarden.functions.hashing import fingerprint
from tablewarden.functions.times import timestamp_lit
from tablewarden.operators.diff import diff_databases
from tablewarden.operators.integrity import find_corrupt_tables, require_intact
from tablewarden.operators.replay import (
    deduplicate_entries,
    entries_after,
    entries_through,
    log_digest,
    positions_at,
    replay,
)
from tablewarden.schema import Database, Table, View
from tablewarden.schema.change_log import CHANGE_LOG
from tablewarden.sources.backups import Backup, BackupWriter, is_finished, take_backup
from tablewarden.sources.daily_log import DailyLog
from tablewarden.sources.files import Location
from tablewarden.sources.journal import Journal
from tablewarden.sources.sql_text import dump_database, write_statements

RECENT_WINDOW = timedelta(days=7)
DIFFERENCES = "differences"

_ARCHIVE_RUN_SCHEMA = "run_no int, copied bigint, first_seq bigint, last_seq bigint, archived_total bigint"

logger = logging.getLogger(__name__)


def run_scheduled_backup(
    db: Database,
    log: DataFrame,
    root: Location,
    name: str,
    taken_at: datetime,
    *,
    views: Mapping[str, View] | None = None,
    max_tables: int | None = None,
) -> Backup | None:
    """Take or resume a named point-in-time backup, and verify it before marking it complete.

    Progress is checkpointed after each table, so a failed run loses only the tables in flight, and
    the next run resumes at the same log position. ``max_tables`` limits the tables copied per run to
    fit a maintenance window; None is returned if any remain. Every run is recorded in the ``runs``
    journal under ``root``.
    """
    journal = Journal(root / "runs")

    def record_status(status: str, **details: str) -> None:
        logger.info("backup %s: %s", name, status)
        journal.append(
            {
                "backup": name,
                "status": status,
                "at": datetime.now(timezone.utc).isoformat(),
                **details,
            }
        )

    record_status("started")
    try:
        backup = _resume_backup(
            db, log, BackupWriter(root, taken_at, name=name), views, max_tables
        )
    except Exception as error:
        record_status("failed", error=str(error))
        raise
    record_status("complete" if backup else "stopped")
    return backup


def build_since_filters(
    date_columns: Mapping[str, str], since: datetime
) -> dict[str, Column]:
    """Build a filter per table for rows whose date column is at or after ``since``."""
    return {
        name: F.col(column) >= timestamp_lit(since)
        for name, column in date_columns.items()
    }


def take_hourly_backup(
    db: Database,
    root: Location,
    taken_at: datetime,
    full_copy_tables: Sequence[str],
    recent_db: Database,
) -> Backup:
    """Write all schemas, a SQL dump of all data, and copies of ``full_copy_tables`` to one folder.

    The rows of ``recent_db`` are also written separately, as SQL statements ordered by key.
    """
    writer = BackupWriter(root, taken_at, "hourly")

    def write_recent(table: Table) -> None:
        write_statements(
            table.with_rows(table.rows.orderBy(table.key)), writer.folder / "recent"
        )

    (writer.folder / "schemas.json").write_json([table.spec.to_dict() for table in db])
    copied_tables, *_ = run_concurrently(
        db.spark,
        lambda: writer.copy_all(db.only(*full_copy_tables)),
        lambda: dump_database(db, writer.folder / "statements"),
        lambda: map_concurrently(db.spark, write_recent, recent_db),
    )
    return writer.finish(copied_tables)


def take_differential_backup(
    full_backup: Backup, db: Database, root: Location, taken_at: datetime
) -> Backup:
    """Back up only the rows inserted, updated or deleted in ``db`` since the full backup."""
    require_intact(full_backup, *db.names)
    changes = [compute_backup_diff(full_backup.database(*db.names), db)]
    return take_backup(
        changes,
        root,
        taken_at,
        "differential",
        base_id=full_backup.backup_id,
        covers=db.names,
    )


def compute_backup_diff(old: Database, new: Database) -> Table:
    """Return the row changes a backup must store to rebuild ``new`` from ``old``."""
    return Table.of(
        DIFFERENCES,
        diff_databases(old, new).select(
            "row_id", "table_name", "operation", "new_data"
        ),
    )


def take_incremental_backup(
    full_backup: Backup,
    log: DataFrame,
    root: Location,
    taken_at: datetime,
    after: int | None,
    through: int,
) -> Backup:
    """Back up log entries in the range (``after``, ``through``]. A chain starts at the full backup's log position."""
    entries = Table(
        CHANGE_LOG,
        deduplicate_entries(entries_through(entries_after(log, after), through)),
    )
    log_range = {
        "after": after,
        "through": through,
        "entries_before": log_digest(entries_through(log, after))[0],
    }
    return take_backup(
        [entries],
        root,
        taken_at,
        "increment",
        base_id=full_backup.backup_id,
        **log_range,
    )


class LogArchive:
    """A deduplicated archive of log entries, with a summary of each archival run."""

    def __init__(self, root: Location):
        self.entries = DailyLog(root / "entries")
        self._journal = Journal(root / "runs")

    def run(self, log: DataFrame) -> dict[str, int | None]:
        """Archive new entries, including late-arriving ones, and record a run summary.

        Each run records a digest of the log positions seen per day. Only days whose digest has changed
        are compared with the archive, so a run with no new entries reads no archived entries.
        """
        run_no = self._journal.last_number() + 1
        previous_run = self._journal.read(run_no - 1) if run_no > 1 else {}
        seen_digests, archived_counts = previous_run.get(
            "seen_by_day", {}
        ), previous_run.get("archived_by_day", {})
        digests = (
            log.groupBy(self.entries.day)
            .agg(fingerprint(F.xxhash64("seq")), F.min("seq"))
            .collect()
        )
        changed_days = {
            day: digest
            for day, digest, _ in digests
            if seen_digests.get(str(day)) != digest
        }
        # The seq filter is pushed down to the Parquet scan, which skips the row images of older archived entries.
        first_seq = min(
            (seq for day, _, seq in digests if day in changed_days), default=None
        )
        candidates = log.where(
            (F.col("seq") >= F.lit(first_seq))
            & self.entries.day.isin(list(changed_days))
        )
        append_result = self.entries.append_unseen(candidates, list(changed_days))
        archived_counts |= {
            str(day): count
            for day, count in self.entries.count_by_day(changed_days).items()
        }
        summary = {
            "run_no": run_no,
            **asdict(append_result),
            "archived_total": sum(archived_counts.values()),
        }
        seen_digests |= {str(day): digest for day, digest in changed_days.items()}
        self._journal.append(
            {
                **summary,
                "seen_by_day": seen_digests,
                "archived_by_day": archived_counts,
            },
            after=run_no - 1,
        )
        return summary

    def runs(self) -> DataFrame:
        return self._journal.read_all(_ARCHIVE_RUN_SCHEMA)


def _resume_backup(
    db: Database,
    log: DataFrame,
    writer: BackupWriter,
    views: Mapping[str, View] | None,
    max_tables: int | None,
) -> Backup | None:
    checkpoint = writer.store.latest()
    taken_at = writer.taken_at.isoformat()
    state = checkpoint.notes or {
        "taken_at": taken_at,
        **_log_state(log, writer.taken_at),
    }
    if state["taken_at"] != taken_at:
        raise WriteRejectedError(
            f"{writer.folder} was begun for {state['taken_at']}, not for {taken_at}"
        )
    if is_finished(writer.folder):
        return Backup.open(writer.folder)

    commit_lock = Lock()

    def copy_and_commit(table: Table) -> None:
        stored_table = writer.copy(table)
        with commit_lock:
            writer.store.commit([stored_table], **state)

    pending = [name for name in db.names if name not in checkpoint.tables]
    batch = pending[:max_tables]
    if batch:
        map_concurrently(
            db.spark,
            copy_and_commit,
            replay(db.only(*batch), entries_through(log, state["log_position"])),
        )
    if batch != pending:
        return None

    copied_tables = writer.store.latest().tables
    corrupt_tables = find_corrupt_tables(writer.folder, copied_tables.values())
    if corrupt_tables:
        writer.store.commit(forget=corrupt_tables, **state)
        raise VerificationError(
            f"{writer.folder} does not read back as written: {corrupt_tables}"
        )
    return writer.finish([copied_tables[name] for name in db.names], views, **state)


def _log_state(log: DataFrame, as_of: datetime) -> dict[str, Any]:
    """Return the log position at ``as_of`` and a digest of the entries up to that position."""
    (position,) = positions_at(log, [as_of])
    return {
        "log_position": position,
        "log_digest": log_digest(entries_through(log, position)),
    }
