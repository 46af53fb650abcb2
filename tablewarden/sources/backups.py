"""Backup directories containing compressed table copies and a manifest that is written last.

::

    <root>/<kind>-<time>-<random>/data/<table>-<random>/part-*.parquet
    <root>/<kind>-<time>-<random>/manifest.json

The manifest stores each table's schema, rules, row count, key range and fingerprint, along with the view
definitions, so a backup can be verified and restored without external metadata. A directory without a
manifest is incomplete and is never used.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, Literal

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewarden.concurrency import map_concurrently
from tablewarden.errors import MissingDataError, IncompleteBackupError
from tablewarden.functions.hashing import fingerprint, row_hash
from tablewarden.functions.times import to_naive_utc
from tablewarden.schema import Table, TableSpec, View
from tablewarden.sources.files import Location
from tablewarden.sources.store import Manifest, StoredTable, TableStore, index_by_name

MANIFEST_FILE = "manifest.json"

# An "incremental" backup contains changed rows; an "increment" contains a range of change log entries.
Kind = Literal["full", "hourly", "subset", "differential", "incremental", "increment"]

_MANIFEST_SCHEMA = """
    tables array<struct<
        spec: struct<name: string, columns: array<struct<name: string>>>,
        stats: struct<row_count: bigint, min_id: bigint, max_id: bigint, fingerprint: string>
    >>"""


class Backup(Manifest):
    """A completed backup."""

    @classmethod
    def open(cls, folder: Location) -> Backup:
        if not is_finished(folder):
            raise IncompleteBackupError(f"{folder} has no manifest")
        return cls.from_dict(folder, (folder / MANIFEST_FILE).read_json())

    @property
    def name(self) -> str:
        return self.root.name

    @property
    def backup_id(self) -> str:
        """A unique ID that stays the same if the backup directory is moved."""
        return self.notes["backup_id"]

    @property
    def kind(self) -> Kind:
        return self.notes["kind"]

    @property
    def taken_at(self) -> datetime:
        return datetime.fromisoformat(self.notes["taken_at"])

    @property
    def log_position(self) -> int | None:
        """The position of the last log entry applied to the tables, or None if none was applied."""
        return self.notes.get("log_position")

    def row_count(self, name: str) -> int:
        return self.tables[name].stats["row_count"]

    def contents(self) -> DataFrame:
        """Return the stored manifest as a DataFrame with one row per table."""
        manifest_df = self.root.spark.read.schema(_MANIFEST_SCHEMA).json(
            (self.root / MANIFEST_FILE).path
        )
        return manifest_df.select(F.inline("tables")).select(
            F.col("spec.name").alias("table_name"),
            F.array_join("spec.columns.name", ",").alias("column_names"),
            "stats.*",
        )


@dataclass(frozen=True)
class MeasuredBackup(Backup):
    """A backup that collects row counts and fingerprints as observed metrics while its tables are read."""

    _reads: list[tuple[str, Observation]] = field(default_factory=list)

    @classmethod
    def of(cls, backup: Backup) -> MeasuredBackup:
        return cls(backup.root, backup.tables, backup.notes, backup.views)

    def table(self, name: str) -> Table:
        table = super().table(name)
        observation = Observation()
        self._reads.append((name, observation))
        metrics = (
            expr.alias(metric_name)
            for metric_name, expr in content_metrics(table.spec).items()
        )
        return table.with_rows(table.rows.observe(observation, *metrics))

    def found_intact(self) -> set[str]:
        """Return the tables whose metrics match the manifest. Blocks until an action has run on every opened table."""
        intact_tables = set()
        for name, observation in self._reads:
            # Spark reports no metrics for a scan that was optimized away, which can happen for an empty table.
            with suppress(Py4JJavaError):
                if observation.get == self.tables[name].stats:
                    intact_tables.add(name)
        return intact_tables


class BackupWriter:
    """Writes a backup. Uses a new timestamped directory unless ``name`` is given."""

    def __init__(
        self,
        root: Location,
        taken_at: datetime,
        kind: Kind = "full",
        name: str | None = None,
    ):
        self.taken_at = to_naive_utc(taken_at)
        self.kind = kind
        self.folder = root / (name or timestamped_name(kind, taken_at))
        self.store = TableStore(self.folder)

    def copy(self, table: Table) -> StoredTable:
        """Write one table, collecting its metrics during the write to avoid a second scan."""
        return self.store.stage(table, content_metrics(table.spec))

    def copy_all(self, tables: Iterable[Table]) -> list[StoredTable]:
        return map_concurrently(self.folder.spark, self.copy, tables)

    def finish(
        self,
        tables: Iterable[StoredTable],
        views: Mapping[str, View] | None = None,
        **notes: Any,
    ) -> Backup:
        """Write the manifest, marking the backup as complete."""
        metadata = {
            "backup_id": uuid.uuid4().hex,
            "kind": self.kind,
            "taken_at": self.taken_at.isoformat(),
        }
        manifest = Manifest(
            self.folder, index_by_name(tables), {**notes, **metadata}, views or {}
        )
        (self.folder / MANIFEST_FILE).write_json(manifest.to_dict())
        return Backup.open(self.folder)


def content_metrics(spec: TableSpec) -> dict[str, Column]:
    """Return the aggregates stored in the manifest for a table. They are independent of row order and file layout."""
    return {
        "row_count": F.count(F.lit(1)),
        "min_id": F.min(spec.key),
        "max_id": F.max(spec.key),
        "fingerprint": fingerprint(row_hash(spec)),
    }


def take_backup(
    tables: Iterable[Table],
    root: Location,
    taken_at: datetime,
    kind: Kind = "full",
    **notes: Any,
) -> Backup:
    """Copy the tables unchanged to a new directory under ``root``; see :meth:`BackupWriter.finish`."""
    writer = BackupWriter(root, taken_at, kind)
    return writer.finish(writer.copy_all(tables), **notes)


def timestamped_name(kind: str, taken_at: datetime) -> str:
    """Return a directory name that sorts chronologically and is unique even within the same second."""
    return f"{kind}-{to_naive_utc(taken_at):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def is_finished(folder: Location) -> bool:
    return (folder / MANIFEST_FILE).exists()


def list_backups(root: Location, kind: Kind = "full") -> list[Backup]:
    """List the completed backups of the given kind under ``root``, oldest first."""
    completed = (
        Backup.open(folder) for folder in root.children() if is_finished(folder)
    )
    return sorted(
        (backup for backup in completed if backup.kind == kind),
        key=lambda backup: backup.taken_at,
    )


def get_latest_backup(root: Location, kind: Kind = "full") -> Backup:
    backups = list_backups(root, kind)
    if not backups:
        raise MissingDataError(f"no finished {kind} backup under {root}")
    return backups[-1]
