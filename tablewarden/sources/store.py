"""A versioned Parquet table store with atomic multi-table commits.

Tables are first *staged*: written by Spark to new, unreferenced directories. A *commit* then
writes one small manifest that lists the directories of every table::

    <root>/data/<table>-<random>/part-*.parquet
    <root>/versions/0000000001.json

Readers use the latest manifest, so they never see partial output from a failed job. Files are never
overwritten or deleted, and earlier versions remain readable. Assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation

from tablewarden.concurrency import map_concurrently
from tablewarden.errors import MissingDataError
from tablewarden.schema import ColumnSpec, Database, Table, TableSpec, View
from tablewarden.sources.buckets import COMPRESSION, read_buckets, write_buckets
from tablewarden.sources.files import Location
from tablewarden.sources.journal import Journal
from tablewarden.sources.literals import empty_table

_PARTITION_COLUMN = "stored_part"


@dataclass(frozen=True)
class StoredTable:
    """A table's data directories, relative to the store root, and the metrics collected while writing them."""

    spec: TableSpec
    folders: tuple[str, ...] = ()
    has_copies: bool = False
    stats: Mapping[str, Any] = field(default_factory=dict)
    buckets: int | None = None

    def followed_by(self, other: StoredTable) -> StoredTable:
        """Return this table with the rows of ``other`` appended, without rewriting any files."""
        return StoredTable(
            self.spec, self.folders + other.folders, self.has_copies or other.has_copies
        )

    def only_parts(self, values: Iterable[object]) -> StoredTable:
        """Select the partitions matching ``values`` from a table written by :meth:`TableStore.stage_parts`."""
        suffixes = tuple(f"/{_PARTITION_COLUMN}={value}" for value in values)
        return StoredTable(
            self.spec,
            tuple(path for path in self.folders if path.endswith(suffixes)),
            self.has_copies,
        )

    def without_parts(self, values: Iterable[object]) -> StoredTable:
        excluded = set(self.only_parts(values).folders)
        return StoredTable(
            self.spec,
            tuple(path for path in self.folders if path not in excluded),
            self.has_copies,
        )

    def open(self, root: Location) -> Table:
        if not self.folders:
            return empty_table(root.spark, self.spec)
        if self.buckets and len(self.folders) == 1:
            df = read_buckets(root / self.folders[0], self.spec, self.buckets)
            return Table(self.spec, df, self.has_copies, self.buckets)
        paths = [(root / folder).path for folder in self.folders]
        return Table(
            self.spec,
            root.spark.read.schema(self.spec.ddl).parquet(*paths),
            self.has_copies,
        )


@dataclass(frozen=True)
class Manifest:
    """A consistent snapshot of stored tables and view definitions, with metadata from the job that wrote it."""

    root: Location
    tables: Mapping[str, StoredTable]
    notes: Mapping[str, Any]
    views: Mapping[str, View] = field(default_factory=dict)

    def table(self, name: str) -> Table:
        if name not in self.tables:
            raise MissingDataError(f"no table {name!r} in {self.root}")
        return self.tables[name].open(self.root)

    def rows(self, name: str) -> DataFrame:
        return self.table(name).rows

    def database(self, *names: str) -> Database:
        """Load the named tables (all tables by default) with their stored schemas and rules."""
        return Database(self.table(name) for name in names or self.tables)

    def view(self, name: str, now: datetime) -> DataFrame:
        """Evaluate a stored view against these tables, using ``now`` as the current time."""
        if name not in self.views:
            raise MissingDataError(f"no view {name!r} in {self.root}")
        return self.views[name].over(self.database(*self.views[name].table_names), now)

    def to_dict(self) -> dict[str, Any]:
        views = {name: view.statement for name, view in self.views.items()}
        return {
            "notes": self.notes,
            "tables": [asdict(table) for table in self.tables.values()],
            "views": views,
        }

    @classmethod
    def from_dict(cls, root: Location, data: Mapping[str, Any]) -> Self:
        tables = (
            StoredTable(
                TableSpec.from_dict(table["spec"]),
                tuple(table["folders"]),
                table["has_copies"],
                table["stats"],
                table.get("buckets"),
            )
            for table in data["tables"]
        )
        views = {
            name: View(statement) for name, statement in data.get("views", {}).items()
        }
        return cls(root, index_by_name(tables), data["notes"], views)


class TableStore:
    """A directory of tables with numbered versions."""

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark
        self._versions = Journal(root / "versions")

    def stage(
        self, table: Table, metrics: Mapping[str, Column] | None = None
    ) -> StoredTable:
        """Write a table's declared columns to a new directory, collecting aggregate ``metrics`` during the write."""
        folder = self.new_folder(table.name)
        df = table.aligned(
            table.rows.selectExpr(*_cast_expressions(table.spec.columns))
        )
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        if table.buckets:
            write_buckets(df, self.root / folder, table.spec, table.buckets)
        else:
            self._write(df, folder)
        return StoredTable(
            table.spec,
            (folder,),
            table.has_copies,
            observation.get if metrics else {},
            table.buckets,
        )

    def stage_all(self, tables: Iterable[Table]) -> list[StoredTable]:
        return map_concurrently(self.spark, self.stage, tables)

    def stage_parts(self, table: Table, partition_expr: Column) -> StoredTable:
        """Stage a table partitioned by ``partition_expr``, so later versions can replace individual partitions."""
        folder = self.new_folder(table.name)
        self._write(
            table.rows.withColumn(_PARTITION_COLUMN, partition_expr).selectExpr(
                *_cast_expressions(table.spec.columns), _PARTITION_COLUMN
            ),
            folder,
        )
        partition_dirs = tuple(
            f"{folder}/{child.name}" for child in (self.root / folder).children()
        )
        return StoredTable(table.spec, partition_dirs, table.has_copies)

    def stage_split(
        self, df: DataFrame, routing_expr: Column, specs: Sequence[TableSpec]
    ) -> list[StoredTable]:
        """Stage several tables in one pass over ``df``; ``routing_expr`` gives each row's target table name."""
        columns = {column.name: column for spec in specs for column in spec.columns}
        combined = self.stage_parts(
            Table(TableSpec(specs[0].name, tuple(columns.values())), df), routing_expr
        )
        return [replace(combined.only_parts([spec.name]), spec=spec) for spec in specs]

    def open(self, staged: StoredTable) -> Table:
        """Read a staged table, for example to validate it before committing."""
        return staged.open(self.root)

    def open_all(self, staged: Iterable[StoredTable]) -> Database:
        return Database(self.open(table) for table in staged)

    def commit(
        self,
        replace: Iterable[StoredTable] = (),
        append: Iterable[StoredTable] = (),
        forget: Collection[str] = (),
        views: Mapping[str, View] | None = None,
        **notes: Any,
    ) -> Manifest:
        """Atomically commit staged tables as a new version. Unspecified tables and views carry over unchanged."""
        current_version = self.version_number()
        current_manifest = self.version(current_version)
        tables = {
            name: table
            for name, table in current_manifest.tables.items()
            if name not in forget
        }
        tables.update(index_by_name(replace))
        for staged in append:
            name = staged.spec.name
            tables[name] = (
                tables[name].followed_by(staged) if name in tables else staged
            )
        manifest = Manifest(
            self.root, tables, notes, {**current_manifest.views, **(views or {})}
        )
        self._versions.append(manifest.to_dict(), after=current_version)
        return manifest

    def publish(self, *tables: Table, **notes: Any) -> Manifest:
        """Stage and commit the tables, replacing any existing tables with the same names."""
        return self.commit(self.stage_all(tables), **notes)

    def publish_missing(self, *tables: Table) -> Manifest:
        """Publish only the tables that are not yet in the store, so a rerun does not reset existing ones."""
        current_manifest = self.latest()
        missing = [
            table for table in tables if table.name not in current_manifest.tables
        ]
        return self.publish(*missing) if missing else current_manifest

    def publish_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a DataFrame as a table and read it back from the store."""
        return self.publish(Table.of(name, df)).rows(name)

    def version_number(self) -> int:
        """Return the latest version number. Version 0 is the empty store before the first commit."""
        return self._versions.last_number()

    def version(self, number: int) -> Manifest:
        if number == 0:
            return Manifest(self.root, {}, {})
        return Manifest.from_dict(self.root, self._versions.read(number))

    def latest(self) -> Manifest:
        return self.version(self.version_number())

    @staticmethod
    def new_folder(name: str) -> str:
        """Return a unique data directory path, relative to the store root."""
        return f"data/{name}-{uuid.uuid4().hex}"

    def _write(self, df: DataFrame, folder: str) -> None:
        partition_by = _PARTITION_COLUMN if _PARTITION_COLUMN in df.columns else None
        df.write.parquet(
            (self.root / folder).path, partitionBy=partition_by, compression=COMPRESSION
        )


def index_by_name(tables: Iterable[StoredTable]) -> dict[str, StoredTable]:
    """Index stored tables by their names."""
    return {table.spec.name: table for table in tables}


def _cast_expressions(columns: Iterable[ColumnSpec]) -> list[str]:
    return [
        f"CAST({column.quoted} AS {column.type}) AS {column.quoted}"
        for column in columns
    ]
