"""Immutable tables and table collections. Operators take these and return new instances."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import MissingDataError
from tablewarden.schema.spec import ForeignKey, TableSpec


@dataclass(frozen=True)
class Table:
    """A table spec paired with a lazily evaluated DataFrame of its rows.

    ``has_copies`` means the rows may contain duplicates, as with at-least-once delivery. When it is
    false, deduplication and its shuffle are skipped. ``buckets`` is the number of hash buckets on the
    primary key. Bucketing also applies in storage, which avoids a shuffle in every join on that key.
    """

    spec: TableSpec
    rows: DataFrame
    has_copies: bool = False
    buckets: int | None = None

    @classmethod
    def of(cls, name: str, rows: DataFrame) -> Table:
        """Wrap a derived DataFrame as a named table so it can be stored alongside declared tables."""
        return cls(TableSpec.plain(name, **dict(rows.dtypes)), rows)

    @property
    def name(self) -> str:
        return self.spec.name

    @property
    def key(self) -> str:
        return self.spec.key

    def identity(self) -> list[Column]:
        """Return the ``table_name`` and ``row_id`` columns that identify a row in cross-table reports and logs."""
        return [F.lit(self.name).alias("table_name"), F.col(self.key).alias("row_id")]

    def where(self, condition: Column) -> Table:
        return self.with_rows(self.rows.where(condition))

    def with_rows(self, rows: DataFrame) -> Table:
        return replace(self, rows=rows)

    def distinct(self) -> Table:
        """Deduplicate rows by primary key. Filter first: Spark cannot push a later filter below this step."""
        if not self.has_copies:
            return self
        return replace(
            self, rows=self.rows.dropDuplicates([self.key]), has_copies=False
        )

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by this table's primary key to match its bucketing, if it is bucketed."""
        return rows.repartition(self.buckets, self.key) if self.buckets else rows


class Database:
    """A collection of named tables and their foreign keys. Iteration preserves insertion order."""

    def __init__(self, tables: Iterable[Table]):
        self._tables = {table.name: table for table in tables}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            raise MissingDataError(f"no table {name!r} among {self.names}")
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[Table]:
        return iter(self._tables.values())

    def __len__(self) -> int:
        return len(self._tables)

    @property
    def names(self) -> list[str]:
        return list(self._tables)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self)).rows.sparkSession

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        """The foreign keys whose child and parent tables are both in this database."""
        return [
            fk for table in self for fk in table.spec.foreign_keys if fk.parent in self
        ]

    def only(self, *names: str) -> Database:
        return Database(self[name] for name in names)

    def with_tables(self, *tables: Table) -> Database:
        """Return a new database with ``tables`` added, replacing any with the same name."""
        return Database([*self, *tables])

    def distinct(self) -> Database:
        return Database(table.distinct() for table in self)

    def generations(self) -> list[list[Table]]:
        """Group the tables into topological levels, with each table in a later level than its parents."""
        sorter = TopologicalSorter(dict.fromkeys(self.names, ()))
        for fk in self.foreign_keys:
            sorter.add(fk.table, fk.parent)
        sorter.prepare()
        levels = []
        while ready := sorter.get_ready():
            levels.append([self[name] for name in ready])
            sorter.done(*ready)
        return levels

    def parents_first(self) -> list[Table]:
        return [table for level in self.generations() for table in level]

    def with_dependents(self, *names: str) -> list[str]:
        """Return the names of the given tables and their transitive dependents, in topological order."""
        selected_names = set(self.only(*names).names)
        for table in self.parents_first():
            if any(fk.parent in selected_names for fk in table.spec.foreign_keys):
                selected_names.add(table.name)
        return [
            table.name for table in self.parents_first() if table.name in selected_names
        ]
