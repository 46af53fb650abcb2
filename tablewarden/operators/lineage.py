"""Foreign key traversal for cascading deletes, referentially consistent subsets and rekeying."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.logic import is_true
from tablewarden.operators.combine import first_per_key, lookup_join, union_all
from tablewarden.operators.ordered import add_row_numbers
from tablewarden.schema import Database, ForeignKey, Table
from tablewarden.workspace import materialize


@dataclass(frozen=True)
class Family:
    """A set of root rows and their foreign key descendants.

    ``members`` lists each distinct row once, with its ``table_name``, ``row_id``, the ``root_id`` it
    descends from, and its ``depth`` below that root.
    """

    db: Database
    members: DataFrame
    table_names: list[str]
    followed: list[ForeignKey]

    def included(self, table_name: str) -> Table:
        """Return the table's rows that are in ``members``."""
        return self._joined(table_name, "left_semi")

    def excluded(self, table_name: str) -> Table:
        """Return the table's rows that remain after deleting ``members``."""
        return self._joined(table_name, "left_anti")

    def outside_referrers(self) -> DataFrame:
        """Return ``table_name`` and ``row_id`` of non-member rows that reference a member and so block a delete."""
        referrer_dfs = [self.members.select("table_name", "row_id").limit(0)]
        for fk in self.db.foreign_keys:
            if fk.parent in self.table_names and fk not in self.followed:
                child = self.excluded(fk.table)
                referrers = lookup_join(
                    child.rows,
                    self._keys(fk.parent),
                    {fk.column: "row_id"},
                    "left_semi",
                )
                referrer_dfs.append(referrers.select(*child.identity()))
        return union_all(referrer_dfs).distinct()

    def _keys(self, table_name: str) -> DataFrame:
        return self.members.where(F.col("table_name") == table_name).select("row_id")

    def _joined(self, table_name: str, how: str) -> Table:
        table = self.db[table_name]
        if table_name not in self.table_names:
            return table if how == "left_anti" else table.where(F.lit(False))
        return table.with_rows(
            lookup_join(table.rows, self._keys(table_name), {table.key: "row_id"}, how)
        )


def find_descendants(
    db: Database, roots: Table, *, cascading_only: bool = False
) -> Family:
    """Find the descendants of ``roots`` by traversing all foreign keys, or only the cascading ones."""
    root_keys = roots.distinct().rows.select(F.col(roots.key).alias("row_id"))
    visited = {
        roots.name: root_keys.withColumns(
            {"root_id": F.col("row_id"), "depth": F.lit(0)}
        )
    }
    traversed_fks = []
    for table in db.parents_first():
        foreign_keys = [fk for fk in table.spec.foreign_keys if fk.parent in visited]
        foreign_keys = [fk for fk in foreign_keys if fk.cascade or not cascading_only]
        if foreign_keys:
            children = union_all(
                _find_child_rows(table, fk, visited[fk.parent]) for fk in foreign_keys
            )
            needs_dedup = table.has_copies or len(foreign_keys) > 1
            depth_order = F.struct("depth", "root_id")
            visited[table.name] = (
                first_per_key(children, ["row_id"], depth_order)
                if needs_dedup
                else children
            )
            traversed_fks += foreign_keys
    members = union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in visited.items()
    )
    return Family(
        db,
        materialize(members, partition_by="table_name"),
        list(visited),
        traversed_fks,
    )


def extract_consistent_subset(db: Database, filters: Mapping[str, Column]) -> Database:
    """Return the distinct rows matching ``filters``, their cascading children, and all rows these reference.

    The subset introduces no orphans beyond those already in ``db``, so it can be loaded on its own.
    """
    subset = {
        table.name: table.where(filters.get(table.name, F.lit(False))) for table in db
    }
    cascading_fks = [
        fk
        for fk in db.foreign_keys
        if fk.cascade and fk.parent in filters and fk.table not in filters
    ]
    for fk in cascading_fks:
        child, parent = db[fk.table], subset[fk.parent]
        children = lookup_join(
            child.rows,
            parent.distinct().rows.select(parent.key),
            {fk.column: parent.key},
            "left_semi",
        )
        subset[fk.table] = child.with_rows(children)
    for table in reversed(db.parents_first()):
        referenced_keys = [
            subset[fk.table].rows.select(F.col(fk.column).alias(table.key))
            for fk in db.foreign_keys
            if fk.parent == table.name and fk not in cascading_fks
        ]
        if referenced_keys:
            unselected = table.rows.where(
                ~is_true(filters.get(table.name, F.lit(False)))
            )
            parents = lookup_join(
                unselected,
                union_all(referenced_keys).distinct(),
                [table.key],
                "left_semi",
            )
            needs_dedup = table.has_copies or any(
                fk.table == table.name for fk in cascading_fks
            )
            subset[table.name] = Table(
                table.spec, subset[table.name].rows.unionByName(parents), needs_dedup
            )
    return Database(subset.values()).distinct()


def build_key_map(table: Table, order: Sequence[str], start: int = 1) -> DataFrame:
    """Map each ``old_id`` to a consecutive ``new_id``, sorted by ``order`` (nulls last) and then by the old key."""
    sort_exprs = [
        expr for name in order for expr in (F.col(name).isNull(), F.col(name))
    ]
    sort_columns = [f"_rank_{index}" for index in range(len(sort_exprs))]
    sort_keys = (
        table.distinct()
        .rows.select(*sort_exprs, table.key)
        .toDF(*sort_columns, "old_id")
    )
    return add_row_numbers(
        sort_keys, [*sort_columns, "old_id"], "new_id", start
    ).select("old_id", "new_id")


def rekey(db: Database, name: str, key_map: DataFrame) -> Database:
    """Remap a table's primary key and the foreign keys that reference it. Dangling foreign keys become null."""
    key_columns = [(name, db[name].key)] + [
        (fk.table, fk.column) for fk in db.foreign_keys if fk.parent == name
    ]
    for table_name, column in key_columns:
        table = db[table_name]
        mapped = lookup_join(table.rows, key_map, {column: "old_id"})
        db = db.with_tables(
            table.with_rows(mapped.withColumn(column, F.col("new_id")).drop("new_id"))
        )
    return db


def _find_child_rows(table: Table, fk: ForeignKey, parents: DataFrame) -> DataFrame:
    child_keys = table.rows.select(
        F.col(table.key).alias("row_id"), F.col(fk.column).alias("parent_id")
    )
    joined = lookup_join(child_keys, parents, {"parent_id": "row_id"}, "inner")
    return joined.select("row_id", "root_id", (F.col("depth") + 1).alias("depth"))
