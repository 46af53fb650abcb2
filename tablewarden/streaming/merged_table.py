"""A merge-on-read table that supports small upserts without a full rewrite each time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.combine import last_per_key
from tablewarden.schema import Table, TableSpec
from tablewarden.sources.store import StoredTable, TableStore


@dataclass(frozen=True)
class MergedTable:
    """A table that keeps the row with the highest ``version`` for each value of ``keys``.

    Each batch is written to its own folder, and readers deduplicate across folders. A write also compacts
    the newest folders once their combined size reaches that of the preceding folder, so both the folder
    count and the number of times a row is rewritten grow logarithmically.
    """

    store: TableStore
    spec: TableSpec
    keys: Sequence[str]
    version: str

    def stage_merge(self, batch_df: DataFrame) -> StoredTable:
        """Stage an upsert of ``batch_df`` for the caller to commit."""
        current = self._current()
        sizes = current.stats.get("sizes", [])
        compact_from = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes),
        )
        merged_df = self._latest(
            self._read(current.folders[compact_from:]).unionByName(batch_df)
        )
        staged = self.store.stage(
            Table(self.spec, merged_df), {"size": F.count(F.lit(1))}
        )
        stats = {"sizes": [*sizes[:compact_from], staged.stats["size"]]}
        return StoredTable(
            self.spec, current.folders[:compact_from] + staged.folders, stats=stats
        )

    def read(self) -> DataFrame:
        return self._latest(self._read(self._current().folders))

    def _current(self) -> StoredTable:
        return self.store.latest().tables.get(self.spec.name, StoredTable(self.spec))

    def _read(self, folders: tuple[str, ...]) -> DataFrame:
        return self.store.open(StoredTable(self.spec, folders)).rows

    def _latest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. The struct makes a null version sort lowest instead of being skipped."""
        return last_per_key(df, self.keys, F.struct(self.version))
