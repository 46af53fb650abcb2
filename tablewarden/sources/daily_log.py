"""An append-only table of log entries, partitioned by day and deduplicated on ``seq``.

::

    <root>/log_day=2025-06-02/run=<random>/part-*.parquet

Appends are idempotent because they skip entries that are already in the table. A run can therefore be
retried after a failure at any point, entries can arrive arbitrarily late, and no separate state is
needed. Assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablewarden.schema import ColumnSpec, TableSpec
from tablewarden.schema.change_log import CHANGE_LOG
from tablewarden.sources.files import Location
from tablewarden.sources.literals import empty_table
from tablewarden.sources.store import COMPRESSION

DAY_COLUMN = "log_day"
DIVERTED = "diverted"


@dataclass(frozen=True)
class AppendResult:
    """The number of entries appended and their ``seq`` range, if any."""

    copied: int = 0
    first_seq: int | None = None
    last_seq: int | None = None


class DailyLog:
    """A log with schema ``spec``, keyed by log position and partitioned by the date of ``timestamp_column``."""

    def __init__(
        self,
        root: Location,
        spec: TableSpec = CHANGE_LOG,
        timestamp_column: str = "changed_at",
    ):
        self.root = root
        self.spec = spec
        self.day = F.col(timestamp_column).cast("date")

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the entries for ``days`` (all days by default), including the partition column."""
        partitioned_spec = self.spec.extended(ColumnSpec(DAY_COLUMN, "date"))
        partition_names = {f"{DAY_COLUMN}={day}" for day in days or ()}
        paths = [
            folder.path
            for folder in self.root.children()
            if days is None or folder.name in partition_names
        ]
        if not paths:
            return empty_table(self.root.spark, partitioned_spec).rows
        reader = self.root.spark.read.schema(
            f"{partitioned_spec.ddl}, run string"
        ).option("basePath", self.root.path)
        return reader.parquet(*paths).drop("run")

    def days_of(self, entries: DataFrame) -> list[date]:
        return entries.agg(F.collect_set(self.day)).first()[0]

    def count_by_day(self, days: Collection[date]) -> dict[date, int]:
        """Count the entries per day for ``days``. Only Parquet footers need to be read."""
        return (
            dict(self.read(days).groupBy(DAY_COLUMN).count().collect()) if days else {}
        )

    def append_unseen(
        self,
        entries: DataFrame,
        days: Collection[date] | None = None,
        *,
        divert_to: DailyLog | None = None,
    ) -> AppendResult:
        """Deduplicate and append entries not already in the log. Passing all their ``days`` avoids an extra scan.

        Entries whose ``diverted`` flag is true are routed to ``divert_to``, which must have at least this log's
        columns. Both logs are then written in a single pass, using the schema of ``divert_to``.
        """
        days = self.days_of(entries) if days is None else days
        if not days:
            return AppendResult()
        key = self.spec.key
        columns = self.spec.column_names
        routing_cols = []
        # Duplicates have the same date, so only these partitions need to be checked.
        existing_keys = self.read(days).select(key)
        if divert_to:
            columns = divert_to.spec.column_names
            routing_cols = [DIVERTED]
            existing_keys = existing_keys.withColumn(DIVERTED, F.lit(False)).union(
                divert_to.read(days).select(key, F.lit(True))
            )
        new_entries = entries.select(
            *columns, self.day.alias(DAY_COLUMN), *routing_cols
        ).join(existing_keys, [key, *routing_cols], "left_anti")
        # Range partitioning produces about one file per task and lets filters on the log position skip files.
        return self._write(
            new_entries.repartitionByRange(
                DAY_COLUMN, *routing_cols, key
            ).dropDuplicates([DAY_COLUMN, *routing_cols, key]),
            divert_to,
        )

    def _write(self, entries: DataFrame, divert_to: DailyLog | None) -> AppendResult:
        """Write to a staging directory, then move each daily partition into place.

        Appending in place could also publish task output that a crashed run left behind.
        """
        run_id, key = uuid.uuid4().hex, self.spec.key
        partition_cols = [DAY_COLUMN, DIVERTED] if divert_to else [DAY_COLUMN]
        observation = Observation()
        observed_df = entries.observe(
            observation,
            F.count(key).alias("copied"),
            F.min(key).alias("first_seq"),
            F.max(key).alias("last_seq"),
        )
        with self.root.new_draft_folder() as staging_dir:
            sorted_df = observed_df.sortWithinPartitions(*partition_cols, key)
            sorted_df.write.parquet(
                staging_dir.path, partitionBy=partition_cols, compression=COMPRESSION
            )
            for day_dir in staging_dir.children():
                for partition_dir in day_dir.children() if divert_to else [day_dir]:
                    target_log = (
                        divert_to if partition_dir.name == f"{DIVERTED}=true" else self
                    )
                    partition_dir.move_to(
                        target_log.root / day_dir.name / f"run={run_id}"
                    )
        return AppendResult(**observation.get)
