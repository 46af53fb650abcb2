"""Streaming jobs that archive, audit and apply change log entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.concurrency import run_concurrently
from tablewarden.operators.combine import union_all
from tablewarden.operators.protection import redact_entries
from tablewarden.operators.replay import (
    LAST_SEQ,
    filter_entries_by_table,
    is_delete,
    is_usable,
    get_latest_changes,
    parse_new_rows,
)
from tablewarden.operators.screening import UNUSABLE, validate_writes
from tablewarden.schema import ColumnSpec, Table, TableSpec
from tablewarden.schema.change_log import CHANGE_LOG
from tablewarden.schema.spec import text_column
from tablewarden.sources.daily_log import DIVERTED, DailyLog
from tablewarden.sources.files import Location
from tablewarden.sources.store import TableStore
from tablewarden.streaming.job import StreamJob
from tablewarden.streaming.merged_table import MergedTable

LOGGED = "logged"
INVALID = "invalid"

_QUARANTINE_SPEC = CHANGE_LOG.extended(
    text_column("cleaned_data"), text_column("verdict"), text_column("problems")
)
_IS_DELETED_COLUMN = ColumnSpec("is_deleted", "boolean")


class ArchiveStream(StreamJob):
    """Archives every entry exactly once, partitioned by day."""

    def __init__(self, root: Location):
        super().__init__(root)
        self._entries = DailyLog(root / "entries")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._entries.append_unseen(batch_df)

    def result(self) -> DataFrame:
        return self._entries.read()


class AuditStream(StreamJob):
    """Cleans and validates writes to the given tables.

    Valid writes go to the audit table with their cleaned after-image. Rejected writes are quarantined as
    submitted, with their verdict and validation errors. Protected columns are redacted in both outputs.
    """

    def __init__(self, root: Location, specs: tuple[TableSpec, ...]):
        super().__init__(root)
        self.specs = specs
        self.audit = DailyLog(root / "audit")
        self.quarantine = DailyLog(root / "quarantine", _QUARANTINE_SPEC)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        problems = F.col("problems")
        verdict = (
            F.when(problems.isNull(), LOGGED)
            .when(problems == UNUSABLE, UNUSABLE)
            .otherwise(INVALID)
        )
        validated_df = validate_writes(stream_df, self.specs).withColumn(
            "verdict", verdict
        )
        return redact_entries(validated_df, self.specs, "cleaned_data")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("verdict") != LOGGED
        after_image = F.when(is_rejected, F.col("new_data")).otherwise(
            F.col("cleaned_data")
        )
        quarantine_cols = {
            name: F.when(is_rejected, F.col(name))
            for name in ("cleaned_data", "verdict")
        }
        entries = batch_df.withColumns(
            {"new_data": after_image, **quarantine_cols, DIVERTED: is_rejected}
        ).persist()
        try:
            self.audit.append_unseen(entries, divert_to=self.quarantine)
        finally:
            entries.unpersist()

    def result(self) -> DataFrame:
        """Return all entries processed so far, with their ``verdict`` and ``cleaned_data``."""
        logged_df = self.audit.read().withColumns(
            {"cleaned_data": F.col("new_data"), "verdict": F.lit(LOGGED)}
        )
        return union_all([logged_df, self.quarantine.read()])


class StandbyTable(StreamJob):
    """A replica of one table, kept up to date from the change log.

    Each row stores the ``last_seq`` that wrote it, and deleted rows are kept as tombstones, so a late
    or duplicate entry cannot overwrite a newer change or restore a deleted row.
    """

    def __init__(self, root: Location, base: Table):
        """Open the standby under ``root``, initializing it from ``base`` only if it does not exist yet."""
        super().__init__(root)
        self.spec = base.spec
        self.unusable = DailyLog(root / "unusable")
        self._store = TableStore(root)
        self._rows = MergedTable(
            self._store,
            base.spec.extended(LAST_SEQ, _IS_DELETED_COLUMN),
            [base.key],
            LAST_SEQ.name,
        )
        if base.name not in self._store.latest().tables:
            initial_metadata = {
                LAST_SEQ.name: F.lit(None).cast(LAST_SEQ.type),
                _IS_DELETED_COLUMN.name: F.lit(False),
            }
            self._store.commit(
                [self._rows.stage_merge(base.rows.withColumns(initial_metadata))]
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_entries_by_table(stream_df, self.spec.name)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = parse_new_rows(
            get_latest_changes(batch_df),
            self.spec,
            F.col("seq").alias(LAST_SEQ.name),
            is_delete().alias(_IS_DELETED_COLUMN.name),
        )
        merged, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: self._rows.stage_merge(changes_df),
            lambda: self.unusable.append_unseen(batch_df.where(~is_usable())),
        )
        self._store.commit([merged], batch_no=batch_id)

    def result(self) -> DataFrame:
        return (
            self._rows.read()
            .where(~F.col(_IS_DELETED_COLUMN.name))
            .drop(_IS_DELETED_COLUMN.name)
        )
