"""Roll tables forward by replaying the change log.

For each row, only the usable entry with the highest ``seq`` is applied: a DELETE removes the row, and
any other operation upserts the full row from its new image. This is a single aggregation, so arrival
order and duplicate entries do not matter, and a row written millions of times is reduced before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.hashing import fingerprint
from tablewarden.functions.images import (
    is_json_object,
    parse_image,
    extract_typed_fields,
)
from tablewarden.functions.times import timestamp_ntz_lit
from tablewarden.operators.combine import last_per_key, lookup_join, union_all
from tablewarden.schema import ColumnSpec, Database, Table, TableSpec
from tablewarden.schema.change_log import (
    CHANGE_LOG,
    DELETE,
    INSERT,
    ROW_KEY_COLUMNS,
    UPDATE,
)
from tablewarden.workspace import materialize

LAST_SEQ = ColumnSpec("last_seq", "bigint")
UNUSABLE_ENTRIES = CHANGE_LOG.renamed("unusable_entries")
END_OF_LOG = 2**63 - 1

_START_OF_LOG = -(2**63)


def is_delete() -> Column:
    return F.col("operation") == DELETE


def is_usable() -> Column:
    """Return a predicate matching a DELETE, or an INSERT or UPDATE whose new image is a valid JSON object."""
    return is_delete() | (
        F.col("operation").isin(INSERT, UPDATE) & is_json_object(F.col("new_data"))
    )


def filter_entries_by_table(log: DataFrame, *table_names: str) -> DataFrame:
    return log.where(F.col("table_name").isin(*table_names))


def deduplicate_entries(log: DataFrame) -> DataFrame:
    """Deduplicate entries by ``seq``. Filter first: Spark cannot push a later filter down past this step."""
    return log.dropDuplicates(["seq"])


def unusable_entries(log: DataFrame) -> Table:
    """Return the entries that a replay skips, so they can be quarantined."""
    return Table(UNUSABLE_ENTRIES, deduplicate_entries(log.where(~is_usable())))


def get_latest_changes(log: DataFrame) -> DataFrame:
    """Return the ``seq``, ``operation`` and ``new_data`` of the latest usable entry for each row."""
    return last_per_key(
        log.where(is_usable()).select(*ROW_KEY_COLUMNS, "seq", "operation", "new_data"),
        ROW_KEY_COLUMNS,
        "seq",
    )


def parse_new_rows(
    entries: DataFrame,
    spec: TableSpec,
    *extra_cols: Column | str,
    keep_oversized: bool = False,
) -> DataFrame:
    """Parse the new images of usable entries into typed rows, followed by ``extra_cols`` from each entry."""
    parsed_entries = entries.withColumn("_row", parse_image(F.col("new_data"), spec))
    return parsed_entries.select(
        *extract_typed_fields(
            "_row", spec, F.col("row_id"), keep_oversized=keep_oversized
        ),
        *extra_cols,
    )


def apply_changes(
    table: Table, changes: DataFrame, *, track_seq: bool = False
) -> Table:
    """Merge usable changes, at most one per row, into the table's distinct rows.

    ``track_seq`` adds ``last_seq``: the ``seq`` of the change that wrote the row, or null for unchanged rows.
    """
    table_changes = filter_entries_by_table(changes, table.name)
    changed_keys = table.aligned(table_changes.select(F.col("row_id").alias(table.key)))
    unchanged_rows = table.distinct().rows.join(changed_keys, table.key, "left_anti")
    if not track_seq:
        upserts = table.aligned(
            parse_new_rows(table_changes.where(~is_delete()), table.spec)
        )
        return Table(
            table.spec, unchanged_rows.unionByName(upserts), buckets=table.buckets
        )
    upserts = parse_new_rows(
        table_changes.where(~is_delete()), table.spec, F.col("seq").alias(LAST_SEQ.name)
    )
    return Table(
        table.spec.extended(LAST_SEQ),
        unchanged_rows.unionByName(upserts, allowMissingColumns=True),
    )


class NetChanges:
    """The latest change per row of the given tables, validated and materialized once, partitioned by table.

    Each table then reads only its own partition. When its measured size is small enough to broadcast,
    the merge does not shuffle the table's unchanged rows.
    """

    def __init__(self, log: DataFrame, table_names: Sequence[str]):
        # Each unusable entry gets its own group, so it is kept in full and never supersedes another entry.
        skipped_entry = F.when(~is_usable(), F.struct(*CHANGE_LOG.column_names)).alias(
            "skipped"
        )
        entries = filter_entries_by_table(log, *table_names).select(
            *ROW_KEY_COLUMNS, "seq", "operation", "new_data", skipped_entry
        )
        latest_entries = last_per_key(
            entries.withColumn("skipped_seq", F.col("skipped.seq")),
            [*ROW_KEY_COLUMNS, "skipped_seq"],
            "seq",
        )
        self._stored = materialize(latest_entries, partition_by="table_name")

    def applied_to(self, db: Database) -> Database:
        changes = self._stored.where(F.col("skipped_seq").isNull())
        return Database(apply_changes(table, changes) for table in db)

    def unusable(self) -> Table:
        """Return the same result as :func:`unusable_entries`, without rescanning the log."""
        return Table(
            UNUSABLE_ENTRIES,
            self._stored.where(F.col("skipped_seq").isNotNull()).select("skipped.*"),
        )


def replay(db: Database, log: DataFrame) -> Database:
    """Apply all of ``log`` to the tables. The log is compacted eagerly; see :class:`NetChanges`."""
    return NetChanges(log, db.names).applied_to(db)


def row_counts_at(
    db: Database, log: DataFrame, positions: Sequence[int | None]
) -> list[dict[str, int]]:
    """Return the per-table row counts a replay would produce at each position, in one pass that shuffles only keys."""
    initial_state = {"seq": F.lit(_START_OF_LOG), "exists": F.lit(True)}
    base_keys = union_all(
        table.rows.select(*table.identity()) for table in db
    ).withColumns(initial_state)
    log_keys = (
        filter_entries_by_table(log, *db.names)
        .where(is_usable())
        .select(*ROW_KEY_COLUMNS, "seq", (~is_delete()).alias("exists"))
    )

    def exists_at(position: int | None) -> Column:
        is_applied = F.col("seq") <= (_START_OF_LOG if position is None else position)
        return F.max_by("exists", F.when(is_applied, F.col("seq")))

    states = {
        f"state_{index}": exists_at(position)
        for index, position in enumerate(positions)
    }
    row_states = (
        base_keys.unionByName(log_keys)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(*(state.alias(name) for name, state in states.items()))
    )
    table_counts = (
        row_states.groupBy("table_name")
        .agg(*(F.count_if(name).alias(name) for name in states))
        .collect()
    )
    return [
        dict.fromkeys(db.names, 0) | {row.table_name: row[name] for row in table_counts}
        for name in states
    ]


def positions_at(
    log: DataFrame, timestamps: Sequence[datetime], *, inclusive: bool = True
) -> list[int | None]:
    """Return the last ``seq`` to replay for each timestamp, or None if no entry qualifies.

    Clocks can run backwards, so the cutoff is the first entry with a later timestamp, regardless of the
    entries that follow it. If ``inclusive`` is false, an entry at exactly that timestamp is also a cutoff.
    """

    def is_past(timestamp: datetime) -> Column:
        return (
            F.col("changed_at") > timestamp_ntz_lit(timestamp)
            if inclusive
            else F.col("changed_at") >= timestamp_ntz_lit(timestamp)
        )

    def get_seq_before(cutoff: int | None) -> Column:
        return (
            F.col("seq")
            if cutoff is None
            else F.when(F.col("seq") < cutoff, F.col("seq"))
        )

    cutoffs = (
        log.where(is_past(min(timestamps)))
        .agg(
            *(
                F.min(F.when(is_past(timestamp), F.col("seq")))
                for timestamp in timestamps
            )
        )
        .first()
    )
    return list(log.agg(*(F.max(get_seq_before(cutoff)) for cutoff in cutoffs)).first())


def entries_through(log: DataFrame, position: int | None) -> DataFrame:
    """Return the entries up to and including ``position``, or no entries if it is None."""
    return log.where(F.lit(False) if position is None else F.col("seq") <= position)


def entries_after(log: DataFrame, position: int | None) -> DataFrame:
    """Return the entries after ``position``, or all entries if it is None."""
    return log if position is None else log.where(F.col("seq") > position)


def last_position(log: DataFrame) -> int | None:
    """Return the highest ``seq``, or None for an empty log."""
    return log.agg(F.max("seq")).first()[0]


def log_digest(entries: DataFrame) -> list[int | str]:
    """Return the distinct entry count and a fingerprint of their positions, used to detect late-arriving entries."""
    positions = entries.select("seq").distinct()
    return list(
        positions.agg(F.count(F.lit(1)), fingerprint(F.xxhash64("seq"))).first()
    )


def state_at(db: Database, log: DataFrame, timestamp: datetime) -> Database:
    """Return the tables as of ``timestamp``; see :func:`positions_at`."""
    (position,) = positions_at(log, [timestamp])
    return replay(db, entries_through(log, position))


def complete_batches_through(log: DataFrame, position: int | None) -> DataFrame:
    """Return the entries up to and including ``position``, excluding any batch that extends past it."""
    incomplete_batches = (
        log.groupBy("batch_id")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where((F.col("first_seq") <= position) & (F.col("last_seq") > position))
    )
    return lookup_join(
        entries_through(log, position),
        materialize(incomplete_batches),
        ["batch_id"],
        "left_anti",
    )
