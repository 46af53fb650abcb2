"""Change log analysis: continuity checks, compaction, column-level diffs and row history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.concurrency import run_concurrently
from tablewarden.functions.images import is_json_object
from tablewarden.functions.logic import is_true
from tablewarden.functions.members import (
    last_members,
    member_name,
    member_value,
    value_text,
)
from tablewarden.operators.combine import union_all
from tablewarden.operators.ordered import (
    Following,
    Preceding,
    RunningSum,
    add_window_measures,
)
from tablewarden.operators.replay import (
    deduplicate_entries,
    filter_entries_by_table,
    is_delete,
    is_usable,
    parse_new_rows,
)
from tablewarden.schema import Table
from tablewarden.schema.change_log import DELETE, INSERT, ROW_KEY_COLUMNS, UPDATE
from tablewarden.workspace import materialize


def find_continuity_errors(log: DataFrame) -> DataFrame:
    """Return one row per distinct entry and ``problem``, with the ``previous_seq`` it was compared to.

    A ``gap`` is a jump in ``seq`` within a batch. A ``broken_chain`` is an old image that differs from
    the new image of the row's previous entry. ``unusable`` entries are those that a replay would skip.
    Images are compared by SHA-256 digest to avoid shuffling them.
    """
    digests = (
        F.unhex(F.sha2(image_col, 256)).alias(image_col)
        for image_col in ("old_data", "new_data")
    )
    entries = materialize(
        deduplicate_entries(
            log.select(
                "seq",
                "batch_id",
                *ROW_KEY_COLUMNS,
                is_usable().alias("usable"),
                *digests,
            )
        )
    )
    linked_entries = entries.withColumn("link", F.struct("seq", "new_data"))
    by_batch, by_row = run_concurrently(
        log.sparkSession,
        lambda: add_window_measures(
            entries, ["batch_id"], ["seq"], previous=Preceding("seq")
        ),
        lambda: add_window_measures(
            linked_entries, ROW_KEY_COLUMNS, ["seq"], previous=Preceding("link")
        ),
    )

    def build_error_rows(
        rows: DataFrame, problem: str, previous_seq: Column
    ) -> DataFrame:
        return rows.select(
            "seq",
            F.lit(problem).alias("problem"),
            "table_name",
            "row_id",
            previous_seq.alias("previous_seq"),
        )

    previous = F.col("previous")
    is_chain_broken = previous.isNotNull() & ~previous["new_data"].eqNullSafe(
        F.col("old_data")
    )
    return union_all(
        [
            build_error_rows(
                by_batch.where(F.col("seq") - 1 > previous), "gap", previous
            ),
            build_error_rows(
                by_row.where(is_chain_broken), "broken_chain", previous["seq"]
            ),
            build_error_rows(
                entries.where(~F.col("usable")), "unusable", F.lit(None).cast("bigint")
            ),
        ]
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Compact the log to one net change per row, built from the row's first and last usable entries.

    Replaying the compacted log gives the same result as replaying the full log.
    """
    first, last = F.col("first"), F.col("last")
    operation = F.when(last["operation"] == DELETE, DELETE).when(
        first["operation"] == INSERT, INSERT
    )
    return (
        deduplicate_entries(log.where(is_usable()))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.min_by(F.struct("seq", "operation", "old_data"), "seq").alias("first"),
            F.max_by(F.struct("seq", "operation", "new_data"), "seq").alias("last"),
            F.count(F.lit(1)).alias("entries"),
        )
        .select(
            "table_name",
            "row_id",
            operation.otherwise(UPDATE).alias("operation"),
            first["old_data"].alias("old_data"),
            last["new_data"].alias("new_data"),
            first["seq"].alias("first_seq"),
            last["seq"].alias("last_seq"),
            "entries",
        )
    )


def get_column_changes(log: DataFrame) -> DataFrame:
    """Return one row per changed top-level field of each distinct update with valid old and new images.

    No schema is needed. Fields with identical text in both images are filtered out before decoding
    or exploding, and the images themselves are never shuffled.
    """

    def diff_members(left_col: str, right_col: str) -> Column:
        left_only = F.array_except(left_col, right_col)
        return F.map_from_entries(
            F.transform(
                left_only,
                lambda member: F.struct(member_name(member), member_value(member)),
            )
        )

    old, new = F.col("old_data"), F.col("new_data")
    updates = log.where(
        (F.col("operation") == UPDATE)
        & (old != new)
        & is_json_object(old)
        & is_json_object(new)
    )
    fields = (
        updates.withColumns(
            {"old_members": last_members(old), "new_members": last_members(new)}
        )
        .withColumns(
            {
                "before": diff_members("old_members", "new_members"),
                "after": diff_members("new_members", "old_members"),
            }
        )
        .withColumn(
            "column_name",
            F.explode(F.array_union(F.map_keys("before"), F.map_keys("after"))),
        )
    )
    value_exprs = (
        value_text(F.try_element_at(map_col, "column_name"))
        for map_col in ("before", "after")
    )
    # Inlining a single-element array stops Spark from decoding both values again for the filter below.
    decoded_values = F.inline(F.array(F.struct(*value_exprs))).alias(
        "old_value", "new_value"
    )
    changes = fields.select(
        "seq", "column_name", "table_name", "row_id", decoded_values, "changed_by"
    )
    return changes.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).distinct()


def build_row_versions(table: Table, log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every version of every row, with its validity range in the log.

    The base table's row is version 1, with null ``from_seq`` and ``valid_from``. Each usable insert
    or update starts a new version. ``to_seq`` and ``valid_to`` come from the row's next usable entry,
    including deletes, and are null for the current version.
    """
    table_entries = filter_entries_by_table(log, table.name)
    start_cols = [
        F.col("seq").alias("from_seq"),
        F.col("changed_at").alias("valid_from"),
    ]
    change_rows = parse_new_rows(
        deduplicate_entries(table_entries.where(is_usable())),
        table.spec,
        *start_cols,
        (~is_delete()).cast("int").alias("_starts"),
    )
    events = union_all(
        [table.distinct().rows.withColumn("_starts", F.lit(1)), change_rows]
    )
    history = add_window_measures(
        events.withColumn("_start", F.struct("from_seq", "valid_from")),
        [table.key],
        ["from_seq"],
        like=union_all(
            [
                table.rows.select(table.key),
                table_entries.select(F.col("row_id").alias(table.key), *start_cols),
            ]
        ),
        version_no=RunningSum("_starts"),
        _next=Following("_start"),
    )
    return history.where(F.col("_starts") == 1).select(
        table.key,
        "version_no",
        "from_seq",
        F.col("_next.from_seq").alias("to_seq"),
        "valid_from",
        F.col("_next.valid_from").alias("valid_to"),
        *table.spec.column_names[1:],
    )


def flag_parent_exists(
    rows: DataFrame, foreign_key: str, log: DataFrame, parent_table: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether the parent row existed at each row's ``seq``.

    Assumes the parent table starts empty. This is an as-of join: the rows are unioned with the parent's
    usable entries, and each takes the preceding parent state for its key, so a frequently updated
    parent causes no join fan-out.
    """
    parent_entries = filter_entries_by_table(log, parent_table).select(
        F.col("row_id").alias(foreign_key), "seq", "operation", "new_data"
    )
    parent_states = (
        parent_entries.where(is_usable())
        .select(foreign_key, "seq", (~is_delete()).alias("_alive"))
        .distinct()
    )
    events = add_window_measures(
        union_all([rows, parent_states]),
        [foreign_key],
        ["seq"],
        like=union_all([rows, parent_entries]),
        _was_alive=Preceding("_alive"),
    )
    return events.where(F.col("_alive").isNull()).select(
        *rows.columns, is_true(F.col("_was_alive")).alias(flag_col)
    )
