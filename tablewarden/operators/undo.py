"""Rolling back a bad writer's changes with compensating writes. Includes unusable log entries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.times import timestamp_ntz_lit
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.ordered import add_row_numbers
from tablewarden.operators.statements import log_end, stamp_batch
from tablewarden.schema.change_log import DELETE, INSERT, ROW_KEY_COLUMNS, UPDATE

CONFLICT = "conflict"

# Maps each undo action to its compensating operation.
_REVERSING_OPERATION = {"delete": DELETE, "reinsert": INSERT, "revert": UPDATE}


def plan_undo(log: DataFrame, writer: str) -> DataFrame:
    """Plan the rollback of each row that ``writer`` modified, preserving later changes by other writers.

    ``restore_image`` is the before image of the writer's first entry, at ``first_seq``, and ``bad_image``
    is the after image of the last. ``remedy`` is ``conflict`` if the row has ``later_writes`` by others.
    Otherwise it is ``delete``, ``reinsert``, ``revert``, or ``none`` for a row inserted and then deleted.
    """
    is_by_writer = F.col("changed_by") == writer
    first_entry = F.col("first")
    last_entry = F.col("last")
    affected_rows = (
        log.where(is_by_writer)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by(F.struct("operation", "old_data"), "seq").alias("first"),
            F.max_by(F.struct("operation", "new_data"), "seq").alias("last"),
        )
    )
    later_write_counts = (
        lookup_join(
            log.where(~is_by_writer),
            affected_rows.select(*ROW_KEY_COLUMNS, "first_seq"),
            ROW_KEY_COLUMNS,
            "inner",
        )
        .where(F.col("seq") > F.col("first_seq"))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.count_distinct("seq").alias("later_writes"))
    )
    was_inserted = first_entry["operation"] == INSERT
    was_deleted = last_entry["operation"] == DELETE
    undo_action = (
        F.when(F.col("later_writes") > 0, CONFLICT)
        .when(was_inserted & was_deleted, "none")
        .when(was_inserted, "delete")
        .when(was_deleted, "reinsert")
        .otherwise("revert")
    )
    return affected_rows.join(later_write_counts, list(ROW_KEY_COLUMNS), "left").select(
        "table_name",
        "row_id",
        "first_seq",
        F.coalesce("later_writes", F.lit(0)).alias("later_writes"),
        undo_action.alias("remedy"),
        first_entry["old_data"].alias("restore_image"),
        last_entry["new_data"].alias("bad_image"),
    )


def reversing_batch(
    plan: DataFrame, log: DataFrame, writer: str, changed_at: datetime
) -> DataFrame:
    """Build one compensating batch from the output of :func:`plan_undo`, sequenced after the end of ``log``.

    Rows are undone in reverse order, so parent rows are restored before their children.
    """
    operation = F.coalesce(
        *(
            F.when(F.col("remedy") == action, op)
            for action, op in _REVERSING_OPERATION.items()
        )
    )
    changes = plan.where(F.col("remedy").isin(*_REVERSING_OPERATION)).select(
        *ROW_KEY_COLUMNS,
        operation.alias("operation"),
        F.when(operation != INSERT, F.col("bad_image")).alias("old_data"),
        F.when(operation != DELETE, F.col("restore_image")).alias("new_data"),
        (-F.col("first_seq")).alias("turn"),
    )
    last_seq, last_batch_id = log_end(log)
    return stamp_batch(
        add_row_numbers(changes, ["turn"], "seq", last_seq + 1),
        last_batch_id + 1,
        writer,
        timestamp_ntz_lit(changed_at),
    )
