"""Taint propagation from a bad writer's batches to their dependents. Includes unusable log entries.

A batch depends on every batch that previously wrote one of its rows. Enumerating those pairs would be
quadratic for a hot row, so a breadth-first search tracks only each row's earliest tainted write. Each
level is materialized, which bounds both the query plan size and the recomputation after executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.concurrency import map_concurrently
from tablewarden.operators.combine import lookup_join, union_all
from tablewarden.schema.change_log import ROW_KEY_COLUMNS
from tablewarden.workspace import materialize, drop_scratch_tables


def trace_taint(log: DataFrame, writer: str) -> DataFrame:
    """Return a scratch table of each tainted ``batch_id`` and its minimum ``hops`` from a batch by ``writer``.

    Only writes that link batches are read from the log. Each level adds just the newly found batches
    and drops the previous level's writes, so no batch is visited twice.
    """
    source_batches = (
        log.where(F.col("changed_by") == writer).select("batch_id").distinct()
    )
    frontier, writes = map_concurrently(
        log.sparkSession, materialize, [source_batches, _get_shared_row_writes(log)]
    )
    levels = [frontier]
    while not frontier.isEmpty():
        tainted_rows = (
            lookup_join(writes, frontier, ["batch_id"], "left_semi")
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(F.min("seq").alias("since"))
        )
        unvisited_writes = lookup_join(
            writes.drop("since"), frontier, ["batch_id"], "left_anti"
        )
        writes, previous_writes = (
            materialize(lookup_join(unvisited_writes, tainted_rows, ROW_KEY_COLUMNS)),
            writes,
        )
        drop_scratch_tables(previous_writes)
        frontier = materialize(
            writes.where(F.col("seq") > F.col("since")).select("batch_id").distinct()
        )
        levels.append(frontier)
    tainted_batches = materialize(
        union_all(
            level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
        )
    )
    drop_scratch_tables(writes, *levels)
    return tainted_batches


def _get_shared_row_writes(log: DataFrame) -> DataFrame:
    """Return the writes to rows modified by more than one batch."""
    writes = log.select("batch_id", *ROW_KEY_COLUMNS, "seq")
    shared_rows = (
        writes.groupBy(*ROW_KEY_COLUMNS)
        .agg((F.min("batch_id") != F.max("batch_id")).alias("shared"))
        .where("shared")
    )
    return lookup_join(writes, shared_rows, ROW_KEY_COLUMNS, "left_semi")
