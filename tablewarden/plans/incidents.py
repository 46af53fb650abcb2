"""Incident response jobs: detect bad writes, report the data loss from a recovery, and plan a selective rollback."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.times import start_of_minute
from tablewarden.operators.census import count_table_rows
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.replay import (
    entries_after,
    filter_entries_by_table,
    positions_at,
)
from tablewarden.operators.taint import trace_taint
from tablewarden.operators.undo import CONFLICT, plan_undo, reversing_batch
from tablewarden.plans.defaults import BAD_WRITER, EXTRACTED_AT, MIGRATION_START
from tablewarden.schema import Table
from tablewarden.schema.change_log import CHANGE_LOG, DELETE, INSERT, UPDATE
from tablewarden.schema.hospital import HOSPITAL_TABLES
from tablewarden.sources.extracts import read_database, read_log
from tablewarden.workspace import get_output_store


def mass_change_alerts(
    spark: SparkSession, data_dir: str, *, min_rows: int = 3, one_row_in: int = 50
) -> DataFrame:
    """Find the one-minute windows in which a large fraction of a hospital table was updated or deleted.

    The log position just before an alert's ``first_seq`` is a candidate recovery target.
    """
    db = read_database(spark, data_dir, HOSPITAL_TABLES)
    table_counts = F.broadcast(count_table_rows(table_rows=db.distinct()))
    rows_touched = F.col("rows_touched")
    return (
        filter_entries_by_table(read_log(spark, data_dir), *db.names)
        .where(F.col("operation").isin(UPDATE, DELETE))
        .groupBy(
            "table_name",
            "operation",
            start_of_minute(F.col("changed_at")).alias("minute_start"),
        )
        .agg(
            F.count_distinct("row_id").alias("rows_touched"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .join(table_counts, "table_name")
        .where(
            (rows_touched >= min_rows)
            & (rows_touched * one_row_in >= F.col("table_rows"))
        )
        .select(
            "table_name",
            "operation",
            "minute_start",
            "rows_touched",
            "table_rows",
            "first_seq",
            "last_seq",
        )
    )


def recovery_loss_report(
    spark: SparkSession, data_dir: str, *, target: datetime = MIGRATION_START
) -> DataFrame:
    """Summarize, per table and writer, the changes that a recovery to ``target`` would discard."""
    log = read_log(spark, data_dir)
    (position,) = positions_at(log, [target])
    lost_entries = entries_after(log, position).drop("old_data", "new_data").distinct()
    return lost_entries.groupBy("table_name", "changed_by").agg(
        F.count_if(F.col("operation") == INSERT).alias("inserts"),
        F.count_if(F.col("operation") == UPDATE).alias("updates"),
        F.count_if(F.col("operation") == DELETE).alias("deletes"),
        F.count_distinct("row_id").alias("rows_touched"),
        F.count_distinct("batch_id").alias("batches"),
        F.max("changed_at").alias("last_change"),
    )


def undo_bad_writes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    writer: str = BAD_WRITER,
    undone_by: str = "admin",
    now: datetime | None = None,
) -> DataFrame:
    """Plan a row-level rollback of one writer's changes, preserving later changes by other writers.

    Publishes the compensating batch together with the conflicts that need manual resolution. The batch
    is timestamped ``now``, which defaults to the latest timestamp in the log.
    """
    log = read_log(spark, data_dir)
    now = now or log.agg(F.max("changed_at")).first()[0] or EXTRACTED_AT
    store = get_output_store(spark, output, "undo")
    staged_plan = store.stage(Table.of("undo_plan", plan_undo(log, writer)))
    plan = store.open(staged_plan).rows
    reversal = Table(
        CHANGE_LOG.renamed("reversing_batch"),
        reversing_batch(plan, log, undone_by, now),
    )
    conflicts = Table.of("conflicts", plan.where(F.col("remedy") == CONFLICT))
    store.commit([staged_plan, *store.stage_all([reversal, conflicts])])
    return plan.drop("bad_image")


def tainted_batches(
    spark: SparkSession, data_dir: str, *, writer: str = BAD_WRITER
) -> DataFrame:
    """List a bad writer's batches and those that depend on them, directly or transitively."""
    log = read_log(spark, data_dir)
    tainted_entries = lookup_join(log, trace_taint(log, writer), ["batch_id"], "inner")
    return tainted_entries.groupBy("batch_id", "hops").agg(
        F.count_distinct("seq").alias("entries")
    )
