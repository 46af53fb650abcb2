"""Exact and approximate measures of drift between the live tables and the last full backup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.functions.hashing import uniform_draw
from tablewarden.functions.text import cyclic_element_at
from tablewarden.functions.times import start_of_hour
from tablewarden.operators.census import count_table_rows
from tablewarden.operators.diff import diff_bags, diff_databases, row_hashes
from tablewarden.operators.replay import replay
from tablewarden.schema import Database, Table
from tablewarden.schema.hospital import HOSPITAL_TABLES, PRESCRIPTIONS
from tablewarden.sources.extracts import read_database, read_log
from tablewarden.workspace import get_output_store

# 2^14 HyperLogLog registers give a 0.8% standard error.
SKETCH_BITS = 14

# The UTC hours at which backups start: nightly, and hourly during office hours on weekdays.
WEEKDAY_BACKUP_HOURS = (2, *range(9, 19))
WEEKEND_BACKUP_HOURS = (2,)
WEEK_HOURS = 7 * 24


def snapshot_diff(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Find hospital rows inserted, updated or deleted since the extract and publish their before and after images."""
    before = read_database(spark, data_dir, HOSPITAL_TABLES)
    differences = Table.of(
        "differences", diff_databases(before, replay(before, read_log(spark, data_dir)))
    )
    published = get_output_store(spark, output, "differences").publish(differences)
    return published.rows(differences.name).drop("old_data", "new_data")


def keyless_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the extracted and live prescriptions as multisets, ignoring the primary key.

    The same prescription is sometimes entered under two ids, so the id is not a reliable join key.
    """
    before = read_database(spark, data_dir, [PRESCRIPTIONS]).distinct()
    after = replay(before, read_log(spark, data_dir))
    return diff_bags(
        *(db[PRESCRIPTIONS.name].rows.drop(PRESCRIPTIONS.key) for db in (before, after))
    )


def backup_drift_sample(
    spark: SparkSession, data_dir: str, *, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate from a random sample the fraction of each table's backup rows that no longer match a live row.

    Rows are sampled by key, so the same filter applies to the change log before any row image is parsed.
    """

    def is_sampled(table_name: Column, row_id: Column) -> Column:
        return uniform_draw(seed, table_name, row_id) < share

    backup = read_database(spark, data_dir, HOSPITAL_TABLES)
    sample = Database(
        table.where(is_sampled(F.lit(table.name), F.col(table.key))) for table in backup
    ).distinct()
    live_sample = replay(
        sample,
        read_log(spark, data_dir).where(
            is_sampled(F.col("table_name"), F.col("row_id"))
        ),
    )
    stale_rows = row_hashes(sample).join(
        row_hashes(live_sample), ["row_id", "table_name", "row_hash"], "left_anti"
    )
    return (
        count_table_rows(backup_rows=backup.distinct(), sampled_rows=sample)
        .join(stale_rows.groupBy("table_name").count(), "table_name", "left")
        .withColumn("stale_share", F.try_divide(F.zeroifnull("count"), "sampled_rows"))
        .drop("count")
    )


def approx_differential_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact incremental backup size and the estimated differential backup size per table and hour.

    Row ids are aggregated into hourly HyperLogLog sketches, which are then merged cumulatively.
    """
    hour_start = start_of_hour(F.col("changed_at")).alias("hour_start")
    entries = (
        read_log(spark, data_dir)
        .select("seq", "table_name", hour_start, "row_id")
        .distinct()
    )
    hourly = entries.groupBy("table_name", "hour_start").agg(
        F.count(F.lit(1)).alias("entries"),
        F.hll_sketch_agg("row_id", SKETCH_BITS).alias("rows"),
    )
    running_hll = F.hll_union_agg("rows").over(
        Window.partitionBy("table_name").orderBy("hour_start")
    )
    return hourly.select(
        "table_name",
        "hour_start",
        "entries",
        F.hll_sketch_estimate(running_hll).alias("rows_so_far"),
    )


def backup_schedule_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    weekday_hours: Sequence[int] = WEEKDAY_BACKUP_HOURS,
    weekend_hours: Sequence[int] = WEEKEND_BACKUP_HOURS,
) -> DataFrame:
    """Report the potential data loss between each scheduled backup and the next.

    Each log entry is attributed to the latest backup at or before it. A failure just before the next backup
    would lose the reported entries, rows and batches, which shows where backups are too infrequent. Every
    backup within the log's time range has a row, with zero counts if no writes follow it.
    """
    weekly_schedule = [weekday_hours] * 5 + [weekend_hours] * 2
    backup_hours = [
        day * 24 + hour for day, hours in enumerate(weekly_schedule) for hour in hours
    ]
    hours_since_backup = [
        min((hour - start) % WEEK_HOURS for start in backup_hours)
        for hour in range(WEEK_HOURS)
    ]

    def get_last_backup_time(timestamp: Column) -> Column:
        age_hours = cyclic_element_at(
            hours_since_backup, F.weekday(timestamp) * 24 + F.hour(timestamp)
        )
        return F.timestamp_add("HOUR", -age_hours, start_of_hour(timestamp)).alias(
            "last_backup"
        )

    log = read_log(spark, data_dir)
    exposure = log.groupBy(get_last_backup_time(F.col("changed_at"))).agg(
        F.count_distinct("seq").alias("entries"),
        F.count_distinct("row_id", "table_name").alias("rows_touched"),
        F.count_distinct("batch_id").alias("batches"),
        F.max("changed_at").alias("last_change"),
    )
    time_range = log.agg(
        start_of_hour(F.min("changed_at")).alias("first"),
        F.max("changed_at").alias("last"),
    )
    hours = time_range.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.expr("(last - first) DIV INTERVAL 1 HOUR"))),
    )
    schedule = hours.select(
        get_last_backup_time(F.timestamp_add("HOUR", "col", "first"))
    ).distinct()
    return schedule.join(exposure, "last_backup", "left").fillna(0)
