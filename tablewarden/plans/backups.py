"""Jobs that create and verify backups of the hospital database."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.concurrency import run_concurrently
from tablewarden.functions.times import timestamp_ntz_lit
from tablewarden.operators.backup_runs import (
    RECENT_WINDOW,
    LogArchive,
    build_since_filters,
    run_scheduled_backup,
    take_hourly_backup,
)
from tablewarden.operators.census import count_table_rows
from tablewarden.operators.combine import union_all
from tablewarden.operators.diff import row_images
from tablewarden.operators.integrity import FAIL, PASS, check_restored
from tablewarden.operators.lineage import extract_consistent_subset
from tablewarden.operators.restore import restore_tables
from tablewarden.operators.retention import RecoveryHistory
from tablewarden.plans.defaults import EXTRACTED_AT
from tablewarden.schema import Database, Table
from tablewarden.schema.hospital import (
    DATE_COLUMN_BY_TABLE,
    HIGH_CHURN_TABLES,
    HOSPITAL_TABLES,
    HOSPITAL_VIEWS,
    TREATMENTS,
)
from tablewarden.sources.backups import get_latest_backup, take_backup, timestamped_name
from tablewarden.sources.csv_files import export_csv, import_csv
from tablewarden.sources.extracts import read_database, read_log, read_table
from tablewarden.sources.sql_text import dump_database, insert_statement
from tablewarden.sources.store import TableStore
from tablewarden.workspace import resolve_output_folder, get_output_store

FIRST_NIGHT = datetime(2025, 6, 3, 2)
CLEANUP_AT = datetime(2025, 7, 10, 2)
ARCHIVE_HORIZONS = (datetime(2025, 6, 7), datetime(2025, 6, 12), None, None)


def full_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Back up the hospital tables unmodified to a new folder and return the backup manifest."""
    db = read_database(spark, data_dir, HOSPITAL_TABLES)
    return take_backup(
        db, resolve_output_folder(spark, output, "backups"), now, views=HOSPITAL_VIEWS
    ).contents()


def full_backup_sql_dump(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Dump the hospital tables as INSERT statements, plain and gzipped, and return the statements."""
    db = read_database(spark, data_dir, HOSPITAL_TABLES)
    folder = resolve_output_folder(spark, output, "backups") / timestamped_name(
        "sql", now
    )
    run_concurrently(
        spark,
        lambda: dump_database(db, folder / "plain"),
        lambda: dump_database(db, folder / "gzip", "gzip"),
    )
    return union_all(
        table.rows.select(
            *table.identity(), insert_statement(table.spec).alias("statement")
        )
        for table in db
    )


def scheduled_backup_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_night: datetime = FIRST_NIGHT,
) -> DataFrame:
    """Simulate two nightly backups, interrupting the second halfway and then resuming it.

    Returns the name and row counts of the latest readable backup after the interruption and after the restart.
    """
    db = read_database(spark, data_dir, HOSPITAL_TABLES)
    log = read_log(spark, data_dir)
    root = resolve_output_folder(spark, output, "nightly")
    second_night = first_night + timedelta(days=1)

    def summarize_latest_backup(stage: str) -> DataFrame:
        backup = get_latest_backup(root)
        return count_table_rows(row_count=backup.database()).select(
            F.lit(stage).alias("stage"),
            "table_name",
            F.lit(backup.name).alias("backup_name"),
            "row_count",
        )

    run_scheduled_backup(db, log, root, "night_1", first_night)
    run_scheduled_backup(
        db, log, root, "night_2", second_night, max_tables=len(db) // 2
    )
    after_stop = summarize_latest_backup("after_stop")
    run_scheduled_backup(db, log, root, "night_2", second_night)
    return after_stop.unionByName(summarize_latest_backup("after_restart"))


def differential_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Take the hourly backup and return INSERT statements for the rows dated in the last seven days.

    Filtering by date misses deletes and updates to older rows; the full table copies in the same folder cover those.
    """
    db = read_database(spark, data_dir, HOSPITAL_TABLES)
    recent_db = Database(
        db[name].where(date_filter).distinct()
        for name, date_filter in build_since_filters(
            DATE_COLUMN_BY_TABLE, now - RECENT_WINDOW
        ).items()
    )
    take_hourly_backup(
        db,
        resolve_output_folder(spark, output, "backups"),
        now,
        HIGH_CHURN_TABLES,
        recent_db,
    )
    return union_all(
        table.rows.select(
            *table.identity(),
            F.col(DATE_COLUMN_BY_TABLE[table.name]).alias("dated_at"),
            insert_statement(table.spec).alias("statement"),
        )
        for table in recent_db
    )


def incremental_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    horizons: Sequence[datetime | None] = ARCHIVE_HORIZONS,
) -> DataFrame:
    """Archive the change log once per cutoff in ``horizons`` and report what each run copied.

    Each run reads the entries dated before its cutoff, or all entries if the cutoff is None.
    """
    log = read_log(spark, data_dir)
    archive = LogArchive(resolve_output_folder(spark, output, "log-archive"))
    for cutoff in horizons:
        archive.run(
            log
            if cutoff is None
            else log.where(F.col("changed_at") < timestamp_ntz_lit(cutoff))
        )
    return archive.runs()


def consistent_subset_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Back up the last week's records and all parent rows they reference, and return each row's inclusion reason."""
    subset = extract_consistent_subset(
        read_database(spark, data_dir, HOSPITAL_TABLES),
        build_since_filters(DATE_COLUMN_BY_TABLE, now - RECENT_WINDOW),
    )
    backup = take_backup(
        subset, resolve_output_folder(spark, output, "backups"), now, "subset"
    )
    included_keys = union_all(
        table.rows.select(*table.identity()) for table in backup.database()
    )
    return included_keys.withColumn(
        "reason",
        F.when(F.col("table_name").isin(*HIGH_CHURN_TABLES), "recent").otherwise(
            "parent"
        ),
    )


def verify_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Take a backup, restore it to a separate store, and validate row counts, content, keys, domains and views.

    The report is published with its pass/fail counts. Existing violations in the source also show as failures.
    """
    source = read_database(spark, data_dir, HOSPITAL_TABLES)
    folder = resolve_output_folder(spark, output, "backup-test")
    backup = take_backup(source, folder / "backups", now, views=HOSPITAL_VIEWS)
    restored = restore_tables(backup, TableStore(folder / "restored"))
    checks = check_restored(
        source,
        restored.database(),
        measured=backup.tables,
        foreign_keys=["appointments.patient_id", "prescriptions.treatment_id"],
        domains=["beds.status"],
        views={
            name: partial(view.over, now=now) for name, view in restored.views.items()
        },
    )
    report_store = TableStore(folder / "report")
    status_counts = {
        status: F.count_if(F.col("status") == status) for status in (PASS, FAIL)
    }
    staged = report_store.stage(Table.of("checks", checks), status_counts)
    return report_store.commit([staged], backup=backup.name, tallies=staged.stats).rows(
        "checks"
    )


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = CLEANUP_AT,
    days: int = 30,
) -> DataFrame:
    """Expire recovery history older than ``days`` days and return the remaining base rows and log entries."""
    history = RecoveryHistory(resolve_output_folder(spark, output, "recovery-history"))
    history.begin(
        read_database(spark, data_dir, HOSPITAL_TABLES),
        read_log(spark, data_dir),
        EXTRACTED_AT,
    )
    history.expire(now, timedelta(days=days))
    base, entries = history.current()
    retained_entries = entries.select(
        "table_name", "row_id", "seq", "operation", F.col("new_data").alias("image")
    )
    return union_all(
        [
            retained_entries,
            row_images(base.database()).withColumn("operation", F.lit("BASE")),
        ]
    )


def csv_roundtrip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the treatments as CSV, load the files into a typed table, and return it unchanged."""
    store = get_output_store(spark, output, "csv")
    csv_folder = store.root / store.new_folder("csv")
    export_csv(read_table(spark, data_dir, TREATMENTS).rows, csv_folder)
    return store.publish(
        Table(TREATMENTS, import_csv(csv_folder, TREATMENTS.ddl))
    ).rows(TREATMENTS.name)
