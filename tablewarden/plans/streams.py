"""Run the streaming jobs over a stored table in several micro-batches, including query restarts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.logins import ALERT_THRESHOLD, ALERT_WINDOW
from tablewarden.operators.protection import redact_entries
from tablewarden.schema import Table
from tablewarden.schema.change_log import CHANGE_LOG
from tablewarden.schema.company import AUDITED_TABLES, LOGIN_LOG
from tablewarden.schema.hospital import PATIENTS
from tablewarden.sources.extracts import read_log, read_table
from tablewarden.streaming.change_log import ArchiveStream, AuditStream, StandbyTable
from tablewarden.streaming.job import backfill
from tablewarden.streaming.logins import (
    ALERT_SLIDE,
    ClosedWindowAlerts,
    FailedLoginAlerts,
    FailureStreaks,
)
from tablewarden.workspace import resolve_output_folder


def stream_suspicious_logins(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Emit failed-login alerts over 30-minute sliding windows, including late-arriving attempts."""
    job = FailedLoginAlerts(resolve_output_folder(spark, output, "login-alerts"))
    return backfill(job, read_table(spark, data_dir, LOGIN_LOG))


def stream_closed_login_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    window: timedelta = ALERT_WINDOW,
    slide: timedelta = ALERT_SLIDE,
    threshold: int = ALERT_THRESHOLD,
    lateness: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Emit each failed-login alert once, when the watermark closes its window, to keep state bounded."""
    output_dir = resolve_output_folder(spark, output, "login-alerts")
    job = ClosedWindowAlerts(
        output_dir, window=window, slide=slide, threshold=threshold, lateness=lateness
    )
    return backfill(job, read_table(spark, data_dir, LOGIN_LOG))


def stream_failure_streaks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track usernames with repeated failed logins since their last successful login."""
    job = FailureStreaks(resolve_output_folder(spark, output, "failure-streaks"))
    return backfill(job, read_table(spark, data_dir, LOGIN_LOG))


def stream_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the change log into daily partitions, writing each entry exactly once, and return the archive."""
    job = ArchiveStream(resolve_output_folder(spark, output, "log-archive"))
    return backfill(job, read_table(spark, data_dir, CHANGE_LOG))


def stream_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean, validate and audit streamed company writes, and return their validation results and cleaned values."""
    job = AuditStream(resolve_output_folder(spark, output, "audit"), AUDITED_TABLES)
    # Redact sensitive values before they reach the input directory. Rules on these columns only check for presence.
    entries = backfill(
        job,
        Table(CHANGE_LOG, redact_entries(read_log(spark, data_dir), AUDITED_TABLES)),
    )
    cleaned_df = entries.withColumn(
        "cleaned", F.from_json("cleaned_data", "email string, hire_date date")
    )
    return cleaned_df.select(
        "seq", "table_name", "operation", "row_id", "changed_by", "verdict", "cleaned.*"
    )


def stream_standby_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a standby replica of the patients table by merging change log entries as they arrive."""
    job = StandbyTable(
        resolve_output_folder(spark, output, "standby"),
        read_table(spark, data_dir, PATIENTS),
    )
    return backfill(job, read_table(spark, data_dir, CHANGE_LOG))
