"""Commands for scheduled or manual runs. Unlike the drills, each performs one real operation on the given paths."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.crypto import Cipher
from tablewarden.functions.passwords import DEFAULT_COST
from tablewarden.operators import credentials
from tablewarden.operators.access import SELECT, Session
from tablewarden.operators.backup_runs import LogArchive, run_scheduled_backup
from tablewarden.operators.catalog import BackupCatalog
from tablewarden.operators.census import count_table_rows
from tablewarden.operators.guarded_reads import GuardedReader
from tablewarden.operators.integrity import check_integrity
from tablewarden.operators.logins import repeated_failures
from tablewarden.operators.protection import redact_entries, rotate_key
from tablewarden.operators.recovery import (
    RestorePoints,
    recover_to_position,
    recover_to_time,
    recover_excluding_writer,
)
from tablewarden.operators.replay import filter_entries_by_table, state_at
from tablewarden.operators.restore import (
    reload_with_dependents,
    restore_data,
    restore_lost_rows,
    restore_schemas,
    restore_tables,
)
from tablewarden.operators.retention import RecoveryHistory
from tablewarden.plans.company_roles import ACCESS, GRANTS
from tablewarden.schema import Table
from tablewarden.schema.change_log import AUDIT_LOG, CHANGE_LOG
from tablewarden.schema.company import (
    AUDITED_TABLES,
    COMPANY_VIEWS,
    EMPLOYEES,
    LOGIN_ATTEMPTS,
    USER_ACCOUNTS,
)
from tablewarden.schema.hospital import HOSPITAL_TABLES, HOSPITAL_VIEWS
from tablewarden.sources.backups import Backup
from tablewarden.sources.extracts import read_database, read_log
from tablewarden.sources.files import Location
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.store import TableStore
from tablewarden.workspace import materialize

_RESTORES = {"all": restore_tables, "schema": restore_schemas, "data": restore_data}
_CATALOG = "backup_no int, kind string, taken_at string, parent_no int, name string, backup_id string"


def nightly_backup(
    spark: SparkSession, data_dir: str, *, output: str, name: str, now: datetime
) -> DataFrame:
    """Create a named backup of the hospital database as of ``now``, verify it, and return its manifest.

    Rerunning with the same name and time resumes an interrupted backup.
    """
    db = read_database(spark, data_dir, HOSPITAL_TABLES)
    log = read_log(spark, data_dir)
    return run_scheduled_backup(
        db, log, Location(spark, output), name, now, views=HOSPITAL_VIEWS
    ).contents()


def add_to_catalog(
    spark: SparkSession, data_dir: str, *, output: str, kind: str, now: datetime
) -> DataFrame:
    """Add a full, differential or incremental backup of the hospital database as of ``now``, and list the catalog."""
    catalog = BackupCatalog(Location(spark, output))
    catalog.take(
        state_at(
            read_database(spark, data_dir, HOSPITAL_TABLES),
            read_log(spark, data_dir),
            now,
        ),
        kind,
        now,
    )
    return create_literal_df(spark, map(astuple, catalog.entries()), _CATALOG)


def restore_from_catalog(
    spark: SparkSession, catalog: str, *, output: str, time: datetime
) -> DataFrame:
    """Restore a catalog's latest backup at or before ``time`` from its backup chain, and return row counts."""
    restored = BackupCatalog(Location(spark, catalog)).restore(
        time, TableStore(Location(spark, output))
    )
    return count_table_rows(row_count=restored.database())


def update_recovery_history(
    spark: SparkSession, data_dir: str, *, output: str, extracted_at: datetime
) -> DataFrame:
    """Initialize a recovery history from an extract if needed, append new log entries, and return row counts."""
    history = RecoveryHistory(Location(spark, output))
    log = read_log(spark, data_dir)
    history.begin(read_database(spark, data_dir, HOSPITAL_TABLES), log, extracted_at)
    history.extend(log)
    base_backup, entries = history.current()
    return count_table_rows(
        row_count=[*base_backup.database(), Table(CHANGE_LOG, entries)]
    )


def expire_history(
    spark: SparkSession, history: str, *, now: datetime, days: int = 30
) -> DataFrame:
    """Compact recovery history entries older than ``days`` into the base backup, and return its manifest."""
    recovery_history = RecoveryHistory(Location(spark, history))
    recovery_history.expire(now, timedelta(days=days))
    return recovery_history.current()[0].contents()


def recover_from_history(
    spark: SparkSession, history: str, *, output: str, time: datetime
) -> DataFrame:
    """Recover to a time within a recovery history's retention window, and return row counts."""
    recovered = RecoveryHistory(Location(spark, history)).recover(
        time, TableStore(Location(spark, output))
    )
    return count_table_rows(row_count=recovered.database())


def archive_log(spark: SparkSession, data_dir: str, *, output: str) -> DataFrame:
    """Append the log entries that are not yet archived, and list all archive runs."""
    archive = LogArchive(Location(spark, output))
    archive.run(read_log(spark, data_dir))
    return archive.runs()


def check_backup(spark: SparkSession, backup: str) -> DataFrame:
    """Scan a stored backup in full and verify every table against its manifest."""
    stored_backup = Backup.open(Location(spark, backup))
    return materialize(
        check_integrity(stored_backup.root, stored_backup.tables.values())
    )


def restore_backup(
    spark: SparkSession,
    backup: str,
    *,
    output: str,
    tables: Sequence[str] = (),
    part: str = "all",
) -> DataFrame:
    """Restore some or all tables of a backup, in full or only their ``schema`` or ``data``, and return row counts."""
    if part not in _RESTORES:
        raise ValueError(f"the part must be one of {list(_RESTORES)}")
    restored = _RESTORES[part](
        Backup.open(Location(spark, backup)),
        TableStore(Location(spark, output)),
        *tables,
    )
    return count_table_rows(row_count=restored.database())


def reload_table(
    spark: SparkSession, backup: str, *, output: str, table: str
) -> DataFrame:
    """Reload a corrupted table and its dependent tables from a backup into ``output``, and return their row counts."""
    store = TableStore(Location(spark, output))
    reloaded_tables = reload_with_dependents(
        Backup.open(Location(spark, backup)), store, table
    )
    return count_table_rows(row_count=store.latest().database(*reloaded_tables))


def restore_deleted_rows(
    spark: SparkSession, backup: str, *, output: str, table: str
) -> DataFrame:
    """Copy a table's deleted rows and their descendants from a backup into ``output``, and count the copied rows."""
    copied = restore_lost_rows(
        Backup.open(Location(spark, backup)), TableStore(Location(spark, output)), table
    )
    return count_table_rows(copied=copied)


def create_restore_point(
    spark: SparkSession,
    backup: str,
    *,
    log: str,
    points: str,
    name: str,
    time: datetime,
) -> DataFrame:
    """Record the log position and row counts at ``time`` as a named restore point, and list all those in ``points``."""
    restore_points = RestorePoints(Location(spark, points))
    restore_points.create(
        Backup.open(Location(spark, backup)), _entries(spark, log), {name: time}
    )
    return restore_points.baselines()


def recover(
    spark: SparkSession,
    backup: str,
    *,
    log: str,
    output: str,
    time: datetime | None = None,
    position: int | None = None,
    name: str | None = None,
    points: str | None = None,
) -> DataFrame:
    """Replay a log onto a base backup up to a time, log position or named restore point, and return row counts.

    ``log`` is the path to a Parquet table of log entries, such as an archive's ``entries`` directory.
    """
    if sum(target is not None for target in (time, position, name)) != 1 or (
        name is None
    ) != (points is None):
        raise ValueError(
            "give exactly one target: a time, a position, or a name with its points folder"
        )
    base_backup = Backup.open(Location(spark, backup))
    entries = _entries(spark, log)
    store = TableStore(Location(spark, output))
    if time is not None:
        recovered = recover_to_time(base_backup, entries, time, store)
    elif position is not None:
        recovered = recover_to_position(base_backup, entries, position, store)
    else:
        recovered = RestorePoints(Location(spark, points)).recover(
            name, base_backup, entries, store
        )
    return count_table_rows(row_count=recovered.database())


def recover_without_writer(
    spark: SparkSession, backup: str, *, log: str, output: str, writer: str
) -> DataFrame:
    """Replay a log onto a base backup, skipping a bad writer's batches and their dependents, and return row counts."""
    base_backup = Backup.open(Location(spark, backup))
    store = TableStore(Location(spark, output))
    return count_table_rows(
        row_count=recover_excluding_writer(
            base_backup, _entries(spark, log), writer, store
        ).database()
    )


def log_in(
    spark: SparkSession, database: str, *, requests: str, output: str, role: str
) -> DataFrame:
    """Authenticate the pending login attempts in a Parquet table against stored password hashes, logging each once."""
    attempts = Table(
        LOGIN_ATTEMPTS,
        spark.read.schema(LOGIN_ATTEMPTS.ddl).parquet(requests),
        has_copies=True,
    )
    accounts = TableStore(Location(spark, database)).latest().table(USER_ACCOUNTS.name)
    log_store = TableStore(Location(spark, output))
    auth_results = credentials.log_in(
        attempts.where(F.col("success").isNull()), accounts, log_store, GRANTS, role
    )
    return auth_results.select("attempt_id", "accepted", "message", "role")


def merge_accounts(
    spark: SparkSession,
    database: str,
    *,
    log: str,
    after: int | None = None,
    hash_cost: int = DEFAULT_COST,
) -> DataFrame:
    """Merge a log's account changes into a database, hashing only new passwords, and return the account count."""
    store = TableStore(Location(spark, database))
    merged = credentials.merge_account_changes(
        store, _entries(spark, log), USER_ACCOUNTS, after=after, cost=hash_cost
    )
    return count_table_rows(row_count=merged.database(USER_ACCOUNTS.name))


def rotate_table_key(
    spark: SparkSession, database: str, *, table: str, old_key: bytes, new_key: bytes
) -> DataFrame:
    """Re-encrypt all encrypted columns of a published table with a new key, and return its row count."""
    store = TableStore(Location(spark, database))
    return count_table_rows(
        row_count=rotate_key(
            store, table, Cipher(spark, old_key), Cipher(spark, new_key)
        ).database(table)
    )


def show_table(
    spark: SparkSession, database: str, *, table: str, version: int | None = None
) -> DataFrame:
    """Read a published table at the given version, defaulting to the latest."""
    store = TableStore(Location(spark, database))
    return (store.latest() if version is None else store.version(version)).rows(table)


def show_view(
    spark: SparkSession, database: str, *, view: str, now: datetime | None = None
) -> DataFrame:
    """Evaluate a stored view, such as a restored one, at ``now``, defaulting to the current time."""
    return (
        TableStore(Location(spark, database))
        .latest()
        .view(view, now or datetime.now(timezone.utc))
    )


def read_as_role(
    spark: SparkSession,
    database: str,
    name: str,
    *,
    role: str,
    department: str | None = None,
    key: bytes | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Read a table or view of a stored company database, or call ``suspicious_logins``, with a role's privileges.

    If ``key`` is given, encrypted columns are decrypted. The role must also have permission to decrypt.
    """
    snapshot = TableStore(Location(spark, database)).latest()
    reader = GuardedReader(
        snapshot,
        ACCESS,
        _build_access_session(role, department),
        now or datetime.now(timezone.utc),
    )
    if name == "suspicious_logins":
        return reader.call(
            name, partial(repeated_failures, now=reader.now), LOGIN_ATTEMPTS.name
        )
    return (
        reader.read(name)
        if key is None
        else reader.read_decrypted(name, Cipher(spark, key))
    ).rows


def query(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    *,
    role: str,
    department: str | None = None,
    values: Sequence[str] = (),
    now: datetime | None = None,
) -> DataFrame:
    """Run a Spark SQL statement over the tables and views of an extract that a role is authorized to read.

    Hospital data is readable by every role. Company data requires a grant, is subject to row-level security and
    excludes protected columns. ``values`` are bound to the ``?`` placeholders, so they are safe from SQL injection.
    """
    isolated_spark, access_session, now = (
        spark.newSession(),
        _build_access_session(role, department),
        now or datetime.now(timezone.utc),
    )
    isolated_spark.conf.set("spark.sql.runSQLOnFiles", False)
    hospital_db = read_database(isolated_spark, data_dir, HOSPITAL_TABLES)
    company_db = read_database(
        isolated_spark, data_dir, (EMPLOYEES, USER_ACCOUNTS, LOGIN_ATTEMPTS)
    )
    audit_log = redact_entries(
        filter_entries_by_table(
            read_log(isolated_spark, data_dir), *(spec.name for spec in AUDITED_TABLES)
        ),
        AUDITED_TABLES,
    )
    restricted_dfs = {AUDIT_LOG.name: audit_log} | {
        name: view.over(company_db, now) for name, view in COMPANY_VIEWS.items()
    }
    for table in company_db:
        restricted_dfs[table.name] = table.rows.where(
            ACCESS.readable(table.name, access_session)
        ).drop(*table.spec.protected())
    authorized_dfs = {
        name: df
        for name, df in restricted_dfs.items()
        if GRANTS.allows(role, SELECT, name)
    }
    authorized_dfs |= {table.name: table.rows for table in hospital_db}
    authorized_dfs |= {
        name: view.over(hospital_db, now) for name, view in HOSPITAL_VIEWS.items()
    }
    for name, df in authorized_dfs.items():
        df.createTempView(name)
    return isolated_spark.sql(statement, args=list(values))


def _build_access_session(role: str, department: str | None) -> Session:
    return Session(role, {} if department is None else {"department": department})


def _entries(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(CHANGE_LOG.ddl).parquet(path).select(*CHANGE_LOG.column_names)
    )
