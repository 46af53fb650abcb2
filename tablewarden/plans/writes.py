"""Jobs that modify tables in atomic batches with an audit trail."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.concurrency import map_concurrently
from tablewarden.functions.crypto import Cipher
from tablewarden.functions.images import get_field_text, parse_image
from tablewarden.functions.text import normalize_email
from tablewarden.functions.times import timestamp_lit
from tablewarden.operators.access import Session
from tablewarden.operators.cleaning import clean
from tablewarden.operators.combine import last_per_key, lookup_join, union_all
from tablewarden.operators.lineage import find_descendants, build_key_map, rekey
from tablewarden.operators.protection import encrypt_columns, redact_entries
from tablewarden.operators.replay import (
    apply_changes,
    deduplicate_entries,
    entries_after,
    filter_entries_by_table,
    is_delete,
    is_usable,
    last_position,
    get_latest_changes,
    parse_new_rows,
    replay,
)
from tablewarden.operators.screening import BatchValidationResult, validate_writes
from tablewarden.operators.sealed_writes import build_encrypted_audit_entries
from tablewarden.operators.statements import Committed, WriteBatch
from tablewarden.operators.uniqueness import validate_batch_uniqueness
from tablewarden.operators.validation import (
    FOREIGN_KEY,
    UNIQUE,
    find_duplicate_values,
    find_violations,
)
from tablewarden.plans.company_roles import ACCESS
from tablewarden.plans.defaults import EXTRACTED_AT, resolve_encryption_key
from tablewarden.schema import Database, Table, TableSpec
from tablewarden.schema.change_log import AUDIT_LOG
from tablewarden.schema.company import CUSTOMERS, EMPLOYEES
from tablewarden.schema.hospital import (
    APPOINTMENTS,
    BEDS,
    DOCTORS,
    HOSPITAL_TABLES,
    PATIENT_RECORDS,
    PATIENTS,
    PRESCRIPTIONS,
    STAYS,
    TREATMENTS,
)
from tablewarden.sources.extracts import read_database, read_log, read_table
from tablewarden.sources.store import StoredTable, TableStore
from tablewarden.workspace import materialize, get_output_store

OVERDUE_AFTER = timedelta(days=1)
FOLLOW_UP_IN = timedelta(hours=2)
PURGE_BORN_BEFORE = date(1940, 1, 1)


def close_overdue_appointments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Close pending appointments more than a day overdue and insert a follow-up, in one batch.

    Returns the new table version with the operation, if any, that wrote each row. Idempotent: a rerun
    with the same ``now`` returns the result of the already committed batch.
    """
    store = get_output_store(spark, output, "appointments")
    batch_name = f"close overdue appointments at {now}"
    if not (committed := Committed.named(store, batch_name)):
        base_version = store.publish_missing(
            read_table(spark, data_dir, APPOINTMENTS).distinct()
        )
        batch = WriteBatch(
            base_version.database(APPOINTMENTS.name), Session("front_desk"), now
        )
        is_overdue = (F.col("status") == "pending") & (
            F.col("scheduled_at") < timestamp_lit(now - OVERDUE_AFTER)
        )
        batch.update(APPOINTMENTS.name, is_overdue, {"status": F.lit("done")})
        batch.insert(
            APPOINTMENTS.name, _build_follow_up_appointment(spark, data_dir, now)
        )
        # Skip validation: every written value is a valid constant or a key just read from its parent table.
        committed = batch.commit(store, batch_name, validate=False)
    operations = committed.entries.select("row_id", "operation")
    return lookup_join(
        committed.db[APPOINTMENTS.name].rows, operations, {APPOINTMENTS.key: "row_id"}
    )


def capture_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Update Help Desk job titles, delete employees hired before 2010, and return the row-level audit entries."""
    store = get_output_store(spark, output, "employees")
    batch_name = f"reorganize staff at {now}"
    if not (committed := Committed.named(store, batch_name)):
        batch = WriteBatch(
            _current(store, data_dir, [EMPLOYEES]), Session("hr_manager"), now, ACCESS
        )
        batch.update(
            EMPLOYEES.name,
            F.col("department") == "Help Desk",
            {"job_title": F.lit("Planner")},
        )
        batch.delete(EMPLOYEES.name, F.col("hire_date") < date(2010, 1, 1))
        committed = batch.commit(store, batch_name)
    return committed.entries.drop("batch_id")


def audited_cascade_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = EXTRACTED_AT,
    born_before: date = PURGE_BORN_BEFORE,
    role: str = "admin",
) -> DataFrame:
    """Cascade-delete patients born before ``born_before`` in one batch and return its audit entries."""
    store = get_output_store(spark, output, "hospital")
    batch_name = f"purge patients born before {born_before} at {now}"
    if not (committed := Committed.named(store, batch_name)):
        batch = WriteBatch(
            _current(store, data_dir, PATIENT_RECORDS), Session(role), now
        )
        batch.delete(
            PATIENTS.name, F.col("birth_date") < born_before, with_descendants=True
        )
        # Skip validation: deleting rows together with all their descendants cannot violate a constraint.
        committed = batch.commit(store, batch_name, validate=False)
    return committed.entries


def audited_encrypted_writes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Apply logged customer changes, encrypting sensitive columns on write, and return the audit trail.

    Values are decrypted only in the returned report. Later runs resume after the last audited entry.
    """
    cipher = Cipher(spark, resolve_encryption_key(key, output))
    store = get_output_store(spark, output, "customers")
    base_version = (
        store.latest()
        if store.version_number()
        else store.commit(map(StoredTable, (CUSTOMERS, AUDIT_LOG)))
    )
    customers = base_version.table(CUSTOMERS.name)
    new_entries = entries_after(
        read_log(spark, data_dir), last_position(base_version.rows(AUDIT_LOG.name))
    )
    staged_audit = store.stage(
        build_encrypted_audit_entries(customers, new_entries, cipher)
    )
    staged_customers = store.stage(
        apply_changes(customers, get_latest_changes(store.open(staged_audit).rows))
    )
    entries = store.commit([staged_customers], append=[staged_audit]).rows(
        AUDIT_LOG.name
    )

    row = F.col("row")
    return entries.withColumn(
        "row", parse_image(F.coalesce("new_data", "old_data"), CUSTOMERS)
    ).select(
        *(
            "seq",
            "operation",
            "row_id",
            "changed_by",
            "changed_at",
            "old_data",
            "new_data",
        ),
        row["email"].alias("email"),
        *(
            cipher.decrypt(row[name]).alias(name)
            for name in CUSTOMERS.protected("encrypt")
        ),
    )


def guarded_employee_writes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge submitted writes into employees after applying grants, row-level policies, cleaning and validation.

    One rejected write rejects all employee writes in its batch. The merged table, the audit log,
    the rejected writes and a report of duplicate emails after the merge are committed together.
    """
    log = filter_entries_by_table(read_log(spark, data_dir), EMPLOYEES.name)
    validated_df = materialize(
        validate_writes(deduplicate_entries(log), [EMPLOYEES], ACCESS)
    )
    validation = BatchValidationResult.of(validated_df)
    accepted_df = validation.accepted(validated_df).withColumn(
        "new_data", F.col("cleaned_data")
    )
    store = get_output_store(spark, output, "employees")
    audit, rejected = store.stage_all(
        [
            Table(AUDIT_LOG, accepted_df),
            validation.refused(validated_df.drop("problems")),
        ]
    )

    changes = get_latest_changes(store.open(audit).rows)
    merged = store.stage(
        apply_changes(read_table(spark, data_dir, EMPLOYEES), changes, track_seq=True)
    )
    duplicates = store.stage(
        Table.of(
            "shared_emails", find_duplicate_values(clean(store.open(merged)), ["email"])
        )
    )
    return store.commit([merged, audit, rejected, duplicates]).rows(EMPLOYEES.name)


def atomic_batches(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply each logged batch atomically to the hospital tables and report its outcome.

    A batch is rejected if it has an unusable entry or violates a row-level constraint. Unique and foreign key
    constraints are instead checked on the resulting tables, with violations published as ``key_violations``.
    """
    db = read_database(spark, data_dir, HOSPITAL_TABLES)
    log = filter_entries_by_table(read_log(spark, data_dir), *db.names)
    validated_df = materialize(
        validate_writes(log, HOSPITAL_TABLES)
        .select("seq", "batch_id", "table_name", "problems")
        .distinct()
    )
    validation = BatchValidationResult.of(validated_df)
    store = get_output_store(spark, output, "hospital")
    *tables, rejected = store.stage_all(
        [*replay(db, validation.accepted(log)), validation.refused(log)]
    )

    updated_db = store.open_all(tables)
    violations = union_all(
        find_violations(updated_db, name, kinds=[UNIQUE, FOREIGN_KEY])
        for name in updated_db.names
    )
    store.commit(
        [*tables, rejected, store.stage(Table.of("key_violations", violations))]
    )
    return validated_df.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("table_name").cast("int").alias("tables_touched"),
        F.count("problems").alias("bad_entries"),
        (F.count("problems") == 0).alias("committed"),
    )


def unique_email_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Replay customer batches under a unique email constraint and report which ones commit.

    Publishes the resulting customers with sensitive columns encrypted, and the entries of rejected
    batches with sensitive values redacted.
    """
    cipher = Cipher(spark, resolve_encryption_key(key, output))
    usable_df = filter_entries_by_table(
        read_log(spark, data_dir), CUSTOMERS.name
    ).where(is_usable())
    email = normalize_email(get_field_text(F.col("new_data"), "email"))
    email_writes = usable_df.select(
        "seq", "batch_id", "row_id", is_delete().alias("deletes"), email.alias("value")
    )
    batch_results = validate_batch_uniqueness(email_writes.distinct())

    validated_df = lookup_join(
        usable_df, batch_results.drop("entries"), ["batch_id"], "inner"
    )
    accepted_df = validated_df.where("committed").select(
        "row_id", "position", "seq", "operation", "new_data"
    )
    latest_df = last_per_key(
        accepted_df, ["row_id"], F.struct("position", "seq")
    ).where(~is_delete())
    rejected_df = deduplicate_entries(validated_df.where(~F.col("committed")))
    get_output_store(spark, output, "customers").publish(
        encrypt_columns(
            clean(Table(CUSTOMERS, parse_new_rows(latest_df, CUSTOMERS))), cipher
        ),
        Table(
            AUDIT_LOG.renamed("refused_batches"),
            redact_entries(rejected_df, [CUSTOMERS]),
        ),
    )
    return batch_results.drop("position")


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    born_before: date = PURGE_BORN_BEFORE,
) -> DataFrame:
    """Cascade-delete patients born before ``born_before`` and report the deleted rows."""
    db = read_database(spark, data_dir, PATIENT_RECORDS)
    delete_set = find_descendants(
        db, db[PATIENTS.name].where(F.col("birth_date") < born_before)
    )
    get_output_store(spark, output, "hospital").publish(
        *(delete_set.excluded(name) for name in db.names)
    )
    return delete_set.members.withColumnRenamed("root_id", "patient_id")


def restricted_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    treated_before: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Delete old treatments and beds under repair, subject to foreign key constraints.

    Cascading foreign keys also delete the child rows. Any other referencing row blocks the whole
    statement (ON DELETE RESTRICT), in which case the blocking rows are reported.
    """
    db = read_database(spark, data_dir, (TREATMENTS, PRESCRIPTIONS, BEDS, STAYS))
    statements = {
        "old_treatments": db[TREATMENTS.name].where(
            F.col("treated_at") < timestamp_lit(treated_before)
        ),
        "repair_beds": db[BEDS.name].where(F.col("status") == "repair"),
    }

    def try_delete(statement: str) -> tuple[DataFrame, list[Table]]:
        delete_set = find_descendants(db, statements[statement], cascading_only=True)
        blocking_df = delete_set.outside_referrers()
        if not blocking_df.isEmpty():
            return blocking_df.select(*_outcome_columns(statement, "blocks")), []
        updated_tables = [delete_set.excluded(name) for name in delete_set.table_names]
        return (
            delete_set.members.select(*_outcome_columns(statement, "deleted")),
            updated_tables,
        )

    reports, tables_per_statement = zip(
        *map_concurrently(spark, try_delete, statements)
    )
    updated_db = db.with_tables(
        *(table for tables in tables_per_statement for table in tables)
    )
    get_output_store(spark, output, "hospital").publish(*updated_db)
    return union_all(reports)


def assign_ids(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Renumber treatments chronologically from 1 and propagate the new keys to their prescriptions."""
    db = read_database(spark, data_dir, (TREATMENTS, PRESCRIPTIONS))
    store = get_output_store(spark, output, "renumbered")
    key_map = store.stage(
        Table.of("treatment_ids", build_key_map(db[TREATMENTS.name], ["treated_at"]))
    )
    new_version = store.commit(
        [
            key_map,
            *store.stage_all(rekey(db, TREATMENTS.name, store.open(key_map).rows)),
        ]
    )

    prescription_counts = (
        new_version.rows(PRESCRIPTIONS.name)
        .groupBy(F.col("treatment_id").alias("new_id"))
        .agg(F.count_distinct(PRESCRIPTIONS.key).alias("prescriptions"))
    )
    joined_df = new_version.rows("treatment_ids").join(
        prescription_counts, "new_id", "left"
    )
    return joined_df.select(
        "old_id", "new_id", F.zeroifnull("prescriptions").alias("prescription_count")
    )


def _current(store: TableStore, data_dir: str, specs: Sequence[TableSpec]) -> Database:
    """Load the latest committed version of each table, falling back to its source extract."""
    source_db = read_database(store.spark, data_dir, specs)
    return source_db.with_tables(*store.latest().database()).only(*source_db.names)


def _build_follow_up_appointment(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    min_patient_id, min_doctor_id = (
        read_table(spark, data_dir, spec).rows.agg(F.min(spec.key)).scalar()
        for spec in (PATIENTS, DOCTORS)
    )
    return spark.range(1, numPartitions=1).select(
        min_patient_id.alias("patient_id"),
        min_doctor_id.alias("doctor_id"),
        timestamp_lit(now + FOLLOW_UP_IN).alias("scheduled_at"),
        F.lit("follow-up").alias("notes"),
    )


def _outcome_columns(statement: str, outcome: str) -> list[Column]:
    return [
        F.lit(statement).alias("statement"),
        F.col("table_name"),
        F.col("row_id"),
        F.lit(outcome).alias("outcome"),
    ]
