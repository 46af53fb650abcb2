"""Read-only data quality reports that validate the raw tables against their declared constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.concurrency import run_concurrently
from tablewarden.operators.census import (
    count_table_rows,
    reconcile_row_counts,
    with_match_flag,
)
from tablewarden.operators.cleaning import clean
from tablewarden.operators.combine import union_all
from tablewarden.operators.replay import END_OF_LOG, replay, row_counts_at
from tablewarden.operators.validation import (
    CHECK,
    LENGTH,
    NOT_NULL,
    find_row_violations,
    find_orphan_rows,
    get_row_rules,
    find_duplicate_values,
)
from tablewarden.plans.defaults import MARKER_NOTE
from tablewarden.schema import Database, Table
from tablewarden.schema.company import (
    CUSTOMERS,
    EMPLOYEES,
    LOGIN_ATTEMPTS,
    TRANSACTIONS,
    USER_ACCOUNTS,
)
from tablewarden.schema.hospital import HOSPITAL_TABLES
from tablewarden.sources.extracts import read_database, read_log
from tablewarden.sources.literals import empty_table, create_literal_df

EXTRACTED = (*HOSPITAL_TABLES, EMPLOYEES, USER_ACCOUNTS, LOGIN_ATTEMPTS)


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct rows per table as a sanity check on an extract."""
    db = read_database(spark, data_dir, EXTRACTED)
    return count_table_rows(row_count=db, distinct_rows=db.distinct())


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hospital rows that violate a range, domain or cross-column check, naming each rule after its column."""
    violations = _find_violations_by_kind(
        read_database(spark, data_dir, HOSPITAL_TABLES), [CHECK]
    )
    return violations.select("table_name", "row_id", F.col("column_name").alias("rule"))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the violations of NOT NULL and maximum length constraints."""
    violations = _find_violations_by_kind(
        read_database(spark, data_dir, EXTRACTED), [NOT_NULL, LENGTH]
    )
    return violations.withColumnRenamed("kind", "rule")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate primary, natural and composite key values in the raw tables.

    Exact duplicate rows are counted, and emails are normalized before comparison.
    """

    def find_duplicate_keys(table: Table, key_columns: Sequence[str]) -> DataFrame:
        return find_duplicate_values(table, key_columns).select(
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(key_columns)).alias("rule"),
            F.concat_ws(",", *key_columns).alias("key_value"),
            "row_count",
            "first_id",
        )

    tables = [clean(table) for table in read_database(spark, data_dir, EXTRACTED)]
    return union_all(
        find_duplicate_keys(table, key)
        for table in tables
        for key in [(table.key,), *table.spec.natural_keys]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hospital rows whose non-null foreign key has no matching parent row."""
    return find_orphan_rows(read_database(spark, data_dir, HOSPITAL_TABLES))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of the extract with those of the live tables.

    In addition to the per-table totals, two filtered counts are checked on appointments: completed
    appointments, and load test marker rows, of which there should be none.
    """
    extract = read_database(
        spark, data_dir, (*HOSPITAL_TABLES, EMPLOYEES, USER_ACCOUNTS)
    ).distinct()
    empty_tables = (empty_table(spark, spec) for spec in (CUSTOMERS, TRANSACTIONS))
    log = read_log(spark, data_dir)
    base_db = extract.with_tables(*empty_tables)
    # The counts shuffle only keys. Only appointments, which have no protected columns, are replayed.
    (live_counts,), live_db = run_concurrently(
        spark,
        lambda: row_counts_at(base_db, log, [END_OF_LOG]),
        lambda: replay(extract.only("appointments"), log),
    )
    actual_counts = create_literal_df(
        spark, live_counts.items(), "table_name string, actual bigint"
    )

    def filter_appointments(db: Database, condition: Column) -> list[Table]:
        return [db["appointments"].where(condition)]

    is_done = F.col("status") == "done"
    count_checks = {
        "all": with_match_flag(
            actual_counts.join(count_table_rows(expected=extract), "table_name", "left")
        ),
        "done": reconcile_row_counts(
            filter_appointments(extract, is_done), filter_appointments(live_db, is_done)
        ),
        "marker": reconcile_row_counts(
            filter_appointments(extract, F.lit(False)),
            filter_appointments(live_db, F.col("notes") == MARKER_NOTE),
        ),
    }
    return union_all(
        counts.select(
            "table_name",
            F.lit(check_name).alias("probe"),
            "expected",
            "actual",
            "matches",
        )
        for check_name, counts in count_checks.items()
    )


def _find_violations_by_kind(db: Database, kinds: Sequence[str]) -> DataFrame:
    return union_all(
        find_row_violations(table, rules)
        for table in db
        if (rules := get_row_rules(table.spec, kinds))
    )
