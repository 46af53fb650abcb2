"""Verify stored backups against their manifests, and restored tables against their sources."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.concurrency import run_concurrently
from tablewarden.errors import VerificationError
from tablewarden.functions.hashing import fingerprint, row_hash
from tablewarden.operators.census import count_table_rows
from tablewarden.operators.combine import lookup_join, union_all
from tablewarden.operators.diff import diff_bags, row_hashes
from tablewarden.operators.validation import CHECK, violates_any, get_row_rules
from tablewarden.schema import Database, Table
from tablewarden.sources.backups import Backup, MeasuredBackup
from tablewarden.sources.files import Location
from tablewarden.sources.literals import create_literal_df
from tablewarden.sources.store import StoredTable

OK = "ok"
PASS = "pass"
FAIL = "fail"

KEY_BUCKETS = 1 << 16

Result = TypeVar("Result")
# Maps table name to (row count, fingerprint).
Digests = dict[str, tuple[int, str]]


def check_integrity(
    root: Location, tables: Iterable[StoredTable], verified: Collection[str] = ()
) -> DataFrame:
    """Fully scan backed-up tables and compare them with the statistics recorded at write time.

    Returns one row per table with ``manifest_rows``, ``found_rows`` and a ``verdict`` of ``missing``,
    ``count_mismatch``, ``content_mismatch`` or ``ok``. Row order and file layout do not matter. Rows
    in unreadable files count as lost, so one corrupt table does not abort the other checks.
    Tables in ``verified``, which the caller has just validated, are not scanned again.
    """
    manifest_stats = []
    hash_dfs = [create_literal_df(root.spark, [], "table_name string, row_hash bigint")]
    for table in tables:
        folders = [
            (root / folder).path
            for folder in table.folders
            if (root / folder).children()
        ]
        manifest_stats.append(
            (
                table.spec.name,
                table.stats["row_count"],
                table.stats["fingerprint"],
                bool(folders),
            )
        )
        if folders and table.spec.name not in verified:
            df = (
                root.spark.read.schema(table.spec.ddl)
                .option("ignoreCorruptFiles", True)
                .parquet(*folders)
            )
            hash_dfs.append(
                df.select(F.lit(table.spec.name), row_hash(table.spec)).toDF(
                    "table_name", "row_hash"
                )
            )

    actual = (
        union_all(hash_dfs)
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            fingerprint(F.col("row_hash")).alias("found_print"),
        )
    )
    expected = create_literal_df(
        root.spark,
        manifest_stats,
        "table_name string, manifest_rows bigint, manifest_print string, has_files boolean",
    )
    verified_rows = F.when(
        F.col("table_name").isin(list(verified)), F.col("manifest_rows")
    )
    found_rows = F.when(F.col("has_files"), F.coalesce("rows", verified_rows, F.lit(0)))
    verdict = (
        F.when(found_rows.isNull(), "missing")
        .when(found_rows != F.col("manifest_rows"), "count_mismatch")
        .when(F.col("found_print") != F.col("manifest_print"), "content_mismatch")
        .otherwise(OK)
    )
    # The broadcast side has at most one row per table.
    return expected.join(F.broadcast(actual), "table_name", "left").select(
        "table_name",
        "manifest_rows",
        found_rows.alias("found_rows"),
        verdict.alias("verdict"),
    )


def find_corrupt_tables(
    root: Location, tables: Iterable[StoredTable], verified: Collection[str] = ()
) -> dict[str, str]:
    """Return the :func:`check_integrity` verdicts other than ``ok``, keyed by table name."""
    failures = check_integrity(root, tables, verified).where(F.col("verdict") != OK)
    return {row.table_name: row.verdict for row in failures.collect()}


def require_intact(backup: Backup, *names: str, verified: Collection[str] = ()) -> None:
    """Raise ``VerificationError`` unless the named tables (default: all) match their manifest statistics."""
    tables = [
        table for name, table in backup.tables.items() if name in names or not names
    ]
    if corrupt_tables := find_corrupt_tables(backup.root, tables, verified):
        raise VerificationError(f"{backup.name} is damaged: {corrupt_tables}")


def run_with_integrity_check(
    func: Callable[..., Result], backups: Sequence[Backup], *names: str
) -> Result:
    """Call ``func`` with the backups as arguments and return its result if they pass the integrity check.

    ``func`` must not publish anything, and must run a Spark job on every table it opens from the backups.
    That job collects the statistics, so only unread or mismatched tables need a separate scan.
    ``names`` limits the tables checked in the first backup. Corruption is reported ahead of any error it caused.
    """
    measured = [MeasuredBackup.of(backup) for backup in backups]
    scopes = [names, *(() for _ in backups[1:])]
    try:
        result = func(*measured)
    except Exception:
        for backup, scope in zip(backups, scopes):
            require_intact(backup, *scope)
        raise
    for backup, scope in zip(measured, scopes):
        require_intact(backup, *scope, verified=backup.found_intact())
    return result


def check_restored(
    source: Database,
    restored: Database,
    *,
    measured: Mapping[str, StoredTable] | None = None,
    foreign_keys: Iterable[str] = (),
    domains: Iterable[str] = (),
    views: Mapping[str, Callable[[Database], DataFrame]] | None = None,
) -> DataFrame:
    """Validate a restore, returning ``check_name``, ``target``, ``expected``, ``actual`` and ``status`` per check.

    Each table's row count and fingerprint are compared with the source's, which ``measured`` can supply if
    the source was just backed up. Rows are compared only in the tables and key buckets that differ.
    ``foreign_keys`` and ``domains`` list columns, as ``table.column``, to check for orphans and CHECK constraint
    violations respectively. Each view must return the same row count on both databases.
    """
    rules = [
        *(("orphans", target) for target in foreign_keys),
        *(("domain", target) for target in domains),
    ]

    def get_source_digests() -> Digests:
        if measured is None:
            return _profile_tables(source)[0]
        return {
            name: (table.stats["row_count"], table.stats["fingerprint"])
            for name, table in measured.items()
        }

    def build_views(db: Database) -> list[Table]:
        return [Table.of(name, view(db)) for name, view in views.items()]

    expected, (actual, violation_counts), view_counts = run_concurrently(
        source.spark,
        get_source_digests,
        partial(_profile_tables, restored, rules),
        lambda: (
            count_table_rows(
                expected=build_views(source), actual=build_views(restored)
            ).collect()
            if views
            else []
        ),
    )
    checks = [("tables", "backup", len(source), len(restored))]
    checks += [(*rule, 0, count) for rule, count in zip(rules, violation_counts)]
    checks += [
        ("view", row.table_name, row.expected, row.actual) for row in view_counts
    ]
    checks += [
        ("row_count", name, expected[name][0], actual[name][0])
        for name in restored.names
    ]
    for table in source:
        restored_table = (
            restored[table.name]
            if table.name in restored
            else table.where(F.lit(False))
        )
        unmatched = (
            0
            if expected[table.name] == actual.get(table.name)
            else _count_unmatched_rows(table, restored_table)
        )
        checks.append(("content", table.name, 0, unmatched))
    report = create_literal_df(
        source.spark,
        checks,
        "check_name string, target string, expected bigint, actual bigint",
    )
    return report.withColumn(
        "status", F.when(F.col("expected") == F.col("actual"), PASS).otherwise(FAIL)
    )


def _profile_tables(
    db: Database, rules: Sequence[tuple[str, str]] = ()
) -> tuple[Digests, list[int]]:
    """Compute row counts, fingerprints and per-rule violation counts in a single pass over each table."""
    flags = [f"fault_{index}" for index in range(len(rules))]
    rules_by_table = {name: {} for name in db.names}
    for flag, (check, target) in zip(flags, rules):
        name, column = target.split(".")
        rules_by_table[name][flag] = check, column
    flagged = union_all(
        _row_hashes_with_violations(db, table, rules_by_table[table.name])
        for table in db
    )
    agg_exprs = (
        F.count(F.lit(1)),
        fingerprint(F.col("row_hash")),
        *(F.count_if(flag).alias(flag) for flag in flags),
    )
    stats = flagged.groupBy("table_name").agg(*agg_exprs).collect()
    digests = dict.fromkeys(db.names, (0, "0")) | {
        name: (count, digest) for name, count, digest, *_ in stats
    }
    return digests, [sum(row[flag] for row in stats) for flag in flags]


def _row_hashes_with_violations(
    db: Database, table: Table, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return ``table_name`` and ``row_hash`` for each row, plus a boolean violation flag per rule."""
    rule_columns = [
        (
            F.col(column)
            if check == "orphans"
            else violates_any(get_row_rules(table.spec, [CHECK], [column]))
        ).alias(flag)
        for flag, (check, column) in rules.items()
    ]
    df = table.rows.select(
        F.lit(table.name).alias("table_name"),
        row_hash(table.spec).alias("row_hash"),
        *rule_columns,
    )
    parents = {fk.column: fk.parent for fk in db.foreign_keys if fk.table == table.name}
    for flag, (check, column) in rules.items():
        if check == "orphans":
            parent = db[parents[column]]
            # Deduplicate parent keys: duplicates in a corrupt restore would fan out the join and inflate the counts.
            parent_keys = (
                parent.rows.select(F.col(parent.key).alias(flag))
                .distinct()
                .withColumn("known", F.lit(True))
            )
            df = (
                lookup_join(df, parent_keys, [flag])
                .withColumn(flag, F.col("known").isNull())
                .drop("known")
            )
    return df


def _count_unmatched_rows(source: Table, restored: Table) -> int:
    """Count the rows on either side that have no identical row on the other."""
    bucket = F.pmod(F.xxhash64("row_id"), F.lit(KEY_BUCKETS))
    hash_dfs = [
        row_hashes([table]).withColumn("bucket", bucket) for table in (source, restored)
    ]
    digests = (
        df.groupBy("bucket").agg(fingerprint(F.col("row_hash")).alias("digest"))
        for df in hash_dfs
    )
    mismatched_buckets = F.broadcast(diff_bags(*digests).select("bucket"))
    unmatched = diff_bags(
        *(df.join(mismatched_buckets, "bucket", "left_semi") for df in hash_dfs)
    )
    return unmatched.agg(F.sum("copies")).first()[0] or 0
