"""Tests for publishing, backup folders, the daily log, CSV and SQL dumps. Malformed strings are synthetic test data."""

import csv
import gzip
import json
import random
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from tablewarden.errors import (
    MissingDataError,
    IncompleteBackupError,
    WriteRejectedError,
)
from tablewarden.operators.backup_runs import LogArchive
from tablewarden.schema import Database, TableSpec
from tablewarden.schema.company import COMPANY_TABLES
from tablewarden.schema.hospital import HOSPITAL_TABLES
from tablewarden.sources.backups import (
    Backup,
    BackupWriter,
    list_backups,
    get_latest_backup,
    take_backup,
)
from tablewarden.sources.daily_log import AppendResult, DailyLog
from tablewarden.sources.files import Location
from tablewarden.sources.journal import Journal
from tablewarden.sources.sql_text import dump_database
from tablewarden.workspace import materialize, shared_folder
from tests.helpers import (
    OWNERS,
    T0,
    row_multiset,
    column,
    make_log_entry,
    make_change_log_df,
    at_minute,
    make_pet_shop_db,
    rows,
    table,
)

NOTES = TableSpec.plain(
    "notes", id="bigint", a="string", written="timestamp", b="string"
)
TWO_DAYS_IN_MINUTES = 2 * 24 * 60


def make_edge_case_notes():
    rng = random.Random(6)
    tokens = [
        '"',
        '""',
        "'",
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NULL",
        "\\N",
        "🙂",
        "\ufeff",
        "\0",
        "x",
    ]
    random_strings = (
        "".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(3000)
    )
    values = [None, "", "y" * 40_000, *tokens, *random_strings]
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc),
        datetime(1960, 1, 1, 0, 0, 0, 10, timezone.utc),
    ]
    return [
        (n, value, rng.choice(timestamps), rng.choice(values))
        for n, value in enumerate(values)
    ]


def test_table_specs_round_trip_through_json():
    for spec in (*HOSPITAL_TABLES, *COMPANY_TABLES):
        assert TableSpec.from_dict(json.loads(json.dumps(spec.to_dict()))) == spec


def test_materialize_writes_to_session_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert shared_folder(spark).path.removeprefix("file:") in file


def test_cluster_without_shared_folder_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingDataError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_failed_publish_leaves_all_tables_unchanged(spark, store):
    db = make_pet_shop_db(spark)
    store.publish(*db)
    failing_table = db["pets"].with_rows(
        store.latest()
        .rows("pets")
        .withColumn("kind", F.raise_error("lost").cast("string"))
    )
    with pytest.raises(Exception, match="lost"):
        store.publish(db["owners"].where(F.lit(False)), failing_table)
    assert store.version_number() == 1
    assert column(store.latest().rows("owners"), "id") == [1, 2, 3]


def test_versions_remain_readable_after_append_and_overwrite(spark, store):
    store.publish(*make_pet_shop_db(spark))
    store.commit(append=[store.stage(table(spark, OWNERS, [(4, "d@x")]))])
    store.publish(table(spark, OWNERS, [(5, "e@x")]))
    assert [column(store.version(n).rows("owners"), "id") for n in (1, 2, 3)] == [
        [1, 2, 3],
        [1, 2, 3, 4],
        [5],
    ]
    assert store.latest().tables["pets"] == store.version(1).tables["pets"]
    with pytest.raises(MissingDataError):
        store.version(4)


def test_stage_split_creates_empty_table_for_target_without_rows(spark, store):
    owners = make_pet_shop_db(spark)["owners"]
    published = store.commit(
        store.stage_split(
            owners.rows, F.lit("owners"), [OWNERS, OWNERS.renamed("others")]
        )
    )
    assert (published.rows("owners").count(), published.rows("others").count()) == (
        3,
        0,
    )


def test_journal_rejects_append_from_stale_writer(folder):
    journal = Journal(folder)
    journal.append("first", after=0)
    with pytest.raises(WriteRejectedError):
        journal.append("second", after=0)
    assert (journal.last_number(), journal.read(1)) == (1, "first")


def test_journal_finds_last_entry_number_at_every_length(folder):
    journal = Journal(folder)
    for length in range(20):
        assert journal.last_number() == length
        journal.append(length)


def test_readers_use_latest_complete_backup(spark, folder):
    db = make_pet_shop_db(spark)
    newer = take_backup(db, folder, at_minute(2))
    older = take_backup(db, folder, at_minute(1))
    uncommitted_writer = BackupWriter(folder, at_minute(3))
    uncommitted_writer.copy_all(db)
    assert [backup.name for backup in list_backups(folder)] == [older.name, newer.name]
    assert [
        (t.spec, t.has_copies, row_multiset(t.rows))
        for t in get_latest_backup(folder).database()
    ] == [(t.spec, t.has_copies, row_multiset(t.rows)) for t in db]
    with pytest.raises(IncompleteBackupError):
        Backup.open(uncommitted_writer.folder)


def test_daily_log_accepts_late_entries_and_drops_duplicates(spark, folder):
    log = DailyLog(folder / "log")
    early, late, later_day = (
        make_log_entry(seq, "DELETE", 1) for seq in (5, 3, TWO_DAYS_IN_MINUTES)
    )
    assert log.append_unseen(
        make_change_log_df(spark, [early, early, later_day])
    ) == AppendResult(2, 5, TWO_DAYS_IN_MINUTES)
    assert log.append_unseen(make_change_log_df(spark, [late, early])) == AppendResult(
        1, 3, 3
    )
    assert (
        log.append_unseen(make_change_log_df(spark, [late, early, later_day]))
        == AppendResult()
    )
    assert sorted(rows(log.read())) == [
        (*late, T0.date()),
        (*early, T0.date()),
        (*later_day, date(2025, 6, 4)),
    ]
    assert [partition.name for partition in log.root.children()] == [
        "log_day=2025-06-02",
        "log_day=2025-06-04",
    ]


def test_daily_log_writes_about_one_file_per_task_and_day(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    fifteen_days_df = make_change_log_df(
        session,
        [
            make_log_entry(seq, "DELETE", 1)
            for seq in range(0, 7 * TWO_DAYS_IN_MINUTES, 4)
        ],
    )
    DailyLog(Location(session, str(tmp_path))).append_unseen(fifteen_days_df)
    assert 32 <= len(list(tmp_path.rglob("part-*"))) <= 32 + 15


def test_archive_run_reads_only_partitions_with_new_entries(spark, folder, monkeypatch):
    archive = LogArchive(folder)
    entries = [make_log_entry(seq, "DELETE", 1) for seq in (5, TWO_DAYS_IN_MINUTES, 3)]
    archive.run(make_change_log_df(spark, entries[:2]))
    days_read, original_read = set(), DailyLog.read
    monkeypatch.setattr(
        DailyLog,
        "read",
        lambda log, days: days_read.update(days) or original_read(log, days),
    )
    assert (
        archive.run(make_change_log_df(spark, entries[:2]))["archived_total"] == 2
        and not days_read
    )
    late_run = archive.run(make_change_log_df(spark, entries))
    assert (late_run["first_seq"], late_run["archived_total"], days_read) == (
        3,
        3,
        {T0.date()},
    )


def test_partially_failed_append_can_be_retried(spark, folder, monkeypatch):
    log = DailyLog(folder / "log")
    entries_df = make_change_log_df(
        spark,
        [
            make_log_entry(1, "DELETE", 1),
            make_log_entry(TWO_DAYS_IN_MINUTES, "DELETE", 1),
        ],
    )
    original_move = Location.move_to

    def move_first_partition_only(source, target):
        if source.name != "log_day=2025-06-02":
            raise OSError("power cut")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", move_first_partition_only)
        log.append_unseen(entries_df)
    assert log.append_unseen(entries_df).copied == 1
    assert column(log.read(), "seq") == [1, TWO_DAYS_IN_MINUTES]


def test_sql_dump_loads_into_duckdb(spark, folder):
    spec = NOTES.extended(
        *TableSpec.plain(
            "more", day="date", clock="timestamp_ntz", price="decimal(10,2)"
        ).columns
    )
    # SQL string literals cannot represent NUL characters.
    portable_notes = [
        note
        for note in make_edge_case_notes()[:400]
        if "\0" not in f"{note[1]}{note[3]}"
    ]
    notes = [
        (*note, date(2025, 1, 2), datetime(2025, 3, 9, 2, 30), Decimal("-1.50"))
        for note in portable_notes
    ]
    dump_database(Database([table(spark, spec, notes)]), folder, "gzip")
    with duckdb.connect() as conn:
        conn.execute(
            "CREATE TABLE notes (id INT, a TEXT, written TIMESTAMPTZ, b TEXT, day DATE, clock TIMESTAMP, price DECIMAL)"
        )
        for path in Path(folder.path, "notes").glob("*.gz"):
            conn.execute(gzip.decompress(path.read_bytes()).decode())
        assert conn.execute("FROM notes ORDER BY id").fetchall() == notes


def test_load_order_lists_parent_tables_first(spark, folder):
    dump_database(make_pet_shop_db(spark).only("meals", "owners", "pets"), folder)
    assert (folder / "load_order.json").read_json() == ["owners", "pets", "meals"]
