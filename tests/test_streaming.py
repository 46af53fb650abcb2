"""Tests for streaming jobs with late data, duplicates, crashes and restarts. Truncated row images are synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tablewarden.schema import Table, TableSpec
from tablewarden.schema.change_log import CHANGE_LOG
from tablewarden.schema.company import LOGIN_ATTEMPTS
from tablewarden.sources.store import TableStore
from tablewarden.streaming.change_log import ArchiveStream, AuditStream, StandbyTable
from tablewarden.streaming.job import backfill, read_inbox
from tablewarden.streaming.logins import (
    ClosedWindowAlerts,
    FailedLoginAlerts,
    FailureStreaks,
)
from tablewarden.streaming.merged_table import MergedTable
from tablewarden.workspace import materialize
from tests.helpers import (
    OWNERS,
    row_multiset,
    column,
    make_log_entry,
    make_change_log_df,
    at_minute,
    make_pet_shop_db,
    rows,
    table,
)

HALF_HOUR = timedelta(minutes=30)


def deliver(job, spec, records):
    """Write one input file, run the job from its checkpoint until all input is processed, and return its result."""
    inbox = job.root / "inbox"
    table(inbox.spark, spec, records).rows.coalesce(1).write.mode("append").parquet(
        inbox.path
    )
    job.start(read_inbox(inbox, spec)).awaitTermination()
    return job.result()


def deliver_and_crash_before_commit(job, spec, records, monkeypatch):
    """Fail after writing the output but before Spark commits the micro-batch, so it is replayed on restart."""
    original_absorb = job.absorb

    def write_batch_then_fail(batch_df, batch_id):
        original_absorb(batch_df, batch_id)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "absorb", write_batch_then_fail)
        deliver(job, spec, records)


def make_login_attempt(attempt_id, minute, success=False, username="ada"):
    return (attempt_id, username, None, success, at_minute(minute), None)


def test_alerts_include_late_rows_without_double_counting(folder, monkeypatch):
    job = FailedLoginAlerts(folder, slide=HALF_HOUR)
    on_time = [
        make_login_attempt(1, 0),
        make_login_attempt(2, 29),
        make_login_attempt(3, 29),
        make_login_attempt(4, 9000),
    ]
    deliver_and_crash_before_commit(job, LOGIN_ATTEMPTS, on_time, monkeypatch)
    alerts_df = deliver(
        job,
        LOGIN_ATTEMPTS,
        [
            make_login_attempt(2, 29),
            make_login_attempt(5, 5),
            make_login_attempt(6, 30),
            make_login_attempt(7, 6, success=None),
        ],
    )
    assert rows(alerts_df) == [
        (at_minute(0), "ada", None, at_minute(30), 4, at_minute(0), at_minute(29))
    ]


def test_lateness_limit_drops_only_rows_older_than_watermark(folder):
    job = FailedLoginAlerts(
        folder, slide=HALF_HOUR, threshold=1, lateness=timedelta(hours=1)
    )
    deliver(job, LOGIN_ATTEMPTS, [make_login_attempt(1, 0), make_login_attempt(2, 600)])
    alerts_df = deliver(
        job,
        LOGIN_ATTEMPTS,
        [
            make_login_attempt(3, 1),
            make_login_attempt(4, 590),
            make_login_attempt(2, 600),
        ],
    )
    assert dict(rows(alerts_df.select("window_start", "attempt_count"))) == {
        at_minute(0): 1,
        at_minute(570): 1,
        at_minute(600): 1,
    }


def test_late_successful_logins_shorten_then_clear_failure_streak(folder, monkeypatch):
    job = FailureStreaks(folder)
    failures = [make_login_attempt(n, n) for n in range(5)] + [
        make_login_attempt(10 + n, n, username="bo") for n in range(3)
    ]
    unchanged_streak = ("bo", None, 3, at_minute(0), at_minute(2))
    deliver_and_crash_before_commit(job, LOGIN_ATTEMPTS, failures, monkeypatch)
    streaks_df = deliver(
        job,
        LOGIN_ATTEMPTS,
        [make_login_attempt(20, 1, success=True), make_login_attempt(4, 4)],
    )
    assert sorted(rows(streaks_df)) == [
        ("ada", at_minute(1), 3, at_minute(2), at_minute(4)),
        unchanged_streak,
    ]
    assert rows(
        deliver(
            job,
            LOGIN_ATTEMPTS,
            [make_login_attempt(21, 2, success=True), make_login_attempt(0, 0)],
        )
    ) == [unchanged_streak]


def test_archive_stores_each_entry_exactly_once_after_crash(folder, monkeypatch):
    job = ArchiveStream(folder)
    deliver_and_crash_before_commit(
        job,
        CHANGE_LOG,
        [make_log_entry(2, "DELETE", 1), make_log_entry(9000, "DELETE", 1)],
        monkeypatch,
    )
    assert column(
        deliver(
            job,
            CHANGE_LOG,
            [make_log_entry(1, "DELETE", 1), make_log_entry(2, "DELETE", 1)],
        ),
        "seq",
    ) == [1, 2, 9000]


def test_audit_logs_cleaned_row_images_and_quarantines_rejected_originals(
    folder, monkeypatch
):
    job = AuditStream(folder, (OWNERS,))
    writes = [
        make_log_entry(1, "UPDATE", 1, {"email": " A@X"}, {"email": " OLD"}),
        make_log_entry(2, "INSERT", 2, {}),
        make_log_entry(3, "INSERT", 3, "{"),
    ]
    deliver_and_crash_before_commit(job, CHANGE_LOG, writes[:2], monkeypatch)
    deliver(job, CHANGE_LOG, writes)
    assert rows(job.audit.read().select("old_data", "new_data")) == [
        ('{"email":" OLD"}', '{"id":1,"email":"a@x"}')
    ]
    assert sorted(rows(job.quarantine.read().select("verdict", "new_data"))) == [
        ("invalid", "{}"),
        ("unusable", "{"),
    ]


def test_standby_ignores_stale_entries_and_resumes_after_restart(
    spark, folder, monkeypatch
):
    base_table = make_pet_shop_db(spark)["owners"]
    newer_entries = [
        make_log_entry(10, "DELETE", 1),
        make_log_entry(11, "UPDATE", 2, {"email": "new@x"}),
        make_log_entry(12, "UPDATE", 2, "{"),
    ]
    deliver_and_crash_before_commit(
        StandbyTable(folder, base_table), CHANGE_LOG, newer_entries, monkeypatch
    )
    restarted_job = StandbyTable(folder, base_table)
    late_entries = [
        make_log_entry(1, "UPDATE", 1, {"email": "ghost@x"}),
        make_log_entry(2, "DELETE", 2),
        make_log_entry(3, "DELETE", 3, table_name="pets"),
    ]
    assert sorted(rows(deliver(restarted_job, CHANGE_LOG, late_entries))) == [
        (2, "new@x", 11),
        (3, "c@x", None),
    ]
    assert column(restarted_job.unusable.read(), "seq") == [12]


def test_merged_table_bounds_folder_count_and_rarely_rewrites_base_folder(spark, store):
    spec = TableSpec.plain("levels", name="string", revision="int", level="int")
    levels = MergedTable(store, spec, ["name"], "revision")
    rng = random.Random(8)
    names = [None, *map(str, range(15))]
    expected, base_folders = {}, set()
    for revision in range(9):
        updates = {name: rng.randrange(3) for name in [None, *rng.sample(names, 3)]}
        batch = updates if revision else dict.fromkeys(names, 1)
        expected |= batch
        merged = levels.stage_merge(
            table(
                spark, spec, [(name, revision, level) for name, level in batch.items()]
            ).rows
        )
        store.commit([merged])
        base_folders.add(merged.folders[0])
        assert len(merged.folders) <= 4
        assert row_multiset(levels.read().drop("revision")) == dict.fromkeys(
            expected.items(), 1
        )
    assert len(base_folders) <= 2


def test_batch_rewrites_only_buckets_of_affected_usernames(folder):
    job = FailureStreaks(folder, buckets=16)
    deliver(
        job,
        LOGIN_ATTEMPTS,
        [make_login_attempt(n, n, username=f"user{n % 40}") for n in range(120)],
    )
    folders_before = set(TableStore(folder).latest().tables["evidence"].folders)
    assert (
        deliver(
            job,
            LOGIN_ATTEMPTS,
            [make_login_attempt(500, 500, success=True, username="user7")],
        ).count()
        == 39
    )
    assert (
        len(
            folders_before - set(TableStore(folder).latest().tables["evidence"].folders)
        )
        == 1
        < len(folders_before)
    )


def test_alert_window_can_span_midnight_and_batches(folder):
    job, midnight = FailedLoginAlerts(folder), 720
    deliver(
        job,
        LOGIN_ATTEMPTS,
        [make_login_attempt(1, midnight + 5), make_login_attempt(2, midnight + 19)],
    )
    alerts_df = deliver(job, LOGIN_ATTEMPTS, [make_login_attempt(3, midnight - 1)])
    assert rows(alerts_df.select("window_start", "attempt_count")) == [
        (at_minute(midnight - 10), 3)
    ]


def test_closed_window_is_emitted_once_and_evicted_from_state(folder, monkeypatch):
    job = ClosedWindowAlerts(
        folder, slide=HALF_HOUR, threshold=2, lateness=timedelta(hours=1)
    )
    assert (
        rows(
            deliver(
                job,
                LOGIN_ATTEMPTS,
                [
                    make_login_attempt(1, 0),
                    make_login_attempt(2, 29),
                    make_login_attempt(3, 89),
                ],
            )
        )
        == []
    )
    deliver_and_crash_before_commit(
        job,
        LOGIN_ATTEMPTS,
        [make_login_attempt(2, 29), make_login_attempt(4, 90)],
        monkeypatch,
    )
    expected_alerts = [
        (at_minute(0), "ada", None, at_minute(30), 2, at_minute(0), at_minute(29))
    ]
    assert (
        rows(deliver(job, LOGIN_ATTEMPTS, [make_login_attempt(5, 9000)]))
        == expected_alerts
    )

    table(folder.spark, LOGIN_ATTEMPTS, [make_login_attempt(6, 1)]).rows.write.mode(
        "append"
    ).parquet((folder / "inbox").path)
    query = job.start(read_inbox(folder / "inbox", LOGIN_ATTEMPTS))
    query.awaitTermination()
    assert rows(job.result()) == expected_alerts
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]


def test_backfill_respects_batch_byte_limit(spark, folder):
    log_df = make_change_log_df(
        spark, [make_log_entry(seq, "DELETE", 1) for seq in range(40)]
    ).repartition(2)
    job = ArchiveStream(folder)
    assert column(
        backfill(job, Table(CHANGE_LOG, materialize(log_df)), batch_bytes=1), "seq"
    ) == list(range(40))
    assert len((folder / "checkpoint" / "commits").children()) == 6
