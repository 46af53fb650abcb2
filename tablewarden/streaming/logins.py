"""Streaming jobs that incrementally maintain failed-login alerts and failure streaks."""

from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.logic import all_not_null
from tablewarden.functions.times import (
    to_microseconds,
    utc_timestamp_to_ntz,
    ntz_to_utc_timestamp,
)
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.logins import (
    ALERT_THRESHOLD,
    ALERT_WINDOW,
    SOURCE,
    failed,
    failure_measures,
)
from tablewarden.schema import Table, TableSpec
from tablewarden.session import task_count
from tablewarden.sources.daily_log import DailyLog
from tablewarden.sources.files import Location
from tablewarden.sources.literals import empty_table
from tablewarden.sources.store import StoredTable, TableStore
from tablewarden.streaming.job import StreamJob
from tablewarden.streaming.merged_table import MergedTable
from tablewarden.workspace import materialize, drop_scratch_tables

ALERT_SLIDE = timedelta(minutes=10)

_ALERTS_SPEC = TableSpec.plain(
    "alerts",
    window_start="timestamp_ntz",
    username="string",
    ip_address="string",
    window_end="timestamp_ntz",
    attempt_count="bigint",
    first_attempt="timestamp_ntz",
    last_attempt="timestamp_ntz",
)
_FAILURES_SPEC = TableSpec.plain(
    "failures",
    attempt_id="bigint",
    username="string",
    ip_address="string",
    attempted_at="timestamp_ntz",
)
_STREAK_STATE_SPEC = TableSpec.plain(
    "evidence",
    username="string",
    attempt_id="bigint",
    success="boolean",
    attempted_at="timestamp_ntz",
)
_WATCH_LIST_SPEC = TableSpec.plain(
    "watch_list",
    username="string",
    last_success="timestamp_ntz",
    failures="bigint",
    first_failure="timestamp_ntz",
    last_failure="timestamp_ntz",
)


class _WindowedAlerts(StreamJob):
    """Base job that alerts on sliding windows with at least ``threshold`` failures per username and IP address."""

    def __init__(
        self,
        root: Location,
        window: timedelta = ALERT_WINDOW,
        slide: timedelta = ALERT_SLIDE,
        threshold: int = ALERT_THRESHOLD,
        lateness: timedelta | None = None,
    ):
        super().__init__(root)
        self.window = window
        self.slide = slide
        self.threshold = threshold
        self.lateness = lateness

    def _failures(self, stream_df: DataFrame) -> DataFrame:
        """Select failed attempts. If ``lateness`` is set, deduplicate them and drop rows behind the watermark."""
        failures_df = stream_df.where(failed() & all_not_null("attempted_at")).select(
            *_FAILURES_SPEC.column_names, _event_time()
        )
        if self.lateness is None:
            return failures_df
        watermarked_df = failures_df.withWatermark(
            "event_time", _format_interval(self.lateness)
        )
        return watermarked_df.dropDuplicates([_FAILURES_SPEC.key, "event_time"])

    def _alerts_of(self, failures_df: DataFrame) -> DataFrame:
        return (
            failures_df.groupBy(
                F.window(
                    "event_time",
                    _format_interval(self.window),
                    _format_interval(self.slide),
                ),
                *SOURCE,
            )
            .agg(*failure_measures())
            .where(F.col("attempt_count") >= self.threshold)
            .withColumns(
                {
                    f"window_{bound}": utc_timestamp_to_ntz(F.col("window")[bound])
                    for bound in ("start", "end")
                }
            )
            .select(*_ALERTS_SPEC.column_names)
        )


class FailedLoginAlerts(_WindowedAlerts):
    """Incrementally maintains an alerts table, including windows that are still open.

    Late attempts are always counted unless ``lateness`` is set. Failures are stored in a table partitioned
    by day instead of in streaming state, and each micro-batch re-aggregates only the affected sources and days.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._failures(stream_df)

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        failure_log = DailyLog(self.root / "failures", _FAILURES_SPEC, "attempted_at")
        alerts = self._alerts()
        failures_df = materialize(batch_df)
        date_range = F.sequence(
            *(
                (F.col("attempted_at") + sign * self.window).cast("date")
                for sign in (-1, 1)
            )
        )
        (affected_days,) = failures_df.agg(
            F.array_distinct(F.flatten(F.collect_set(date_range)))
        ).first()
        failure_log.append_unseen(failures_df, affected_days)
        source_hash = F.xxhash64(*SOURCE).alias("source")
        history_df = failure_log.read(affected_days).select(
            "*", _event_time(), source_hash
        )
        updates_df = self._alerts_of(
            lookup_join(
                history_df,
                failures_df.select(source_hash).distinct(),
                ["source"],
                "left_semi",
            )
        )
        alerts.store.commit([alerts.stage_merge(updates_df)], batch_no=batch_no)
        drop_scratch_tables(failures_df)

    def result(self) -> DataFrame:
        return self._alerts().read()

    def _alerts(self) -> MergedTable:
        """Return the alerts table, versioned by attempt count.

        The highest count is the correct one: a window's count only grows, and a window that extends
        beyond the days read is undercounted.
        """
        return MergedTable(
            TableStore(self.root),
            _ALERTS_SPEC,
            ["window_start", *SOURCE],
            "attempt_count",
        )


class ClosedWindowAlerts(_WindowedAlerts):
    """Appends each alert once, when the watermark closes its window.

    Spark then evicts the window's aggregation and deduplication state, so state stays bounded on an
    unbounded stream. Attempts that arrive after that are ignored.
    """

    def __init__(self, root: Location, *, lateness: timedelta, **window_options: Any):
        super().__init__(root, lateness=lateness, **window_options)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._alerts_of(self._failures(stream_df))

    def parcel(self) -> Column:
        """Bucket event time into chronological intervals of length ``lateness``.

        Attempts within one interval can arrive in any order without falling behind the watermark.
        """
        interval_index = F.try_divide(
            F.unix_micros(_event_time()).cast("decimal(19)"),
            F.lit(to_microseconds(self.lateness)),
        )
        return F.zeroifnull(F.floor(interval_index))

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write a batch idempotently. A replay is recomputed to restore state, but the original output is kept."""
        target = self.root / "alerts" / f"batch-{batch_no:010d}"
        with self.root.new_draft_folder() as staging_folder:
            batch_df.write.parquet(staging_folder.path)
            if not target.exists():
                staging_folder.move_to(target)

    def result(self) -> DataFrame:
        alerts_folder = self.root / "alerts"
        if not alerts_folder.exists():
            return empty_table(alerts_folder.spark, _ALERTS_SPEC).rows
        return alerts_folder.spark.read.schema(_ALERTS_SPEC.ddl).parquet(
            alerts_folder.path, recursiveFileLookup=True
        )


class FailureStreaks(StreamJob):
    """Maintains a watch list of usernames with at least ``threshold`` failures since their last success.

    A late-arriving success can reset a streak at any point, so individual failures must be retained. A
    username under attack may have too many for one row of streaming state, so they are stored in a table
    and pruned on success. Usernames are hashed into ``buckets`` buckets, fixed on the first run, and each
    micro-batch reads and rewrites only the affected buckets.
    """

    def __init__(
        self,
        root: Location,
        threshold: int = ALERT_THRESHOLD,
        buckets: int | None = None,
    ):
        super().__init__(root)
        self.threshold = threshold
        self._store = TableStore(root)
        if self._store.version_number() == 0:
            self._store.commit(
                map(StoredTable, (_STREAK_STATE_SPEC, _WATCH_LIST_SPEC)),
                buckets=buckets or task_count(root.spark),
            )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_STREAK_STATE_SPEC.column_names).where(
            all_not_null(*_STREAK_STATE_SPEC.column_names)
        )

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        store = self._store
        snapshot = self._store.latest()
        bucket = F.pmod(F.hash("username"), F.lit(snapshot.notes["buckets"]))
        (affected_buckets,) = batch_df.agg(F.collect_set(bucket)).first()
        attempts_df = store.open(
            snapshot.tables[_STREAK_STATE_SPEC.name].only_parts(affected_buckets)
        ).rows.unionByName(batch_df)
        # Rebalancing co-locates each bucket for the write while still splitting buckets skewed by an attacked username.
        pruned_df = (
            _get_attempts_since_last_success(attempts_df)
            .withColumn("bucket", bucket)
            .hint("rebalance", "bucket")
        )
        staged_state = store.stage_parts(Table(_STREAK_STATE_SPEC, pruned_df), bucket)
        failed_at = F.when(failed(), F.col("attempted_at"))
        streaks_df = (
            store.open(staged_state)
            .rows.groupBy("username")
            .agg(
                F.max(F.when(F.col("success"), F.col("attempted_at"))).alias(
                    "last_success"
                ),
                F.count(failed_at).alias("failures"),
                F.min(failed_at).alias("first_failure"),
                F.max(failed_at).alias("last_failure"),
            )
        )
        staged_watch_list = store.stage_parts(
            Table(
                _WATCH_LIST_SPEC, streaks_df.where(F.col("failures") >= self.threshold)
            ),
            bucket,
        )
        tables = (
            snapshot.tables[staged.spec.name]
            .without_parts(affected_buckets)
            .followed_by(staged)
            for staged in (staged_state, staged_watch_list)
        )
        store.commit(tables, buckets=snapshot.notes["buckets"], batch_no=batch_no)

    def result(self) -> DataFrame:
        return self._store.latest().rows(_WATCH_LIST_SPEC.name)


def _get_attempts_since_last_success(attempts_df: DataFrame) -> DataFrame:
    """Return each username's latest success and the distinct failures strictly after it."""
    last_success_df = (
        attempts_df.where("success")
        .groupBy("username")
        .agg(F.max("attempted_at").alias("attempted_at"))
    )
    cleared_at = F.col("cleared_at")
    streak_failures_df = (
        lookup_join(
            attempts_df.where(failed()),
            last_success_df.withColumnRenamed("attempted_at", "cleared_at"),
            ["username"],
        )
        .where(cleared_at.isNull() | (F.col("attempted_at") > cleared_at))
        .drop("cleared_at")
        .distinct()
    )
    return streak_failures_df.unionByName(
        last_success_df.withColumn("success", F.lit(True)), allowMissingColumns=True
    )


def _event_time() -> Column:
    return ntz_to_utc_timestamp(F.col("attempted_at")).alias("event_time")


def _format_interval(duration: timedelta) -> str:
    return f"{to_microseconds(duration)} microseconds"
