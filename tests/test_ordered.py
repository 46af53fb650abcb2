"""Tests for range-partitioned windows, sweep-line counts and pagination against plain Python references."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tablewarden.operators import ordered
from tablewarden.operators.ordered import (
    Following,
    Preceding,
    RunningSum,
    add_row_numbers,
    get_page,
    add_window_measures,
    get_top_distinct_rows,
)
from tablewarden.operators.sweeps import (
    count_earlier_overlaps,
    count_in_trailing_window,
)
from tablewarden.schema import TableSpec
from tablewarden.sources.literals import create_literal_df
from tests.helpers import at_minute, rows, table

SKEWED_GROUP_KEYS = ["hot"] * 12 + [None] * 3 + list("abcdefgh")


@pytest.mark.parametrize("sampled_from", ["the rows", "unrelated rows", "no rows"])
def test_window_measures_match_reference_for_any_partition_boundaries(
    spark, sampled_from
):
    rng = random.Random(3)
    events = [
        (
            n,
            rng.choice(SKEWED_GROUP_KEYS),
            rng.randint(-5, 5),
            n if rng.random() < 0.05 else None,
        )
        for n in range(600)
    ]
    events_df = create_literal_df(
        spark, rng.sample(events, len(events)), "n int, g string, step int, mark int"
    )
    boundary_sources = {
        "the rows": None,
        "unrelated rows": events_df.withColumn("n", F.col("n") * 9),
        "no rows": events_df.limit(0),
    }

    def compute_expected(n, group):
        group_events = [event for event in events if event[1] == group]
        marks = [mark for *_, mark in group_events if mark is not None]
        total = sum(step for position, _, step, _ in group_events if position <= n)
        return (
            total,
            max((m for m in marks if m < n), default=None),
            min((m for m in marks if m > n), default=None),
        )

    measures = {
        "total": RunningSum("step"),
        "before": Preceding("mark"),
        "after": Following("mark"),
    }
    result_df = add_window_measures(
        events_df, ["g"], ["n"], like=boundary_sources[sampled_from], **measures
    )
    assert sorted(rows(result_df)) == [
        (*event, *compute_expected(*event[:2])) for event in events
    ]


def test_skewed_group_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    events_df = session.range(40_000).withColumns(
        {"g": F.when(F.col("id") >= 0, "hot"), "step": F.lit(1)}
    )
    result_df = add_window_measures(events_df, ["g"], ["id"], total=RunningSum("step"))
    partition_counts_df = (
        result_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("total"))
    )
    assert max(count for _, count in rows(partition_counts_df)) < 40_000 / 3


def test_high_partition_count_does_not_stall_query_planning(spark, monkeypatch):
    monkeypatch.setattr(ordered, "task_count", lambda _: 10_000)
    numbered_df = add_row_numbers(
        spark.range(ordered.MAX_CUTS + 100), ["id"], "number", start=0
    )
    assert numbered_df.where("id <> number").count() == 0


def test_row_numbers_are_consecutive_across_ties_and_nulls(spark):
    values = [(n, None if n % 3 else n % 2) for n in range(300)]
    numbered_df = add_row_numbers(
        create_literal_df(spark, values, "n int, v int"), ["v", "n"], "number", start=10
    )
    sorted_values = sorted(
        values, key=lambda row: (row[1] is not None, row[1] or 0, row[0])
    )
    assert rows(numbered_df.orderBy("number")) == [
        (*row, number) for number, row in enumerate(sorted_values, start=10)
    ]


def test_pagination_returns_each_row_exactly_once(spark):
    pages = [
        rows(get_page(spark.range(7), [F.desc("id")], 3, offset))
        for offset in (0, 3, 6, 9)
    ]
    assert sum(pages, []) == [(rank, 7 - rank) for rank in range(1, 8)]


@pytest.mark.parametrize("copies", [2, 500])
def test_top_distinct_rows_ignores_duplicates(spark, copies):
    numbers = table(
        spark,
        TableSpec.plain("numbers", n="int"),
        [(9,)] * copies + [(n,) for n in range(9)],
        True,
    )
    assert rows(get_top_distinct_rows(numbers, [F.desc("n")], 3)) == [
        (1, 9),
        (2, 8),
        (3, 7),
    ]


@pytest.mark.parametrize("include_ties", [True, False])
def test_trailing_counts_respect_window_bounds(spark, include_ties):
    rng = random.Random(4)
    window_duration = timedelta(minutes=3)
    events = [
        (
            n,
            rng.choice(SKEWED_GROUP_KEYS),
            at_minute(rng.randrange(30)),
            rng.random() < 0.6,
        )
        for n in range(300)
    ]
    input_rows = events + events[:40] + [(999, "hot", None, True)]
    events_df = create_literal_df(
        spark, input_rows, "n int, g string, t timestamp_ntz, bad boolean"
    )

    def compute_expected(group, event_time):
        timestamps = [
            t
            for _, g, t, bad in events
            if bad and g == group and event_time - window_duration <= t <= event_time
        ]
        timestamps = [t for t in timestamps if include_ties or t < event_time]
        return len(timestamps), min(timestamps, default=None)

    options = {
        "counted": F.col("bad"),
        "asking": F.lit(True),
        "include_ties": include_ties,
        "with_first": True,
    }
    counts_df = count_in_trailing_window(
        events_df, "n", ["g"], "t", window_duration, **options
    )
    assert sorted(rows(counts_df)) == [
        (*event, *compute_expected(*event[1:3])) for event in events
    ]


def test_overlap_counts_exclude_invalid_and_adjacent_intervals(spark):
    intervals = [
        (1, 0, 10),
        (2, 10, 20),
        (3, 10, None),
        (4, 15, 15),
        (5, 19, 25),
        (6, None, 30),
        (7, 40, 41),
    ]
    intervals_df = create_literal_df(
        spark,
        [(*interval, "bed") for interval in intervals],
        "n int, start int, end int, g string",
    )
    counts_df = count_earlier_overlaps(intervals_df, "n", ["g"], "start", "end").select(
        "n", "overlaps"
    )
    assert sorted(rows(counts_df)) == [(1, 0), (2, 0), (3, 1), (5, 2), (7, 1)]
