"""Sweep-line counts of events in trailing windows and of overlapping intervals.

A self-join or sliding window frame is quadratic in group size, which is costly for hot keys. Instead,
each interval emits a +1 delta at its start and a -1 delta at its end, and a running sum gives the
number of active intervals at each point.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.ordered import (
    Following,
    Measure,
    RunningSum,
    add_window_measures,
)


def count_in_trailing_window(
    events: DataFrame,
    key: str,
    partition_by: Sequence[str],
    time_column: str,
    window_duration: timedelta,
    *,
    counted: Column,
    asking: Column,
    include_ties: bool,
    with_first: bool = False,
) -> DataFrame:
    """For each distinct row matching ``asking``, count its group's ``counted`` rows in a trailing window.

    The count is added as ``window_count``. The window starts ``window_duration`` before the row's
    timestamp (inclusive) and ends at that timestamp (inclusive only with ``include_ties``).
    ``with_first`` adds ``window_first``, the earliest timestamp in a non-empty window. Rows with a
    null timestamp are excluded.
    """
    event_time = F.col(time_column)
    enter_phase, query_phase, exit_phase = (0, 1, 2) if include_ties else (1, 0, 2)
    steps = F.array(
        F.when(counted, _step(event_time, enter_phase, 1)),
        F.when(asking, _step(event_time, query_phase, 0)),
        F.when(counted, _step(event_time + F.lit(window_duration), exit_phase, -1)),
    )
    measures: dict[str, Measure] = {"window_count": RunningSum("_step")}
    if with_first:
        # The next row to leave the window is the oldest one in it.
        measures["window_first"] = Following("_leaving")

    valid_events = events.where(event_time.isNotNull())
    sweep_events = _explode_steps(valid_events.distinct(), steps).withColumn(
        "_leaving", F.when(F.col("_step") < 0, event_time)
    )
    running_counts = add_window_measures(
        sweep_events,
        partition_by,
        ["_at", "_phase", key],
        like=_explode_steps(valid_events, steps),
        **measures,
    )
    window_counts = running_counts.where(F.col("_step") == 0).select(
        *events.columns, *measures
    )
    if with_first:
        return window_counts.withColumn(
            "window_first", F.when(F.col("window_count") > 0, F.col("window_first"))
        )
    return window_counts


def count_earlier_overlaps(
    intervals: DataFrame,
    key: str,
    partition_by: Sequence[str],
    start_column: str,
    end_column: str,
) -> DataFrame:
    """Add ``overlaps``, the number of earlier intervals in the group still active when each interval starts.

    Intervals are half-open, ``[start, end)``, and a null end is unbounded. Ties on start are broken by
    the unique key. Intervals with a null start or with ``end <= start`` are excluded.
    """
    start = F.col(start_column)
    end = F.col(end_column)
    steps = F.array(F.when(end.isNotNull(), _step(end, 0, -1)), _step(start, 1, 1))
    valid_intervals = intervals.where(
        start.isNotNull() & (end.isNull() | (end > start))
    )
    running_counts = add_window_measures(
        _explode_steps(valid_intervals, steps),
        partition_by,
        ["_at", "_phase", key],
        _in_force=RunningSum("_step"),
    )
    return running_counts.where(F.col("_step") > 0).select(
        *intervals.columns, (F.col("_in_force") - 1).alias("overlaps")
    )


def _step(timestamp: Column, phase: int, delta: int) -> Column:
    """Build a sweep event that adds ``delta`` to the running count. ``phase`` breaks timestamp ties."""
    return F.struct(
        timestamp.alias("_at"),
        F.lit(phase).alias("_phase"),
        F.lit(delta).alias("_step"),
    )


def _explode_steps(df: DataFrame, steps: Column) -> DataFrame:
    return df.select("*", F.inline(steps)).where(F.col("_step").isNotNull())
