"""Skew-resistant window operations: running sums, lag/lead values and row numbers.

A window function processes each group in one task, which fails when one patient or username has a
third of the rows, or when the group is the whole table. This module range-partitions the rows by
(group, order) into *slices* of roughly equal size and runs the window within each slice. Only groups
that span a range boundary need a second step: their slices are aggregated, and each slice is merged
with the partial aggregates of the others. There are at most two partial aggregates per slice, so
their number does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewarden.functions.logic import all_of
from tablewarden.schema import Table
from tablewarden.session import task_count

SLICES_PER_TASK = 8
MAX_CUTS = 2**16 - 1
DEEPEST_PLACE = 100_000

_SLICE = "_slice"
_SPLIT = "_split"


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-null column within the group, including the current row."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, position: Column) -> Column:
        return F.sum(self.column)

    def carry(self, summary_col: str, window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merge(self, local_value: Column, carried_value: Column) -> Column:
        return local_value + F.coalesce(carried_value, F.lit(0))


@dataclass(frozen=True)
class Preceding:
    """The previous non-null value of a column within the group, like ``LAG ... IGNORE NULLS``."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return self.carry(self.column, window)

    def summary(self, position: Column) -> Column:
        return F.max_by(self.column, F.when(F.col(self.column).isNotNull(), position))

    def carry(self, summary_col: str, window: WindowSpec) -> Column:
        return F.last(summary_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merge(self, local_value: Column, carried_value: Column) -> Column:
        return F.coalesce(local_value, carried_value)


@dataclass(frozen=True)
class Following:
    """The next non-null value of a column within the group, like ``LEAD ... IGNORE NULLS``."""

    column: str

    def within(self, window: WindowSpec) -> Column:
        return self.carry(self.column, window)

    def summary(self, position: Column) -> Column:
        return F.min_by(self.column, F.when(F.col(self.column).isNotNull(), position))

    def carry(self, summary_col: str, window: WindowSpec) -> Column:
        # Use lead because an unbounded following frame would be recomputed for every row.
        return F.expr(f"lead(`{summary_col}`) IGNORE NULLS").over(window)

    def merge(self, local_value: Column, carried_value: Column) -> Column:
        return F.coalesce(local_value, carried_value)


# ``within`` computes a measure inside one slice, ``summary`` is the slice's partial aggregate, ``carry``
# combines the partial aggregates of other slices, and ``merge`` combines the local and carried values.
Measure = RunningSum | Preceding | Following


def add_window_measures(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    *,
    like: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``group_cols`` and sorted by ``order``.

    The sort is ascending with nulls first and must have no ties within a group. Null is a valid group
    key, and an empty ``group_cols`` treats the whole table as one group.

    Range boundaries are sampled eagerly, from ``like`` if given: a DataFrame with similar group and order
    values that is cheaper to read than ``rows``. They affect only task balance, never the result.
    """
    sort_key = F.struct(*group_cols, *order)
    boundaries = _sample_range_boundaries(
        (rows if like is None else like).select(sort_key.alias("position"))
    )
    partitioned_rows = _assign_range_partitions(rows, boundaries, group_cols, order)

    partial_aggregates = (
        partitioned_rows.where(_SPLIT)
        .groupBy(_SLICE, *group_cols)
        .agg(
            *(
                measure.summary(F.struct(*order)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    cross_slice_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    carried_values = partial_aggregates.select(
        F.struct(_SLICE, *group_cols).alias("_for"),
        F.struct(
            *(
                measure.carry(name, cross_slice_window).alias(name)
                for name, measure in measures.items()
            )
        ).alias("_in"),
    )

    local_window = Window.partitionBy(_SLICE, *group_cols).orderBy(*order)
    return (
        partitioned_rows.withColumns(
            {name: measure.within(local_window) for name, measure in measures.items()}
        )
        .join(
            F.broadcast(carried_values),
            _matches_struct_fields("_for", [_SLICE, *group_cols]),
            "left",
        )
        .withColumns(
            {
                name: measure.merge(F.col(name), F.col("_in")[name])
                for name, measure in measures.items()
            }
        )
        .drop(_SLICE, _SPLIT, "_for", "_in")
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively from ``start``, sorted by ``order``; see :func:`add_window_measures`."""
    numbered_rows = add_window_measures(
        rows.withColumn("_one", F.lit(1)), [], order, _count=RunningSum("_one")
    )
    return numbered_rows.withColumn(name, F.col("_count") + (start - 1)).drop(
        "_one", "_count"
    )


def get_page(
    rows: DataFrame, order: Sequence[Column], size: int, offset: int = 0
) -> DataFrame:
    """Return ``size`` rows after the first ``offset``, with their global rank in a leading ``place`` column.

    Each task keeps only its top ``offset + size`` rows, so at most that many are ranked together. Pages
    beyond ``DEEPEST_PLACE`` are rejected; use keyset pagination (filter by the previous page's last row) instead.
    """
    if offset + size > DEEPEST_PLACE:
        raise ValueError(f"a page cannot reach beyond place {DEEPEST_PLACE}")
    top_rows = rows.orderBy(*order).limit(offset + size)
    ranked_rows = top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )
    return ranked_rows.where(F.col("place") > offset)


def get_top_distinct_rows(
    table: Table, order: Sequence[Column], size: int
) -> DataFrame:
    """Return the first page of the table's distinct rows; see :func:`get_page`.

    Rows must tie under ``order`` if and only if they are duplicates. Each task emits only its top ``size``
    ranks, so the table is read once and never shuffled in full.
    """
    ranked_rows = table.rows.select(
        F.dense_rank().over(Window.orderBy(*order)).alias("place"), "*"
    )
    return (
        ranked_rows.where(F.col("place") <= size)
        .dropDuplicates(["place"])
        .orderBy("place")
    )


def _sample_range_boundaries(sort_keys: DataFrame) -> pa.Table:
    """Return a single row holding a sorted array of at most ``MAX_CUTS`` range boundaries.

    The boundaries are collected once, so a retried task assigns every row to the same slice.
    """
    sample_size = min(
        SLICES_PER_TASK * task_count(sort_keys.sparkSession) - 1, MAX_CUTS
    )
    # Downsample to about twice the sample size first, to keep the top-k below small in every task.
    stride = max(1, sort_keys.count() // (2 * sample_size))
    key_hash = F.xxhash64("position")
    sample = (
        sort_keys.where(F.pmod(key_hash, F.lit(stride)) == 0)
        .distinct()
        .orderBy(key_hash)
        .limit(sample_size)
    )
    return sample.agg(F.sort_array(F.collect_list("position")).alias("cuts")).toArrow()


def _assign_range_partitions(
    rows: DataFrame,
    boundaries: pa.Table,
    group_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Flag rows of groups that contain a range boundary and assign their slice IDs. Other groups are not split.

    A row's slice ID is the number of boundaries at or below its sort key, found by an unrolled binary search.
    """
    spark = rows.sparkSession
    boundary_keys = boundaries["cuts"][0].values
    if group_cols:
        group_keys = (
            pa.Table.from_struct_array(boundary_keys)
            .group_by(list(group_cols))
            .aggregate([])
        )
        split_groups = spark.createDataFrame(group_keys).select(
            F.struct(*group_cols).alias("_cut"), F.lit(True).alias(_SPLIT)
        )
        rows = rows.join(
            F.broadcast(split_groups),
            _matches_struct_fields("_cut", group_cols),
            "left",
        ).drop("_cut")
    else:
        rows = rows.withColumn(_SPLIT, F.lit(True))

    sorted_boundaries = spark.createDataFrame(boundaries).scalar()
    slice_id = F.col(_SLICE)
    sort_key = F.col("_position")
    rows = rows.withColumns(
        {
            _SLICE: F.lit(0),
            "_position": F.when(F.col(_SPLIT), F.struct(*group_cols, *order)),
        }
    )
    for bit in reversed(range(len(boundary_keys).bit_length())):
        candidate_id = slice_id + 2**bit
        rows = rows.withColumn(
            _SLICE,
            F.when(
                sort_key >= F.get(sorted_boundaries, candidate_id - 1), candidate_id
            ).otherwise(slice_id),
        )
    # The explode is an optimizer barrier. Without it, Spark traces the join key back through every step,
    # which takes exponential time.
    return rows.withColumn(_SLICE, F.explode(F.array(slice_id))).drop("_position")


def _matches_struct_fields(struct_col: str, field_names: Sequence[str]) -> Column:
    return all_of(
        F.col(name).eqNullSafe(F.col(struct_col)[name]) for name in field_names
    )
