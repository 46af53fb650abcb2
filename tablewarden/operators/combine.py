"""Unions, skew-tolerant joins, deduplication and upserts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.logic import all_not_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Perform a many-to-one join of ``facts`` to ``dimension`` on potentially skewed keys.

    ``on`` lists the shared join keys, or maps key columns of ``facts`` to those of ``dimension``. The
    dimension's key columns are dropped. ``how`` is left, inner, left_semi or left_anti.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution splits a
    hot key across tasks, but only if both sides are shuffled for this join and no downstream operator
    relies on the partitioning. That fails in the common case of a dimension just grouped by the key, so
    the keys are wrapped in a no-op that prevents Spark from reusing a partitioning across the join.
    """
    join_keys = on if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {right: f"_lookup_{right}" for right in join_keys.values()}
    dimension = dimension.where(all_not_null(*aliases)).withColumnsRenamed(aliases)
    if how in ("inner", "left_semi"):
        facts = facts.where(all_not_null(*join_keys))
    conditions = [
        _optimizer_barrier(left) == _optimizer_barrier(aliases[right])
        for left, right in join_keys.items()
    ]
    return facts.join(dimension, conditions, how).drop(*aliases.values())


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the lowest ``order`` per key. Unlike a window, this aggregates before the shuffle."""
    return _aggregate_and_unpack(
        df, keys, F.min_by(_pack_non_key_columns(df, keys), order)
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the highest ``order`` per key."""
    return _aggregate_and_unpack(
        df, keys, F.max_by(_pack_non_key_columns(df, keys), order)
    )


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing any rows with a matching key."""
    return target.join(updates.select(key), key, "left_anti").unionByName(updates)


def _optimizer_barrier(column: str) -> Column:
    return F.greatest(column, column)


def _pack_non_key_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def _aggregate_and_unpack(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("picked")).select(*keys, "picked.*")
