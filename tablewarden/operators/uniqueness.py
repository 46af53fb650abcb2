"""Determining which batches can commit under a UNIQUE NOT NULL constraint.

The problem is sequential: a rejected batch neither releases nor claims values, which affects later
batches. The work is distributed in four steps.

1. A batch that writes a null, or the same value to two rows, is rejected regardless of prior state.
2. A row can conflict only if it claims a value that another row also claims at some point. All other
   writes are filtered out, which usually leaves very few.
3. The remaining batches form connected *components*, which share no rows or values with each other.
   These are distributed across all tasks and packed sequentially into *chunks* of bounded size.
4. All chunks are replayed in parallel. A component that spans chunks is then replayed again, but only
   in chunks where the results so far imply different initial value owners than were assumed. Each
   iteration finalizes at least one more of its chunks, so the result is exact. Chains of dependent
   batches within a chunk need no extra iteration.
"""

import sys
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.operators.combine import lookup_join, union_all
from tablewarden.operators.diff import diff_bags
from tablewarden.operators.graphs import connected_components
from tablewarden.operators.ordered import RunningSum, add_window_measures
from tablewarden.session import task_count
from tablewarden.workspace import materialize, drop_scratch_tables

CHUNK_WRITES = 200_000

_PIECE = ("component", "chunk")
_REFUSALS = "component bigint, chunk bigint, batch_id bigint"

# Serialize this module with the tasks so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def validate_batch_uniqueness(
    entries: DataFrame, chunk_size: int = CHUNK_WRITES
) -> DataFrame:
    """Replay deduplicated entries against an initially empty table to determine which batches commit.

    ``entries`` has ``seq``, ``batch_id``, ``row_id``, a ``deletes`` flag and, for non-deletes, the
    ``value`` written to the unique column. Within a batch, only the latest entry for each row applies.
    Returns one row per ``batch_id`` with ``position`` (minimum ``seq``), ``entries`` and ``committed``.
    """
    row_state = F.struct(
        "deletes", F.when(~F.col("deletes"), F.col("value")).alias("value")
    )
    writes = materialize(
        entries.groupBy("batch_id", "row_id")
        .agg(
            F.min("seq").alias("seq"),
            F.count(F.lit(1)).alias("entries"),
            F.max_by(row_state, "seq").alias("last"),
        )
        .select("batch_id", "row_id", "seq", "entries", "last.*")
    )
    batches = materialize(_summarize_batches(writes))
    candidate_batches = batches.where(~F.col("self_defeating")).select(
        "batch_id", "position"
    )
    conflicting_writes = _find_conflicting_writes(
        lookup_join(
            writes.select("batch_id", "row_id", "value"),
            candidate_batches,
            ["batch_id"],
            "inner",
        )
    )
    chunked_writes = _assign_chunks(conflicting_writes, chunk_size)
    drop_scratch_tables(writes)
    rejected = _resolve_rejected_batches(chunked_writes)
    return batches.join(rejected, "batch_id", "left").select(
        "batch_id",
        "position",
        "entries",
        (~F.col("self_defeating") & F.col("chunk").isNull()).alias("committed"),
    )


def _summarize_batches(writes: DataFrame) -> DataFrame:
    allowed_claims = F.when(F.col("value").isNull(), 0).otherwise(1)
    return (
        writes.groupBy("batch_id", "value")
        .agg(
            F.min("seq").alias("seq"),
            F.sum("entries").alias("entries"),
            F.count_if(~F.col("deletes")).alias("claims"),
        )
        .groupBy("batch_id")
        .agg(
            F.min("seq").alias("position"),
            F.sum("entries").alias("entries"),
            F.bool_or(F.col("claims") > allowed_claims).alias("self_defeating"),
        )
    )


def _find_conflicting_writes(writes: DataFrame) -> DataFrame:
    """Return all writes to rows that ever claim a value also claimed by another row."""
    shared_values = (
        writes.groupBy("value")
        .agg((F.min("row_id") != F.max("row_id")).alias("shared"))
        .where("shared")
    )
    row_ids = (
        lookup_join(writes, shared_values, ["value"], "left_semi")
        .select("row_id")
        .distinct()
    )
    return lookup_join(writes, row_ids, ["row_id"], "left_semi")


def _assign_chunks(conflicting_writes: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``component``, ``chunk`` and ``part``, limiting each partition to about ``2 * chunk_size`` writes.

    A batch larger than ``chunk_size`` gets its own chunk. Its writes are unordered, so it is
    hash-partitioned by value and rejected if any of its partitions is rejected.
    """
    writes = materialize(conflicting_writes)
    num_buckets = task_count(conflicting_writes.sparkSession)
    # Node IDs are hashes. A collision only merges two components, which does not change the results.
    batch_node, row_node, value_node = (
        F.xxhash64(F.lit(name), name) for name in ("position", "row_id", "value")
    )
    neighbor_node = F.explode(
        F.array(
            row_node, F.when(F.col("value").isNull(), row_node).otherwise(value_node)
        )
    )
    components = connected_components(
        writes.select(batch_node.alias("a"), neighbor_node.alias("b"))
    )
    batch_sizes = (
        writes.groupBy("position")
        .agg(F.count(F.lit(1)).alias("size"))
        .withColumn("node", batch_node)
    )
    batch_sizes = materialize(
        lookup_join(batch_sizes, components, ["node"]).withColumn(
            "lane", F.pmod("component", F.lit(num_buckets))
        )
    )
    size = F.col("size")
    chunk_index = 2 * F.floor((F.col("end") - size) / chunk_size) + (
        size > chunk_size
    ).cast("int")
    chunks = add_window_measures(
        batch_sizes, ["lane"], ["component", "position"], end=RunningSum("size")
    ).select(
        "position",
        "component",
        (chunk_index * num_buckets + F.col("lane")).alias("chunk"),
        F.ceil(size / chunk_size).alias("parts"),
    )
    partition_id = F.pmod(
        F.xxhash64(F.coalesce("value", F.col("row_id").cast("string"))), F.col("parts")
    )
    chunked_writes = materialize(
        lookup_join(writes, chunks, ["position"], "inner").withColumn(
            "part", partition_id
        )
    )
    drop_scratch_tables(writes, components, batch_sizes)
    return chunked_writes


def _resolve_rejected_batches(writes: DataFrame) -> DataFrame:
    """Return the rejected batches, replaying until each chunk's initial owners match earlier chunks' results."""
    rejected = _play_parts(writes.withColumn("held", F.lit(False)))
    assumed_owners = materialize(
        writes.select(*_PIECE, "part", "row_id", "value").limit(0)
    )
    multi_chunk_components = (
        writes.groupBy("component")
        .agg((F.min("chunk") != F.max("chunk")).alias("spans"))
        .where("spans")
    )
    unresolved = multi_chunk_components
    tables_to_drop = [writes]
    while True:
        writes = materialize(
            lookup_join(
                writes,
                unresolved.select("component").distinct(),
                ["component"],
                "left_semi",
            )
        )
        drop_scratch_tables(*tables_to_drop)
        if writes.isEmpty():
            drop_scratch_tables(writes, assumed_owners)
            return rejected
        owners = materialize(
            _get_owners_at_chunk_start(
                writes, lookup_join(writes, rejected, ["batch_id"], "left_anti")
            )
        )
        changed_owners = diff_bags(assumed_owners, owners)
        stale_writes = materialize(
            lookup_join(
                writes, changed_owners.select(*_PIECE).distinct(), _PIECE, "left_semi"
            )
        )
        unresolved = stale_writes.select(*_PIECE).distinct()
        # Owner rows have no batch or position. Fill with zeros so pandas does not cast those columns to float.
        owner_columns = {
            "held": F.lit(True),
            "batch_id": F.lit(0),
            "position": F.lit(0),
        }
        initial_owners = lookup_join(
            owners, unresolved, _PIECE, "left_semi"
        ).withColumns(owner_columns)
        replay_input = union_all(
            [initial_owners, stale_writes.withColumn("held", F.lit(False))]
        )
        tables_to_drop = [writes, stale_writes, rejected, assumed_owners]
        rejected = _play_parts(
            replay_input, lookup_join(rejected, unresolved, _PIECE, "left_anti")
        )
        assumed_owners = owners


def _get_owners_at_chunk_start(
    writes: DataFrame, applied_writes: DataFrame
) -> DataFrame:
    """For each value a partition claims, return the row that owns it at chunk start, given ``applied_writes``.

    Each window partition has at most one row per chunk, even for hot rows or values.
    """
    chunk_end_states = (
        applied_writes.groupBy("row_id", "chunk")
        .agg(F.max_by("value", "position").alias("value"))
        .withColumn(
            "until", F.lead("chunk").over(Window.partitionBy("row_id").orderBy("chunk"))
        )
        .select("value", "chunk", F.struct("row_id", "until").alias("holding"))
    )
    prior_chunks_window = (
        Window.partitionBy("value")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    owner = F.col("holder")
    owners = (
        union_all(
            [chunk_end_states, writes.select("value", "component", "chunk", "part")]
        )
        .where(F.col("value").isNotNull())
        .groupBy("value", "chunk")
        .agg(*(F.max(name).alias(name) for name in ("holding", "component", "part")))
        .withColumn(
            "holder", F.last("holding", ignorenulls=True).over(prior_chunks_window)
        )
        .where(F.col("part").isNotNull() & owner.isNotNull())
        .where(owner["until"].isNull() | (owner["until"] >= F.col("chunk")))
        .select("component", "chunk", "part", owner["row_id"].alias("row_id"), "value")
    )
    # Exclude owners that a split batch overwrites, since its partitions cannot see each other's writes.
    overwritten_rows = writes.where(F.col("parts") > 1).select("chunk", "row_id")
    return owners.join(overwritten_rows, ["chunk", "row_id"], "left_anti")


def _play_parts(parts: DataFrame, *standing: DataFrame) -> DataFrame:
    """Replay the partitions and materialize their rejections along with the still-valid ones in ``standing``."""
    rejected = (
        parts.groupBy("chunk", "part")
        .applyInPandas(_replay_partition, _REFUSALS)
        .distinct()
    )
    return materialize(union_all([rejected, *standing]))


def _replay_partition(part: pd.DataFrame) -> pd.DataFrame:
    """Replay one partition's batches in order and return the rejected ones."""
    initial_owners = part[part["held"]]
    value_by_row = dict(zip(initial_owners["row_id"], initial_owners["value"]))
    owner_by_value = dict(zip(initial_owners["value"], initial_owners["row_id"]))
    rejected = []
    sorted_writes = part[~part["held"]].sort_values("position").itertuples()
    for batch_key, batch_writes in groupby(
        sorted_writes, attrgetter(*_PIECE, "batch_id")
    ):
        updates = {write.row_id: write.value for write in batch_writes}
        claims = {value: row_id for row_id, value in updates.items() if pd.notna(value)}
        if any(
            value in owner_by_value and owner_by_value[value] not in updates
            for value in claims
        ):
            rejected.append(batch_key)
            continue
        for row_id in updates:
            owner_by_value.pop(value_by_row.get(row_id), None)
        value_by_row.update(updates)
        owner_by_value.update(claims)
    return pd.DataFrame(rejected, columns=[*_PIECE, "batch_id"], dtype="int64")
