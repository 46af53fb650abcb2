"""Weighted source mixing into shards that each approximate the overall source distribution."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.llm.arrays import combine_hashes, mix64, concat_ranges
from tablewarden.llm.runtime import (
    Batches,
    arrow_column,
    map_batches,
    materialize_and_free_shuffle,
    iter_tuples,
)
from tablewarden.llm.splitting_tree import MAX_BLOCKS, permute, shard_quotas
from tablewarden.llm.texts import Texts, to_utf8_bytes
from tablewarden.sources.literals import create_literal_df
from tablewarden.workspace import drop_scratch_tables

# One row per source is collected to the driver and broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000
# Running totals are computed within slices of about this many documents, never over a whole source.
SLICE_DOCUMENTS = 100_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, cap: int
) -> list[Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``cap`` times its size and redistributing the excess."""
    weights = [Fraction(weight) for weight in weights]
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight that is not negative")
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(weights)
    for source in sorted(
        (s for s, weight in enumerate(weights) if weight),
        key=lambda s: sizes[s] / weights[s],
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight, Fraction(cap * sizes[source])
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix and the shard assignment of each sampled copy.

    ``sizes`` has one row per document: ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    ``draws`` has one row per sampled copy: ``doc_id``, ``size``, ``shard`` and ``position`` (its sort key
    within the shard).
    """

    sizes: DataFrame
    draws: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return ``sizes`` plus ``taken``, the number of words sampled from each document across all shards."""
        sampled_words = self.draws.groupBy("document").agg(F.sum("size").alias("taken"))
        return (
            self.sizes.join(sampled_words, "document", "left")
            .fillna(0, ["taken"])
            .drop("document")
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the ``docs`` it was built from: one row per sampled copy, one shard per partition."""
        placements = self.draws.groupBy("document").agg(
            F.collect_list(F.struct("shard", "position")).alias("places")
        )
        rows = docs.select(
            _document_key().alias("document"), F.struct("*").alias("row")
        )
        copies = rows.join(placements.hint("shuffle_hash"), "document").select(
            "document", "row", F.inline("places")
        )
        # This window's sort randomizes the row order within each shard. It also groups duplicate input rows.
        dedup_window = Window.partitionBy("shard", "position", "document").orderBy(
            "position"
        )
        numbered = copies.repartitionById(self.shards, "shard").withColumn(
            "repeat", F.row_number().over(dedup_window)
        )
        return (
            numbered.where(F.col("repeat") == 1)
            .sortWithinPartitions("shard", "position")
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 4096,
    shard_words: int = 4_000_000,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of the documents (``doc_id``, ``source``, ``text``) sized at ``budget_share`` of their total words.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a function
    that receives all sources in code-point order, nulls last. A document is sampled at most ``max_repeats``
    times, and is repeated only after every document in its source has been sampled once. Documents are
    never split, so a source deviates from its target by at most half a document. The result is
    deterministic for the same rows and seed, regardless of partitioning.

    Each source's documents are put in a seeded random order, repeated up to its target and split into
    blocks of ``block_words``. A hypergeometric splitting tree distributes these exact quotas across shards
    of about ``shard_words``. Each shard takes its own range of every source's permuted blocks and
    randomizes the order locally.

    Null sources and null ids are treated as regular values. Null and blank texts have size 0 and are
    sampled along with adjacent documents; long texts are not truncated. Rows are deduplicated on id,
    source and text. Other columns are ignored, and empty input produces empty output.
    """
    if min(max_repeats, block_words, shard_words) < 1 or budget_share < 0 or seed < 0:
        raise ValueError(
            "sizes and max_repeats must be positive, budget_share and seed not negative"
        )
    spark = docs.sparkSession
    n_words = arrow_column(
        spark,
        lambda texts: pa.array(Texts(texts).words.counts),
        "long",
        to_utf8_bytes(),
    )
    doc_sizes = docs.select(
        _document_key().alias("document"),
        F.col("source").cast("string"),
        n_words.alias("size"),
    )
    doc_sizes = materialize_and_free_shuffle(doc_sizes.distinct())
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .take(MAX_SOURCES + 1)
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} values")
    sources.sort(key=lambda source: (source.source is None, source.source))
    names = [source.source for source in sources]
    source_sizes = [source.size for source in sources]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_targets(
        source_sizes,
        source_weights,
        Fraction(budget_share) * sum(source_sizes),
        max_repeats,
    )

    block_words = max(block_words, math.ceil(sum(targets) / MAX_BLOCKS))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    n_shards = max(1, math.ceil(sum(targets) / shard_words))
    plan = [
        (
            source.source,
            source_id,
            source.size,
            float(target),
            math.ceil(target),
            _slice_count(source.rows),
        )
        for source_id, (source, target) in enumerate(zip(sources, targets))
    ]
    plan = create_literal_df(
        spark,
        plan,
        "name string, number int, source_size long, target double, stop long, slices long",
    )
    midpoints = materialize_and_free_shuffle(
        _add_word_midpoints(
            doc_sizes.join(
                F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))
            ),
            seed,
        )
    )
    drop_scratch_tables(doc_sizes)

    offset = F.col("middle") + F.col("epoch") * F.col("source_size")
    copies = midpoints.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    )
    copies = copies.where(offset < F.col("stop")).withColumn(
        "block", F.call_function("div", offset, F.lit(block_words))
    )
    draws = copies.join(
        _assign_blocks_to_shards(spark, quotas, n_shards, seed), ["number", "block"]
    )
    position = F.xxhash64("document", "epoch", F.lit(seed)).alias("position")
    return MixPlan(
        midpoints.select(
            "document", "document.doc_id", "source", "size", "source_size", "target"
        ),
        draws.select("document", "document.doc_id", "size", "shard", position),
        n_shards,
    )


def _document_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or duplicated."""
    digest = F.xxhash64("source", F.lit(0), "text")
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    )


def _slice_count(n_docs: int) -> int:
    """Return the number of slices for a source.

    Each slice is processed by a single task, as is the list of a source's slices, so both must stay small.
    """
    return max(math.isqrt(n_docs), math.ceil(n_docs / SLICE_DOCUMENTS))


def _add_word_midpoints(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``middle``, the offset of each document's middle word within its source in seeded random order."""
    doc_hash = F.xxhash64(F.lit(seed), "document")
    sliced = doc_sizes.withColumn("slice", F.pmod(doc_hash, F.col("slices")))
    slice_totals = sliced.groupBy("number", "slice").agg(F.sum("size").alias("words"))
    slice_offset = F.sum("words").over(
        Window.partitionBy("number").orderBy("slice")
    ) - F.col("words")
    sliced = sliced.join(
        slice_totals.select("number", "slice", slice_offset.alias("before")),
        ["number", "slice"],
    )
    end = F.col("before") + F.sum("size").over(
        Window.partitionBy("number", "slice").orderBy(doc_hash, "document")
    )
    midpoint = F.least(
        end - F.ceil(F.col("size") / 2), F.greatest(F.col("source_size") - 1, F.lit(0))
    )
    return sliced.withColumn("middle", midpoint).drop(
        "name", "slice", "slices", "before"
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` assigned to each (source ``number``, ``block``) pair."""

    def sample_blocks(batches: Batches) -> Batches:
        for (shard,) in iter_tuples(batches):
            offsets, counts = shard_quotas(quotas, n_shards, shard, seed)
            source_ids = np.repeat(np.arange(len(quotas)), counts)
            keys = combine_hashes(mix64(source_ids), np.full(len(source_ids), seed))
            blocks = permute(concat_ranges(offsets, counts), quotas[source_ids], keys)
            shard_column = np.full(len(source_ids), shard, np.int32)
            yield pa.record_batch(
                {
                    "number": source_ids.astype(np.int32),
                    "block": blocks,
                    "shard": shard_column,
                }
            )

    n_partitions = min(n_shards, spark.sparkContext.defaultParallelism)
    return map_batches(
        spark.range(0, n_shards, 1, n_partitions),
        sample_blocks,
        "number int, block long, shard int",
    )
