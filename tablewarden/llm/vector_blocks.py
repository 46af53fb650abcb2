"""Block nested-loop join for top-k vector search.

Queries are partitioned into blocks and candidates into stripes. Each task holds one block in memory,
streams one stripe tile by tile, and keeps only a running top-k per query. Nothing is broadcast, and
only a stripe's top-k pairs are materialized as rows.

Every candidate is shuffled once per block. To limit shuffle volume, blocks are as large as task memory
allows, and vectors are shuffled in their stored precision and upcast one tile at a time.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tablewarden.llm.arrays import run_start_mask, runs
from tablewarden.llm.runtime import Batches, map_batches

BLOCK_BYTES = 128 << 20
# Memory a scan uses per query vector component, and per candidate in its running top-k.
BYTES_PER_COMPONENT, BYTES_PER_RESULT = 10, 128
STRIPE_ROWS = 262_144
TILE_ROWS = 4_096
TILE_QUERIES = 256


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    def part(self, start: int, count: int) -> "Vectors":
        return Vectors(
            self.ids[start : start + count], self.matrix[start : start + count]
        )

    def tiles(self, size: int) -> Iterator["Vectors"]:
        """Yield consecutive tiles of up to ``size`` vectors, cast to float64."""
        for start in range(0, len(self.ids), size):
            ids, matrix = self.part(start, size)
            yield Vectors(ids, matrix.astype(np.float64))


class Scan(Protocol):
    """Incremental top-k search for a tile of queries."""

    def visit(self, tile: object) -> None: ...

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, candidate ids and scores of the current top-k pairs."""


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows with a null id, null vector, or null or non-finite component.

    Float embeddings keep their type, and all others are cast to double.
    """
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("embedding")
    )
    if (
        getattr(vectors.schema["embedding"].dataType, "elementType", None)
        != FloatType()
    ):
        vectors = vectors.withColumn(
            "embedding", F.col("embedding").cast("array<double>")
        )
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    return vectors.where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
    )


def as_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert embeddings to a matrix with one vector per row, zero-padding short vectors."""
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(embeddings), dimension), values.dtype)
    matrix[
        np.arange(dimension) < pc.list_value_length(embeddings).to_numpy()[:, None]
    ] = values
    return matrix


@dataclass(frozen=True)
class BlockJoin:
    """Queries and candidates (``vec_id``, ``embedding``), with the partition counts for joining them."""

    rows: DataFrame
    k: int
    dimension: int
    blocks: int
    stripes: int

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        block_bytes: int = BLOCK_BYTES,
    ) -> "BlockJoin":
        """Plan a join in which each query block, including its top-``k`` results, uses about ``block_bytes``."""
        combined = queries.withColumn("is_candidate", F.lit(0)).union(
            candidates.withColumn("is_candidate", F.lit(1))
        )
        num_rows, num_candidates, dimension = combined.agg(
            F.count("*"), F.sum("is_candidate"), F.max(F.size("embedding"))
        ).first()
        num_candidates = num_candidates or 0
        dimension = dimension or 1
        queries_per_block = max(
            1, block_bytes // (dimension * BYTES_PER_COMPONENT + k * BYTES_PER_RESULT)
        )
        num_blocks = max(1, math.ceil((num_rows - num_candidates) / queries_per_block))
        parallelism = combined.sparkSession.sparkContext.defaultParallelism
        return cls(
            combined,
            k,
            dimension,
            num_blocks,
            math.ceil(max(parallelism / num_blocks, num_candidates / STRIPE_ROWS)),
        )

    def top_k(
        self,
        prepare_tile: Callable[[Vectors], object],
        create_scan: Callable[[Vectors], Scan],
        score_type: str,
        order: Column,
    ) -> DataFrame:
        """Return each query's top ``k`` candidates by ``order``, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score_type`` is the SQL type of ``score``. ``prepare_tile`` runs once per candidate tile, and
        its result is shared by all scans in the block.
        """
        dimension = self.dimension

        def search_partition(batches: Batches) -> Batches:
            scans: list[Scan] = []
            for _, groups in groupby(
                _iter_vector_groups(batches, dimension), itemgetter(0)
            ):
                scans.clear()
                for _, is_candidate, vectors in groups:
                    for tile in vectors.tiles(
                        TILE_ROWS if is_candidate else TILE_QUERIES
                    ):
                        if not is_candidate:
                            scans.append(create_scan(tile))
                        elif scans:
                            prepared_tile = prepare_tile(tile)
                            for scan in scans:
                                scan.visit(prepared_tile)
                yield from (
                    pa.record_batch(
                        list(finished_scan.best()), ["query_id", "vec_id", "score"]
                    )
                    for finished_scan in scans
                )

        partial_top_k = map_batches(
            self._paired(),
            search_partition,
            f"query_id long, vec_id long, score {score_type}",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(order, "vec_id")
        )
        return partial_top_k.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= self.k)

    def _paired(self) -> DataFrame:
        """Replicate rows into one partition per (block, stripe) pair, keyed by ``pairing``, with queries first."""
        is_candidate = F.col("is_candidate") == 1
        id_hash = F.xxhash64("vec_id")
        replica_index = F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_candidate, self.blocks - 1).otherwise(self.stripes - 1),
            )
        )
        block = F.when(is_candidate, F.col("other")).otherwise(
            F.pmod(id_hash, F.lit(self.blocks))
        )
        stripe = F.when(is_candidate, F.pmod(id_hash, F.lit(self.stripes))).otherwise(
            F.col("other")
        )
        replicated = self.rows.withColumn("other", replica_index).withColumn(
            "pairing", block * self.stripes + stripe
        )
        replicated = replicated.repartitionById(
            self.blocks * self.stripes, F.col("pairing").cast("int")
        )
        return replicated.drop("other").sortWithinPartitions(
            "pairing", "is_candidate", "vec_id", "embedding"
        )


def _iter_vector_groups(
    batches: Batches, dimension: int
) -> Iterator[tuple[int, bool, Vectors]]:
    """Yield runs of vectors with the same ``pairing`` and ``is_candidate``, keeping the first row per ``vec_id``."""
    last_key = np.full((3, 1), -1)
    for batch in batches:
        keys = np.stack(
            [batch[name].to_numpy() for name in ("pairing", "is_candidate", "vec_id")]
        )
        keys = np.concatenate([last_key, keys], axis=1)
        is_new_key = run_start_mask(*keys)[1:]
        last_key = keys[:, -1:]
        pairings, is_candidate, ids = keys[:, 1:][:, is_new_key]
        vectors = Vectors(ids, as_matrix(batch["embedding"], dimension)[is_new_key])
        for start, size in zip(*runs(run_start_mask(pairings, is_candidate))):
            yield pairings[start], bool(is_candidate[start]), vectors.part(start, size)
