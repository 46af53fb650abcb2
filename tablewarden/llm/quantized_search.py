"""Nearest neighbour search using int8 matrix products, with error bounds for lossless pruning."""

import heapq
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.vector_blocks import (
    BLOCK_BYTES,
    BlockJoin,
    Vectors,
    filter_valid_vectors,
)

QUANTIZATION_LEVELS = 127
# Up to this dimension, single-precision BLAS multiplies int8 matrices without rounding.
MAX_EXACT_FLOAT32_DIMS = (1 << 24) // QUANTIZATION_LEVELS**2
# Accounts for floating-point cancellation when computing distances from squared norms.
ROUNDING_TOLERANCE = 1e-6


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 10,
    error_share: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``k`` nearest candidates by Euclidean distance for each query, breaking ties by lowest id.

    Both DataFrames have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based), ``vec_id``
    and ``score`` (the double-precision distance between the original vectors). Candidates with the same
    id as the query are excluded.

    Tiled int8 products estimate each distance to within the two vectors' quantization errors. Pairs
    that could still be in the top ``k`` are rescored in floating point and merged into a per-query heap.
    An ``error_share`` of 1 uses the full error bound and gives exact results; lower values rescore fewer
    pairs but may reduce recall. Each task holds about ``block_bytes`` of queries.

    Rows with a null id, a null, empty or zero vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded. Duplicate ids count once, and other columns are ignored. The
    result is empty if either input is empty.
    """
    if k < 1 or error_share < 0:
        raise ValueError("k must be positive and error_share not negative")
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    queries, candidates = (
        filter_valid_vectors(df).where(is_nonzero) for df in (queries, candidates)
    )

    def create_scan(query_batch: Vectors) -> HeapScan:
        return HeapScan(Int8Tile.of(query_batch), k, error_share)

    return BlockJoin.of(queries, candidates, k, block_bytes).top_k(
        Int8Tile.of, create_scan, "double", F.asc("score")
    )


class Int8Tile(NamedTuple):
    """Vectors quantized as ``steps * codes``, with each one's reconstruction error bounded by ``errors``."""

    originals: Vectors
    codes: np.ndarray
    steps: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: Vectors) -> "Int8Tile":
        max_abs = np.abs(vectors.matrix).max(axis=1, keepdims=True)
        codes = np.rint(vectors.matrix / max_abs * QUANTIZATION_LEVELS).astype(np.int8)
        dequantized = codes * (max_abs / QUANTIZATION_LEVELS)
        squared_norms = np.square(dequantized).sum(axis=1)
        errors = np.linalg.norm(
            vectors.matrix - dequantized, axis=1
        ) + ROUNDING_TOLERANCE * np.sqrt(squared_norms)
        return cls(
            vectors, codes, max_abs[:, 0] / QUANTIZATION_LEVELS, squared_norms, errors
        )

    def distances_to(self, other: "Int8Tile") -> np.ndarray:
        """Compute pairwise Euclidean distances between the quantized vectors."""
        dtype = (
            np.float32 if self.codes.shape[1] <= MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        products = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.steps, other.steps
        )
        return np.sqrt(
            np.maximum(self.squares[:, None] + other.squares - 2 * products, 0)
        )


class HeapScan:
    """Tracks the running ``k`` nearest neighbours of each query in a small batch, in max-heaps keyed by distance."""

    def __init__(self, queries: Int8Tile, k: int, error_share: float):
        self.queries = queries
        self.k = k
        self.error_share = error_share
        self.recomputed = 0
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.codes]

    def visit(self, tile: Int8Tile) -> None:
        for heap, query, rescore_mask in zip(
            self.heaps, self.queries.originals.matrix, self._survivors(tile)
        ):
            ids = tile.originals.ids[rescore_mask]
            distances = np.sqrt(
                np.square(tile.originals.matrix[rescore_mask] - query).sum(axis=1)
            )
            self.recomputed += len(ids)
            for idx in np.lexsort([ids, distances])[: self.k]:
                push = heapq.heappush if len(heap) < self.k else heapq.heappushpop
                push(heap, (-float(distances[idx]), -int(ids[idx])))

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries = [entry for heap in self.heaps for entry in heap]
        return (
            np.repeat(self.queries.originals.ids, [len(heap) for heap in self.heaps]),
            np.array([-neg_id for _, neg_id in entries], np.int64),
            np.array([-neg_distance for neg_distance, _ in entries], np.float64),
        )

    def _survivors(self, tile: Int8Tile) -> np.ndarray:
        """Return a mask of pairs whose lower bound does not exceed the upper bound on the k-th nearest distance."""
        estimates = self.queries.distances_to(tile)
        margins = self.error_share * (self.queries.errors[:, None] + tile.errors)
        is_self_match = self.queries.originals.ids[:, None] == tile.originals.ids
        estimates[is_self_match] = np.inf
        thresholds = np.array(
            [-heap[0][0] if len(heap) == self.k else np.inf for heap in self.heaps]
        )
        if estimates.shape[1] >= self.k:
            thresholds = np.minimum(
                thresholds,
                np.partition(estimates + margins, self.k - 1, axis=1)[:, self.k - 1],
            )
        return ~(estimates - margins > thresholds[:, None]) & ~is_self_match
