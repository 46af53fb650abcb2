"""Exact maximum inner product search with pivot-table pruning, based on Micó, Oncina and Vidal (1994)."""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.vector_blocks import (
    BLOCK_BYTES,
    BlockJoin,
    Vectors,
    as_matrix,
    filter_valid_vectors,
)

# Rows sampled per pivot for pivot selection. The choice of pivots affects performance, never the result.
SAMPLE_PER_PIVOT = 16
# Initial and maximum number of candidates scored between early-termination checks.
FIRST_BATCH, LAST_BATCH = 16, 256
# Each query selects its own candidates. This many vector components are gathered at once, regardless of dimension.
GATHER_BATCH_COMPONENTS = 1 << 18
# Well above the relative rounding error of a single-precision bound.
ROUNDING_TOLERANCE = 1e-5
_MISSING_SENTINEL = np.iinfo(np.int64).min + 1
# Marks a component that overflows 32 bits. Its square alone exceeds the limit, so the search raises an error.
_OVERFLOW_SENTINEL = -(2**31)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 5,
    scale: int = 256,
    pivots: int = 24,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the exact top ``k`` candidates by inner product for each query, breaking ties by lowest id.

    Both DataFrames have ``vec_id`` and ``embedding``. Components are quantized to ``floor(scale * x)``, so
    scores are exact integers. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    Candidates with the same id as the query are excluded.

    Candidate-to-pivot distances are precomputed once. The largest difference between a query's and a
    candidate's distance to a pivot is a lower bound on their distance, which gives an upper bound on
    their inner product. Candidates are scored in descending order of that bound until it drops below
    the k-th best score. Each task holds about ``block_bytes`` of queries.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. Duplicate ids count once, and other columns are ignored. The result is empty if
    either input is empty. Inner products that exceed 62 bits raise an error.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and pivots must be positive")
    queries, candidates = (
        filter_valid_vectors(df).select("vec_id", _to_fixed_point(scale))
        for df in (queries, candidates)
    )
    join = BlockJoin.of(queries, candidates, k, block_bytes)
    sample = (
        candidates.orderBy(F.xxhash64("vec_id"))
        .limit(pivots * SAMPLE_PER_PIVOT)
        .toArrow()
    )
    pivot_vectors = farthest_first_traversal(
        as_matrix(sample["embedding"].combine_chunks(), join.dimension).astype(float),
        pivots,
    )
    build_table = partial(PivotTable.of, pivots=pivot_vectors)
    return join.top_k(
        build_table,
        lambda query_batch: PivotScan(build_table(query_batch), k),
        "long",
        F.desc("score"),
    )


def _to_fixed_point(scale: int) -> Column:
    def quantize(component: Column) -> Column:
        return F.coalesce(
            F.floor(component.cast("double") * scale).try_cast("int"),
            F.lit(_OVERFLOW_SENTINEL),
        )

    return F.transform("embedding", quantize).alias("embedding")


def farthest_first_traversal(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by starting at the origin and repeatedly adding the row farthest from its nearest pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.inf
    for _ in range(min(n_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots, float)


class PivotTable(NamedTuple):
    """Integer vectors and their distance matrix (pivot x vector). The first pivot is the origin."""

    ids: np.ndarray
    matrix: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, vectors: Vectors, pivots: np.ndarray) -> "PivotTable":
        distances = np.array(
            [np.linalg.norm(vectors.matrix - pivot, axis=1) for pivot in pivots]
        )
        # Partial sums of an inner product never exceed the product of the norms, so these dtypes hold them exactly.
        dtypes = [
            dtype
            for bits, dtype in ((23, np.float32), (62, np.int64))
            if distances[0].max() ** 2 < 2**bits
        ]
        if not dtypes:
            raise ValueError(
                "inner products would not fit 62 bits; use a smaller scale"
            )
        return cls(
            vectors.ids, vectors.matrix.astype(dtypes[0]), distances.astype(np.float32)
        )


class PivotScan:
    """Tracks the running top ``k`` for each query in a small batch, and the number of candidates scored."""

    def __init__(self, queries: PivotTable, k: int):
        self.queries, self.k, self.scored = queries, k, 0
        self.scores = np.full((len(queries.ids), k), _MISSING_SENTINEL)
        self.ids = np.zeros_like(self.scores)

    def visit(self, tile: PivotTable) -> None:
        bounds = self._upper_bounds(tile)
        order = np.argsort(-bounds, axis=1)
        active = np.arange(len(bounds))
        start = 0
        batch_size = FIRST_BATCH
        while start < len(tile.ids):
            active = active[
                bounds[active, order[active, start]] >= self.scores[active, -1]
            ]
            if not len(active):
                break
            self._score(active, order[active, start : start + batch_size], tile)
            start = start + batch_size
            batch_size = min(2 * batch_size, LAST_BATCH)

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = np.nonzero(self.scores != _MISSING_SENTINEL)
        return self.queries.ids[found[0]], self.ids[found], self.scores[found]

    def _upper_bounds(self, tile: PivotTable) -> np.ndarray:
        """Bound inner products using 2 q.x = |q|^2 + |x|^2 - d(q, x)^2 and the tightest pivot lower bound on d."""
        lower_bounds = np.array(
            [
                np.abs(tile.distances - q[:, None]).max(axis=0)
                for q in self.queries.distances.T
            ]
        )
        squared_norm_sums = (
            self.queries.distances[0, :, None] ** 2 + tile.distances[0] ** 2
        )
        max_distance = max(self.queries.distances.max(), tile.distances.max())
        return (
            squared_norm_sums - lower_bounds**2
        ) / 2 + ROUNDING_TOLERANCE * max_distance**2

    def _products(
        self, active: np.ndarray, candidate_idx: np.ndarray, tile: PivotTable
    ) -> np.ndarray:
        """Compute the exact inner product of each active query with each of its selected candidates."""
        products = np.empty(candidate_idx.shape, np.int64)
        step = max(
            1,
            GATHER_BATCH_COMPONENTS // (candidate_idx.shape[1] * tile.matrix.shape[1]),
        )
        for batch in (
            slice(start, start + step) for start in range(0, len(active), step)
        ):
            gathered = tile.matrix.take(candidate_idx[batch], axis=0)
            products[batch] = (gathered @ self.queries.matrix[active[batch], :, None])[
                ..., 0
            ]
        return products

    def _score(
        self, active: np.ndarray, candidate_idx: np.ndarray, tile: PivotTable
    ) -> None:
        ids = tile.ids[candidate_idx]
        scores = self._products(active, candidate_idx, tile)
        scores[ids == self.queries.ids[active, None]] = _MISSING_SENTINEL
        self.scored += candidate_idx.size
        improved = scores.max(axis=1) >= self.scores[active, -1]
        active = active[improved]
        scores = np.hstack([self.scores[active], scores[improved]])
        ids = np.hstack([self.ids[active], ids[improved]])
        top_k = np.lexsort([ids, -scores], axis=1)[:, : self.k]
        self.scores[active], self.ids[active] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
