"""Tests for inner-product and nearest-neighbour search, checked against brute-force scoring."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.errors import PythonException

from tablewarden.llm.pivot_search import (
    PivotScan,
    PivotTable,
    farthest_first_traversal,
    top_inner_products,
)
from tablewarden.llm.quantized_search import HeapScan, Int8Tile, nearest_neighbours
from tablewarden.llm.vector_blocks import BlockJoin, Vectors, filter_valid_vectors
from tablewarden.sources.literals import create_literal_df
from tests.helpers import get_executed_plan, rows

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf, 1.0]),
    (None, [1.0] * 8),
]


def make_vectors_df(spark, vectors, element_type="double"):
    schema = f"vec_id long, embedding array<{element_type}>, score string"
    return create_literal_df(spark, [(*row, "clash") for row in vectors], schema)


def make_edge_case_vectors():
    """Return random vectors with widely varying norms, a third of them identical, plus zero, empty and short ones."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 8)) * rng.choice([0.01, 1, 500], size=(300, 1))
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist(), -20)) | {
        400: [0.0] * 8,
        410: [],
        420: [3.0, -1.0],
    }


def best(vectors, k, distance_fn):
    padded = {
        vec_id: np.array(vector + [0.0] * (8 - len(vector)))
        for vec_id, vector in vectors.items()
    }
    for query_id in sorted(vec_id for vec_id in padded if vec_id % 10 == 0):
        ranked = sorted(
            (distance_fn(padded[query_id], padded[vec_id]), vec_id)
            for vec_id in padded
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        )


def test_top_inner_products_match_brute_force(spark):
    vectors = make_edge_case_vectors()
    vectors_df = make_vectors_df(
        spark, [*vectors.items(), *list(vectors.items())[:40], *INVALID_VECTORS]
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, block_bytes=10_000
    )
    expected = best(
        vectors, 5, lambda a, b: -int(np.floor(256 * a) @ np.floor(256 * b))
    )
    assert sorted(rows(result_df)) == [(*row, -value) for *row, value in expected]
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "Broadcast" not in get_executed_plan(result_df)


def test_neighbours_have_full_recall_and_exact_distances(spark):
    vectors = make_edge_case_vectors()
    vectors_df = make_vectors_df(
        spark, [*vectors.items(), *list(vectors.items())[:40], *INVALID_VECTORS]
    )
    result_df = nearest_neighbours(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, block_bytes=20_000
    )
    expected = best(
        {vec_id: vector for vec_id, vector in vectors.items() if any(vector)},
        10,
        math.dist,
    )
    assert sorted(rows(result_df)) == [
        (*row, pytest.approx(value, abs=1e-8)) for *row, value in expected
    ]


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_handles_fewer_than_k_candidates_and_empty_input(spark, search):
    pair_df = make_vectors_df(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = make_vectors_df(spark, [])
    assert sorted(row[:3] for row in rows(search(pair_df, pair_df))) == [
        (1, 1, 2),
        (2, 1, 1),
    ]
    assert rows(search(pair_df, empty_df)) == rows(search(empty_df, empty_df)) == []


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_float_vectors_are_shuffled_as_floats_and_scored_as_doubles(spark, search):
    float_df = make_vectors_df(
        spark, [*make_edge_case_vectors().items(), *INVALID_VECTORS], "float"
    )
    double_df = float_df.selectExpr(
        "vec_id", "cast(embedding as array<double>) as embedding"
    )
    assert dict(filter_valid_vectors(float_df).dtypes)["embedding"] == "array<float>"
    expected = sorted(rows(search(double_df, double_df)))
    assert (
        sorted(rows(search(float_df, float_df)))
        == sorted(rows(search(double_df, float_df)))
        == expected
    )


def test_query_block_count_grows_with_dimension_and_k(spark):
    def count_blocks(dimension, k):
        df = filter_valid_vectors(
            make_vectors_df(
                spark, [(vec_id, [1.0] * dimension) for vec_id in range(40)]
            )
        )
        return BlockJoin.of(df, df, k, block_bytes=30_000).blocks

    assert (count_blocks(8, 5), count_blocks(236, 5), count_blocks(8, 100)) == (
        1,
        4,
        20,
    )


def test_scoring_high_dimensional_vectors_has_bounded_peak_memory():
    matrix = np.random.default_rng(3).integers(-20, 20, (600, 1024))
    vectors = Vectors(np.arange(600), matrix)
    pivots = farthest_first_traversal(matrix[:50], 4)
    scan = PivotScan(PivotTable.of(vectors.part(0, 256), pivots), 5)
    tile = PivotTable.of(vectors, pivots)
    tracemalloc.start()
    scan.visit(tile)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 16 << 20


def test_pivots_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(0, 100, (20, 16))[rng.integers(20, size=6000)]
        + rng.normal(0, 3, (6000, 16))
    ).astype(np.int64)
    vectors = Vectors(np.arange(6000), matrix)
    pivots = farthest_first_traversal(matrix[:400], 24)
    scan = PivotScan(PivotTable.of(vectors.part(0, 30), pivots), 5)
    for start in range(0, 6000, 2000):
        scan.visit(PivotTable.of(vectors.part(start, 2000), pivots))
    products = matrix[:30] @ matrix.T
    np.fill_diagonal(products, -(2**60))
    assert (scan.ids == np.argsort(-products, axis=1, kind="stable")[:, :5]).all()
    assert scan.scored < 0.15 * products.size


def test_quantization_error_bounds_hold_and_limit_rescoring():
    vectors = Vectors(np.arange(4000), np.random.default_rng(2).normal(size=(4000, 64)))
    queries = Int8Tile.of(vectors.part(0, 20))
    tile = Int8Tile.of(vectors)
    distances = np.linalg.norm(vectors.matrix[:20, None] - vectors.matrix, axis=2)
    assert (
        abs(queries.distances_to(tile) - distances)
        <= queries.errors[:, None] + tile.errors
    ).all()
    scan = HeapScan(queries, 10, 1.0)
    for start in range(0, 4000, 1000):
        scan.visit(Int8Tile.of(vectors.part(start, 1000)))
    assert (
        np.sort(scan.best()[1].reshape(20, 10))
        == np.sort(np.argsort(distances)[:, 1:11])
    ).all()
    assert scan.recomputed < 0.02 * distances.size


def test_components_are_exact_within_32_bits_and_rejected_beyond(spark):
    near_limit_df = make_vectors_df(spark, [(1, [2.0**23 - 1]), (2, [1 - 2.0**23])])
    assert {
        row[3] for row in rows(top_inner_products(near_limit_df, near_limit_df))
    } == {-((2**31 - 256) ** 2)}
    with pytest.raises(PythonException, match="62 bits"):
        top_inner_products(
            near_limit_df, make_vectors_df(spark, [(3, [2.0**24])])
        ).collect()


def test_rejects_inner_products_that_would_overflow():
    with pytest.raises(ValueError, match="62 bits"):
        PivotTable.of(Vectors(np.arange(1), np.array([[2**40]])), np.zeros((1, 1)))
