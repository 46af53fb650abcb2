"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.combine import lookup_join
from tablewarden.workspace import materialize, drop_scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, identified by a representative node.

    The graph is contracted iteratively: each node merges into the minimum of itself and its neighbours
    in a pseudo-random order, following Bögeholz, Brand and Todor, "In-database connected component
    analysis" (2020). Even a long chain shrinks by a constant factor, so the number of iterations is
    logarithmic. Adjacency lists are never collected, so a high-degree node costs no more than its edges.
    The result is a scratch table, which the caller may drop.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_min_neighbours(edges)))
        edges, previous_edges = materialize(_contract_edges(edges, mappings[-1])), edges
        drop_scratch_tables(previous_edges)

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup_join(
            mapping,
            labels.withColumnRenamed("component", "final"),
            {"component": "node"},
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    labels = materialize(labels)
    drop_scratch_tables(edges, *mappings)
    return labels


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    ranked = (
        F.struct(F.xxhash64(end).alias("rank"), F.col(end).alias("node"))
        for end in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("first")
    )
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        edges = (
            lookup_join(edges, mapping, {end: "node"}, "inner")
            .drop(end)
            .withColumnRenamed("component", end)
        )
    cross_edges = edges.where(F.col("a") != F.col("b"))
    return cross_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
