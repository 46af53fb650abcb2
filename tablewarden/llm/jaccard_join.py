"""Exact near-duplicate detection as a metric-space join under the Jaccard distance of word shingles."""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.arrays import counts_to_offsets
from tablewarden.llm.region_join import RegionJoin
from tablewarden.llm.runtime import (
    Batches,
    map_batches,
    materialize_and_free_shuffle,
    text_slices,
)
from tablewarden.llm.shingles import build_candidate_blocks, shingle_sets
from tablewarden.llm.spans import restore_column_order
from tablewarden.llm.texts import to_binary_array, select_texts_with_id
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.graphs import connected_components
from tablewarden.workspace import drop_scratch_tables

REGION_SHINGLES = 2_000_000


class JaccardLinks(NamedTuple):
    """The similarity graph, with edges between documents that have identical shingle sets left implicit.

    ``members`` maps each ``doc_id`` to its ``representative``, the lowest id with the same non-empty set.
    ``pairs`` lists each edge between representatives once, as ``doc_id`` and the higher ``other_id``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """Find connected components of documents (``doc_id``, ``text``) with Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the document's component.
    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.

    Each candidate block from :mod:`~tablewarden.llm.shingles` is an initial region. Pivots partition a
    region into Voronoi cells, documents near a boundary are replicated across it, and the cells are joined
    recursively: by Spark while they hold more than ``region_shingles`` shingles, then within a single task.
    Pairs already known to be connected are skipped, so a large cluster of duplicates takes linear time.

    A text shorter than ``shingle_words`` forms one shingle. A null or blank text has no shingles and is
    a singleton component. Long texts are not truncated. Rows with a null ``doc_id`` are dropped, and rows
    that share a ``doc_id`` count as one document and each get its result. Other columns are ignored.
    Empty input yields empty output.
    """
    min_similarity = _as_fraction(threshold)
    shingled_docs = _build_blocked_shingle_sets(docs, shingle_words, min_similarity)
    region_join = RegionJoin(min_similarity, region_shingles, transitive=True)
    labels, edges = region_join.links(shingled_docs.where(_is_candidate()))
    if edges is not None:
        node_components = connected_components(edges.toDF("a", "b"))
        region_join.scratch.append(node_components)
        component_labels = node_components.groupBy("component").agg(
            F.min("node").alias("label")
        )
        labels = labels.union(
            lookup_join(node_components, component_labels, ["component"]).select(
                "node", "label"
            )
        )
    labelled_docs = shingled_docs.select("doc_id", "n_shingles").join(
        labels, "doc_id", "left"
    )
    components = materialize_and_free_shuffle(
        labelled_docs.select(
            "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")
        )
    )
    drop_scratch_tables(shingled_docs, *region_join.scratch)
    return components


def jaccard_links(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    region_shingles: int = REGION_SHINGLES,
) -> JaccardLinks:
    """Return the similarity graph behind :func:`jaccard_components`, using the same join and input handling.

    A cluster of n distinct near-duplicates has up to n * (n - 1) / 2 edges, so prefer components if they suffice.
    """
    min_similarity = _as_fraction(threshold)
    shingled_docs = _build_blocked_shingle_sets(docs, shingle_words, min_similarity)
    region_join = RegionJoin(min_similarity, region_shingles, transitive=False)
    digest = F.when(_is_candidate(), F.sha2("shingles", 256)).otherwise(
        F.col("doc_id").cast("string")
    )
    digests = shingled_docs.select("doc_id", digest.alias("digest"))
    representative_ids = digests.groupBy("digest").agg(
        F.min("doc_id").alias("representative")
    )
    members = materialize_and_free_shuffle(
        lookup_join(digests, representative_ids, ["digest"]).drop("digest")
    )

    representatives = shingled_docs.join(
        members.where(F.col("doc_id") == F.col("representative")), "doc_id", "left_semi"
    )
    edges, extra_edges = region_join.links(representatives.where(_is_candidate()))
    endpoint_cols = F.least("doc_id", "label").alias("doc_id"), F.greatest(
        "doc_id", "label"
    ).alias("other_id")
    pairs = materialize_and_free_shuffle(
        (edges if extra_edges is None else edges.union(extra_edges))
        .select(*endpoint_cols)
        .distinct()
    )
    drop_scratch_tables(shingled_docs, *region_join.scratch)
    return JaccardLinks(members, pairs)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest ``doc_id`` in each component from :func:`jaccard_components`.

    All columns are preserved, as are rows with a null id.
    """
    duplicate_ids = (
        jaccard_components(docs, **options)
        .where(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
    )
    return restore_column_order(
        docs.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"), docs
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    return Fraction(threshold).limit_denominator(10**6)


def _build_blocked_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    texts = select_texts_with_id(docs)
    blocks = build_candidate_blocks(texts, shingle_words, threshold)
    doc_regions = blocks.select(
        F.col("node").alias("doc_id"), F.col("component").alias("region")
    )
    texts_with_region = texts.join(doc_regions.hint("shuffle_hash"), "doc_id", "left")
    schema = "doc_id long, region long, n_shingles long, shingles binary"
    shingled_docs = materialize_and_free_shuffle(
        map_batches(
            texts_with_region, partial(_shingle_batches, width=shingle_words), schema
        )
    )
    drop_scratch_tables(blocks)
    return shingled_docs


def _is_candidate() -> Column:
    return F.col("region").isNotNull() & (F.col("n_shingles") > 0)


def _shingle_batches(batches: Batches, width: int) -> Batches:
    """Yield each document's shingle count, plus its shingle set if it is in a candidate block."""
    for batch in text_slices(batches):
        hashes, sizes = shingle_sets(batch["text"], width)
        in_block = batch["region"].is_valid().to_numpy(zero_copy_only=False)
        encoded_sets = to_binary_array(
            hashes[np.repeat(in_block, sizes)], 8 * counts_to_offsets(sizes * in_block)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "region": batch["region"],
                "n_shingles": sizes,
                "shingles": encoded_sets,
            }
        )
