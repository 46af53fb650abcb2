"""Shingling and candidate blocking, such that no Jaccard link crosses a block boundary.

Nearly all pairs of real documents are at Jaccard distance 1, where pivots cannot distinguish them.
The metric join therefore starts from blocks found by prefix filtering: under any global ordering of
shingles, two sets with enough overlap share a shingle in their prefixes. With rare shingles first, a
mostly unique document falls in no block, and boilerplate does not connect unrelated documents.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewarden.llm.arrays import (
    combine_hashes,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    runs,
    segmented_sum,
)
from tablewarden.llm.exchange import (
    group_by_hash_then_document,
    find_hot_key_indices,
    stack_fields,
)
from tablewarden.llm.texts import BYTES_PER_WORD, Texts, total_bytes
from tablewarden.operators.graphs import connected_components
from tablewarden.workspace import drop_scratch_tables

# Hash bits kept beyond the bit length of the expected shingle count. A collision can only merge blocks.
SPARE_BITS = 11
# Sentinel frequency for hot shingles that were salted before the shuffle.
COMMON_FLAG = 1 << 62


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the size of each set."""
    texts = Texts(column, fold_case=True)
    hashes, counts = texts.word_windows(width)
    short_rows = np.flatnonzero((counts == 0) & (texts.words.counts > 0))
    word_counts = texts.words.counts[short_rows]
    positional_hashes = combine_hashes(
        texts.word_hashes[concat_ranges(texts.words.bounds[short_rows], word_counts)],
        concat_ranges(0, word_counts),
    )
    hashes = np.insert(
        hashes,
        counts_to_offsets(counts)[short_rows],
        segmented_sum(positional_hashes, counts_to_offsets(word_counts)),
    )
    counts[short_rows] = 1
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], segmented_sum(distinct_mask.astype(np.int64), offsets)


def build_candidate_blocks(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return a scratch table in which any two linked documents (``node``) share the same ``component``."""
    estimated_shingles = total_bytes(texts) // BYTES_PER_WORD
    dropped_bits = max(0, 64 - SPARE_BITS - estimated_shingles.bit_length())
    edges = group_by_hash_then_document(
        texts,
        estimated_shingles,
        records_of=partial(
            _build_shingle_records, width=width, dropped_bits=dropped_bits
        ),
        salted=_salt_common_shingles,
        per_hash=_count_shared_by_class,
        per_document=partial(_prefix_edges, threshold=threshold),
        widths=(4, 5),
        schema="a long, b long",
    )
    blocks = connected_components(edges)
    drop_scratch_tables(edges)
    return blocks


def _build_shingle_records(
    batch: pa.RecordBatch, width: int, dropped_bits: int
) -> np.ndarray:
    """Build (shingle hash, doc_id, set size, hot-key marker) records, with every marker set to zero."""
    hashes, set_sizes = shingle_sets(batch["text"], width)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), set_sizes)
    return stack_fields(
        hashes >> dropped_bits << dropped_bits,
        doc_ids,
        np.repeat(set_sizes, set_sizes),
        np.zeros_like(doc_ids),
    )


def _salt_common_shingles(chunk: np.ndarray) -> np.ndarray:
    """Mark and salt the chunk's hot shingles.

    One record per shingle stays unsalted to propagate the marker to records from other chunks.
    """
    shingles, doc_ids, _, markers = chunk
    hot_indices = find_hot_key_indices(shingles)
    hot_indices = hot_indices[np.argsort(shingles[hot_indices], kind="stable")]
    markers[hot_indices] = shingles[hot_indices] | 1
    salted_indices = hot_indices[~run_start_mask(shingles[hot_indices])]
    shingles[salted_indices] = (
        combine_hashes(shingles[salted_indices], doc_ids[salted_indices]).view(np.int64)
        | 1
    )
    return chunk


def _count_shared_by_class(records: np.ndarray) -> np.ndarray:
    """Count each document's shared shingles by (frequency, representative) class.

    A shingle's representative is the lowest ``doc_id`` that contains it, or its marker if it is a hot key.
    """
    group_starts, counts = runs(run_start_mask(records[0]))
    markers = np.bitwise_or.reduceat(records[3], group_starts)
    is_shared = (counts > 1) | (markers != 0)
    _, doc_ids, set_sizes, _ = records.compress(np.repeat(is_shared, counts), axis=1)
    markers = markers[is_shared]
    counts = counts[is_shared]
    frequencies = np.repeat(np.where(markers, COMMON_FLAG, counts), counts)
    representatives = np.repeat(
        np.where(
            markers,
            markers,
            np.minimum.reduceat(doc_ids, counts_to_offsets(counts)[:-1]),
        ),
        counts,
    )
    classes = stack_fields(doc_ids, set_sizes, frequencies, representatives)
    classes = classes.take(
        np.argsort(
            combine_hashes(combine_hashes(mix64(doc_ids), frequencies), representatives)
        ),
        axis=1,
    )
    group_starts, counts = runs(run_start_mask(*classes))
    return np.vstack([classes[:, group_starts], counts])


def _prefix_edges(records: np.ndarray, threshold: Fraction) -> pa.RecordBatch:
    """Build edges from each document to the classes that could contain the rarest shingle it shares with a match."""
    doc_ids, set_sizes, _, representatives, counts = records.take(
        np.lexsort(records[[3, 2, 0]]), axis=1
    )
    doc_starts, classes_per_doc = runs(run_start_mask(doc_ids))
    offsets = counts_to_offsets(counts)
    remaining_counts = (
        np.repeat(offsets[doc_starts + classes_per_doc], classes_per_doc) - offsets[:-1]
    )
    in_prefix = (
        remaining_counts * threshold.denominator >= set_sizes * threshold.numerator
    )
    edges = pa.table({"a": doc_ids[in_prefix], "b": representatives[in_prefix]})
    edges = edges.group_by(["a", "b"], use_threads=False).aggregate([])
    return pa.record_batch({name: edges[name].combine_chunks() for name in ("a", "b")})
