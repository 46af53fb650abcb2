"""Helpers for spans: half-open ranges to remove from a document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.arrays import counts_to_offsets

SPANS_TYPE = "array<struct<start: long, end: long>>"


def attach_spans(docs: DataFrame, spans: DataFrame, column_name: str) -> DataFrame:
    """Add ``spans`` (``doc_id``, ``start``, ``end``) to ``docs`` as an array column, null for documents with none."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias(column_name)
    )
    # Use a shuffle hash join to avoid sorting the texts.
    return docs.drop(column_name).join(
        spans_by_doc.hint("shuffle_hash"), "doc_id", "left"
    )


def restore_column_order(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Reorder ``result`` so that the columns it shares with ``docs`` come first, in their original order."""
    column_names = dict.fromkeys(
        name for name in docs.columns + result.columns if name in result.columns
    )
    return result.select(*(f"`{name.replace('`', '``')}`" for name in column_names))


def merge_spans(
    spans: pa.Array, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clip spans to each row's limit, merge overlapping or adjacent ones, and return sorted (rows, starts, ends)."""
    row_indices = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    # Offset all spans onto one axis, with a gap after every row so that spans never merge across rows.
    row_offsets = counts_to_offsets(limits + 1)[row_indices]
    starts, ends = (
        np.minimum(endpoints.to_numpy(), limits[row_indices]) + row_offsets
        for endpoints in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return (
        row_indices[is_new_span],
        (starts - row_offsets)[is_new_span],
        (max_ends - row_offsets)[np.roll(is_new_span, -1)],
    )


def to_span_arrays(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Convert the result of :func:`merge_spans` to ``num_rows`` values of type ``SPANS_TYPE``."""
    spans = pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(ends)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), spans
    )


def sum_span_lengths(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the total length of the merged spans in each of ``num_rows`` rows."""
    return np.bincount(row_indices, ends - starts, num_rows).astype(np.int64)
