"""Exact substring deduplication with sparse suffix arrays.

Each window of the minimum match length has an anchor (a minimizer): a short substring determined
only by the window's content. Consecutive windows that share an anchor form a segment. Identical
windows have identical anchors, so segments are bucketed by anchor and each bucket's suffixes are
sorted independently. Hashes are used only for partitioning; every match is found by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewarden.llm.arrays import (
    GOLDEN_RATIO_64,
    doubling_steps,
    hash_slices,
    sliding_uint64_view,
    concat_ranges,
    run_start_mask,
    runs,
)
from tablewarden.llm.deep_shallow import sort_suffixes
from tablewarden.llm.runtime import (
    Batches,
    arrow_column,
    map_batches,
    materialize_and_free_shuffle,
    compute_partition_count,
    text_slices,
    weighted_slices,
)
from tablewarden.llm.spans import (
    SPANS_TYPE,
    attach_spans,
    sum_span_lengths,
    restore_column_order,
    merge_spans,
    to_span_arrays,
)
from tablewarden.llm.texts import (
    PADDING_BYTES,
    Texts,
    select_texts_with_id,
    to_utf8_bytes,
)
from tablewarden.operators.combine import lookup_join, union_all
from tablewarden.workspace import drop_scratch_tables

BUCKET_SEGMENTS = 25_000
BUCKETS_PER_TASK = 4
SORT_BATCH_SIZE = 100_000
SEGMENT_CACHE_SIZE = 100_000
ANCHOR_SLICE_BYTES = 1 << 16
# Anchor lengths as fractions of the window. Windows whose anchor is too frequent are retried with the next length.
ANCHOR_LENGTH_RATIOS = (0.16, 0.6, 0.9, 1.0)

# A segment covers bytes ``start:start + size`` of the text chunk at document offset ``origin``.
_SEGMENT_SCHEMA = (
    "doc_id long, origin long, start long, size long, lead long, anchor long"
)
_SEGMENT_TEXT_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "end", "lead", "anchor"], pa.int64())
    | {"text": pa.binary(), "is_common": pa.bool_()}
)
# A duplicate range if ``text`` is null, otherwise a chunk deferred to the next pass.
_MATCH_SCHEMA = "doc_id long, start long, end long, text binary"
_CLEANED_SCHEMA = (
    f"kept binary, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}"
)


def remove_repeated_bytes(
    docs: DataFrame, *, min_bytes: int = 200, anchor_limit: int = 50_000
) -> DataFrame:
    """Remove every substring of ``text`` that is at least ``min_bytes`` long and occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches never
    span document boundaries. Returns ``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``removed_spans``
    (the maximal removed ranges). ``kept`` is binary because a removal may split a UTF-8 character.

    No task sorts more than ``anchor_limit`` segments per anchor. Segments of more frequent anchors are
    repartitioned by longer anchors, up to the full window, so the limit never affects the result.

    Null text is treated as empty and long texts are not truncated. Rows with a null ``doc_id`` are excluded
    from matching and left intact, and rows that share a ``doc_id`` count as one document. Existing columns
    with an output name are overwritten and all others are preserved. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    chunks = select_texts_with_id(docs).withColumn("origin", F.lit(0).cast("long"))
    pass_results = []
    for anchor_bytes in sorted(
        {max(1, round(ratio * min_bytes)) for ratio in ANCHOR_LENGTH_RATIOS}
    ):
        pass_results.append(
            _run_search_pass(chunks, min_bytes, anchor_bytes, anchor_limit)
        )
        chunks = (
            pass_results[-1]
            .where(F.col("text").isNotNull())
            .select("doc_id", "text", F.col("start").alias("origin"))
        )
        if chunks.isEmpty():
            break

    spans = union_all(pass_results).where(F.col("text").isNull())
    cleaned = arrow_column(
        docs.sparkSession,
        _remove_byte_spans,
        _CLEANED_SCHEMA,
        to_utf8_bytes(),
        F.col("removed_spans"),
    )
    result = attach_spans(docs, spans, "removed_spans").withColumn(
        "removed_spans", cleaned
    )
    fields = {
        name: F.col("removed_spans")[name]
        for name in ("kept", "n_bytes", "n_removed", "removed_spans")
    }
    return restore_column_order(result.withColumns(fields), docs)


def _run_search_pass(
    chunks: DataFrame, window: int, anchor_bytes: int, anchor_limit: int
) -> DataFrame:
    """Find duplicates using one anchor length. Only segments with a repeated anchor are shuffled with their bytes."""
    spark = chunks.sparkSession
    segments = materialize_and_free_shuffle(
        map_batches(
            chunks,
            partial(_iter_segment_batches, window=window, anchor_bytes=anchor_bytes),
            _SEGMENT_SCHEMA,
        )
    )
    repeated_anchors = materialize_and_free_shuffle(
        segments.groupBy("anchor").count().where(F.col("count") > 1)
    )
    is_common = (F.col("count") > anchor_limit) & F.lit(anchor_bytes < window)
    segment_struct = F.struct(
        "start", "size", "lead", "anchor", is_common.alias("is_common")
    )
    candidates = lookup_join(
        segments, repeated_anchors.hint("shuffle_hash"), ["anchor"], "inner"
    ).groupBy("doc_id", "origin")
    candidates = materialize_and_free_shuffle(
        candidates.agg(F.sort_array(F.collect_list(segment_struct)).alias("cuts"))
    )
    num_buckets = compute_partition_count(
        spark, repeated_anchors.agg(F.sum("count")).first()[0], BUCKET_SEGMENTS
    )
    drop_scratch_tables(segments, repeated_anchors)

    # Sort for determinism, so a retried task picks the same representative among identical segments.
    candidate_chunks = chunks.join(
        candidates, ["doc_id", "origin"]
    ).sortWithinPartitions("doc_id", "origin")
    segment_texts = map_batches(
        candidate_chunks,
        _extract_segment_bytes,
        from_arrow_schema(_SEGMENT_TEXT_ARROW_SCHEMA),
    )
    is_passthrough = F.col("text").isNull() | F.col("is_common")
    bucket_key = F.when(is_passthrough, F.xxhash64("doc_id", "start")).otherwise(
        F.col("anchor")
    )
    segment_texts = segment_texts.withColumn(
        "bucket", F.pmod(bucket_key, F.lit(num_buckets))
    )
    segment_texts = segment_texts.repartition(
        compute_partition_count(spark, num_buckets, BUCKETS_PER_TASK), "bucket"
    )
    results = materialize_and_free_shuffle(
        segment_texts.groupBy("bucket").applyInArrow(
            lambda bucket: _search_bucket(bucket, window), _MATCH_SCHEMA
        )
    )
    drop_scratch_tables(candidates)
    return results


def _iter_segment_batches(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    for batch in batches:
        segment_batches = [
            _segment_by_anchor(batch_slice, window, anchor_bytes)
            for batch_slice in text_slices([batch], ANCHOR_SLICE_BYTES)
        ]
        yield from [pa.concat_batches(segment_batches)] if segment_batches else []


def _segment_by_anchor(
    batch: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Group consecutive windows that share an anchor into segments.

    A window's anchor starts at the position whose next few bytes have the minimum hash. ``lead`` is
    the anchor's offset within the segment.
    """
    texts = Texts(batch["text"])
    minimizers = ~sliding_uint64_view(texts.data)[: texts.size] << 8 * max(
        0, 8 - anchor_bytes
    )
    minimizers *= GOLDEN_RATIO_64
    positions = minimizers.view(np.uint32)[::2]
    positions[:] = np.arange(texts.size, dtype=np.uint32)
    for step in doubling_steps(window - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    is_segment_start = run_start_mask(minimizers)
    is_segment_start[texts.bounds[texts.bounds < len(is_segment_start)]] = True
    starts, window_counts = runs(is_segment_start)
    rows = np.searchsorted(texts.bounds, starts, "right") - 1
    sizes = np.minimum(window_counts - 1 + window, texts.bounds[rows + 1] - starts)
    starts, rows, sizes = (column[sizes >= window] for column in (starts, rows, sizes))
    anchor_starts = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "origin": batch["origin"].to_numpy()[rows],
            "start": starts - texts.bounds[rows],
            "size": sizes,
            "lead": anchor_starts - starts,
            "anchor": hash_slices(
                texts.data, anchor_starts, anchor_starts + anchor_bytes
            ).view(np.int64),
        }
    )


def _extract_segment_bytes(batches: Batches) -> Batches:
    """Yield candidate segments with their bytes, deduplicating on the map side.

    For identical segments, a task emits the bytes once and reports every occurrence as a duplicate.
    """
    seen: dict[bytes, tuple[int, int]] = {}
    for batch in text_slices(batches):
        if len(seen) > SEGMENT_CACHE_SIZE:
            seen.clear()
        chunks = list(
            zip(*(batch[name].to_pylist() for name in ("doc_id", "origin", "text")))
        )
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["cuts"]).to_numpy()
        )
        segment_columns = (
            np.asarray(field).tolist()
            for field in (rows, *batch["cuts"].flatten().flatten())
        )
        output_rows = set()
        for row, start, size, lead, anchor, is_common in zip(*segment_columns):
            doc_id, origin, text = chunks[row]
            content = text[start : start + size]
            doc_offset = origin + start
            first_occurrence = seen.setdefault(content, (doc_id, doc_offset))
            if first_occurrence == (doc_id, doc_offset):
                output_rows.add(
                    (
                        doc_id,
                        doc_offset,
                        doc_offset + size,
                        lead,
                        anchor,
                        content,
                        is_common,
                    )
                )
            else:
                output_rows.add(
                    (doc_id, doc_offset, doc_offset + size, lead, anchor, None, False)
                )
                output_rows.add(
                    (
                        *first_occurrence,
                        first_occurrence[1] + size,
                        lead,
                        anchor,
                        None,
                        False,
                    )
                )
        yield pa.record_batch(
            [list(column) for column in zip(*output_rows)],
            schema=_SEGMENT_TEXT_ARROW_SCHEMA,
        )


def _search_bucket(bucket: pa.Table, window: int) -> pa.Table:
    is_passthrough = pc.or_(bucket["text"].is_null(), bucket["is_common"])
    results = [bucket.select(["doc_id", "start", "end", "text"]).filter(is_passthrough)]
    segments = bucket.filter(pc.invert(is_passthrough))
    anchors, doc_ids, starts = (
        segments[name].to_numpy() for name in ("anchor", "doc_id", "start")
    )
    order = np.lexsort([starts, doc_ids, anchors])
    order = order[run_start_mask(doc_ids[order], starts[order])]
    if len(order):
        texts = Texts(segments["text"].take(order).combine_chunks())
        anchor_offsets = np.minimum(segments["lead"].to_numpy()[order], texts.lengths)
        match_starts, match_ends = _find_repeated_ranges(
            texts, anchor_offsets, anchors[order], window
        )
        has_match = match_starts < match_ends
        doc_offsets = starts[order][has_match]
        columns = [
            doc_ids[order][has_match],
            doc_offsets + match_starts[has_match],
            doc_offsets + match_ends[has_match],
            pa.nulls(len(doc_offsets)),
        ]
        results.append(pa.table(columns, schema=results[0].schema))
    return pa.concat_tables(results)


def _find_repeated_ranges(
    texts: Texts, anchor_offsets: np.ndarray, anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's matched range, which is contiguous because every match contains the anchor."""
    match_starts = texts.lengths.copy()
    match_ends = np.zeros(len(texts), np.int64)
    for segments, lookbacks, buckets in _left_maximal_suffixes(
        texts, anchor_offsets, anchors
    ):
        starts = anchor_offsets[segments] - lookbacks
        lengths = texts.lengths[segments] - starts
        segments, starts, lengths, buckets = (
            column[lengths >= window] for column in (segments, starts, lengths, buckets)
        )
        order, lcp = sort_suffixes(
            texts.data, texts.bounds[segments] + starts, lengths, buckets
        )
        match_lengths = _longest_matches(lcp)
        hits = order[match_lengths >= window]
        match_lengths = match_lengths[match_lengths >= window]
        np.minimum.at(match_starts, segments[hits], starts[hits])
        np.maximum.at(match_ends, segments[hits], starts[hits] + match_lengths)
    return match_starts, match_ends


def _left_maximal_suffixes(
    texts: Texts, anchor_offsets: np.ndarray, anchors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the suffixes at which a match can start, as (segment, bytes before its anchor, bucket).

    A match starts where two segments first differ when read backwards from their anchor. Sorting the
    reversed prefixes before the anchors gives all such distances, so most suffixes never need to be sorted.
    """
    reversed_data = np.concatenate(
        [texts.data[: texts.size][::-1], np.zeros(PADDING_BYTES, np.uint8)]
    )
    order, lcp = sort_suffixes(
        reversed_data,
        texts.size - texts.bounds[:-1] - anchor_offsets,
        anchor_offsets,
        anchors,
    )
    # Build a composite sort key: each anchor gets its own key range, ordered by descending distance.
    stride = anchor_offsets.max() + 2
    base_keys = np.cumsum(run_start_mask(anchors)) * stride - 2
    match_keys = base_keys - _longest_matches(lcp)
    key_order = np.argsort(match_keys)
    order = order[key_order]
    match_keys = match_keys[key_order]
    branch_keys = np.unique((base_keys - lcp)[lcp >= 0])
    range_starts = np.searchsorted(match_keys, branch_keys - branch_keys % stride)
    counts = np.searchsorted(match_keys, branch_keys, "right") - range_starts
    for batch_slice in weighted_slices(counts, SORT_BATCH_SIZE):
        buckets = np.repeat(branch_keys[batch_slice], counts[batch_slice])
        yield order[
            concat_ranges(range_starts[batch_slice], counts[batch_slice])
        ], stride - 2 - buckets % stride, buckets


def _longest_matches(lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's longest match length from the longest common prefix (LCP) array.

    In a suffix array, the longest match is always with one of the two adjacent entries.
    """
    return np.maximum(lcp, np.roll(lcp, -1))


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Texts(column)
    merged = rows, starts, ends = merge_spans(spans, texts.lengths)
    cleaned = texts.without(texts.bounds[rows] + starts, texts.bounds[rows] + ends)
    fields = [
        cleaned,
        pa.array(texts.lengths),
        pa.array(sum_span_lengths(*merged, len(texts))),
        to_span_arrays(*merged, len(texts)),
    ]
    return pa.StructArray.from_arrays(
        fields, ["kept", "n_bytes", "n_removed", "removed_spans"]
    )
