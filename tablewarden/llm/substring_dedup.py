"""Substring deduplication: remove passages seen earlier in the corpus, using suffix automaton matching statistics."""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.arrays import combine_hashes, concat_ranges, run_start_mask, runs
from tablewarden.llm.exchange import (
    group_by_hash_then_document,
    find_hot_key_indices,
    filter_duplicate_hashes,
    stack_fields,
)
from tablewarden.llm.runtime import (
    arrow_column,
    map_tuples,
    materialize_and_free_shuffle,
    compute_partition_count,
)
from tablewarden.llm.spans import (
    SPANS_TYPE,
    attach_spans,
    sum_span_lengths,
    restore_column_order,
    merge_spans,
    to_span_arrays,
)
from tablewarden.llm.suffix_automaton import SuffixAutomaton
from tablewarden.llm.texts import (
    BYTES_PER_WORD,
    Texts,
    select_texts_with_id,
    total_bytes,
    to_utf8_bytes,
)
from tablewarden.sources.literals import create_literal_df
from tablewarden.workspace import drop_scratch_tables

TASK_WORDS = 1_000_000

# A shard, keyed by (``source``, ``part``), is the span in one part of a source document that later text may repeat.
Shard = tuple[int, int]
_CANDIDATE_SCHEMA = "doc_id long, start long, end long, source long, part long, source_start long, source_end long"
_PASSAGE_SCHEMA = "source long, part long, is_lead boolean, doc_id long, start long, end long, words binary"
_CLEANED_SCHEMA = (
    f"text binary, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 20,
    shard_words: int = 50_000,
    broadcast_words: int = 100_000,
) -> DataFrame:
    """Remove from ``text`` every word in an n-gram of ``min_words`` words that also starts earlier in the corpus.

    Earlier means in a lower ``doc_id``, or at a lower position in the same text, so first occurrences are kept.
    Returns ``docs`` with the new ``text``, ``n_words``, ``n_removed`` and ``removed_spans``, the maximal
    removed spans as word positions. Words are split on ASCII whitespace; the remaining text keeps its spacing.

    The corpus is matched against itself, in shards of up to ``shard_words``. Matching every document
    against every shard would be quadratic, so 64-bit hashes of all n-grams first identify the one shard
    to check for each candidate span. Suffix automata then verify the match on the actual words.
    Automata for the hottest shards, up to ``broadcast_words`` in total, are broadcast, so boilerplate is
    matched map-side. Every other automaton is built in the task that its candidates are shuffled to.

    Null text stays null and has no words; long texts are not truncated. Rows with a null ``doc_id`` pass
    through unchanged, and rows that share a ``doc_id`` count as one document. Existing columns named like
    the output columns are overwritten, and all others are preserved. Empty input produces empty output.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive")
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    candidates = _find_candidate_spans(texts, min_words, shard_words)
    shards = materialize_and_free_shuffle(
        candidates.groupBy("source", "part").agg(
            F.sum(F.col("end") - F.col("start")).alias("demand"),
            F.min("source_start").alias("start"),
            F.max("source_end").alias("end"),
        )
    )
    automata = spark.sparkContext.broadcast(
        _build_hot_shard_automata(texts, shards, min_words, broadcast_words)
    )
    spans = materialize_and_free_shuffle(
        _find_matching_spans(texts, candidates, shards, automata, min_words)
    )
    automata.destroy()
    drop_scratch_tables(candidates, shards)

    cleaned = arrow_column(
        spark,
        _remove_word_spans,
        _CLEANED_SCHEMA,
        to_utf8_bytes(),
        F.col("removed_spans"),
    )
    result = attach_spans(docs, spans, "removed_spans").withColumn(
        "removed_spans", cleaned
    )
    fields = {
        name: F.col("removed_spans")[name]
        for name in ("n_words", "n_removed", "removed_spans")
    }
    text = F.when(
        F.col("text").isNotNull(), F.col("removed_spans")["text"].cast("string")
    )
    return restore_column_order(result.withColumns({"text": text, **fields}), docs)


def _find_candidate_spans(
    texts: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Return a scratch table of candidate spans, each with the shard in which its n-gram hashes occur earlier."""
    return group_by_hash_then_document(
        texts,
        total_bytes(texts) // BYTES_PER_WORD,
        records_of=partial(_build_ngram_records, min_words=min_words),
        salted=_salt_hot_ngrams,
        per_hash=_link_to_first_occurrence,
        per_document=partial(
            _merge_candidate_spans, min_words=min_words, shard_words=shard_words
        ),
        widths=(3, 4),
        schema=_CANDIDATE_SCHEMA,
    )


def _build_ngram_records(batch: pa.RecordBatch, min_words: int) -> np.ndarray:
    """Build a (hash, doc_id, position) record for each n-gram."""
    hashes, counts = Texts(batch["text"]).word_windows(min_words)
    return stack_fields(
        hashes, np.repeat(batch["doc_id"].to_numpy(), counts), concat_ranges(0, counts)
    )


def _salt_hot_ngrams(chunk: np.ndarray) -> np.ndarray:
    """Salt each of the chunk's hot n-grams into its own group.

    An unsalted copy of its first occurrence is added so that it still matches records from other chunks.
    """
    hot_indices = find_hot_key_indices(chunk[0])
    hot_indices = hot_indices[np.lexsort(chunk[::-1, hot_indices])]
    group_starts, group_sizes = runs(run_start_mask(chunk[0, hot_indices]))
    first_occurrences = chunk.take(hot_indices[group_starts], axis=1)
    chunk[0, hot_indices] = np.repeat(
        combine_hashes(first_occurrences[0], first_occurrences[1]).view(np.int64),
        group_sizes,
    )
    return np.concatenate([chunk, first_occurrences], axis=1)


def _link_to_first_occurrence(records: np.ndarray) -> np.ndarray:
    """Link each repeated n-gram to the first with its hash, as (doc_id, position, source doc_id, source position)."""
    records = filter_duplicate_hashes(records)
    hashes, doc_ids, positions = records.take(np.lexsort(records[::-1]), axis=1)
    first_indices = np.repeat(*runs(run_start_mask(hashes)))
    is_duplicate = (doc_ids != doc_ids[first_indices]) | (
        positions != positions[first_indices]
    )
    return stack_fields(
        doc_ids, positions, doc_ids[first_indices], positions[first_indices]
    ).compress(is_duplicate, axis=1)


def _merge_candidate_spans(
    records: np.ndarray, min_words: int, shard_words: int
) -> pa.RecordBatch:
    """Merge a document's overlapping or adjacent n-grams that reference the same shard."""
    records = stack_fields(records[3] // shard_words, *records)
    parts, doc_ids, positions, source_ids, source_positions = records.take(
        np.lexsort(records[[2, 0, 3, 1]]), axis=1
    )
    is_new_span = run_start_mask(doc_ids, source_ids, parts)
    is_new_span[1:] |= np.diff(positions) > min_words
    group_starts, group_sizes = runs(is_new_span)
    return pa.record_batch(
        {
            "doc_id": doc_ids[group_starts],
            "start": positions[group_starts],
            "end": positions[group_starts + group_sizes - 1] + min_words,
            "source": source_ids[group_starts],
            "part": parts[group_starts],
            "source_start": np.minimum.reduceat(source_positions, group_starts),
            "source_end": np.maximum.reduceat(source_positions, group_starts)
            + min_words,
        }
    )


def _build_hot_shard_automata(
    texts: DataFrame, shards: DataFrame, min_words: int, word_budget: int
) -> dict[Shard, SuffixAutomaton]:
    """Build automata for the shards with the most candidate words per shard word, up to ``word_budget`` in total."""
    shard_size = F.col("end") - F.col("start")
    ranked_shards = shards.where(shard_size <= word_budget).orderBy(
        F.desc(F.col("demand") / shard_size), "source", "part"
    )
    ranked_shards = ranked_shards.select("source", "part", "start", "end").take(
        word_budget // min_words
    )
    running_totals = accumulate(shard.end - shard.start for shard in ranked_shards)
    hot_shards = [
        tuple(shard)
        for shard, total in zip(ranked_shards, running_totals)
        if total <= word_budget
    ]
    hot_shards_df = create_literal_df(
        texts.sparkSession, hot_shards, "source long, part long, start long, end long"
    )
    spans_by_doc = F.broadcast(_group_spans_by_document(_as_references(hot_shards_df)))
    passages = map_tuples(
        texts.join(spans_by_doc, "doc_id"),
        partial(_cut, automata={}, min_words=min_words),
        _PASSAGE_SCHEMA,
    )
    return {
        (row.source, row.part): SuffixAutomaton(bytes(row.words).split(), row.start)
        for row in passages.collect()
    }


def _find_matching_spans(
    texts: DataFrame,
    candidates: DataFrame,
    shards: DataFrame,
    automata: Broadcast,
    min_words: int,
) -> DataFrame:
    spans = candidates.withColumn("is_lead", F.lit(True)).unionByName(
        _as_references(shards), allowMissingColumns=True
    )
    texts_with_spans = texts.join(
        _group_spans_by_document(spans).hint("shuffle_hash"), "doc_id"
    )
    passages = map_tuples(
        texts_with_spans,
        lambda rows: _cut(rows, automata.value, min_words),
        _PASSAGE_SCHEMA,
    )
    total_words = shards.agg(
        F.sum(F.col("demand") + F.col("end") - F.col("start"))
    ).first()[0]
    passages = passages.repartition(
        compute_partition_count(texts.sparkSession, total_words, TASK_WORDS),
        "source",
        "part",
    )
    passages = passages.sortWithinPartitions("source", "part", "is_lead")
    return map_tuples(
        passages,
        partial(_match_shard_candidates, min_words=min_words),
        "doc_id long, start long, end long",
    )


def _as_references(shards: DataFrame) -> DataFrame:
    return shards.withColumns({"doc_id": F.col("source"), "is_lead": F.lit(False)})


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("source", "part", "is_lead", "start", "end"))
    )


def _cut(
    rows: Iterator[tuple], automata: Mapping[Shard, SuffixAutomaton], min_words: int
) -> Iterator[tuple]:
    """Extract the passages to shuffle to their shards.

    Candidates whose shard is in ``automata`` are matched locally, and their matches are emitted with null ``words``.
    """
    for doc_id, text, spans in rows:
        words = text.split()
        for source, part, is_candidate, start, end in map(dict.values, spans):
            if (source, part) not in automata:
                yield source, part, is_candidate, doc_id, start, end, b" ".join(
                    words[start:end]
                )
            elif is_candidate:
                for span in _find_repeated_spans(
                    automata[source, part],
                    words[start:end],
                    start,
                    min_words,
                    source == doc_id,
                ):
                    yield doc_id, -1, True, doc_id, *span, None


def _match_shard_candidates(rows: Iterator[tuple], min_words: int) -> Iterator[tuple]:
    """Match candidates against their shard's automaton. Each shard's reference row must precede its candidates."""
    automaton = SuffixAutomaton(())
    for source, _, is_candidate, doc_id, start, end, words in rows:
        if words is None:
            yield doc_id, start, end
        elif is_candidate:
            for span in _find_repeated_spans(
                automaton, words.split(), start, min_words, source == doc_id
            ):
                yield doc_id, *span
        else:
            automaton = SuffixAutomaton(words.split(), start)


def _find_repeated_spans(
    automaton: SuffixAutomaton,
    words: list[bytes],
    offset: int,
    min_words: int,
    same_document: bool,
) -> list[list[int]]:
    """Return the maximal spans covered by matches of ``min_words`` words that start earlier in the reference."""
    spans: list[list[int]] = []
    for end, (match_length, first_end) in enumerate(
        automaton.matching_statistics(words, min_words), offset + 1
    ):
        if match_length == min_words and (first_end < end or not same_document):
            if spans and spans[-1][1] >= end - min_words:
                spans[-1][1] = end
            else:
                spans.append([end - min_words, end])
    return spans


def _remove_word_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span along with its trailing whitespace."""
    texts = Texts(column)
    words = texts.words
    merged = row_indices, starts, ends = merge_spans(spans, words.counts)
    byte_offsets = np.append(words.starts, texts.size)
    text_ends = texts.bounds[row_indices + 1]
    cleaned_texts = texts.without(
        *(
            np.minimum(byte_offsets[words.bounds[row_indices] + endpoints], text_ends)
            for endpoints in (starts, ends)
        )
    )
    fields = [
        cleaned_texts,
        pa.array(words.counts),
        pa.array(sum_span_lengths(*merged, len(texts))),
        to_span_arrays(*merged, len(texts)),
    ]
    return pa.StructArray.from_arrays(
        fields, ["text", "n_words", "n_removed", "removed_spans"]
    )
