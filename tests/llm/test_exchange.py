"""Tests for the block-based shuffle of per-word records."""

import numpy as np
import pyarrow as pa
import pytest

from tablewarden.llm import runtime
from tablewarden.llm.arrays import mix64
from tablewarden.llm.exchange import (
    HOT_KEY_THRESHOLD,
    SHUFFLE_BLOCK_SCHEMA,
    Exchange,
    find_hot_key_indices,
    stack_fields,
)
from tablewarden.llm.jaccard_join import jaccard_components
from tablewarden.llm.runtime import map_batches
from tablewarden.llm.substring_dedup import remove_repeated_passages
from tests.helpers import get_executed_plan, rows
from tests.llm import corpora


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["one shuffle", "three shuffles"])
def test_records_are_delivered_exactly_once_and_colocated_by_hash(spark, fan_out):
    exchange = Exchange(width=2, buckets=20, fan_out=fan_out)

    def pack_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield exchange.pack(stack_fields(mix64(values % 1000), values))

    def collect_bucket_values(records):
        return pa.record_batch({"values": [records[1]]})

    blocks_df = map_batches(
        spark.range(-5000, 5000, numPartitions=3), pack_batches, SHUFFLE_BLOCK_SCHEMA
    )
    buckets = [
        values
        for (values,) in rows(
            exchange.deliver(blocks_df, collect_bucket_values, "values array<long>")
        )
    ]
    assert len(buckets) == 20
    assert sorted(value for values in buckets for value in values) == list(
        range(-5000, 5000)
    )
    assert sum(len({value % 1000 for value in values}) for values in buckets) == 1000


def test_only_hashes_above_hot_key_threshold_are_salted():
    hashes = np.array([5] * HOT_KEY_THRESHOLD + [7] * (HOT_KEY_THRESHOLD + 1) + [9])
    assert list(hashes[find_hot_key_indices(hashes)]) == [7] * (HOT_KEY_THRESHOLD + 1)


@pytest.fixture
def shuffles_on_disk(monkeypatch):
    """Force a multi-pass shuffle on a small corpus and record how many block shuffles each job holds at once."""
    record_counts = []
    shuffle_counts = []
    original_materialize = runtime.materialize

    def fake_sized_for(spark, width, records):
        record_counts.append(records)
        return Exchange(width, round(9 * records / record_counts[0]), fan_out=3)

    def materialize_spy(df):
        shuffle_counts.append(get_executed_plan(df).count("FlatMapGroupsInArrow"))
        return original_materialize(df)

    monkeypatch.setattr(Exchange, "sized_for", fake_sized_for)
    monkeypatch.setattr(runtime, "materialize", materialize_spy)
    return shuffle_counts


def test_large_corpus_shingles_are_counted_in_multiple_passes(spark, shuffles_on_disk):
    texts = corpora.make_near_duplicate_corpus(1)
    result_df = jaccard_components(corpora.documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    shingle_sets = {
        doc_id: corpora.compute_shingles(text) for doc_id, text in texts.items()
    }
    assert dict(rows(result_df)) == corpora.jaccard_components(shingle_sets, 75)
    assert list(filter(None, shuffles_on_disk)) == [1, 1, 1, 2, 2, 2]


def test_large_corpus_ngrams_are_matched_in_multiple_passes(spark, shuffles_on_disk):
    texts = corpora.make_near_duplicate_corpus(2)
    result_df = remove_repeated_passages(corpora.documents(spark, texts)).select(
        "doc_id", "text"
    )
    assert {
        doc_id: corpora.split_words(text) for doc_id, text in rows(result_df)
    } == corpora.kept_words(texts, 20)
    assert list(filter(None, shuffles_on_disk)) == [1, 1, 1, 2, 2, 2]
