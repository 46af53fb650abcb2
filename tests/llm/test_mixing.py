"""Tests for target allocation, the hypergeometric splitting tree and the resulting data mix."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewarden.llm.mixing import allocate_capped_targets, plan_mix
from tablewarden.llm.queries import rotating_weights
from tablewarden.llm.splitting_tree import permute, shard_quotas
from tablewarden.sources.literals import create_literal_df
from tests.helpers import records, rows

CORPUS_SCHEMA = (
    "doc_id long, source string, text string, size string, shard string, row string"
)


def make_corpus():
    rng = random.Random(0)
    counts = {"Z": 900, "a": 300, "é": 20, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        (doc_id, source, "w " * rng.randrange(1, 40))
        for doc_id, source in enumerate(sources)
    ]
    docs += [
        (-1, "Z", None),
        (-2, "a", " \n"),
        (-3, "Z", "w\t" * 3000),
        (None, "é", "no id"),
        (-4, "😀", ""),
    ]
    return [(*doc, "clash", "clash", "clash") for doc in docs]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert allocate_capped_targets(
        [1, 10, 100, 0, 50], [3, 2, 1, 1, 0], Fraction(100), 3
    ) == [3, 30, 67, 0, 0]
    assert allocate_capped_targets([10, 10], [1, 3], Fraction(20), 3) == [5, 15]
    assert allocate_capped_targets([10, 10], [1, 3], Fraction(1000), 3) == [30, 30]
    with pytest.raises(ValueError, match="weight"):
        allocate_capped_targets([1], [-1], Fraction(1), 3)


@pytest.mark.parametrize("shards", [1, 2, 7, 64])
def test_shards_meet_quotas_exactly_and_are_balanced(shards):
    quotas = np.array([1000, 0, 37, 1])
    offsets, counts = map(
        np.array,
        zip(*(shard_quotas(quotas, shards, shard, 5) for shard in range(shards))),
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_counts_have_hypergeometric_mean_and_variance():
    samples = [
        shard_quotas(np.array([300, 700]), 4, 2, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(75, abs=0.5)
    assert np.var(samples) == pytest.approx(250 * 0.3 * 0.7 * 750 / 999, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_blocks_are_permuted(size):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, 9, np.uint64)
    ).tolist()
    assert sorted(permuted) == list(range(size)) and (
        size < 16 or permuted != sorted(permuted)
    )


def test_sources_meet_their_targets_with_whole_documents(spark):
    docs = make_corpus()
    mix = plan_mix(
        create_literal_df(spark, docs + docs[:50], CORPUS_SCHEMA),
        rotating_weights,
        block_words=64,
    )
    report = records(mix.report())
    expected_sizes = Counter((doc[0], len((doc[2] or "").split())) for doc in docs)
    assert Counter((row["doc_id"], row["size"]) for row in report) == expected_sizes
    sources = ["Z", "a", "é", "😀", None]
    sizes = [
        sum(row["size"] for row in report if row["source"] == source)
        for source in sources
    ]
    remaining = sum(sizes) - 3 * sizes[2]
    for source, size, target in zip(
        sources,
        sizes,
        [remaining / 5, remaining * 2 / 5, 3 * sizes[2], 0, remaining * 2 / 5],
    ):
        source_rows = [row for row in report if row["source"] == source]
        assert {
            (row["source_size"], round(row["target"], 6)) for row in source_rows
        } == {(size, round(target, 6))}
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )
        repeat_counts = {
            row["taken"] / row["size"] for row in source_rows if row["size"]
        }
        assert not size or repeat_counts <= {target // size, min(3, target // size + 1)}


def test_shards_are_shuffled_samples_independent_of_input_order_and_partitioning(spark):
    def plan_and_collect(docs_df):
        mix = plan_mix(
            docs_df,
            {"Z": 1, "a": 1},
            budget_share=0.8,
            block_words=32,
            shard_words=6000,
        )
        return mix, records(
            mix.arrange(docs_df).withColumn("partition", F.spark_partition_id())
        )

    docs = [doc for doc in make_corpus() if doc[0] != -3]
    mix, mixed_rows = plan_and_collect(create_literal_df(spark, docs, CORPUS_SCHEMA))
    assert (
        plan_and_collect(
            create_literal_df(spark, docs[::-1] + docs[:50], CORPUS_SCHEMA).repartition(
                5
            )
        )[1]
        == mixed_rows
    )
    word_counts = Counter()
    for mixed_row in mixed_rows:
        word_counts[mixed_row["doc_id"]] += len((mixed_row["text"] or "").split())
    assert +word_counts == {
        row["doc_id"]: row["taken"] for row in records(mix.report()) if row["taken"]
    }
    assert mix.shards == 4 and {mixed_row["shard"] for mixed_row in mixed_rows} == {
        "clash"
    }
    for shard in range(4):
        sources = [
            mixed_row["source"]
            for mixed_row in mixed_rows
            if mixed_row["partition"] == shard
        ]
        assert set(sources) == {"Z", "a"} and 0.3 < sources[:100].count("a") / 100 < 0.7


def test_empty_input_returns_no_rows(spark):
    empty_df = create_literal_df(spark, [], CORPUS_SCHEMA)
    mix = plan_mix(empty_df, rotating_weights)
    assert rows(mix.report()) == rows(mix.arrange(empty_df)) == []
