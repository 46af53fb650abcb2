"""Tests for the metric-space Jaccard join, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from tablewarden.llm import voronoi
from tablewarden.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tablewarden.llm.region_join import MEMBER_WEIGHT, RegionJoin
from tests.helpers import row_multiset, rows
from tests.llm import corpora


def expected_rows(texts, width=5, threshold_percent=75):
    sets = {
        doc_id: corpora.compute_shingles(text, width) for doc_id, text in texts.items()
    }
    labels = corpora.jaccard_components(sets, threshold_percent)
    return sorted((doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in texts)


def make_sliding_range_sets(seed):
    """Return similarly sized integer ranges as sets, with pairwise Jaccard distances spanning 0 to 1."""
    rng = random.Random(seed)
    starts = (rng.randrange(900) for _ in range(150))
    return [set(range(start, start + rng.randrange(20, 60))) for start in starts]


def pack_sets(sets):
    return voronoi.Sets.of(
        [np.array(sorted(elements), np.uint64).tobytes() for elements in sets]
    )


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
@pytest.mark.parametrize("seed", range(5))
def test_region_join_matches_brute_force(seed, percent):
    sets = make_sliding_range_sets(seed)
    labels = np.arange(150)
    for _, neighbours in voronoi.find_region_links(
        pack_sets(sets), labels, Fraction(percent, 100)
    ):
        voronoi.merge_components(labels, neighbours)
    assert dict(enumerate(labels)) == corpora.jaccard_components(
        dict(enumerate(sets)), percent
    )


@pytest.mark.parametrize("seed", range(5))
def test_linked_pairs_share_a_cell_with_low_replication(seed):
    sets = pack_sets(make_sliding_range_sets(seed))
    threshold = Fraction(3, 4)
    distances, linked = map(
        np.array, zip(*(sets.compare(pivot, threshold) for pivot in range(150)))
    )
    in_cell = voronoi.compute_cell_membership(
        distances[voronoi.select_separated_pivots(distances[:30, :30], threshold)],
        threshold,
    )
    assert (in_cell.T @ in_cell)[linked].all()
    assert 150 < in_cell.sum() < 300


@pytest.mark.parametrize(
    "region_shingles", [2_000_000, 1_500], ids=["in tasks", "split by Spark"]
)
def test_components_match_brute_force(spark, region_shingles):
    texts = corpora.make_near_duplicate_corpus(1)
    result_df = jaccard_components(
        corpora.documents(spark, texts), region_shingles=region_shingles
    )
    assert sorted(rows(result_df)) == expected_rows(texts)


def test_finds_all_links_between_distinct_texts(spark):
    texts = corpora.make_near_duplicate_corpus(5, families=10)
    sets = {
        doc_id: frozenset(corpora.compute_shingles(text))
        for doc_id, text in texts.items()
    }
    min_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(sets.items(), reverse=True)
        if shingles
    }
    linked_pairs = [
        (min_ids[a], min_ids[b])
        for a, b in permutations(min_ids, 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    ]
    members_df, pairs_df = jaccard_links(
        corpora.documents(spark, texts), region_shingles=5_000
    )
    assert sorted(rows(members_df)) == [
        (doc_id, min_ids.get(shingles, doc_id))
        for doc_id, shingles in sorted(sets.items())
    ]
    assert sorted(rows(pairs_df)) == sorted(
        pair for pair in linked_pairs if pair[0] < pair[1]
    )


def test_unsplittable_block_shuffles_tiles_in_batches(spark, monkeypatch):
    rng = random.Random(0)
    weights = []
    original_join = RegionJoin._joined_in_tasks
    texts = {
        doc_id: " ".join(f"w{word}" for word in rng.sample(range(300), 40))
        for doc_id in range(200)
    }
    texts |= {200 + doc_id: texts[doc_id] for doc_id in range(40)}

    def join_spy(self, members, weight):
        weights.append(weight or 0)
        return original_join(self, members, weight)

    monkeypatch.setattr(RegionJoin, "_joined_in_tasks", join_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    block_weight = len(texts) * (40 + MEMBER_WEIGHT)
    result_df = jaccard_components(
        corpora.documents(spark, texts),
        shingle_words=1,
        region_shingles=block_weight // 4,
    )
    assert sorted(rows(result_df)) == expected_rows(texts, width=1)
    assert max(weights) <= 2 * block_weight < sum(weights) / 2


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    texts = {1: "a b c", 2: "a b c d", 3: "B C D", 4: "a b x y", 5: "é", 6: "É"}
    result_df = jaccard_components(corpora.documents(spark, texts), shingle_words=1)
    assert sorted(rows(result_df)) == [
        (1, 3, 1),
        (2, 4, 1),
        (3, 3, 1),
        (4, 4, 4),
        (5, 1, 5),
        (6, 1, 6),
    ]


def test_deduplication_keeps_all_rows_with_lowest_or_null_id(spark):
    text = "the same six words once more"
    docs_df = corpora.documents(
        spark,
        [
            (2, text),
            (2, text),
            (3, text),
            (3, text),
            (None, text),
            (4, None),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df) == row_multiset(
        docs_df.where("doc_id IS DISTINCT FROM 3")
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard_components(corpora.documents(spark, {}))) == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(corpora.documents(spark, {}), threshold=0)
