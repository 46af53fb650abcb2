"""Tests for suffix automata and passage deduplication that keeps the first occurrence."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewarden.llm.substring_dedup import remove_repeated_passages
from tablewarden.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import row_multiset, records, rows
from tests.llm import corpora


@given(st.text("abc", max_size=40), st.text("abcd", max_size=40), st.integers(1, 8))
def test_matching_statistics_return_longest_suffixes_found_in_reference(
    reference, query, max_length
):
    expected = []
    for end in range(1, len(query) + 1):
        length = max(
            size
            for size in range(min(max_length, end) + 1)
            if query[end - size : end] in reference
        )
        expected.append(
            (length, 100 + reference.find(query[end - length : end]) + length)
        )
    assert (
        list(SuffixAutomaton(reference, 100).matching_statistics(query, max_length))
        == expected
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"broadcast_words": 0},
        {"min_words": 3, "shard_words": 16, "broadcast_words": 300},
    ],
    ids=["broadcast", "routed", "both, in small shards"],
)
def test_retained_words_match_sequential_scan(spark, options):
    texts = corpora.make_near_duplicate_corpus(2)
    actual = records(
        remove_repeated_passages(corpora.documents(spark, texts), **options)
    )
    expected = corpora.kept_words(texts, options.get("min_words", 20))
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    for row in actual:
        original = texts[row["doc_id"]]
        assert corpora.split_words(row["text"]) == expected[row["doc_id"]]
        assert (
            row["n_words"]
            == len(corpora.split_words(original))
            == row["n_removed"] + len(expected[row["doc_id"]])
        )
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["removed_spans"]
        )
        assert row["n_removed"] or row["text"] == original
        assert (row["start"], row["a.b"]) == (-1, 0.5)


def test_preserves_first_occurrences_whitespace_duplicate_rows_and_null_ids(spark):
    texts = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta  b\nc y\n\nz"),
        (3, "a b c"),
        (3, "a b c"),
        (None, "a b c"),
    ]
    result_df = remove_repeated_passages(
        corpora.documents(spark, [*texts, (4, "k k k k k")]), min_words=3
    )
    assert row_multiset(result_df.select("doc_id", "text")) == {
        (1, "a b c"): 2,
        (2, " x\ty\n\nz"): 1,
        (3, ""): 2,
        (4, "k "): 1,
        (None, "a b c"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(corpora.documents(spark, {}))) == []
