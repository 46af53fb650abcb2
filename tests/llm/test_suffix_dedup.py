"""Tests for deep-shallow suffix sorting and byte-level substring deduplication."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewarden.llm.deep_shallow import sort_suffixes
from tablewarden.llm.suffix_dedup import remove_repeated_bytes
from tablewarden.llm.texts import PADDING_BYTES
from tests.helpers import row_multiset, records, rows
from tests.llm import corpora

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"\xff", b"a", b"ab" * 9, b"a" * 70]), max_size=12
).map(b"".join)


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.sampled_from([0, 14, 1000]), st.integers(1, 3))
def test_sort_suffixes_returns_sorted_order_and_lcp_array(
    text, shallow_depth, bucket_count
):
    starts = np.arange(len(text) + 1).repeat(2)
    buckets = np.arange(len(starts)) * bucket_count // len(starts)
    data = np.frombuffer(text + bytes(PADDING_BYTES), np.uint8)
    order, lcp = sort_suffixes(data, starts, len(text) - starts, buckets, shallow_depth)
    actual = [(buckets[i], text[starts[i] :]) for i in order]
    assert actual == sorted(
        (bucket, text[start:]) for bucket, start in zip(buckets, starts)
    )
    adjacent_pairs = zip(actual, actual[1:])
    assert list(lcp) == [
        -1,
        *(
            len(commonprefix([a[1], b[1]])) if a[0] == b[0] else -1
            for a, b in adjacent_pairs
        ),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"min_bytes": 30, "anchor_limit": 5}],
    ids=["one pass", "common anchors dealt anew"],
)
def test_removed_spans_match_brute_force(spark, options):
    texts = corpora.make_near_duplicate_corpus(3)
    actual = records(remove_repeated_bytes(corpora.documents(spark, texts), **options))
    expected = corpora.find_repeated_byte_spans(texts, options.get("min_bytes", 200))
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    for row in actual:
        data, spans = (texts[row["doc_id"]] or "").encode(), expected[row["doc_id"]]
        assert [(span["start"], span["end"]) for span in row["removed_spans"]] == spans
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        assert row["kept"] == b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        assert (row["n_bytes"], row["n_removed"]) == (
            len(data),
            len(data) - len(row["kept"]),
        )
        assert (row["text"], row["start"]) == (texts[row["doc_id"]], -1)


def test_matches_respect_document_boundaries_and_ignore_duplicate_rows(spark):
    texts = [
        (1, "..ab"),
        (2, "cd--"),
        (3, "abcd"),
        (3, "abcd"),
        (None, "abcd"),
        (4, "1wxyz2"),
        (5, "wxyz"),
        (6, "wxy"),
    ]
    result_df = remove_repeated_bytes(corpora.documents(spark, texts), min_bytes=4)
    assert row_multiset(result_df.select("doc_id", "kept")) == {
        (1, b"..ab"): 1,
        (2, b"cd--"): 1,
        (3, b"abcd"): 2,
        (None, b"abcd"): 1,
        (4, b"12"): 1,
        (5, b""): 1,
        (6, b"wxy"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_bytes(corpora.documents(spark, {}))) == []
