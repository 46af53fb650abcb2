"""Tests for tokenization with a word cache and for sum-of-squares bin packing."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewarden.llm import tokens
from tablewarden.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    piece_checksums,
)
from tablewarden.llm.queries import default_tokenizer
from tablewarden.llm.tokens import Encoder
from tests.helpers import get_executed_plan, records, rows
from tests.llm import corpora

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u3000a1.,éяيकि語😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_whole_text_encoding(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(path))

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join)
            | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_ids_match()


def test_cache_eviction_keeps_frequent_words_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    encoder = Encoder(Path(default_tokenizer()).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    cache_misses = Counter()
    original_ids_of = encoder._ids_of
    monkeypatch.setattr(
        encoder,
        "_ids_of",
        lambda word: cache_misses.update([word]) or original_ids_of(word),
    )
    for batch in [*range(20), 0]:
        text = "".join(f" the rare{batch}x{i}" for i in range(40))
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert (cache_misses[b" the"], cache_misses[b" rare0x0"]) == (1, 2)


def test_each_placement_minimises_the_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(16, top_up=False)

    def compute_placement_cost(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for _ in range(2000):
        size = rng.randrange(1, 16)
        candidates = [
            level for level in range(17 - size) if level == 0 or packer.counts[level]
        ]
        assert packer.best_level(size) == min(
            reversed(candidates), key=lambda level: compute_placement_cost(level, size)
        )
        list(packer.add(Piece(0, 0, size, size, b"")))


def test_packing_without_top_up_has_high_utilisation_and_bounded_open_windows():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(128, top_up=False)
    sizes = [rng.randrange(1, 100) for _ in range(5000)]
    windows = [
        window for size in sizes for window in packer.add(Piece(0, 0, size, size, b""))
    ] + list(packer.finish())
    assert sum(sizes) > 0.985 * 128 * len(windows)
    for _ in range(5000):
        list(packer.add(Piece(0, 0, 100, 100, b"")))
        assert packer.counts.sum() < 8 * 128


@pytest.mark.parametrize("top_up", [True, False])
def test_sequences_contain_every_token_exactly_once(spark, top_up):
    texts = corpora.make_near_duplicate_corpus(4)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    packed_df = pack_documents(
        corpora.documents(spark, texts), default_tokenizer(), top_up=top_up
    )
    sequences = records(packed_df.coalesce(1))
    rebuilt = {doc_id: {} for doc_id in texts}
    for sequence in sequences:
        tokens = np.frombuffer(sequence["tokens"], "<u4").tolist()
        offset = 0
        for piece in sequence["pieces"]:
            assert (piece["offset"], piece["doc_tokens"]) == (
                offset,
                len(ids[piece["doc_id"]]),
            )
            rebuilt[piece["doc_id"]][piece["start"]] = tokens[
                offset : offset + piece["length"]
            ]
            offset += piece["length"]
        assert offset == len(tokens) == sequence["n_tokens"] <= 1024
        assert sequence["padding"] == (0 if offset.bit_count() == 1 else 1024 - offset)
    assert {
        doc_id: sum((parts[start] for start in sorted(parts)), [])
        for doc_id, parts in rebuilt.items()
    } == ids
    assert sum(sequence["n_tokens"] for sequence in sequences) == sum(
        map(len, ids.values())
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert not top_up or sum(sequence["n_tokens"] < 1024 for sequence in sequences) <= 3
    for doc_id, start, length, checksum, *_ in rows(piece_checksums(packed_df)):
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )


def test_packs_duplicate_and_null_rows_without_a_shuffle(spark):
    docs_df = spark.sql(
        "VALUES (1, 'a'), (1, 'a'), (NULL, 'a'), (2, NULL) AS docs(doc_id, text)"
    )
    pieces_df = piece_checksums(pack_documents(docs_df, default_tokenizer()))
    assert Counter(rows(pieces_df.select("doc_id", "length"))) == {
        (1, 2): 2,
        (None, 2): 1,
        (2, 1): 1,
    }
    assert "Exchange" not in get_executed_plan(pieces_df)
    assert rows(pack_documents(docs_df.limit(0), default_tokenizer())) == []
