"""Text batches stored as contiguous byte arrays, with vectorized word splitting."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.arrays import hash_slices, hash_windows, concat_ranges

# Zero padding after the last text, so fixed-size reads stay in bounds at any offset.
PADDING_BYTES = 64
# Used only to estimate how many tasks a corpus needs.
BYTES_PER_WORD = 6


def to_utf8_bytes(column_name: str = "text") -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(F.col(column_name).cast("binary"), F.lit(b""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, dropping rows with a null id."""
    return docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    ).where(F.col("doc_id").isNotNull())


def total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


class Words(NamedTuple):
    """Byte ranges of all words in a batch. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class Texts:
    """Texts concatenated into one buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        data, self.bounds = flatten_bytes(column)
        self.data = np.concatenate([data, np.zeros(PADDING_BYTES, np.uint8)])
        self.size = len(data)
        self.lengths = np.diff(self.bounds)
        if fold_case:
            self.data += (self.data - np.uint8(ord("A")) < 26).view(
                np.uint8
            ) * np.uint8(0x20)

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def words(self) -> Words:
        """The words of each text, split on ASCII whitespace."""
        in_word = ~is_space(self.data[: self.size])
        continues_word = np.zeros(self.size + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return Words(
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.words.starts, self.words.ends)

    def word_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``width``-word n-grams, and the n-gram count per text."""
        counts = np.maximum(self.words.counts - width + 1, 0)
        return (
            hash_windows(self.word_hashes, width)[
                concat_ranges(self.words.bounds[:-1], counts)
            ],
            counts,
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given ranges of ``data`` removed.

        Ranges must be ascending and disjoint, and must not cross text boundaries.
        """
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [self.size]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = np.concatenate([[0], np.cumsum(ends - starts)])[
            np.searchsorted(starts, self.bounds)
        ]
        return to_binary_array(
            self.data[: self.size][keep_mask], self.bounds - removed_before
        )
