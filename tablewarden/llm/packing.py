"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Based on Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing" (2006).
"""

from collections import deque
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.arrays import counts_to_offsets
from tablewarden.llm.runtime import Batches, map_batches, text_slices
from tablewarden.llm.texts import to_utf8_bytes
from tablewarden.llm.tokens import TOKEN, worker_encoder

ENCODING_BATCH_BYTES = 2 << 20
# To bound memory, the packer flushes all open windows once it averages this many per fill level.
OPEN_WINDOWS_PER_LEVEL = 8

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, tokens binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    window: int = 1024,
    end_id: int = 0,
    top_up: bool = True
) -> DataFrame:
    """Tokenize the documents (``doc_id``, ``text``), append ``end_id`` to each, and pack them into sequences.

    Returns one row per sequence with ``sequence_id``, ``n_tokens`` (at most ``window``), ``tokens``
    (little-endian 32-bit ids), the ordered ``pieces``, and ``padding`` (the number of tokens needed to
    reach ``window``, or 0 if the length is a power of two). Every token belongs to exactly one piece.

    A document is split only into full windows and one remainder, which is bin-packed online. Each
    partition is packed independently in row order, which avoids a shuffle and preserves any upstream
    mixing. ``top_up`` fills the few windows still open at the end by splitting up the least full ones.

    Null text is treated as empty and still gets an ``end_id``; long texts are not truncated. Every row is
    packed, including those with null or duplicate ids. Ties between fill levels go to the fullest.
    Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    eos_bytes = np.array(end_id, TOKEN).tobytes()

    def pack_partition(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_broadcast.value)
        packer = SumOfSquaresPacker(window, top_up)
        next_id = 0
        for batch in text_slices(batches, ENCODING_BATCH_BYTES):
            next_id = max(next_id, batch["partition"][0].as_py() << 32)
            token_ids, offsets = encoder.encode(batch["text"])
            completed = []
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                length = stop - start + 1
                completed += packer.add(
                    Piece(
                        doc_id,
                        0,
                        length,
                        length,
                        token_ids[start:stop].tobytes() + eos_bytes,
                    )
                )
            yield _to_record_batch(completed, next_id)
            next_id += len(completed)
        yield _to_record_batch(list(packer.finish()), next_id)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        to_utf8_bytes().alias("text"),
        F.spark_partition_id().alias("partition"),
    )
    sequences = map_batches(texts, pack_partition, _SEQUENCE_SCHEMA)
    padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    return sequences.withColumn("padding", padding)


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_documents` output into one row per piece, with the CRC-32 of its packed token ids."""
    pieces = sequences.select("sequence_id", "tokens", F.inline("pieces"))
    byte_offset, byte_length = (
        F.col(name).cast("int") * TOKEN.itemsize for name in ("offset", "length")
    )
    checksum = F.crc32(F.substring("tokens", byte_offset + 1, byte_length)).alias(
        "ids_crc32"
    )
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * TOKEN.itemsize : stop * TOKEN.itemsize]
        return Piece(
            self.doc_id, self.start + start, stop - start, self.doc_tokens, ids
        )


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared counts of open windows per fill level.

    Balancing these counts keeps a gap available for every piece size, so windows tend to fill exactly.
    """

    def __init__(self, window: int, top_up: bool):
        self.window, self.top_up = window, top_up
        self.counts = np.zeros(window + 1, np.int32)
        self._levels: list[deque[list[Piece]]] = [deque() for _ in range(window)]
        self._open = 0

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Pack a document and yield any completed windows."""
        aligned_length = document.length - document.length % self.window
        yield from (
            [document.part(start, start + self.window)]
            for start in range(0, aligned_length, self.window)
        )
        if aligned_length == document.length:
            return
        remainder = document.part(aligned_length, document.length)
        level = self.best_level(remainder.length)
        pieces = [*self._take(level), remainder] if level else [remainder]
        if level + remainder.length == self.window:
            yield pieces
            return
        self._levels[level + remainder.length].append(pieces)
        self.counts[level + remainder.length] += 1
        self._open += 1
        if self._open >= OPEN_WINDOWS_PER_LEVEL * self.window:
            yield from self.finish()

    def best_level(self, size: int) -> int:
        """Return the best fill level for a piece of ``size`` tokens, or 0 to open a new window.

        Empty and full windows are excluded from the sum of squares.
        """
        from_counts = self.counts[: self.window - size + 1]
        to_counts = self.counts[size:]
        cost_delta = np.where(
            from_counts > 0, 2 * (to_counts - from_counts) + 2, 1 << 30
        )
        cost_delta[0] = 2 * to_counts[0] + 1
        cost_delta[-1] -= 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def finish(self) -> Iterator[list[Piece]]:
        """Flush all open windows, yielding the fullest first."""
        levels = np.repeat(np.arange(self.window + 1), self.counts)[::-1]
        windows = deque(self._take(level) for level in levels.tolist())
        while windows:
            pieces = windows.popleft()
            gap = self.window - sum(piece.length for piece in pieces)
            while self.top_up and gap and windows:
                moved = windows[-1].pop()
                if moved.length > gap:
                    windows[-1].append(moved.part(gap, moved.length))
                    moved = moved.part(0, gap)
                elif not windows[-1]:
                    windows.pop()
                pieces.append(moved)
                gap -= moved.length
            yield pieces

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self._open -= 1
        return self._levels[level].popleft()


def _to_record_batch(windows: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    pieces = [piece for window in windows for piece in window]
    fields = {
        name: [getattr(piece, name) for piece in pieces]
        for name in ("doc_id", "start", "length", "doc_tokens")
    }
    fields["offset"] = [
        pos
        for window in windows
        for pos in accumulate((p.length for p in window[:-1]), initial=0)
    ]
    structs = pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in fields.values()], list(fields)
    )
    tokens = [b"".join(piece.ids for piece in window) for window in windows]
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(windows)),
            "n_tokens": np.array(
                [len(ids) // TOKEN.itemsize for ids in tokens], np.int64
            ),
            "tokens": pa.array(tokens, pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                counts_to_offsets(list(map(len, windows))).astype(np.int32), structs
            ),
        }
    )
