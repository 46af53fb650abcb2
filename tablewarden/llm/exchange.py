"""Group per-word records of a corpus without the overhead of one Spark row per record.

Records are the columns of an int64 matrix whose first row is a hash. They are shuffled as compressed
blocks, one per hash range (bucket), and each bucket is passed to a callback as a single matrix.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.arrays import (
    mix64,
    counts_to_offsets,
    run_start_mask,
    runs,
    segmented_sum,
)
from tablewarden.llm.runtime import (
    Batches,
    map_batches,
    materialize_and_free_shuffle,
    compute_partition_count,
    text_slices,
)
from tablewarden.operators.combine import union_all
from tablewarden.workspace import drop_scratch_tables

SHUFFLE_BLOCK_SCHEMA = "bucket long, lane long, size long, records binary"
CHUNK_RECORDS = 1 << 19
BUCKET_RECORDS = 1 << 19
BUCKETS_PER_TASK = 6
# A hash that occurs more than this many times in one chunk must be salted on the map side.
HOT_KEY_THRESHOLD = 8
# Every pass rescans the texts, so the number of passes must not grow with the corpus.
MAX_PASSES = 4
# Documents are partitioned by a hash this many bits longer than the bucket id, which keeps buckets balanced.
BALANCING_BITS = 4

_SHUFFLE_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "lane": pa.int64(),
        "size": pa.int64(),
        "records": pa.binary(),
    }
)


@dataclass(frozen=True)
class Exchange:
    """A shuffle that partitions records with ``width`` fields into ``buckets`` hash ranges.

    A chunk is split into at most ``fan_out`` blocks. Higher bucket counts use additional shuffle
    stages, so blocks stay large regardless of corpus size.
    """

    width: int
    buckets: int
    fan_out: int = 1024

    @classmethod
    def sized_for(cls, spark: SparkSession, width: int, num_records: int) -> "Exchange":
        return cls(width, compute_partition_count(spark, num_records, BUCKET_RECORDS))

    @property
    def sweeps(self) -> int:
        """The number of passes to split the records over, since each extra shuffle keeps another copy on disk."""
        return min(MAX_PASSES, math.ceil(self.buckets / self.fan_out))

    def send(
        self,
        texts: DataFrame,
        records_of: Callable[[pa.RecordBatch], np.ndarray],
        salted: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Extract records from ``texts``, salt each chunk with ``salted`` and pack it into shuffle blocks."""

        def pack_partition(batches: Batches) -> Batches:
            return (
                self.pack(salted(chunk))
                for chunk in _coalesce_chunks(map(records_of, text_slices(batches)))
            )

        # Sort so that a retried task builds the same chunks and salts the same records.
        return map_batches(
            texts.sortWithinPartitions("doc_id"), pack_partition, SHUFFLE_BLOCK_SCHEMA
        )

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack one chunk of records into rows of ``SHUFFLE_BLOCK_SCHEMA``."""
        return self._pack(records, self._strides[0])

    def pack_by_id(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records prefixed with a truncated hash of their leading id. A full hash would dominate their size."""
        dropped_bits = 64 - BALANCING_BITS - self.buckets.bit_length()
        return self.pack(
            stack_fields(mix64(records[0]) >> dropped_bits << dropped_bits, *records)
        )

    def deliver(
        self,
        blocks: DataFrame,
        reduce_fn: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``blocks`` and call ``reduce_fn`` with all records of each bucket, sorted by hash."""
        for stride in self._strides[1:]:
            blocks = self._shuffle(
                blocks, partial(self._pack, stride=stride), SHUFFLE_BLOCK_SCHEMA
            )
        return self._shuffle(blocks, reduce_fn, schema)

    @property
    def _strides(self) -> list[int]:
        """The number of buckets per block in each shuffle stage. All stages have about the same fan-out."""
        num_stages = 1
        while self.fan_out**num_stages < self.buckets:
            num_stages += 1
        stage_fan_out = next(
            n for n in range(1, self.fan_out + 1) if n**num_stages >= self.buckets
        )
        return [
            stage_fan_out**remaining_stages
            for remaining_stages in reversed(range(num_stages))
        ]

    def _shuffle(
        self,
        blocks: DataFrame,
        reduce_fn: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def reduce_group(group: pa.Table) -> pa.Table:
            sizes = group["size"].to_pylist()
            payloads = group["records"].to_pylist()
            records = np.concatenate(list(map(self._decode, payloads, sizes)), axis=1)
            records = records.take(np.argsort(records[0]), axis=1)
            return pa.Table.from_batches([reduce_fn(records)])

        num_partitions = compute_partition_count(
            blocks.sparkSession, self.buckets, BUCKETS_PER_TASK
        )
        return (
            blocks.repartition(num_partitions, "bucket", "lane")
            .groupBy("bucket", "lane")
            .applyInArrow(reduce_group, schema)
        )

    def _pack(self, records: np.ndarray, stride: int) -> pa.RecordBatch:
        records = records.take(np.argsort(records[0].view(np.uint64)), axis=1)
        buckets = ((records[0].view(np.uint64) >> 32) * self.buckets >> 32) // stride
        starts, sizes = runs(run_start_mask(buckets))
        # Blocks that span several buckets are spread over that many lanes, so every group is one bucket in size.
        # The sum is independent of record order, so a retried task picks the same lanes.
        lanes = (
            mix64(segmented_sum(records.sum(axis=0), counts_to_offsets(sizes))) % stride
        )
        payloads = [
            self._encode(records[:, start : start + size])
            for start, size in zip(starts, sizes)
        ]
        return pa.record_batch(
            [buckets[starts], lanes, sizes, payloads],
            schema=_SHUFFLE_BLOCK_ARROW_SCHEMA,
        )

    def _encode(self, records: np.ndarray) -> bytes:
        """Compress records. Delta-encoding hashes and splitting into byte planes improves the ratio severalfold."""
        records = records.copy()
        records[0, 1:] = np.diff(records[0])
        planes = records.view(np.uint8).reshape(self.width, -1, 8).transpose(0, 2, 1)
        return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)

    def _decode(self, payload: bytes, size: int) -> np.ndarray:
        planes = np.frombuffer(
            pa.decompress(payload, self.width * 8 * size, "zstd"), np.uint8
        )
        fields = np.stack(
            list(planes.reshape(self.width, 8, size).transpose(1, 0, 2)), axis=2
        )
        records = fields.view(np.int64).reshape(self.width, size)
        np.cumsum(records[0], out=records[0])
        return records


def group_by_hash_then_document(
    texts: DataFrame,
    estimated_records: int,
    *,
    records_of: Callable[[pa.RecordBatch], np.ndarray],
    salted: Callable[[np.ndarray], np.ndarray],
    per_hash: Callable[[np.ndarray], np.ndarray],
    per_document: Callable[[np.ndarray], pa.RecordBatch],
    widths: tuple[int, int],
    schema: str,
) -> DataFrame:
    """Group about ``estimated_records`` records of ``texts`` by hash, then the ``per_hash`` output by document.

    ``per_hash`` returns records that start with a document id, and ``widths`` gives the field counts of
    its input and output records. Returns a scratch table of the rows produced by ``per_document``.

    The records are larger than the source texts, so a large corpus is grouped in multiple passes. Each
    pass covers a subset of the hashes or documents, and its shuffle files are freed before the next starts.
    """
    spark = texts.sparkSession
    doc_exchange = Exchange.sized_for(spark, widths[1] + 1, estimated_records)
    num_passes = doc_exchange.sweeps
    hash_exchange = Exchange.sized_for(
        spark, widths[0], estimated_records // num_passes
    )

    def run_hash_pass(pass_index: int) -> DataFrame:
        blocks = hash_exchange.send(
            texts,
            lambda batch: _select_pass_records(
                records_of(batch), pass_index, num_passes
            ),
            salted,
        )
        return materialize_and_free_shuffle(
            hash_exchange.deliver(
                blocks,
                lambda records: doc_exchange.pack_by_id(per_hash(records)),
                SHUFFLE_BLOCK_SCHEMA,
            )
        )

    hash_results = list(map(run_hash_pass, range(num_passes)))

    def run_document_pass(pass_index: int) -> DataFrame:
        blocks = union_all(hash_results).where(
            F.col("bucket") % num_passes == pass_index
        )
        return materialize_and_free_shuffle(
            doc_exchange.deliver(
                blocks, lambda records: per_document(records[1:]), schema
            )
        )

    doc_results = list(map(run_document_pass, range(num_passes)))
    drop_scratch_tables(*hash_results)
    if num_passes == 1:
        return doc_results[0]
    combined = materialize_and_free_shuffle(union_all(doc_results))
    drop_scratch_tables(*doc_results)
    return combined


def stack_fields(*fields: np.ndarray) -> np.ndarray:
    """Stack arrays of 64-bit fields into a record matrix."""
    return np.stack([field.view(np.int64) for field in fields])


def find_hot_key_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that occur more than ``HOT_KEY_THRESHOLD`` times."""
    sorted_hashes = np.sort(hashes)
    hot_keys = np.unique(
        sorted_hashes[HOT_KEY_THRESHOLD:][
            sorted_hashes[HOT_KEY_THRESHOLD:] == sorted_hashes[:-HOT_KEY_THRESHOLD]
        ]
    )
    return np.flatnonzero(
        pc.is_in(pa.array(hashes), pa.array(hot_keys)).to_numpy(zero_copy_only=False)
    )


def filter_duplicate_hashes(records: np.ndarray) -> np.ndarray:
    """Keep the records whose hash occurs more than once. The input must be sorted by hash."""
    is_run_start = run_start_mask(records[0])
    return records.compress(~(is_run_start & np.append(is_run_start[1:], True)), axis=1)


def _select_pass_records(
    records: np.ndarray, pass_index: int, num_passes: int
) -> np.ndarray:
    """Select the records for one pass. Selection rehashes the keys so that each pass fills all buckets."""
    return (
        records
        if num_passes == 1
        else records.compress(
            (mix64(records[0]) >> 32) * num_passes >> 32 == pass_index, axis=1
        )
    )


def _coalesce_chunks(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce small record matrices into chunks large enough to pack efficiently."""
    buffer, count = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        count += matrix.shape[1]
        if count >= CHUNK_RECORDS:
            chunk = np.concatenate(buffer, axis=1)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield np.concatenate(buffer, axis=1)
