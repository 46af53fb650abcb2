"""Base class for checkpointed streaming jobs, with file source and backfill helpers."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewarden.schema import Table, TableSpec
from tablewarden.sources.files import Location
from tablewarden.sources.store import COMPRESSION

BATCH_BYTES = 4 << 30
# Approximate minimum number of runs per backfill. Each run resumes from the checkpoint.
BACKFILL_RUNS = 3


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under ``root``.

    Spark replays an interrupted micro-batch after a restart, so every :meth:`absorb`
    implementation must be idempotent.
    """

    def __init__(self, root: Location):
        self.root = root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""
        return stream_df

    def parcel(self) -> Column:
        """Return each row's partition number for a :func:`backfill`. Most jobs accept rows in any order."""
        return F.pmod(F.xxhash64("_metadata.row_index"), F.lit(BACKFILL_RUNS))

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, it stops after processing all available data."""
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.absorb)
            .option("checkpointLocation", (self.root / "checkpoint").path)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def read_inbox(
    inbox: Location, spec: TableSpec, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files under ``inbox`` recursively, in micro-batches of at most ``batch_bytes``."""
    # By default Spark skips files that are a week older than the newest one it has seen.
    reader = inbox.spark.readStream.schema(spec.ddl).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.parquet(inbox.path, recursiveFileLookup=True)


def backfill(job: StreamJob, table: Table, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Run a Parquet-backed table through a streaming job and return the job's result.

    Rows are staged as partitions, which are moved to the job's inbox in order, one batch at a time. After
    each batch is moved, the query resumes from its checkpoint and processes all available data.
    """
    inbox = job.root / "inbox"
    with job.root.new_draft_folder() as staging_dir:
        partitioned_df = table.rows.select(
            *table.spec.column_names, job.parcel().alias("parcel")
        )
        partitioned_df.write.parquet(
            staging_dir.path, partitionBy="parcel", compression=COMPRESSION
        )
        for batch in _group_files_into_batches(staging_dir, batch_bytes):
            for partition in batch:
                partition.move_to(inbox / uuid.uuid4().hex)
            job.start(read_inbox(inbox, table.spec, batch_bytes)).awaitTermination()
    return job.result()


def _group_files_into_batches(
    staging_dir: Location, batch_bytes: int
) -> Iterator[list[Location]]:
    """Yield consecutive partitions, grouping them only if they fit in one micro-batch so that order is preserved."""
    partitions = sorted(
        staging_dir.children(),
        key=lambda partition: int(partition.name.partition("=")[2]),
    )
    sizes = [partition.size() for partition in partitions]
    max_bytes = min(batch_bytes, sum(sizes) // (BACKFILL_RUNS - 1))
    batch = []
    current_bytes = 0
    for partition, size in zip(partitions, sizes):
        if batch and current_bytes + size >= max_bytes:
            yield batch
            batch, current_bytes = [], 0
        batch.append(partition)
        current_bytes += size
    if batch:
        yield batch
