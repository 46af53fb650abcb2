"""Helpers for running this package's Arrow functions on executors and sizing their tasks."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tablewarden
from tablewarden.workspace import materialize, shared_folder

Batches = Iterator[pa.RecordBatch]

# Text is processed in slices of about this size, so that the derived arrays stay in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 512
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Stream each partition's Arrow batches through ``function``."""
    ship_library(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from function(batches)
        _release_arrow_memory()

    return rows.mapInArrow(process_partition, schema)


def map_tuples(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through a stateful function, such as an automaton."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for output_rows in batched(function(iter_tuples(batches)), SLICE_ROWS):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )

    return map_batches(rows, process_partition, schema)


def arrow_column(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    kind: str,
    *arguments: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of ``arguments``, the first of which must be the text column."""
    ship_library(spark)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        _release_arrow_memory()
        row_slices = slices(columns[0], size)
        return pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    # Mark the UDF nondeterministic so that Catalyst does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply_to_slices, kind).asNondeterministic()(*arguments)


def iter_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, SLICE_ROWS).columns
                )
            )


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``size`` bytes each, without splitting any text."""
    return weighted_slices(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def weighted_slices(weights: np.ndarray, size: int) -> list[slice]:
    """Return consecutive slices whose total weight exceeds ``size`` by at most the weight of their last item."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets // size)) + 1).tolist(),
        len(weights),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def text_slices(batches: Batches, size: int = SLICE_BYTES) -> Batches:
    """Split batches into slices with about ``size`` bytes of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        if len(batch)
        for row_slice in slices(batch["text"], size)
    )


def compute_partition_count(spark: SparkSession, total: int | None, share: int) -> int:
    """Return the number of partitions needed to hold ``total`` at up to ``share`` each, and at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil((total or 0) / share))


def materialize_and_free_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and clean up its shuffle files, which are not needed once the table is stored."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was itself submitted as an archive."""
    context = spark.sparkContext
    package_root = Path(tablewarden.__file__).parent
    if context in _contexts_with_library or not package_root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_root.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_root.parent).as_posix(), module.read_bytes()
            )
    folder = shared_folder(spark).new_scratch_folder()
    archive_path = folder / f"tablewarden-{folder.name}.zip"
    archive_path.write_bytes(buffer.getvalue())
    context.addPyFile(archive_path.uri)
    _contexts_with_library.add(context)


def _release_arrow_memory() -> None:
    """Release unused memory from Arrow's pool, which would otherwise be unavailable to NumPy in a reused worker."""
    pa.default_memory_pool().release_unused()
