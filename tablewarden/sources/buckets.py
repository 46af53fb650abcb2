"""Parquet directories bucketed by key, so that joins on that key avoid a shuffle.

Spark only supports bucketing through its catalog, so a directory is registered as an external table just
long enough to write or open it. Dropping an external table does not delete its files.
"""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tablewarden.schema import TableSpec
from tablewarden.sources.files import Location
from tablewarden.sources.literals import empty_table

BUCKET_ROWS = 250_000
COMPRESSION = "zstd"

_BUCKET_FILE = re.compile(r"part-.+_\d{5,}\.c\d+\..*parquet")


def bucket_count(df: DataFrame) -> int:
    """Return the number of buckets needed for a task to sort one bucket in memory."""
    max_buckets = int(
        df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    # Use at least two buckets because Spark does not treat a single partition as hash-partitioned.
    return min(max_buckets, max(2, math.ceil(df.count() / BUCKET_ROWS)))


def write_buckets(
    df: DataFrame, folder: Location, spec: TableSpec, buckets: int
) -> None:
    """Write the columns of ``spec`` to a new directory. Input partitioned by key produces one file per bucket."""
    with _temporary_bucketed_table(folder, spec, buckets) as table_name:
        df.write.insertInto(table_name)
    if not folder.children():
        # Empty buckets produce no files. Write an empty file to distinguish an empty table from missing data.
        empty_table(folder.spark, spec).rows.write.parquet(
            folder.path, mode="append", compression=COMPRESSION
        )


def read_buckets(folder: Location, spec: TableSpec, buckets: int) -> DataFrame:
    """Read the output of :func:`write_buckets`, falling back to plain Parquet if the files have been rewritten."""
    file_names = [child.name for child in folder.children()]
    if not file_names or not all(map(_BUCKET_FILE.fullmatch, file_names)):
        return folder.spark.read.schema(spec.ddl).parquet(folder.path)
    with _temporary_bucketed_table(folder, spec, buckets) as table_name:
        return folder.spark.table(table_name)


@contextmanager
def _temporary_bucketed_table(
    folder: Location, spec: TableSpec, buckets: int
) -> Iterator[str]:
    table_name = f"spark_catalog.default.tablewarden_{uuid.uuid4().hex}"
    escaped_uri = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    folder.spark.sql(
        f"CREATE TABLE {table_name} ({spec.ddl}) USING parquet OPTIONS (compression '{COMPRESSION}') "
        f"CLUSTERED BY ({spec.column(spec.key).quoted}) INTO {buckets:d} BUCKETS LOCATION '{escaped_uri}'"
    )
    try:
        yield table_name
    finally:
        folder.spark.sql(f"DROP TABLE {table_name}")
