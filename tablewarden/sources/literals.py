"""Helpers for creating DataFrames from in-memory values."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.schema import Table, TableSpec


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows.

    Using Arrow produces a relation of known size that can be read without a Python worker.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, spec: TableSpec) -> Table:
    """Return an empty table with the declared schema."""
    return Table(spec, create_literal_df(spark, [], spec.ddl))


def generate_series(
    spark: SparkSession, start: int, end: int, column_name: str = "id"
) -> DataFrame:
    """Generate the integers from ``start`` to ``end`` (inclusive) in parallel."""
    return spark.range(start, end + 1).toDF(column_name)
