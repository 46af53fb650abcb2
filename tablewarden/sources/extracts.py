"""Readers for raw extracts, which contain one ``<table>.parquet`` file or directory per table."""

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tablewarden.concurrency import map_concurrently
from tablewarden.errors import MissingDataError
from tablewarden.schema import Database, Table, TableSpec
from tablewarden.schema.change_log import CHANGE_LOG
from tablewarden.sources.files import Location

# These feeds use at-least-once delivery, so their extracts may contain exact duplicate rows.
FEEDS_WITH_DUPLICATES = frozenset(
    {"appointments", "prescriptions", "login_attempts", "change_log"}
)


def read_table(spark: SparkSession, extract_dir: str, spec: TableSpec) -> Table:
    """Read one table with its declared schema, applying no transformations."""
    df = spark.read.schema(spec.ddl).parquet(
        (Location(spark, extract_dir) / f"{spec.name}.parquet").path
    )
    return Table(spec, df, has_copies=spec.name in FEEDS_WITH_DUPLICATES)


def read_database(
    spark: SparkSession, extract_dir: str, specs: Iterable[TableSpec]
) -> Database:
    """Read the given tables from one extract."""
    return Database(read_table(spark, extract_dir, spec) for spec in specs)


def read_log(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the raw change log, including duplicate and unusable entries."""
    return read_table(spark, extract_dir, CHANGE_LOG).rows


def require_readable(
    spark: SparkSession, extract_dir: str, specs: Iterable[TableSpec]
) -> None:
    """Fail fast if any table is unreadable, rather than partway through a long job."""

    def check_readable(spec: TableSpec) -> None:
        try:
            read_table(spark, extract_dir, spec).rows.count()
        except (PySparkException, Py4JJavaError) as error:
            raise MissingDataError(
                f"cannot read table {spec.name!r} in {extract_dir}"
            ) from error

    map_concurrently(spark, check_readable, specs)
