"""Shared storage for intermediate results and default job outputs."""

import tempfile
import uuid
from dataclasses import replace
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tablewarden.errors import MissingDataError
from tablewarden.schema import Table
from tablewarden.sources.buckets import bucket_count
from tablewarden.sources.files import Location, ScratchFolder
from tablewarden.sources.store import TableStore

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return Location(spark, configured_path)
    if sc.master.partition("[")[0] != "local":
        raise MissingDataError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewarden-"))
    return Location(spark, sc.getCheckpointDir())


def resolve_output_folder(
    spark: SparkSession, path: str | None, label: str
) -> Location:
    """Return ``path`` if given, otherwise a unique location under the shared folder prefixed with ``label``."""
    if path:
        return Location(spark, path)
    return shared_folder(spark) / "tablewarden" / f"{label}-{uuid.uuid4().hex}"


def get_output_store(spark: SparkSession, path: str | None, label: str) -> TableStore:
    """Return the table store at the location given by :func:`resolve_output_folder`."""
    return TableStore(resolve_output_folder(spark, path, label))


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    The result survives executor loss, has no lineage, and has accurate size statistics for join
    planning. The table is deleted by :func:`drop_scratch_tables` or when the application ends.
    """
    spark = rows.sparkSession
    folder = shared_folder(spark).new_scratch_folder()
    path = (folder / "rows").path
    rows.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    if partition_by:
        materialized_df = materialized_df.select(*rows.columns)
    _scratch_folders[materialized_df] = folder
    return materialized_df


def materialize_bucketed(table: Table) -> Table:
    """Like :func:`materialize`, but deduplicate and bucket the table so later joins on its key avoid a shuffle."""
    folder = shared_folder(table.rows.sparkSession).new_scratch_folder()
    store = TableStore(folder)
    table = replace(table, buckets=bucket_count(table.rows))
    materialized_table = store.open(
        store.stage(table.with_rows(table.aligned(table.rows)).distinct())
    )
    _scratch_folders[materialized_table.rows] = folder
    return materialized_table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        _scratch_folders.pop(table).remove()
