"""Diff two snapshots of a table using exact, null-safe equality."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.hashing import row_hash
from tablewarden.functions.images import row_image, to_image
from tablewarden.operators.combine import union_all
from tablewarden.schema import Database, Table
from tablewarden.schema.change_log import DELETE, INSERT, UPDATE


def diff_tables(old: Table, new: Table) -> DataFrame:
    """Return the changes from ``old`` to ``new`` after deduplicating both, with one row per changed key.

    Columns: ``table_name``, ``row_id``, ``operation``, ``changed_columns`` (updates only), and the
    row images ``old_data`` and ``new_data``.
    """

    def pack_rows(table: Table, alias: str) -> DataFrame:
        row_struct = F.struct(*old.spec.column_names).alias(alias)
        return table.distinct().rows.select(
            F.col(table.key).alias("row_id"), row_struct
        )

    before, after = F.col("before"), F.col("after")
    changed_columns = (
        F.expr(
            f"if(before.{column.quoted} <=> after.{column.quoted}, NULL, '{column.name}')"
        )
        for column in old.spec.columns
    )
    joined = pack_rows(old, "before").join(pack_rows(new, "after"), "row_id", "full")
    return joined.where(~before.eqNullSafe(after)).select(
        F.lit(old.name).alias("table_name"),
        "row_id",
        F.when(before.isNull(), INSERT)
        .when(after.isNull(), DELETE)
        .otherwise(UPDATE)
        .alias("operation"),
        F.when(
            before.isNotNull() & after.isNotNull(), F.concat_ws(",", *changed_columns)
        ).alias("changed_columns"),
        to_image(before).alias("old_data"),
        to_image(after).alias("new_data"),
    )


def diff_databases(old: Database, new: Database) -> DataFrame:
    """Apply :func:`diff_tables` to every table in ``new`` and union the results."""
    return union_all(diff_tables(old[table.name], table) for table in new)


def diff_bags(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff keyless rows as multisets, returning each differing row with the ``copies`` inserted or deleted."""
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )
    count_delta = F.col("_gain")
    return (
        signed.groupBy(*old.columns)
        .agg(F.sum("_sign").alias("_gain"))
        .where(count_delta != 0)
        .select(
            *old.columns,
            F.when(count_delta > 0, INSERT).otherwise(DELETE).alias("operation"),
            F.abs(count_delta).alias("copies"),
        )
    )


def row_hashes(tables: Iterable[Table]) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``row_hash`` per row, to compare tables without shuffling full rows."""
    return union_all(
        table.rows.select(*table.identity(), row_hash(table.spec).alias("row_hash"))
        for table in tables
    )


def row_images(tables: Iterable[Table]) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``image`` per row, to combine tables with different schemas."""
    return union_all(
        table.rows.select(*table.identity(), row_image(table.spec).alias("image"))
        for table in tables
    )
