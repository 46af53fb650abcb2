"""Count and reconcile the rows of multiple tables in a single pass."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.errors import VerificationError
from tablewarden.functions.logic import is_true
from tablewarden.operators.combine import union_all
from tablewarden.schema import Table
from tablewarden.sources.literals import create_literal_df


def count_table_rows(**tables_by_side: Iterable[Table]) -> DataFrame:
    """Return one row per ``table_name``, with a row count column for each keyword argument.

    The count is 0 for an empty table and null for a table missing from that side.
    """
    tables = [
        (side, table)
        for side, side_tables in tables_by_side.items()
        for table in side_tables
    ]
    spark = tables[0][1].rows.sparkSession
    # Tag rows with an integer, which is cheaper to group by than names.
    tagged = union_all(
        table.rows.selectExpr(f"{tag} AS tag") for tag, (_, table) in enumerate(tables)
    )
    tag_lookup = create_literal_df(
        spark,
        [(tag, side, table.name) for tag, (side, table) in enumerate(tables)],
        "tag int, side string, table_name string",
    )
    # The broadcast side has at most one row per table.
    counts = tag_lookup.join(
        F.broadcast(tagged.groupBy("tag").count()), "tag", "left"
    ).fillna({"count": 0})
    return counts.groupBy("table_name").agg(
        *(
            F.sum(F.when(F.col("side") == side, F.col("count"))).alias(side)
            for side in tables_by_side
        )
    )


def row_counts(tables: Iterable[Table]) -> dict[str, int]:
    """Return row counts keyed by table name."""
    return {
        row.table_name: row.row_count
        for row in count_table_rows(row_count=tables).collect()
    }


def require_row_counts(expected: Mapping[str, int], tables: Iterable[Table]) -> None:
    """Raise ``VerificationError`` unless the row counts match ``expected`` exactly."""
    actual = row_counts(tables)
    if actual != dict(expected):
        raise VerificationError(
            f"expected the row counts {dict(expected)} but found {actual}"
        )


def reconcile_row_counts(
    expected: Iterable[Table], actual: Iterable[Table]
) -> DataFrame:
    """Compare expected and actual row counts per table. A table missing from either side is a mismatch."""
    return with_match_flag(count_table_rows(expected=expected, actual=actual))


def with_match_flag(counts: DataFrame) -> DataFrame:
    return counts.withColumn("matches", is_true(F.col("expected") == F.col("actual")))
