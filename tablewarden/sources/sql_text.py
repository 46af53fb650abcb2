"""Export rows as portable ``INSERT`` statements that can be loaded into any SQL database."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.concurrency import map_concurrently
from tablewarden.functions.times import utc_timestamp_to_ntz
from tablewarden.schema import ColumnSpec, Database, Table, TableSpec
from tablewarden.sources.files import Location

_WHOLE_SECONDS_WIDTH = len("2025-01-01 00:00:00")
_MICROSECONDS_WIDTH = len("2025-01-01 00:00:00.000000")


def insert_statement(spec: TableSpec) -> Column:
    """Build an expression that renders each row as an ``INSERT`` statement with an explicit column list.

    Strings use standard SQL escaping: single quotes are doubled, while backslashes and line breaks are
    preserved, so a statement may span multiple lines.
    """
    prefix = f"INSERT INTO {spec.name} ({', '.join(spec.column_names)}) VALUES ("
    values = F.concat_ws(
        ", ",
        *(
            F.coalesce(_to_sql_literal(column), F.lit("NULL"))
            for column in spec.columns
        ),
    )
    return F.concat(F.lit(prefix), values, F.lit(");"))


def write_statements(
    table: Table, output_dir: Location, compression: str = "none"
) -> None:
    """Write one newline-terminated statement per row to a subdirectory named after the table."""
    statements = table.rows.select(insert_statement(table.spec))
    statements.write.text((output_dir / table.name).path, compression=compression)


def dump_database(
    db: Database, output_dir: Location, compression: str = "none"
) -> None:
    """Write the statements for every table, then write the table load order."""
    map_concurrently(
        db.spark, lambda table: write_statements(table, output_dir, compression), db
    )
    (output_dir / "load_order.json").write_json(
        [table.name for table in db.parents_first()]
    )


def _to_sql_literal(column: ColumnSpec) -> Column:
    value = F.col(column.quoted)
    if column.type == "string":
        return _single_quote(F.replace(value, F.lit("'"), F.lit("''")))
    if column.type == "timestamp":
        return _single_quote(
            _with_microseconds(utc_timestamp_to_ntz(value)), F.lit("+00")
        )
    if column.type == "timestamp_ntz":
        return _single_quote(_with_microseconds(value))
    if column.type == "date":
        return _single_quote(value.cast("string"))
    return value.cast("string")


def _single_quote(*parts: Column) -> Column:
    return F.concat(F.lit("'"), *parts, F.lit("'"))


def _with_microseconds(timestamp: Column) -> Column:
    """Format a timestamp with six fractional digits. Avoids ``date_format``, which uses the session time zone."""
    text = timestamp.cast("string")
    with_decimal_point = F.rpad(
        text, F.greatest(F.length(text), F.lit(_WHOLE_SECONDS_WIDTH + 1)), "."
    )
    return F.rpad(with_decimal_point, _MICROSECONDS_WIDTH, "0")
