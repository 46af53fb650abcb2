"""Serialize and parse row images: lossless JSON representations of rows, with keys in column order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.schema import ColumnSpec, TableSpec

# By default Spark drops null fields and truncates timestamps to milliseconds, which would corrupt a replay.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Accepted date and timestamp formats. A cast alone would parse "2025" as 2025-01-01.
_DATE_PATTERN = r"\A[+-]?\d{4,}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_DATETIME_PATTERNS = {
    "date": rf"{_DATE_PATTERN}\z",
    "timestamp": rf"{_DATE_PATTERN}{_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)\z",
    "timestamp_ntz": rf"{_DATE_PATTERN}({_TIME_PATTERN}Z?)?\z",
}


def to_image(row: Column | str) -> Column:
    """Serialize a struct to a JSON row image."""
    return F.to_json(row, _LOSSLESS_JSON_OPTIONS)


def row_image(spec: TableSpec) -> Column:
    """Serialize the columns declared in ``spec`` to a JSON row image."""
    return to_image(F.struct(*spec.column_names))


def is_json_object(text: Column) -> Column:
    """Check that ``text`` is exactly one well-formed JSON object, allowing duplicate keys. Never returns null.

    Spark's JSON readers stop after the first value and ignore trailing content. To detect it, the
    text is parsed as the first element of an array, followed by a sentinel containing the text's
    hash. Trailing content either makes the array invalid or displaces the sentinel.
    """
    sentinel = F.xxhash64(text).cast("string")
    json_array = F.concat(F.lit("["), text, F.lit(',{"_end":"'), sentinel, F.lit('"}]'))
    parsed_sentinel = F.get(
        F.from_json(json_array, "array<struct<_end: string>>", _STRICT_JSON_OPTIONS), 1
    )["_end"]
    return (
        text.isNotNull()
        & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
        & parsed_sentinel.eqNullSafe(sentinel)
    )


def valid_image_or_null(image: Column) -> Column:
    """Return the image if it is exactly one well-formed JSON object, otherwise null."""
    return F.when(is_json_object(image), image)


def get_field_text(image: Column, name: str) -> Column:
    """Extract a top-level field from a valid image as a string.

    Returns null if the field is missing or JSON null. For duplicate keys, the last value is used.
    """
    return F.from_json(image, f"`{name}` string")[name]


def has_field(image: Column, name: str) -> Column:
    """Check whether a valid image contains the field, even if its value is null."""
    return F.array_contains(F.json_object_keys(image), name)


def parse_image(image: Column, spec: TableSpec) -> Column:
    """Parse a valid image into a struct, to be unpacked with :func:`extract_typed_fields`.

    Dates, timestamps and decimals are read as raw values and cast later. Otherwise the JSON reader would
    interpret a bare number as days or seconds since the Unix epoch, and the string ``1,5`` as 15.
    """

    def get_raw_type(column: ColumnSpec) -> str:
        return (
            "variant"
            if column.is_decimal
            else "string" if column.type in _DATETIME_PATTERNS else column.type
        )

    return F.from_json(
        image,
        ", ".join(f"{column.quoted} {get_raw_type(column)}" for column in spec.columns),
    )


def extract_typed_fields(
    struct_col: str, spec: TableSpec, key: Column, *, keep_oversized: bool = False
) -> list[Column]:
    """Return ``key`` followed by the table's other columns, extracted from ``struct_col`` and cast to their types.

    Missing and unparseable fields become null, and decimals are rounded half away from zero. A decimal that
    overflows its column also becomes null, unless ``keep_oversized`` preserves it for validation to report.
    """
    fields = [key.alias(spec.key)]
    for column in spec.columns[1:]:
        target_type = _widen_decimal_type(column) if keep_oversized else column.type
        value_sql = f"{struct_col}.{column.quoted}"
        if column.is_decimal:
            value_sql = f"try_cast({value_sql} AS string)"
        elif column.type in _DATETIME_PATTERNS:
            value_sql = f"if({value_sql} RLIKE r'{_DATETIME_PATTERNS[column.type]}', {value_sql}, NULL)"
        fields.append(
            F.expr(f"try_cast({value_sql} AS {target_type}) AS {column.quoted}")
        )
    return fields


def _widen_decimal_type(column: ColumnSpec) -> str:
    """Return the column's type, widened to the maximum precision if it is a decimal."""
    return (
        "decimal(38," + column.type.partition(",")[2]
        if column.is_decimal
        else column.type
    )
