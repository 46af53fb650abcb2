"""String expressions. Lengths are in code points, and nulls propagate unless stated otherwise."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_email(email: Column | str) -> Column:
    """Trim leading and trailing spaces (but not tabs) and lowercase using Unicode's default rules."""
    return F.lower(F.trim(email))


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space. Returns null if either is null."""
    return F.concat(first_name_col, F.lit(" "), last_name_col)


def preview(text: Column | str, length: int) -> Column:
    """Truncate to ``length`` characters, always appending an ellipsis to avoid revealing the original length."""
    return F.concat(F.left(text, F.lit(length)), F.lit("..."))


def fill_template(template: str, *values: Column) -> Column:
    """Substitute values for the ``%s`` placeholders. Nulls become empty strings, so the result is never null."""
    return F.format_string(
        template, *(F.coalesce(value.cast("string"), F.lit("")) for value in values)
    )


def zero_padded(number: Column, width: int) -> Column:
    """Zero-pad a non-negative number to at least ``width`` digits. Unlike ``lpad``, this never truncates."""
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def cyclic_element_at(values: Sequence[Any], index: Column) -> Column:
    """Return the value at the zero-based ``index``, wrapping around in both directions."""
    return F.get(F.lit(list(values)), F.pmod(index, F.lit(len(values))).cast("int"))
