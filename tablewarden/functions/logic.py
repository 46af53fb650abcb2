"""Helpers for combining predicates under SQL three-valued logic."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so that its negation selects all other rows."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*column_names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(F.col(name).isNotNull() for name in column_names)
