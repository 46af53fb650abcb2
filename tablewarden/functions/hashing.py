"""Row hashes, table fingerprints and deterministic sampling, all independent of file layout."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.schema import TableSpec

_MANTISSA_BITS = 53


def row_hash(spec: TableSpec) -> Column:
    """Return a 64-bit hash of the whole row.

    ``xxhash64`` skips nulls, so each column's null flag is hashed too. Otherwise moving a value
    into an adjacent null column would not change the hash.
    """
    hash_args = ", ".join(
        f"{column.quoted} IS NULL, {column.quoted}" for column in spec.columns
    )
    return F.expr(f"xxhash64({hash_args})")


def fingerprint(hashes: Column) -> Column:
    """Aggregate row hashes into a checksum string that ignores row order but is sensitive to duplicates.

    This detects accidental corruption, not deliberate tampering.
    """
    return F.coalesce(F.sum(hashes.cast("decimal(28,0)")).cast("string"), F.lit("0"))


def uniform_draw(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform value in [0, 1). Unlike ``rand``, it depends only on the seed and key columns."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_columns), 64 - _MANTISSA_BITS
    )
    return bits / float(2**_MANTISSA_BITS)


def weighted_choice(weights: Mapping[str, float], draw: Column) -> Column:
    """Map a uniform draw to a key of ``weights``, with probability proportional to its weight."""
    *others, last = weights
    total = sum(weights.values())
    bounds = accumulate(weights[value] / total for value in others)
    return F.coalesce(
        *(F.when(draw < bound, value) for value, bound in zip(others, bounds)),
        F.lit(last),
    )
