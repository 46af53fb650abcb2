"""Deterministic random sampling from a table of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.hashing import uniform_draw
from tablewarden.operators.combine import lookup_join
from tablewarden.operators.ordered import add_row_numbers


def sample_from_pool(
    df: DataFrame, pool: DataFrame, key: str, columns: Mapping[str, Column], seed: int
) -> DataFrame:
    """Add ``columns`` to each row from a ``pool`` row sampled with replacement, or nulls if the pool is empty.

    ``key`` must be unique in both DataFrames. Sampling depends only on the key, the seed and the column
    names, so samples for different columns are independent and file layout does not affect the result.
    """
    indexed_pool = add_row_numbers(
        pool.select(key, *(column.alias(name) for name, column in columns.items())),
        [key],
        "_lot",
        0,
    )
    sample_index = F.floor(
        uniform_draw(seed, F.lit(" ".join(columns)), key) * pool.count()
    )
    return lookup_join(
        df.withColumn("_lot", sample_index), indexed_pool.drop(key), ["_lot"]
    ).drop("_lot")
