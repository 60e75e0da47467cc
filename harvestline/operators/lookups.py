"""Lookup sheets resolved to one row per key.

Lookup sheets (channel maps, sample id tables, column aliases, the
variable dictionary) are read top to bottom by people, so row order
carries meaning: for a mapping the last row for a key wins, for the
dictionary each column takes its first non-null value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_wins(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """One row per non-null key: the values of the row with the highest ``order``.

    A NULL value on the winning row is kept.
    """
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    win = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order))
    return keyed.groupBy(*keys).agg(win.alias("w")).select(
        *keys, *[F.col(f"w.{v}").alias(v) for v in values]
    )


def first_non_null(
    df: DataFrame, key: str, values: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """One row per non-null key; each value column independently takes its
    first non-null value in ``order``."""
    keyed = df.where(F.col(key).isNotNull())
    cols = [
        F.min_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(order))).alias(v)
        for v in values
    ]
    return keyed.groupBy(key).agg(*cols)
