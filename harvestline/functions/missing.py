"""One missing-value marker: SQL NULL.

Sources write missing readings as NaN, as the token ``NAN`` or as empty
cells. Spark treats NaN as a value (it wins ``coalesce``, poisons ``avg``
and is counted), so every reading passes through :func:`nan_to_null`
before it is aggregated or merged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_blank(c: Column | str) -> Column:
    """A cell is blank when it is NULL or the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == F.lit(""))


def non_blank(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))
