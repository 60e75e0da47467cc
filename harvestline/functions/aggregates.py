"""Named daily aggregates used by export rules.

A rule names its aggregate in free text, so the set of accepted names is
fixed here and any other name is rejected before a job runs. Every
aggregate ignores missing values except ``size``; empty sums and products
take their identity (0.0 and 1.0), sample deviations need two values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aggregate names an export rule may use, in the order they are documented.
AGGREGATIONS = (
    "mean",
    "min",
    "max",
    "sum",
    "median",
    "std",
    "var",
    "count",
    "size",
    "nunique",
    "prod",
    "sem",
    "first",
    "last",
)


def check_aggregation(name: str) -> str:
    if name not in AGGREGATIONS:
        raise ValueError(
            f"unknown aggregation {name!r}; allowed: {', '.join(AGGREGATIONS)}"
        )
    return name


def aggregate(name: str, v: Column, order: Sequence[Column] = ()) -> Column:
    """The aggregate ``name`` of the double column ``v``.

    ``order`` ranks readings for ``first`` and ``last``: the earliest row by
    ``order`` wins for ``first`` and the latest for ``last``; remaining ties
    go to the smaller value.
    """
    check_aggregation(name)
    if name == "mean":
        return F.avg(v)
    if name == "min":
        return F.min(v)
    if name == "max":
        return F.max(v)
    if name == "sum":
        return F.coalesce(F.sum(v), F.lit(0.0))
    if name == "median":
        return F.median(v)
    if name == "std":
        return F.stddev_samp(v)
    if name == "var":
        return F.var_samp(v)
    if name == "count":
        return F.count(v).cast("double")
    if name == "size":
        return F.count(F.lit(1)).cast("double")
    if name == "nunique":
        return F.count_distinct(v).cast("double")
    if name == "prod":
        return F.coalesce(F.product(v), F.lit(1.0))
    if name == "sem":
        return F.stddev_samp(v) / F.sqrt(F.count(v).cast("double"))
    if name == "first":
        return F.min_by(v, F.when(v.isNotNull(), F.struct(*order, v)))
    # last: latest by order, a tie going to the smaller value
    return F.max_by(v, F.when(v.isNotNull(), F.struct(*order, -v)))


def aggregate_by_name(
    name_col: Column, names: Iterable[str], v: Column, order: Sequence[Column] = ()
) -> Column:
    """Aggregate whose kind is read per group from ``name_col``.

    ``name_col`` must be constant within a group (a grouping column). Each
    aggregate only sees rows of groups that use it, so an expensive one such
    as ``median`` buffers nothing for groups that ask for ``mean``.
    """
    result = None
    for name in sorted(set(names)):
        inner = F.when(name_col == F.lit(name), v)
        if name == "size":
            expr = F.count(F.when(name_col == F.lit(name), F.lit(1))).cast("double")
        else:
            expr = aggregate(name, inner, order)
        result = (
            F.when(name_col == F.lit(name), expr)
            if result is None
            else result.when(name_col == F.lit(name), expr)
        )
    return result if result is not None else F.lit(None).cast("double")


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation; null if either side never changes.

    ``corr`` fails on such groups where divisions by zero are errors.
    """
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varied, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
