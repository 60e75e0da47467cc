"""Exact medians that stay distributed when one group is huge.

Spark's exact ``median`` keeps every distinct value of a group in one
buffer, so a hot group (one sensor may hold a large share of all readings)
lands in one task. Here the median is found in two passes that both
aggregate map-side:

1. per group, the exact count of values and a quantile sketch that brackets
   the middle rank (``percentile_approx`` bounds the rank error by
   ``n / SKETCH_ACCURACY``, so the bracket ``[0.5 - WINDOW, 0.5 + WINDOW]``
   always holds the middle values once ``n`` exceeds ``SMALL_GROUP``);
2. per group, the number of values below the bracket and the values inside
   it (about ``2 * WINDOW`` of the group); the middle one or two values are
   picked from that short sorted list.

Small groups keep all their values in pass 2, so no bracketing is needed
for them. The result equals linear-interpolation median: the middle value,
or the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestline.config import materialize, sized_broadcast

SKETCH_ACCURACY = 10_000
WINDOW = 0.001
# Groups up to this many values are not bracketed.
SMALL_GROUP = 100_000


def _ranked(counts: str, rank: Column) -> Column:
    """The value at ``rank`` (from 1) of a sorted array of ``(_v, _c)`` counts."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("value"))
    return F.aggregate(
        counts,
        start,
        lambda a, x: F.struct(
            (a["seen"] + x["_c"]).alias("seen"),
            F.coalesce(a["value"], F.when(a["seen"] + x["_c"] >= rank, x["_v"].cast("double"))).alias("value"),
        ),
        lambda a: a["value"],
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``keys``, ``median`` of the non-null ``value``s (NULL when none), and
    the ``extra`` per-group aggregates, which are computed in the first pass."""
    keys = list(keys)
    extra = dict(extra or {})
    v = F.col(value)
    bounds = F.percentile_approx(v, F.array(F.lit(0.5 - WINDOW), F.lit(0.5 + WINDOW)), SKETCH_ACCURACY)
    stats = df.groupBy(*keys).agg(
        F.count(v).alias("_n"), bounds.alias("_b"), *[c.alias(n) for n, c in extra.items()]
    ).select(
        *keys,
        "_n",
        F.when(F.col("_n") > SMALL_GROUP, F.col("_b")[0]).alias("_lo"),
        F.when(F.col("_n") > SMALL_GROUP, F.col("_b")[1]).alias("_hi"),
        *extra,
    )
    # One row per group, computed once and reused by the join and the
    # groups without values.
    stats = materialize(stats)
    # Keys may be NULL (a missing level is its own group): join null-safely.
    renamed = stats.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_n", "_lo", "_hi", *extra
    )
    values = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    tagged = values.join(sized_broadcast(renamed), cond, "inner")
    inside = F.col("_lo").isNull() | F.col("_v").between(F.col("_lo"), F.col("_hi"))
    below = F.col("_lo").isNotNull() & (F.col("_v") < F.col("_lo"))
    # Repeated values collapse before they meet in a list.
    counted = tagged.groupBy(*keys, F.when(inside, F.col("_v")).alias("_v")).agg(
        F.first("_n").alias("_n"),
        *[F.first(n).alias(n) for n in extra],
        F.count(F.when(below, F.lit(1))).alias("_below"),
        F.count(F.lit(1)).alias("_c"),
    )
    picked = counted.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        *[F.first(n).alias(n) for n in extra],
        F.sum("_below").alias("_below"),
        F.sort_array(F.collect_list(F.when(F.col("_v").isNotNull(), F.struct("_v", "_c")))).alias("_w"),
    )
    k1 = F.floor((F.col("_n") - 1) / 2) - F.col("_below") + 1
    k2 = F.floor(F.col("_n") / 2) - F.col("_below") + 1
    held = F.aggregate("_w", F.lit(0).cast("long"), lambda a, x: a + x["_c"])
    ok = (k1 >= 1) & (k2 <= held)
    median = F.when(
        ok, (_ranked("_w", k1) + _ranked("_w", k2)) / 2
    ).otherwise(F.raise_error(F.lit("median bracket missed the middle values")))
    out = picked.select(*keys, median.alias("median"), *extra)
    empty = stats.where(F.col("_n") == 0).select(
        *keys, F.lit(None).cast("double").alias("median"), *extra
    )
    return out.unionByName(empty)
