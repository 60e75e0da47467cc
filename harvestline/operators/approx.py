"""Approximate overviews of the whole store.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``)
and distinct counts use HyperLogLog sketches, so a hot series or day costs
a fixed-size buffer per task instead of all its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestline.config import sized_broadcast

# Rank accuracy of percentile_approx: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# HLL sketch size (log2 of buckets); 2^14 buckets give about 0.8% error.
HLL_LG_K = 14
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def daily_median_approx(obs: DataFrame) -> DataFrame:
    """Approximate median per value type, site, level and day of readings
    with a value; ``n_values`` is exact."""
    valued = obs.where(F.col("value").isNotNull())
    return valued.groupBy("valuetype_id", "site_id", "level", "date").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias("median_value"),
    )


def valuetype_quantiles_approx(obs: DataFrame) -> DataFrame:
    """Approximate deciles of each value type's readings."""
    valued = obs.where(F.col("value").isNotNull())
    qs = F.array(*[F.lit(q) for q in DECILES])
    per_type = valued.groupBy("valuetype_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", qs, QUANTILE_ACCURACY).alias("values"),
    )
    return per_type.select(
        "valuetype_id",
        F.posexplode("values").alias("i", "value"),
        "n_values",
    ).select(
        "valuetype_id",
        F.element_at(qs, F.col("i") + 1).alias("q"),
        "n_values",
        "value",
    )


def active_series_approx(records: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per day: exact row count and sketched counts of series and sites."""
    ds = sized_broadcast(datasets.select("dataset_id", "site_id"))
    joined = records.select("dataset_id", F.col("time").cast("date").alias("date")).join(
        ds, "dataset_id", "left"
    )
    return joined.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("dataset_id", HLL_LG_K)).alias("n_series"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("site_id", HLL_LG_K)), F.lit(0).cast("long")
        ).alias("n_sites"),
    )
