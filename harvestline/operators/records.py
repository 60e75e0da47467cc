"""Health and maintenance of the record store.

The store is ``records(dataset_id, time, value, loaded_at)``: it holds exact
repeats, re-uploads, corrections and late rows. Reports per day group with
map-side partial aggregation, so hot series are reduced inside each task
before a shuffle; exact distinct counts are built from a pre-reduced
``(dataset_id, date, time)`` table instead of ``count(DISTINCT ...)`` so no
row is expanded per distinct column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestline.config import partitions_for, sized_broadcast
from harvestline.functions.missing import nan_to_null
from harvestline.functions.timeofday import MICROS_PER_DAY, day_of


def normalize_missing(records: DataFrame) -> DataFrame:
    """Every record row with NaN readings turned into NULL."""
    return records.select(
        "dataset_id", "time", nan_to_null("value").alias("value"), "loaded_at"
    )


def daily_rollup(records: DataFrame) -> DataFrame:
    """Daily statistics per series; every row counts, unknown series too."""
    v = nan_to_null("value")
    return records.groupBy("dataset_id", day_of("time").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_values"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("sum_value"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def dataset_coverage(records: DataFrame, datasets: DataFrame) -> DataFrame:
    """How much data the store holds for every catalogued series.

    Three reductions: per reading time, per day, per series. Nearly every
    reading has a time of its own, so nothing is gained by grouping times
    before the shuffle, and a table of them would fill the memory of each
    reading task. The rows are shared out by series and day instead, over
    partitions that grow in number with the store. Both first reductions
    happen there. Series without records get zero counts.
    """
    v = nan_to_null("value")
    rows = records.select("dataset_id", day_of("time").alias("date"), "time", v.isNotNull().alias("usable"))
    per_time = (
        rows.repartition(partitions_for(records), "dataset_id", "date")
        .groupBy("dataset_id", "date", "time")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("usable").alias("nv"))
    )
    per_day = per_time.groupBy("dataset_id", "date").agg(
        F.sum("n").alias("n"),
        F.sum("nv").alias("nv"),
        F.count(F.lit(1)).alias("nt"),
        F.min("time").alias("t0"),
        F.max("time").alias("t1"),
    )
    per_series = per_day.groupBy("dataset_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum("nv").alias("n_values"),
        F.sum("nt").alias("n_times"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )
    ds = datasets.select("dataset_id", "valuetype_id", "site_id")
    joined = ds.join(per_series, "dataset_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "dataset_id",
        "valuetype_id",
        "site_id",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_values", zero).alias("n_values"),
        F.coalesce("n_times", zero).alias("n_times"),
        F.coalesce("n_days", zero).alias("n_days"),
        "first_time",
        "last_time",
    )


def missing_days(records: DataFrame) -> DataFrame:
    """Days without any reading between a series' first and last day.

    The store is reduced to its distinct ``(dataset_id, date)`` pairs; the
    days strictly between two consecutive days of a series are the gaps. One
    scan, no join, and a series' window holds at most one row per day.
    """
    days = records.select("dataset_id", day_of("time").alias("date")).distinct()
    w = Window.partitionBy("dataset_id").orderBy("date")
    prev = F.lag("date").over(w)
    gaps = days.select("dataset_id", F.date_add(prev, 1).alias("d0"), F.date_sub("date", 1).alias("d1"))
    return gaps.where(F.col("d0") <= F.col("d1")).select(
        "dataset_id", F.explode(F.sequence("d0", "d1")).alias("date")
    )


def duplicate_record_conflicts(records: DataFrame) -> DataFrame:
    """Series times held more than once, repeats told from conflicts.

    NULL and NaN are one value, 'missing'; other values compare exactly.
    The first grouping includes the value, so copies of one reading are
    collapsed inside each task before anything is shuffled, even when one
    reading is repeated across a large share of the store.
    """
    v = nan_to_null("value")
    per_value = records.groupBy("dataset_id", "time", v.alias("v")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("loaded_at").alias("l0"),
        F.max("loaded_at").alias("l1"),
    )
    per_time = per_value.groupBy("dataset_id", "time").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.min("l0").alias("first_loaded"),
        F.max("l1").alias("last_loaded"),
    )
    return per_time.where(F.col("n_rows") > 1).select(
        "dataset_id",
        "time",
        "n_rows",
        "n_values",
        (F.col("n_values") > 1).alias("conflict"),
        "first_loaded",
        "last_loaded",
    )


def late_records(records: DataFrame, threshold_us: int = MICROS_PER_DAY) -> DataFrame:
    """Per series and day, readings that reached the store late."""
    delay = F.timestamp_diff("MICROSECOND", F.col("time"), F.col("loaded_at"))
    return records.groupBy("dataset_id", day_of("time").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay > F.lit(threshold_us), F.lit(1))).alias("n_late"),
        F.max(delay).alias("max_delay_us"),
    ).select(
        "dataset_id",
        "date",
        "n_rows",
        "n_late",
        F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


def orphan_records(records: DataFrame, datasets: DataFrame) -> DataFrame:
    """Readings whose series the catalogue lacks, per series."""
    known = sized_broadcast(datasets.select("dataset_id"))
    orphans = records.join(known, "dataset_id", "left_anti")
    return orphans.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def latest_per_key(rows: DataFrame, place: Sequence[str] = ()) -> DataFrame:
    """One row per ``(dataset_id, time)``: the latest received value.

    The winner has the latest ``loaded_at``; a tie goes to the larger value,
    with NULL lowest. NaN is stored as NULL. The rule is associative and
    idempotent, so batches can be merged in any order and any number of
    times. Few readings repeat, so the rows are brought together as they are
    and ordered once, instead of before and after the shuffle.

    ``place`` names columns that follow from series and time. They are kept, and
    rows are brought together by them, as a table partitioned by them needs.
    """
    v = nan_to_null("value")
    winner = F.max_by(
        F.struct(F.col("loaded_at"), v.alias("value")),
        F.struct(
            F.col("loaded_at"),
            v.isNotNull().alias("has_value"),
            F.coalesce(v, F.lit(0.0)).alias("v"),
        ),
    )
    together = rows.repartition(*(place or ("dataset_id", "time")))
    return together.groupBy(*place, "dataset_id", "time").agg(winner.alias("w")).select(
        *place, "dataset_id", "time", F.col("w.value").alias("value"), F.col("w.loaded_at").alias("loaded_at")
    )


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Each distinct ``(dataset_id, time, value)`` once, with its earliest arrival.

    NULL equals NULL and NaN equals NaN.
    """
    return rows.groupBy("dataset_id", "time", "value").agg(
        F.min("loaded_at").alias("loaded_at")
    )


def compare_with_store(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Readings ``(time, dataset_id, value)`` against what the store holds.

    ``store_value`` is the store's latest value of that series and time.
    ``status`` is ``new`` where the store has no row, ``same`` for equal
    values (two missing ones too) and ``differs`` otherwise. Only the
    readings' own series and time range are looked up in the store.
    """
    series = sized_broadcast(readings.select("dataset_id").distinct())
    first, last = readings.agg(F.min("time"), F.max("time")).first()
    held = records.where(F.col("time").between(F.lit(first), F.lit(last))).join(series, "dataset_id", "left_semi")
    store = latest_per_key(held).select(
        "dataset_id", "time", F.col("value").alias("store_value"), F.lit(True).alias("held")
    )
    status = (
        F.when(F.col("held").isNull(), F.lit("new"))
        .when(F.col("value").eqNullSafe(F.col("store_value")), F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return readings.join(store, ["dataset_id", "time"], "left").select(
        "time", "dataset_id", "value", "store_value", status.alias("status")
    )
