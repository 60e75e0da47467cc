"""Readings that stand out, and gaps filled from similar series."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from harvestline.config import write_once
from harvestline.functions.aggregates import correlation

# Successive readings that one task judges.
BLOCK = 500_000
# Makes the median deviation of normally distributed values their standard deviation.
NORMAL = 1.4826


def _middle(near: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Median of the ``n`` values in each row, which are followed by NaN once sorted."""
    near.sort(axis=1)
    rows = np.arange(len(n))
    return (near[rows, (n - 1) // 2] + near[rows, n // 2]) / 2


def _judge(rows: pa.Table, first: int, last: int, reach: int, limit: float) -> pa.Table:
    """Spikes among rows ``first`` to ``last`` (exclusive) of a table ordered by series and time."""
    ids, values = rows["dataset_id"].to_numpy(), rows["value"].to_numpy()
    series = np.concatenate(([0], np.cumsum(ids[1:] != ids[:-1])))
    width = 2 * reach + 1
    same = sliding_window_view(np.pad(series, reach, constant_values=-1), width)[first:last] == series[first:last, None]
    near = np.where(same, sliding_window_view(np.pad(values, reach), width)[first:last], np.nan)
    n = same.sum(axis=1)
    median = _middle(near, n)
    spread = _middle(np.abs(near - median[:, None]), n)
    spike = (spread > 0) & (np.abs(values[first:last] - median) > limit * spread)
    found = rows.select(["dataset_id", "time", "value"]).slice(first, last - first).filter(pa.array(spike))
    return found.append_column("median", pa.array(median[spike])).append_column("spread", pa.array(spread[spike]))


def _judge_inside(batches: Iterable[pa.RecordBatch], reach: int, limit: float) -> Iterator[pa.RecordBatch]:
    """Spikes of one partition ordered by series and time, and the rows at its borders.

    The first and last ``reach`` rows have neighbours in other partitions. They
    come out with ``open`` true and without a median, and as many rows next to
    them, which are their neighbours here, with ``open`` false.
    """
    held = head = None
    at = 0  # Place of the first held row in the partition.
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        if held.num_rows > 2 * reach:
            found = _judge(held, reach, held.num_rows - reach, reach, limit)
            yield from found.append_column("open", pa.array(np.zeros(found.num_rows, bool))).to_batches()
        if at == 0:
            head = held.slice(0, 2 * reach)
        passed = max(0, held.num_rows - 2 * reach)
        held, at = held.slice(passed), at + passed
    if held is None:
        return
    n = at + held.num_rows
    tail = held.slice(max(0, head.num_rows - at))
    place = np.concatenate((np.arange(head.num_rows), np.arange(n - tail.num_rows, n)))
    border = pa.concat_tables([head, tail])
    for name in ("median", "spread"):
        border = border.append_column(name, pa.nulls(len(place), pa.float64()))
    yield from border.append_column("open", pa.array((place < reach) | (place >= n - reach))).to_batches()


def spikes(readings: DataFrame, reach: int = 12, deviations: float = 3.0) -> DataFrame:
    """Readings far from the median of their neighbours in the same series.

    ``readings`` has one row per ``dataset_id`` and ``time``; null values are
    left out. The neighbourhood is the reading itself and up to ``reach``
    readings on either side, however far apart. ``spread`` is the median
    distance from the neighbourhood's median. Where it is 0, nothing stands out.

    All readings are ordered by series and time over many partitions, which are
    judged on their own. The few readings at their borders are judged afterwards.
    """
    limit = deviations * NORMAL
    known = readings.select("dataset_id", "time", F.col("value").cast("double").alias("value")).dropna()
    n = max(readings.sparkSession.sparkContext.defaultParallelism, -(-readings.count() // BLOCK))
    ordered = known.repartitionByRange(n, "dataset_id", "time").sortWithinPartitions("dataset_id", "time")
    result = StructType([*known.schema, StructField("median", DoubleType()), StructField("spread", DoubleType())])
    judged = ordered.mapInArrow(
        lambda batches: _judge_inside(batches, reach, limit), StructType([*result, StructField("open", BooleanType())])
    )
    judged = write_once(judged, "judged_readings")

    def judge_border(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("time")
        found = _judge(rows, 0, rows.num_rows, reach, limit)
        return found.filter(pc.is_in(found["time"], rows.filter(rows["open"])["time"].combine_chunks()))

    border = judged.where("median IS NULL").groupBy("dataset_id").applyInArrow(judge_border, result)
    return judged.where("median IS NOT NULL").select(*result.names).unionByName(border)


def _likeness(known: DataFrame, days: int, min_days: int) -> DataFrame:
    """``(variable, site_id, donor_id, likeness, mean, donor_mean)`` of stations with gaps."""
    gaps = known.groupBy("variable", "site_id").count().where(F.col("count") < days)
    own = known.join(gaps.drop("count"), ["variable", "site_id"])
    other = known.select("variable", "date", F.col("site_id").alias("donor_id"), F.col("value").alias("donor_value"))
    x, y = F.col("value"), F.col("donor_value")
    return (
        own.join(other, ["variable", "date"])
        .where("site_id <> donor_id")
        .groupBy("variable", "site_id", "donor_id")
        .agg(
            F.count("*").alias("n"),
            correlation(x, y).alias("r"),
            F.avg(x).alias("mean"),
            F.avg(y).alias("donor_mean"),
        )
        .where((F.col("n") >= min_days) & (F.col("r") > 0))
        # Equal stations must tie, whatever order their days were added up in.
        .select("variable", "site_id", "donor_id", F.round("r", 12).alias("likeness"), "mean", "donor_mean")
    )


def fill_from_similar(
    known: DataFrame, first_day: str, last_day: str, scaled: Collection[str] = (), min_days: int = 30
) -> DataFrame:
    """Every day of every station and variable, gaps taken from the most similar station.

    ``known`` has one non-null ``value`` per ``variable``, ``site_id`` and ``date``.
    A donor knows the day, shares ``min_days`` days with the station and has the
    highest positive correlation with it; ties go to the smaller id. Its value
    is shifted by the difference of both means over the shared days, or for
    ``scaled`` variables multiplied by their ratio. A gap without a donor
    stays null. Filled values never count as known.
    """
    known = write_once(known.select("variable", "site_id", "date", "value"), "known_days")
    calendar = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    wanted = known.select("variable", "site_id").distinct().withColumn("date", F.explode(calendar))
    n_days = wanted.sparkSession.range(1).select(F.size(calendar)).first()[0]
    donors = known.select("variable", "date", F.col("site_id").alias("donor_id"), F.col("value").alias("donor_value"))
    best = F.struct("likeness", -F.col("donor_id"))
    shifted = F.col("donor_value") + F.col("mean") - F.col("donor_mean")
    ratio = F.col("donor_value") * F.try_divide("mean", "donor_mean")
    filled = (
        wanted.join(known, ["variable", "site_id", "date"], "left_anti")
        .join(_likeness(known, n_days, min_days), ["variable", "site_id"])
        .join(donors, ["variable", "donor_id", "date"])
        .withColumn("filled", F.when(F.col("variable").isin(*scaled), ratio).otherwise(shifted))
        .groupBy("variable", "site_id", "date")
        .agg(F.max_by(F.struct("filled", "donor_id"), best).alias("best"))
    )
    return (
        wanted.join(known, ["variable", "site_id", "date"], "left")
        .join(filled, ["variable", "site_id", "date"], "left")
        .select(
            "site_id", "date", "variable", F.coalesce("value", "best.filled").alias("value"), "best.donor_id"
        )
    )
