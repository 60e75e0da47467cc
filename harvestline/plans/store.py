"""Jobs that report on and maintain the record store as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestline.config import new_work_dir
from harvestline.functions.timeofday import within_days
from harvestline.operators import approx
from harvestline.operators import records as rec_ops
from harvestline.operators.observations import observations
from harvestline.sources import publish as pub
from harvestline.sources import tables
from harvestline.streaming.records import buckets_for, read_store, upsert_into_store


def normalize_missing(spark: SparkSession, root: str) -> DataFrame:
    """The record store with NaN readings as NULL."""
    return rec_ops.normalize_missing(tables.records(spark, root))


NORMALIZE_MISSING_SQL = """
SELECT dataset_id, time, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
FROM records
"""


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics for every series in the store."""
    return rec_ops.daily_rollup(tables.records(spark, root))


DAILY_ROLLUP_SQL = """
WITH r AS (SELECT dataset_id, time, CAST(time AS DATE) AS date,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM records)
SELECT dataset_id, date, count(*) AS n_rows, count(v) AS n_values, avg(v) AS mean,
       min(v) AS min_value, max(v) AS max_value, coalesce(sum(v), 0.0) AS sum_value,
       min(time) AS first_time, max(time) AS last_time
FROM r GROUP BY dataset_id, date
"""


def dataset_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, usable values, distinct times, days and time range per series."""
    return rec_ops.dataset_coverage(tables.records(spark, root), tables.datasets(spark, root))


DATASET_COVERAGE_SQL = """
WITH a AS (
  SELECT dataset_id, count(*) AS n_rows,
         count(CASE WHEN NOT isnan(value) THEN value END) AS n_values,
         count(DISTINCT time) AS n_times, count(DISTINCT CAST(time AS DATE)) AS n_days,
         min(time) AS first_time, max(time) AS last_time
  FROM records GROUP BY dataset_id
)
SELECT d.dataset_id, d.valuetype_id, d.site_id, coalesce(a.n_rows, 0) AS n_rows,
       coalesce(a.n_values, 0) AS n_values, coalesce(a.n_times, 0) AS n_times,
       coalesce(a.n_days, 0) AS n_days, a.first_time, a.last_time
FROM datasets d LEFT JOIN a ON a.dataset_id = d.dataset_id
"""


def missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Days without readings inside each series' span."""
    return rec_ops.missing_days(tables.records(spark, root))


MISSING_DAYS_SQL = """
WITH days AS (SELECT DISTINCT dataset_id, CAST(time AS DATE) AS date FROM records),
span AS (SELECT dataset_id, min(date) AS d0, max(date) AS d1 FROM days GROUP BY dataset_id),
cal AS (SELECT dataset_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT c.dataset_id, c.date FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.dataset_id = c.dataset_id AND d.date = c.date)
"""


def duplicate_record_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Series times held more than once, with conflicting values flagged."""
    return rec_ops.duplicate_record_conflicts(tables.records(spark, root))


DUPLICATE_RECORD_CONFLICTS_SQL = """
WITH r AS (SELECT dataset_id, time, loaded_at,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM records)
SELECT dataset_id, time, count(*) AS n_rows,
       count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_values,
       count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) > 1 AS conflict,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM r GROUP BY dataset_id, time HAVING count(*) > 1
"""


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Readings per series and day that reached the store over a day late."""
    return rec_ops.late_records(tables.records(spark, root))


LATE_RECORDS_SQL = """
SELECT dataset_id, CAST(time AS DATE) AS date, count(*) AS n_rows,
       count(CASE WHEN epoch_us(loaded_at) - epoch_us(time) > 86400000000 THEN 1 END) AS n_late,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(time)) / 1000000.0) AS BIGINT) AS max_delay_s
FROM records GROUP BY dataset_id, CAST(time AS DATE)
"""


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    """Readings of series missing from the catalogue."""
    return rec_ops.orphan_records(tables.records(spark, root), tables.datasets(spark, root))


ORPHAN_RECORDS_SQL = """
SELECT dataset_id, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time
FROM records r WHERE NOT EXISTS (SELECT 1 FROM datasets d WHERE d.dataset_id = r.dataset_id)
GROUP BY dataset_id
"""


def records_upsert(
    spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Build a store from rows loaded before ``cutoff`` and merge the rest in.

    The store is kept by day, so the merge rewrites only the days it touches.
    """
    records = tables.records(spark, root)
    c = F.lit(cutoff).cast("timestamp_ntz")
    store = new_work_dir(spark, "records_upsert")
    buckets = buckets_for(spark, tables.table_path(root, "records"), days=183)
    upsert_into_store(spark, records.where(F.col("loaded_at") < c), store, buckets)
    upsert_into_store(spark, records.where(F.col("loaded_at") >= c), store, buckets)
    return read_store(spark, store)


RECORDS_UPSERT_SQL = """
WITH r AS (SELECT dataset_id, time, loaded_at,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM records)
SELECT dataset_id, time,
       arg_max_null(v, (loaded_at, v IS NOT NULL, coalesce(v, 0.0))) AS value,
       max(loaded_at) AS loaded_at
FROM r GROUP BY dataset_id, time
"""


def records_csv_export(
    spark: SparkSession,
    root: str,
    first_day: str = "2024-08-01",
    last_day: str = "2024-08-02",
) -> DataFrame:
    """Records of a date range written as CSV import files and read back."""
    rows = tables.records(spark, root).where(within_days("time", first_day, last_day))
    path = new_work_dir(spark, "records_csv")
    pub.write_records_csv(rows, path, pub.CSV_TIME_FORMAT_US)
    return pub.read_records_csv(spark, path, pub.CSV_TIME_FORMAT_US)


RECORDS_CSV_EXPORT_SQL = """
SELECT time, dataset_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM records
WHERE time >= TIMESTAMP '2024-08-01 00:00:00' AND time < TIMESTAMP '2024-08-03 00:00:00'
"""


def daily_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median per value type, site and level."""
    o = observations(tables.records(spark, root), tables.datasets(spark, root))
    return approx.daily_median_approx(o)


def valuetype_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of every value type's readings."""
    o = observations(tables.records(spark, root), tables.datasets(spark, root))
    return approx.valuetype_quantiles_approx(o)


def active_series_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of reporting series and sites per day."""
    return approx.active_series_approx(tables.records(spark, root), tables.datasets(spark, root))

