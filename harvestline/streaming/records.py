"""Keeping store tables current from a stream of arriving readings.

Readings arrive as Parquet files in a landing folder, in the order the
store received them. Each stream keeps a Structured Streaming checkpoint,
so a stopped job resumes at the first unprocessed file. Every sink write
is idempotent per micro-batch: a batch replayed after a failure rewrites
exactly what it wrote before.

Tables are partitioned by the reading's calendar date (the store also by a
hash bucket of the key), so a micro-batch only rewrites the partitions it
touches; a late row rewrites its own day's bucket. Rewritten partitions go
to new folders before a manifest switches readers to them, so a job that
dies in between loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from harvestline.functions.missing import nan_to_null
from harvestline.functions.timeofday import day_of
from harvestline.operators import records as rec_ops
from harvestline.sources import publish as pub

RECORDS_SCHEMA = StructType(
    [
        StructField("dataset_id", LongType()),
        StructField("time", TimestampNTZType()),
        StructField("value", DoubleType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Default buckets per day in the store; a key always falls in the same
# bucket, so a table keeps the count it was created with.
STORE_BUCKETS = 16
# Aim for about this many bytes per (day, bucket) partition.
TARGET_PARTITION_BYTES = 512 * 1024 * 1024


def read_arrivals(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving record files as a stream, oldest file first."""
    return (
        spark.readStream.schema(RECORDS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def _bucket(n: int = STORE_BUCKETS):
    return F.pmod(F.xxhash64("dataset_id", "time"), F.lit(n)).cast("int")


def buckets_for(spark: SparkSession, source: str, days: int) -> int:
    """Bucket count for a store fed from ``source`` spanning ``days`` days.

    Sized from the source's bytes on storage so that one (day, bucket)
    partition holds about ``TARGET_PARTITION_BYTES``.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    size = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
    per_day = size / max(days, 1)
    return max(1, int(-(-per_day // TARGET_PARTITION_BYTES)))


def upsert_into_store(
    spark: SparkSession, batch: DataFrame, table: str, buckets: int = STORE_BUCKETS
) -> None:
    """Merge one batch into the store: per series and time the latest value wins.

    Only the ``(date, bucket)`` partitions holding a key of the batch are
    read and rewritten. New and stored rows are shuffled once, straight to the
    partition that they are written to.
    """
    if batch.isEmpty():
        return
    place = {"date": day_of("time"), "bucket": _bucket(buckets)}
    rows = batch.select(*RECORDS_SCHEMA.names)
    current = pub.read_partitions(spark, table, rows.select(*[c.alias(n) for n, c in place.items()]).distinct())
    if current is not None:
        rows = rows.unionByName(current.select(*RECORDS_SCHEMA.names))
    merged = rec_ops.latest_per_key(rows.withColumns(place), list(place))
    pub.replace_partitions(spark, merged, table, list(place))


def start_upsert(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    buckets: int = STORE_BUCKETS,
) -> StreamingQuery:
    """Upsert every arriving file into ``table``; processes what has landed, then stops.

    ``buckets`` must stay the same for the life of a table (see
    :func:`buckets_for`).
    """
    stream = read_arrivals(spark, landing, files_per_batch)
    return (
        stream.writeStream.foreachBatch(lambda df, _id: upsert_into_store(spark, df, table, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_store(spark: SparkSession, table: str) -> DataFrame:
    rows = pub.read_partitions(spark, table)
    return spark.createDataFrame([], RECORDS_SCHEMA) if rows is None else rows.select(*RECORDS_SCHEMA.names)


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def daily_stats(stream: DataFrame) -> DataFrame:
    """Running daily statistics per series; state holds one row per series and day."""
    v = nan_to_null("value")
    return stream.groupBy("dataset_id", day_of("time").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_values"),
        F.sum(v).alias("sum_v"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


DAILY_COLUMNS = (
    "dataset_id", "date", "n_rows", "n_values", "mean", "min_value", "max_value",
    "sum_value", "first_time", "last_time",
)


def replace_daily_rows(spark: SparkSession, updated: DataFrame, table: str) -> None:
    """Replace the updated ``(dataset_id, date)`` rows of the daily table."""
    rows = updated.select(
        "dataset_id",
        "date",
        "n_rows",
        "n_values",
        (F.col("sum_v") / F.col("n_values")).alias("mean"),
        "min_value",
        "max_value",
        F.coalesce(F.col("sum_v"), F.lit(0.0)).alias("sum_value"),
        "first_time",
        "last_time",
    )
    rows = rows.persist()
    try:
        if rows.isEmpty():
            return
        merged = rows
        current = pub.read_partitions(spark, table, rows.select("date").distinct())
        if current is not None:
            kept = current.join(rows.select("dataset_id", "date"), ["dataset_id", "date"], "left_anti")
            merged = rows.unionByName(kept.select(*DAILY_COLUMNS))
        pub.replace_partitions(spark, merged, table, ["date"])
    finally:
        rows.unpersist()


def start_daily(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Maintain daily statistics; a late reading updates its own day again."""
    _use_rocksdb(spark)
    stats = daily_stats(read_arrivals(spark, landing, files_per_batch))
    return (
        stats.writeStream.outputMode("update")
        .foreachBatch(lambda df, _id: replace_daily_rows(spark, df, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    """The daily table; it exists once a reading has arrived."""
    rows = pub.read_partitions(spark, table)
    if rows is None:
        raise FileNotFoundError(f"no daily statistics under {table}")
    return rows.select(*DAILY_COLUMNS)


def pass_first_arrivals(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Write the readings of a batch that no earlier batch passed.

    Each batch writes its own folder, so a replayed batch overwrites exactly
    its own output and compares only against earlier batches, on the days
    it touches.
    """
    firsts = rec_ops.first_arrivals(batch).withColumn("date", day_of("time")).persist()
    try:
        days = [r["date"] for r in firsts.select("date").distinct().collect()]
        if not days:
            return
        new = firsts
        if _exists(spark, table):
            seen = (
                spark.read.parquet(table)
                .where((F.col("batch") < F.lit(batch_id)) & F.col("date").isin(days))
                .select("dataset_id", "time", "value")
            )
            cond = (
                firsts["dataset_id"].eqNullSafe(seen["dataset_id"])
                & firsts["time"].eqNullSafe(seen["time"])
                & firsts["value"].eqNullSafe(seen["value"])
            )
            new = firsts.join(seen, cond, "left_anti")
        (
            new.write.mode("overwrite")
            .partitionBy("date")
            .parquet(f"{table.rstrip('/')}/batch={batch_id}")
        )
    finally:
        firsts.unpersist()


def start_dedup(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Pass each distinct reading once, at its first arrival."""
    stream = read_arrivals(spark, landing, files_per_batch)
    return (
        stream.writeStream.foreachBatch(lambda df, i: pass_first_arrivals(spark, df, i, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_dedup(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*RECORDS_SCHEMA.names)
