"""Continuous conversion of logger files landing in a folder.

Each landed file is read whole (one row per file, so a file never splits
across micro-batches), cut into numbered lines and converted exactly as the
batch conversion does, with the channel map read as a static table.
Accepted records and quarantined files are written per micro-batch into
their own folder, so a batch replayed after a failure overwrites its own
output and a restart from the checkpoint neither loses nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harvestline.operators.channels import convert_files
from harvestline.sources.logger import CHANNELS


def file_lines(files: DataFrame) -> DataFrame:
    """``(source_file, line_no, line)`` from whole-file rows ``(source_file, content)``.

    A final line break does not start an extra empty line.
    """
    lines = files.select(
        "source_file",
        F.posexplode(F.split(F.regexp_replace("content", r"\n$", ""), "\n")).alias("pos", "line"),
    )
    return lines.select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def convert_batch(
    spark: SparkSession,
    files: DataFrame,
    batch_id: int,
    channel_map: DataFrame,
    out: str,
    channels: Sequence[str] = CHANNELS,
) -> None:
    records, quarantine = convert_files(file_lines(files), channel_map, channels)
    out = out.rstrip("/")
    records.write.mode("overwrite").parquet(f"{out}/records/batch={batch_id}")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")


def start_ingest(
    spark: SparkSession,
    landing: str,
    channel_map: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    channels: Sequence[str] = CHANNELS,
) -> StreamingQuery:
    """Convert every file that has landed, then stop; resumable from ``checkpoint``."""
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("content"))
    )
    return (
        files.writeStream.foreachBatch(
            lambda df, i: convert_batch(spark, df, i, channel_map, out, channels)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_records(spark: SparkSession, out: str) -> DataFrame:
    """All accepted records so far, as a set."""
    return spark.read.parquet(f"{out.rstrip('/')}/records").select("time", "dataset_id", "value").distinct()


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/quarantine").select("source_file", "datalogger", "reason")
