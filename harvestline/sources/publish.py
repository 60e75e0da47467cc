"""Versioned publication of result tables, and CSV import files.

A published table lives under ``<root>/<name>/v=<number>``. Every
publication writes a new version folder and never touches earlier ones;
Spark's committer writes ``_SUCCESS`` only after all files of a version are
in place, so a reader that takes the highest version holding ``_SUCCESS``
never sees a partial write, and publishing one name leaves others alone.
Listing goes through the Hadoop file system API, so the same code serves
local folders and cluster storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from harvestline.functions.missing import nan_to_null

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str, name: str) -> list[tuple[int, bool]]:
    fs, base = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        if not st.isDirectory():
            continue
        m = _VERSION.match(st.getPath().getName())
        if m:
            done = fs.exists(st.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), done))
    return sorted(out)


def version_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/v={version:06d}"


def publish(spark: SparkSession, df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the next version of ``name``; return its folder."""
    existing = _versions(spark, root, name)
    version = (existing[-1][0] + 1) if existing else 1
    path = version_path(root, name, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def completed_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    return [v for v, done in _versions(spark, root, name) if done]


def read_version(spark: SparkSession, root: str, name: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, name, version))


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of the latest completed version of ``name``."""
    done = completed_versions(spark, root, name)
    if not done:
        raise FileNotFoundError(f"no completed version of {name!r} under {root}")
    return read_version(spark, root, name, done[-1])


# ------------------------------------------------- tables kept by partition

# What Spark names the folder of a NULL partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_folder(by: Sequence[str]) -> Column:
    parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(_NULL_PARTITION))) for c in by]
    return F.concat_ws("/", *parts).alias("partition")


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str, by: Sequence[str]) -> None:
    """Replace the partitions of ``table`` that ``rows`` touch, keep all others.

    The rows go to a folder of their own. Only then does a new version of the
    manifest, which names the current folder of every partition, switch
    readers over. A job that dies earlier leaves the table as it was. The
    driver handles the names of folders, as for any file listing.
    """
    run = f"run={uuid.uuid4().hex}"
    rows.repartition(*by).write.partitionBy(*by).parquet(f"{table}/data/{run}")
    files = spark.read.parquet(f"{table}/data/{run}").inputFiles()
    current = {}
    if completed_versions(spark, table, "manifest"):
        current = {r["partition"]: r["run"] for r in read_latest(spark, table, "manifest").collect()}
    current |= {f.split(f"/{run}/")[1].rsplit("/", 1)[0]: run for f in files}
    manifest = spark.createDataFrame(list(current.items()), "partition string, run string")
    publish(spark, manifest.coalesce(1), table, "manifest")


def read_partitions(
    spark: SparkSession, table: str, touched: DataFrame | None = None
) -> DataFrame | None:
    """Current rows of a table kept by :func:`replace_partitions`.

    With ``touched`` (distinct values of the partition columns), only those
    partitions are read. ``None`` if there is nothing to read. The driver
    handles the folder names, as for any file listing.
    """
    if not completed_versions(spark, table, "manifest"):
        return None
    manifest = read_latest(spark, table, "manifest")
    if touched is not None:
        manifest = manifest.join(touched.select(_partition_folder(touched.columns)), "partition", "left_semi")
    paths = [f"{table}/data/{r['run']}/{r['partition']}" for r in manifest.collect()]
    return spark.read.option("basePath", f"{table}/data").parquet(*paths) if paths else None


# ------------------------------------------------------------- CSV records

RECORDS_CSV_SCHEMA = StructType(
    [
        StructField("time", TimestampNTZType()),
        StructField("dataset_id", LongType()),
        StructField("value", DoubleType()),
    ]
)
# Text form of reading times in import files.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_TIME_FORMAT_US = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_records_csv(df: DataFrame, path: str, time_format: str = CSV_TIME_FORMAT) -> str:
    """Long records as CSV files with a ``time,dataset_id,value`` header.

    Missing readings (NULL or NaN) are written as empty fields. ``path``
    must not exist yet.
    """
    out = df.select("time", "dataset_id", nan_to_null("value").alias("value"))
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("timestampNTZFormat", time_format)
        .csv(path)
    )
    return path


def read_records_csv(spark: SparkSession, path: str, time_format: str = CSV_TIME_FORMAT) -> DataFrame:
    return (
        spark.read.schema(RECORDS_CSV_SCHEMA)
        .option("header", True)
        .option("timestampNTZFormat", time_format)
        .option("mode", "FAILFAST")
        .csv(path)
    )
