"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup side, as text, that may still be broadcast. Dimension tables
# (datasets, channel maps, id tables, rules) sit far below this at any
# realistic scale; beyond it the join falls back to a shuffle.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Rows that a task gets on average where a shuffle is sized by its input.
ROWS_PER_TASK = 500_000


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Return ``broadcast(df)`` when the rows of ``df`` are small altogether.

    One small job over the lookup side measures the rows written as JSON, so
    wide rows and long arrays count by their size. Larger inputs are returned
    unchanged and Spark plans a shuffle join.
    """
    row = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    size = df.select(row.alias("bytes")).agg(F.sum("bytes")).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def partitions_for(df: DataFrame) -> int:
    """Partitions that share out the rows of ``df``, so that the memory of one
    task does not grow with the table. Counting a stored table reads no rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh folder under the
    system temporary directory is taken and registered, since a local
    session is a single machine. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="harvestline-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small, reused intermediate once and cut its lineage.

    The rows go to the shared checkpoint folder (reliable, survives lost
    executors), so later uses read them instead of recomputing the plan.
    They are cached while the checkpoint is written, so the plan runs once.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder, for results of any size that
    several later steps read."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A location no earlier run used, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/work/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def local_session(app: str = "harvestline", cores: int | str = "*") -> SparkSession:
    """A local session configured the way the library expects."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
