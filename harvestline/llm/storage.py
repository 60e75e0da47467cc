"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from harvestline.config import new_work_dir


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    It is computed once, and later steps depend on the files only. Large tables
    of text take less disk with ``zstd`` as ``compression``, for more time.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
