"""Readers for the harmonisation tables stored as Parquet under one folder.

Each table is ``<root>/<name>.parquet``. Readers only name columns; the
scan prunes the rest and receives every filter written against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "records",
    "datasets",
    "valuetypes",
    "logger_lines",
    "channel_map",
    "field_samples",
    "plot_ids",
    "variable_aliases",
    "workbook_cells",
    "var_dictionary",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def records(spark: SparkSession, root: str) -> DataFrame:
    """Readings ``(dataset_id, time, value, loaded_at)``."""
    return read_table(spark, root, "records")


def datasets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "datasets")


def valuetypes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "valuetypes")


def logger_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "logger_lines")


def channel_map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "channel_map")


def field_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "field_samples")


def plot_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plot_ids")


def variable_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "variable_aliases")


def workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workbook_cells")


def var_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "var_dictionary")
