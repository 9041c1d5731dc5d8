"""Named Parquet tables kept side by side in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_source(folder: str, name: str) -> str:
    """A table's path for a stream. As a pattern it fits a single file as well as a folder of files."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"
