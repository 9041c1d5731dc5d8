"""File readers and writers: CSV, JSON, Parquet, text documents and write modes.

Readers take explicit schemas wherever one is known; inference is only used
by :func:`read_csv_inferred`, which exists to read exports of unknown shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlake.sources.folders import document_writer
from fleetlake.workspace import scratch_folder


def write_documents(documents: DataFrame, root: str, folders: Sequence[str]) -> None:
    """Write one text line per row under ``root/<folder>=<value>/...``.

    ``documents`` holds the folder columns and a string column ``value``. Rows
    are clustered by folder first so each folder gets one file, and only the
    folders present are replaced. Tasks write the files themselves; folders that
    hold files of another writer are left to a dynamic partition overwrite.
    """
    spark = documents.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    rows = documents.select(*folders, "value").repartition(n, *folders).sortWithinPartitions(*folders)
    with scratch_folder(spark, "documents-left") as left:
        rows.mapInArrow(document_writer(root, list(folders)), rows.schema).write.parquet(left)
        others = spark.read.schema(rows.schema).parquet(left)
        if not others.isEmpty():
            others.repartition(n, *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                *folders
            ).text(root)


def write_csv(df: DataFrame, path: str, mode: str, header: bool = False) -> None:
    """CSV with NULL and empty text both written as an empty field.

    ``mode`` is one of 'overwrite' (replace the folder), 'append' (add files,
    keep what is there), 'ignore' (do nothing if the folder exists) and
    'error' (raise if it exists).
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row and inferred column types (an extra pass over the data)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_csv_with_schema(spark: SparkSession, path: str, schema: str | T.StructType, header: bool = True) -> DataFrame:
    """CSV read under a declared DDL string or StructType; empty fields read as NULL."""
    return spark.read.schema(schema).option("header", header).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One JSON object per line, read with a fixed schema."""
    return spark.read.schema(schema).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def save_table(df: DataFrame, name: str) -> None:
    """Managed Parquet table in the session catalog, replacing an earlier version."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
