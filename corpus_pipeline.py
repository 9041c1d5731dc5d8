"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before has kept. Its result is written to the shared scratch folder and read
again, so a lost executor costs at most one stage. All stages but the last return
the columns of ``documents``. A document is a doc_id with a text: texts that share
a doc_id, or have none, are judged each for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import decontaminate, exact_dedup, jobs, packing, quality, simhash
from fleetlake.llm.common import temporary_tables, text_bytes, unused_name, written
from fleetlake.sources.tables import read_table
from fleetlake.workspace import remove_folder, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, tables_dir, "labels")
    return quality.good_documents(docs, labels, learn=~jobs.quality_held_out())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the largest doc_id of each group of equal texts; of its repeated rows the one with the least text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    key = _key(F.sha2(text_bytes(), 256))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    return _without(docs, key, groups.filter("doc_id <> component_id").select("doc_id"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    key = _key(F.sha2(text_bytes(), 256))
    found = decontaminate.find_benchmark_items(
        docs.select(key.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark")
    )
    return _without(docs, key, found.select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_items),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``. Only the result's table stays in the scratch folder."""
    docs, before = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        folder = scratch_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            result = stage(spark, docs, tables_dir)
            result.write.parquet(folder)
        docs = spark.read.schema(result.schema).parquet(folder)
        if before:
            remove_folder(spark, before)
        before = folder
    return docs


def _key(digest: Column) -> Column:
    """Names a document by its doc_id and a digest of its text; sorts like doc_id, with NULL last."""
    number = F.lpad(F.hex(F.col("doc_id").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    return F.concat(F.coalesce(number, F.lit("NULL")), F.lit(" "), digest)


def _without(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not among ``keys``."""
    own, other = unused_name(docs, "document"), unused_name(docs, "dropped")
    dropped = written(keys.toDF(other).distinct(), "dropped")
    # few keys are sent to the texts, so that no text is shuffled
    dropped = dropped.hint("broadcast" if dropped.count() <= decontaminate.BROADCAST_ROWS else "shuffle_hash")
    return docs.withColumn(own, key).join(dropped, F.col(own) == F.col(other), "left_anti").drop(own)
