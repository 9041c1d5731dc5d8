"""Each operator applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (
    decontaminate, exact_dedup, license_scan, packing, ppm, quality, ranked_search, simhash, token_files, url_filter,
    word_pieces,
)
from fleetlake.llm.common import id_remainder, temporary_folder, written
from fleetlake.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_held_out() -> Column:
    """A quarter of all documents, whose labels no classifier sees."""
    return id_remainder("doc_id", 4) == 2


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts?"""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def judge_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """May a page be used, going by its URL and by how good the texts of pages with similar URLs are?"""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", url_filter.page_text(F.col("html")).alias("text"))
    marked = quality.mark_bad(pages, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return url_filter.judge_urls(written(marked, "marked-pages"), bad=F.col("bad"))


def benchmark_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items?"""
    return decontaminate.find_benchmark_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which training sequence, and where in it, does each piece of a document go?"""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document under models of the corpus that leave out a fifth of it?"""
    return ppm.score_texts(read_table(spark, tables_dir, "documents"), held_out=id_remainder("doc_id", 5) == 1)


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences does each document name or quote?

    n_base, first_word, last_word and base_labels speak of phrases that stand in
    the text word for word; labels and score cover everything that was found.
    """
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["exact"] & s["phrase"])
    starts = F.transform(base, lambda s: s["first_word"])

    def names(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(base).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is each document, as labelled documents show it?"""
    scored = quality.score_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), learn=~quality_held_out()
    )
    return scored.select("doc_id", quality_held_out().alias("held_out"), "score", "predicted")


def piece_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many word pieces does each document have?"""
    return word_pieces.count_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path())


def benchmark_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ten documents answer each benchmark item best?"""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document lie in the files of token ids, going by the files themselves?"""
    folder = temporary_folder(spark, "token-files")
    token_files.write_tokens(
        read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder
    )
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
