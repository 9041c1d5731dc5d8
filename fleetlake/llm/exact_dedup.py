"""Exact de-duplication against immutable snapshots, screened by static filters.

A snapshot holds one entry for each distinct text: its digest, the document
that stays and the number of copies. Entries lie in buckets by digest, and each
bucket has a binary fuse filter. A new batch is first grouped by digest, which
settles the copies inside it; the filters then tell which of its digests may be
in the snapshot, and only those are joined with the exact buckets. Before
documents count as copies, their bytes are compared. Another filter, over the
digests of groups, screens the documents for that, so that only the texts of
copies are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import binary_fuse
from fleetlake.llm.common import map_batches, slices, temporary_folder, text_bytes, unused_name, written

BUCKET_KEYS = 1_000_000
#: Most digests whose filters (about nine bits each) are sent to every task; beyond, all texts are compared.
SCREENED_KEYS = 50_000_000
FILTER = "bucket long, seed long, segment long, filter binary"
DOCUMENTS = "doc_id long, text_sha256 string, digest binary, key long, repeats long, bucket long"
ENTRIES = "bucket long, key long, digest binary, keep_id long, group_size long"


def find_copies(docs: DataFrame, digest_bytes: int = 32) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, repeats.

    Texts are equal when identical after lower-casing A-Z; a NULL text is
    empty. Of equal texts the document with the largest doc_id stays, and a
    NULL doc_id is smaller than any other. Repeated rows with the same doc_id
    and text are one document and come back once, with their number as
    ``repeats``. The documents with the larger ids form the snapshot, the others
    the batch that is screened against it. ``digest_bytes`` shortens the digests
    that documents are grouped by; the result stays the same because bytes are
    compared.
    """
    documents = written(distinct_documents(docs, digest_bytes), "digests")
    n, middle = documents.agg(F.count("*"), F.percentile_approx("doc_id", 0.5)).first()
    documents = _in_buckets(documents, _bucket_count(docs.sparkSession, n))
    later = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    folder = temporary_folder(docs.sparkSession, "snapshot")
    _write_entries(documents.filter(later), folder)
    return _settle(docs, documents, documents.filter(~later), folder, digest_bytes)


def save_snapshot(docs: DataFrame, folder: str) -> None:
    """Writes the snapshot of ``docs`` to a new folder, for batches that come later."""
    spark, documents = docs.sparkSession, written(distinct_documents(docs), "digests")
    buckets = _bucket_count(spark, documents.count())
    spark.range(buckets).agg(F.count("*").alias("buckets")).write.parquet(f"{folder}/buckets")
    _in_buckets(documents, buckets).write.parquet(f"{folder}/documents")
    _write_entries(spark.read.schema(DOCUMENTS).parquet(f"{folder}/documents"), folder)


def find_copies_since(batch: DataFrame, known_docs: DataFrame, folder: str) -> DataFrame:
    """What ``find_copies`` gives for ``known_docs`` and ``batch`` together.

    ``folder`` holds the snapshot of ``known_docs``, whose texts are read again
    only to compare bytes. Rows of the batch that repeat a known document are
    counted with it.
    """
    spark = batch.sparkSession
    known = spark.read.schema(DOCUMENTS).parquet(f"{folder}/documents")
    buckets = spark.read.schema("buckets long").parquet(f"{folder}/buckets").first().buckets
    fresh = written(_in_buckets(distinct_documents(batch), buckets), "digests")
    same = ["text_sha256", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")]
    seen = screen(fresh, _filters(spark, folder)).select(*same)
    again = written(known.select(*same).join(seen, ["text_sha256", "id"], "left_semi"), "repeated-documents")
    new = fresh.withColumn("id", same[1]).join(again, ["text_sha256", "id"], "left_anti").drop("id")
    columns = [c for c in known.columns if c != "repeats"]
    documents = known.unionByName(fresh).groupBy(*columns).agg(F.sum("repeats").alias("repeats"))
    docs = known_docs.select("doc_id", "text").unionByName(batch.select("doc_id", "text"))
    return _settle(docs, documents, new, folder)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``find_copies`` keeps, one for each document.

    Of rows with one doc_id and equal texts the one with the least text (then
    the least other columns) stays. Only rows that have a copy are shuffled.
    """
    found = written(find_copies(docs), "copies").filter("group_size > 1 OR repeats > 1")
    digest, copied = unused_name(docs, "digest"), unused_name(docs, "copied")
    marked = _marked(docs, key_filters(found.select(F.unhex("text_sha256").alias("digest"))), digest, copied)
    order = ["text", *(c for c, kind in docs.dtypes if c != "text" and "map<" not in kind and kind != "variant")]
    document = F.concat(F.col(digest), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    rows = marked.filter(copied).groupBy(document.alias("document")).agg(
        F.min_by(F.struct(*docs.columns), F.struct(*order)).alias("row")
    )
    verdicts = found.select(
        F.concat(F.unhex("text_sha256"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")).alias("document"),
        "kept",
    )
    stay = rows.join(verdicts, "document", "left").filter(F.coalesce("kept", F.lit(True))).select("row.*")
    return marked.filter(~F.col(copied)).select(*docs.columns).unionByName(stay)


def distinct_documents(docs: DataFrame, digest_bytes: int = 32) -> DataFrame:
    """doc_id, text_sha256, the digest that groups documents, its first eight bytes as a number, and the number of rows."""

    def hashed(ids: list, texts: list) -> dict:
        full = [_digest(text) for text in texts]
        short = [d[:digest_bytes] for d in full]
        return {
            "doc_id": ids, "text_sha256": [d.hex() for d in full], "digest": short,
            "key": [_key(d) for d in short],
        }

    rows = map_batches(
        docs.select("doc_id", text_bytes().alias("text")), hashed,
        "doc_id long, text_sha256 string, digest binary, key long",
    )
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("repeats"))


def distinct_texts(documents: DataFrame) -> DataFrame:
    """One row per digest; copies meet before the shuffle, so a large group of them stays cheap."""
    return documents.groupBy("bucket", "key", "digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def build_filters(entries: DataFrame) -> DataFrame:
    """One filter per bucket. Keys are distinct and hashed, so buckets are even and of bounded size."""

    def build(table: pa.Table) -> pa.Table:
        made = binary_fuse.build(table["key"].to_numpy())
        return pa.table({
            "bucket": table["bucket"][:1], "seed": [made.seed], "segment": [made.segment], "filter": [made.table.tobytes()],
        })

    return entries.select("bucket", "key").groupBy("bucket").applyInArrow(build, FILTER)


def screen(batch: DataFrame, filters: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose digest may be in the snapshot: all that are, and few others."""

    def check(rows: pa.Table, made: pa.Table) -> pa.Table:
        if not made.num_rows:
            return rows.slice(0, 0)
        return rows.filter(pa.array(_filter_of(made.to_pylist()[0]).contains(rows["key"].to_numpy())))

    return batch.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(check, batch.schema)


def key_filters(digests: DataFrame) -> Broadcast | None:
    """Filters over the digests for every task, by bucket; None if there are more than ``SCREENED_KEYS``."""

    def keyed(digests: list) -> dict:
        return {"key": [_key(digest) for digest in digests]}

    keys = written(map_batches(digests.select("digest"), keyed, "key long").distinct(), "screened-keys")
    n = keys.count()
    if n > SCREENED_KEYS:
        return None
    buckets = n // BUCKET_KEYS + 1
    made = build_filters(keys.withColumn("bucket", F.pmod("key", F.lit(buckets)))).collect()
    filters = [None] * buckets
    for row in made:
        filters[row.bucket] = _filter_of(row.asDict())
    return keys.sparkSession.sparkContext.broadcast(filters)


def copied_texts(docs: DataFrame, filters: Broadcast | None, digest_bytes: int) -> DataFrame:
    """(doc_id, digest, normal) of the documents that ``filters`` let through, with the bytes of the lower-cased text."""

    def chosen(ids: list, texts: list) -> dict:
        digests = [_digest(text)[:digest_bytes] for text in texts]
        rows = np.flatnonzero(_held(filters, digests)).tolist()
        return {
            "doc_id": [ids[i] for i in rows], "digest": [digests[i] for i in rows], "normal": [texts[i].lower() for i in rows],
        }

    return map_batches(
        docs.select("doc_id", text_bytes().alias("text")), chosen, "doc_id long, digest binary, normal binary"
    )


def _settle(docs: DataFrame, documents: DataFrame, batch: DataFrame, folder: str, digest_bytes: int = 32) -> DataFrame:
    """Joins a batch with the snapshot under ``folder`` and compares the bytes of what seems to be equal."""
    spark = docs.sparkSession
    entries = spark.read.schema(ENTRIES).parquet(f"{folder}/entries")
    batch = written(distinct_texts(batch), "batch-entries")
    known = screen(batch, _filters(spark, folder)).join(entries.select("digest"), "digest", "left_semi")
    sizes = entries.select("digest", "keep_id", "group_size").join(
        known.select("digest", F.col("keep_id").alias("other"), F.col("group_size").alias("more")), "digest", "left"
    ).select(
        "digest", F.greatest("keep_id", "other").alias("keep_id"),
        (F.col("group_size") + F.coalesce("more", F.lit(0))).alias("group_size"),
    )
    new = batch.join(known.select("digest"), "digest", "left_anti").select("digest", "keep_id", "group_size")
    groups = written(sizes.unionByName(new), "digest-groups")

    copied = key_filters(groups.filter("group_size > 1"))
    texts = copied_texts(docs, copied, digest_bytes)
    differing = written(
        texts.select("digest", "normal").distinct().groupBy("digest").count().filter("count > 1").select("digest"),
        "differing-texts",
    )
    columns = ["doc_id", "keep_id", "group_size", "text_sha256", "repeats"]
    agreed = documents.join(groups, "digest")
    if differing.isEmpty():
        return _with_verdict(agreed.select(*columns))
    apart = texts.join(differing, "digest", "left_semi").groupBy("doc_id", "normal").agg(F.count("*").alias("repeats"))
    settled = apart.join(
        apart.groupBy("normal").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "normal"
    ).withColumn("text_sha256", F.sha2("normal", 256))
    return _with_verdict(
        agreed.join(differing, "digest", "left_anti").select(*columns).unionByName(settled.select(*columns))
    )


def _with_verdict(found: DataFrame) -> DataFrame:
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return found.select("doc_id", "keep_id", "group_size", kept, "text_sha256", "repeats")


def _bucket_count(spark: SparkSession, n: int) -> int:
    return max(n // BUCKET_KEYS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _in_buckets(documents: DataFrame, buckets: int) -> DataFrame:
    return documents.withColumn("bucket", F.pmod("key", F.lit(buckets)))


def _write_entries(documents: DataFrame, folder: str) -> None:
    spark = documents.sparkSession
    distinct_texts(documents).write.parquet(f"{folder}/entries")
    entries = spark.read.schema(ENTRIES).parquet(f"{folder}/entries")
    build_filters(entries).write.parquet(f"{folder}/filters")


def _filters(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FILTER).parquet(f"{folder}/filters")


def _marked(docs: DataFrame, filters: Broadcast | None, digest: str, copied: str) -> DataFrame:
    """``docs`` with the digest of each text and whether ``filters`` let it through."""
    place = docs.columns.index("text")
    schema = docs.select("*", F.lit(b"").alias(digest), F.lit(True).alias(copied)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            digests = [_digest(text or b"") for text in batch.column(place).cast(pa.binary()).to_pylist()]
            columns = [*batch.columns, pa.array(digests, pa.binary()), pa.array(_held(filters, digests))]
            yield pa.record_batch(columns, names=[*batch.schema.names, digest, copied])

    return docs.mapInArrow(run, schema)


def _held(filters: Broadcast | None, digests: list[bytes]) -> np.ndarray:
    held = np.full(len(digests), filters is None)
    if filters is not None and digests:
        keys = np.array([_key(d) for d in digests], np.int64)
        buckets = keys % len(filters.value)
        for bucket in np.unique(buckets):
            if (made := filters.value[bucket]) is not None:
                rows = buckets == bucket
                held[rows] = made.contains(keys[rows])
    return held


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text.lower()).digest()  # on bytes, lower() changes A-Z only


def _key(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "little", signed=True)


def _filter_of(row: dict) -> binary_fuse.BinaryFuse:
    return binary_fuse.BinaryFuse(row["seed"], row["segment"], np.frombuffer(row["filter"], np.uint8))
