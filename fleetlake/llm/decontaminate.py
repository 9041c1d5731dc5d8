"""Finds benchmark items inside documents by MinHash containment search.

Items are partitioned by size: by the number of words in a shingle, which is
smaller for items of a few words, and by the number of shingles in steps of two.
Each partition has MinHash sketches of its own length, the smallest hashes of an
item's shingles. A document that holds at least a share t of an item misses at
most (1 - t) of its shingles, so it holds all of the sketch but that many. Only
pairs for which this is so are candidates, however long the document is. The
containment of each candidate is then counted over all its shingles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlake.llm.common import written

NOT_WORDS = r"[^\p{L}\p{N}]+"
BROADCAST_ROWS = 1_000_000
#: How many shingles of a sketch a document has to hold at least, if the item has so many.
LEAST_HITS = 3


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8
) -> DataFrame:
    """(doc_id, item_id, shared, shingles, containment) for items that documents contain.

    Words are runs of letters and digits in lower case. An item with fewer than
    ``shingle_words`` words is a single shingle of that many words. Texts without
    words, NULL and empty ones included, contain nothing and are contained
    nowhere. Items with the same id count as one item, and so do documents.
    """
    words = _words("text")
    sized = items.select("item_id", words.alias("words")).withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
    widths = sorted(row.width for row in sized.select("width").distinct().collect() if row.width)  # at most ``shingle_words``
    hashed = sized.select("item_id", F.explode(F.flatten(F.array(F.array().cast("array<bigint>"), *[
        F.when(F.col("width") == width, _shingles(F.col("words"), width)).otherwise(F.array()) for width in widths
    ]))).alias("shingle"))
    own = written(hashed.distinct(), "item-shingles")
    sketches = written(_sketches(own, containment), "item-sketches")

    hits = _shared(docs, sketches, widths).join(sketches, "shingle")
    candidates = written(
        hits.groupBy("doc_id", "item_id").agg(F.count("*").alias("hits"), F.first("least_hits").alias("least_hits"))
        .filter("hits >= least_hits").select("doc_id", "item_id"), "candidates",
    )
    named = candidates.select(F.col("doc_id").alias("candidate")).distinct()
    if candidates.count() <= BROADCAST_ROWS:  # then only the ids move, not the texts
        named = F.broadcast(named)
    likely = docs.select("doc_id", "text").join(named, F.col("doc_id").eqNullSafe(F.col("candidate")), "left_semi")
    sought = own.join(candidates.select("item_id").distinct(), "item_id", "left_semi")
    held = _shared(likely, sought, widths).select(F.col("doc_id").alias("holder"), F.col("shingle").alias("held"))
    matched = candidates.join(own, "item_id").join(
        held, (F.col("shingle") == F.col("held")) & F.col("doc_id").eqNullSafe(F.col("holder"))
    )
    sizes = own.groupBy("item_id").agg(F.count("*").alias("shingles"))
    return (
        matched.groupBy("doc_id", "item_id").agg(F.count("*").alias("shared")).join(sizes, "item_id")
        .withColumn("containment", F.col("shared") / F.col("shingles"))
        .filter(F.col("containment") >= containment - 1e-9)
        .select("doc_id", "item_id", "shared", "shingles", "containment")
    )


def _sketches(own: DataFrame, containment: float) -> DataFrame:
    """(item_id, shingle, least_hits): each item's smallest hashes, and how many of them a document has that contains it."""
    item = Window.partitionBy("item_id")
    placed = own.withColumn("shingles", F.count("*").over(item)).withColumn(
        "place", F.row_number().over(item.orderBy("shingle"))
    )

    def missing(shingles: Column) -> Column:
        return F.floor(shingles * F.lit(1 - containment) + F.lit(1e-9))

    most = F.pow(F.lit(2), F.ceil(F.log2("shingles")))  # the largest size in the item's partition
    length = F.least(F.col("shingles"), missing(most) + LEAST_HITS)
    return placed.filter(F.col("place") <= length).select(
        "item_id", "shingle", (length - missing(F.col("shingles"))).alias("least_hits")
    )


def _shared(docs: DataFrame, wanted: DataFrame, widths: Iterable[int]) -> DataFrame:
    """(doc_id, shingle), once each, for the shingles of documents that are among ``wanted``."""
    known = wanted.select("shingle").distinct()
    if wanted.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    shingles = F.transform(F.array(_words("text")), lambda words: F.flatten(F.array(
        F.array().cast("array<bigint>"), *[_shingles(words, width) for width in widths]
    )))[0]
    # explode_outer, as explode() would have Spark filter on the shingles first and compute them twice
    return docs.select("doc_id", F.explode_outer(shingles).alias("shingle")).join(known, "shingle").select(
        "doc_id", "shingle"
    ).distinct()


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), NOT_WORDS), "")


def _shingles(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words."""
    return F.when(F.size(words) < width, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(width)]),
    ))
