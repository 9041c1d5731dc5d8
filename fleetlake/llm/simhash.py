"""Near-duplicate detection with SimHash fingerprints and an inverted index over their bytes.

A fingerprint has eight bytes. If two differ in at most d bits, they share at
least 8 - d bytes at the same positions. The index posts each distinct
fingerprint under combinations of positional bytes chosen so that every such
pair meets at least once. Pairs that meet have their shared bytes tallied, those
with 8 - d or more are kept, and their differing bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import map_batches, text_bytes, written
from fleetlake.llm.components import connected_components

LONG_LIST = 4096


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits (0 to 6); component_id is the smallest doc_id that links lead to. A
    document without words has fingerprint zero and links like any other. Ids are
    whole numbers or strings.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must lie between 0 and 6")
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = connected_components(fingerprint_links(distinct.select("print"), max_distance))
    labelled = distinct.join(nodes.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(labelled.join(smallest, "component").select("print", "component_id"), "named-fingerprints")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, print): the fingerprint as a signed 64-bit number."""
    kind = "string" if dict(docs.dtypes)["doc_id"] == "string" else "long"

    def prints(ids: list, texts: list) -> dict:
        return {"doc_id": ids, "print": [simhash(text, shingle_words) for text in texts]}

    return map_batches(docs.select("doc_id", text_bytes().alias("text")), prints, f"doc_id {kind}, print long")


def simhash(text: bytes, shingle_words: int, seed: int = 42, block: int = 1 << 16) -> int:
    """A bit is 1 if it is set in more than half of the XXH64 hashes of the word shingles, repeats included."""
    words = text.lower().split()  # on bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), block):
        spans = zip(first[at:at + block].tolist(), last[at:at + block].tolist())
        hashes = np.array([digest(joined[i:j], seed) for i, j in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits of each other.

    Positions are cut into d + 2 runs. At most d of them hold a difference, so
    two runs are alike, and the index has a list for each two runs. A list longer
    than ``LONG_LIST`` is posted again under 8 - d positions; such a list holds at
    most 256 ** d fingerprints whatever the size of the corpus. A list gives
    fewer links than it has members.
    """
    if max_distance == 0:
        return distinct.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    runs = np.array_split(np.arange(8), max_distance + 2)
    pairs = [(*map(int, x), *map(int, y)) for x, y in combinations(runs, 2)]
    posted = _post(distinct, pairs)
    sizes = posted.groupBy("positions", "shared").agg(F.count("*").alias("n")).filter("n > 1")
    sizes = written(sizes, "index-lists")
    short = posted.join(sizes.filter(F.col("n") <= LONG_LIST), ["positions", "shared"])
    crowded = posted.join(sizes.filter(F.col("n") > LONG_LIST), ["positions", "shared"], "left_semi")
    finer = _post(crowded.select("print").distinct(), list(combinations(range(8), 8 - max_distance)))
    lists = short.select("positions", "shared", "print").unionByName(
        finer.select((F.col("positions") + len(pairs)).alias("positions"), "shared", "print")
    ).groupBy("positions", "shared").agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1)

    def linked(lists: list) -> dict:
        found = [link for prints in lists for link in links_within(prints, max_distance)]
        return {"a": [a for a, _ in found], "b": [b for _, b in found]}

    return map_batches(lists.select("prints"), linked, "a long, b long")


def _post(distinct: DataFrame, combos: list[tuple[int, ...]]) -> DataFrame:
    masks = [sum(0xFF << 8 * i for i in positions) for positions in combos]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posts = F.array(*[
        F.struct(F.lit(i).alias("positions"), F.col("print").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(signed)
    ])
    return distinct.select("print", F.explode(posts).alias("post")).select("post.positions", "post.shared", "print")


def links_within(prints: list[int], max_distance: int, cells: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Links each connected group in one list of the index to its first member."""
    left = np.sort(np.array(prints, np.int64)).view(np.uint64)
    while left.size > 1:
        start, left = left[0], left[1:]
        open_ = np.array([start], np.uint64)
        while open_.size and left.size:
            some = max(1, cells // left.size)
            now, open_ = open_[:some], open_[some:]
            differ = now[:, None] ^ left[None, :]
            bits = differ | (differ >> np.uint64(4))
            bits |= bits >> np.uint64(2)
            bits |= bits >> np.uint64(1)
            shared = 8 - np.bitwise_count(bits & np.uint64(0x0101010101010101))
            near = ((shared >= 8 - max_distance) & (np.bitwise_count(differ) <= max_distance)).any(axis=0)
            for other in left[near].view(np.int64).tolist():
                yield int(start.view(np.int64)), other
            open_, left = np.concatenate([open_, left[near]]), left[~near]
