"""Ranked lexical search with the Best Position Algorithm (Akbarinia et al., 2007).

Each task holds the impact lists of its own documents: for every query term the
documents that have it, the largest contribution to a score first. A query reads
its lists from the top. Each document met is looked up in all the other lists at
once, which gives its score and marks its positions there as seen. Down to its
best position a list has been seen without a gap, so no other document can
score more than the impacts at the best positions add up to. Reading stops when
that sum is strictly below the k-th score, as an equal one could still win by its id.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import map_batches, slices, text_bytes, written

#: Turns A-Z into a-z and every ASCII character that is no letter or digit into a space.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Most (item, term) pairs that are answered in one pass over the documents.
QUERY_TERMS = 1_000_000
#: Postings in the lists that a task holds at a time.
SEGMENT_POSTINGS = 4_000_000
FIRST_DEPTH = 16
INDEX = "doc_id long, terms long, found array<int>, counts array<int>"


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters and digits and all other characters beyond
    ASCII, with A-Z in lower case. A term counts once per item, and its share of a
    score grows with its rarity and its number in the document and falls with
    the document's length. Equal scores rank by ascending doc_id, NULLs last;
    documents without any of the terms are left out. Repeated rows are documents
    of their own. Items with the same id count as one item; those without
    terms, NULL and empty texts included, find nothing.
    """
    kind = dict(items.dtypes)["item_id"]

    def terms(ids: list, texts: list) -> dict:
        pairs = [(i, term) for i, text in zip(ids, texts) for term in set(text.translate(TERM_BYTES).split())]
        return {"item_id": [i for i, _ in pairs], "term": [term for _, term in pairs]}

    queries = written(
        map_batches(items.select("item_id", text_bytes().alias("text")), terms, f"item_id {kind}, term binary").distinct(), "queries"
    )
    blocks = queries.count() // QUERY_TERMS + 1
    found = None
    for block in range(blocks):
        some = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        ranked = _search_block(docs, some, k, kind)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _search_block(docs: DataFrame, queries: DataFrame, k: int, kind: str) -> DataFrame:
    spark = docs.sparkSession
    wanted: dict[object, list[bytes]] = {}
    for row in queries.toLocalIterator():  # at most about ``QUERY_TERMS``
        wanted.setdefault(row.item_id, []).append(bytes(row.term))
    numbers = {term: i for i, term in enumerate(sorted({term for terms in wanted.values() for term in terms}))}
    index = written(index_documents(docs, numbers), "term-index")
    n, total = index.agg(F.count("*"), F.coalesce(F.sum("terms"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for row in index.select(F.explode("found").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row.term] = math.floor(1000 * math.log((2 * n + 2) / (2 * row["count"] + 1)))
    shared = spark.sparkContext.broadcast(
        (weights, [np.array(sorted(numbers[term] for term in terms)) for terms in wanted.values()], n, total)
    )
    schema = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items, n, total = shared.value
        best: list[list[tuple]] = [[] for _ in items]
        for rows in _segments(batches):
            lists = ImpactLists(rows, weights, n, total)
            for item, terms in enumerate(items):
                best[item] = lists.best(terms, k, best[item])
        out = [(item, None if unnamed else doc_id, -score) for item, top in enumerate(best) for score, unnamed, doc_id in top]
        if out:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    best = index.mapInArrow(run, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(wanted)), f"item int, item_id {kind}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document that has terms, with their number and how often it has those in ``numbers``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def counted(ids: list, texts: list) -> dict:
        known, rows = shared.value, []
        for doc_id, text in zip(ids, texts):
            if words := text.translate(TERM_BYTES).split():
                found = {known[word]: n for word, n in Counter(words).items() if word in known}
                rows.append((doc_id, len(words), list(found), list(found.values())))
        return dict(zip(("doc_id", "terms", "found", "counts"), zip(*rows) if rows else [[]] * 4))

    return map_batches(docs.select("doc_id", text_bytes().alias("text")), counted, INDEX)


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Joins batches until they hold ``SEGMENT_POSTINGS``."""
    held, size = [], 0
    for batch in (part for whole in batches for part in slices(whole)):
        held.append(batch)
        size += len(batch.column("found").flatten())
        if size >= SEGMENT_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


class ImpactLists:
    """The lists of one segment of the index, kept by document and by impact."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, n: int, total: int):
        rows = rows.combine_chunks()
        self.doc_ids = rows["doc_id"].fill_null(0).to_numpy()
        self.unnamed = rows["doc_id"].is_null().to_numpy()
        lengths = rows["terms"].to_numpy()
        sizes = rows["found"].combine_chunks().value_lengths().to_numpy()
        doc = np.repeat(np.arange(len(lengths)), sizes)
        term = rows["found"].combine_chunks().flatten().to_numpy()
        times = rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        spread = 10 + 90 * n * lengths // max(1, total)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * spread[doc]))
        some = np.flatnonzero(impact > 0)
        some = some[np.argsort(term[some], kind="stable")]
        self.documents = len(lengths)
        self.impact = impact[some]
        self.key = term[some].astype(np.int64) * self.documents + doc[some]  # ascending: by term, then document
        self.starts = np.searchsorted(self.key, np.arange(len(weights) + 1) * self.documents)
        self.by_impact = np.lexsort((-self.impact, term[some]))
        self.position = np.empty(len(some), np.int64)
        self.position[self.by_impact] = np.arange(len(some))
        self.seen = np.zeros(len(some), bool)

    def best(self, terms: np.ndarray, k: int, top: list[tuple]) -> list[tuple]:
        """The ``k`` least of ``top`` and the segment's (-score, unnamed, doc_id) for a query of these terms."""
        terms = terms[self.starts[terms] < self.starts[terms + 1]]
        starts, ends = self.starts[terms], self.starts[terms + 1]
        for start, end in zip(starts, ends):
            self.seen[start:end] = False
        reached, depth, step = starts.copy(), 0, FIRST_DEPTH
        while (reached < ends).any():
            # sorted access: the next positions of every list that were not met by a look-up
            ranges = [np.arange(s + depth, min(s + depth + step, e)) for s, e in zip(starts, ends) if s + depth < e]
            places = np.concatenate(ranges)
            met = np.unique(self.key[self.by_impact[places[~self.seen[places]]]] % self.documents)
            depth, step = depth + step, step * 2
            if met.size:
                top = self._merge(met, self._look_up(terms, met), k, top)
            for i, (at, end) in enumerate(zip(reached.tolist(), ends.tolist())):
                if at < end:
                    gap = int(np.argmin(self.seen[at:end]))
                    reached[i] = at + gap if not self.seen[at + gap] else end
            # beyond the end of a list there is nothing left to meet
            left = reached < ends
            most = self.impact[self.by_impact[np.maximum(reached[left] - 1, starts[left])]].sum()
            if len(top) == k and most < -top[-1][0]:
                break
        return top

    def _look_up(self, terms: np.ndarray, met: np.ndarray) -> np.ndarray:
        """Direct access: the scores of documents, whose positions in all lists become seen."""
        wanted = (terms[:, None].astype(np.int64) * self.documents + met).ravel()
        at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
        there = self.key[at] == wanted
        self.seen[self.position[at[there]]] = True
        return np.where(there, self.impact[at], 0).reshape(len(terms), -1).sum(axis=0)

    def _merge(self, met: np.ndarray, scores: np.ndarray, k: int, top: list[tuple]) -> list[tuple]:
        least = -top[-1][0] if len(top) == k else 1
        if len(scores) > k:
            least = max(least, int(np.partition(scores, -k)[-k]))
        good = scores >= least
        rows = zip((-scores[good]).tolist(), self.unnamed[met[good]].tolist(), self.doc_ids[met[good]].tolist())
        return heapq.nsmallest(k, [*top, *rows])
