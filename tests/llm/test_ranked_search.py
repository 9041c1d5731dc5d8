import math
import re
from collections import Counter

import pytest

from fleetlake.llm import ranked_search
from fleetlake.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(rows, items, k=10):
    """Scores every document for every item."""
    docs = [(i, Counter(found)) for i, text in rows if (found := terms(text))]
    n, total = len(docs), sum(c.total() for _, c in docs)
    holding = Counter(term for _, c in docs for term in c)
    queries = {}
    for item_id, text in items:
        queries.setdefault(item_id, set()).update(terms(text))
    for item_id, query in queries.items():
        scored = []
        for doc_id, counts in docs:
            m = 10 + 90 * counts.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in query if counts[t]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, unnamed, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, None if unnamed else doc_id, -score


@pytest.fixture(scope="module")
def odd_items(odd_rows):
    """Made-up queries: parts of documents, single words, ties, repeated ids and texts without terms."""
    texts = [t for _, t in odd_rows if t]
    items = [(i, " ".join(t.split()[:40])) for i, t in enumerate(texts[:40])]
    return items + [(3, texts[50]), (100, "X"), (101, "ÉTÉ"), (102, None), (103, "?!"), (None, "two words"), (104, texts[-1] + " nowhere")]


@pytest.mark.parametrize("k,first,segment,queries", [(10, 16, 4_000_000, 1_000_000), (3, 1, 200, 1_000_000), (10, 2, 4_000_000, 300)])
def test_search_matches_a_plain_one(spark, odd_docs, odd_rows, odd_items, monkeypatch, k, first, segment, queries):
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", first)
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", queries)
    items = spark.createDataFrame([(*item, "?") for item in odd_items], "item_id long, text string, term string")
    got = Counter(map(tuple, search(odd_docs, items, k).collect()))
    assert got == Counter(plain_search(odd_rows, odd_items, k))


def test_search_stops_early_and_takes_empty_tables(spark, no_docs, odd_docs, sf001, monkeypatch):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    assert search(no_docs, items).collect() == []
    assert search(odd_docs, items.limit(0)).collect() == []


def test_lists_are_not_read_to_the_end():
    """Documents 0 to 9 hold both terms; the other 5000 hold one of them many times less."""
    import numpy as np
    import pyarrow as pa

    found = [[0, 1]] * 10 + [[i % 2] for i in range(5000)]
    counts = [[50, 50]] * 10 + [[1]] * 5000
    rows = pa.table({
        "doc_id": pa.array(range(5010), pa.int64()), "terms": pa.array([100] * 5010, pa.int64()),
        "found": pa.array(found, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int32())),
    })
    lists = ranked_search.ImpactLists(rows, np.array([700, 700]), 5010, 501_000)
    assert [row[2] for row in lists.best(np.array([0, 1]), 10, [])] == list(range(10))
    assert lists.seen.sum() < 100
