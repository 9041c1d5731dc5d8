import random

import numpy as np
import pytest

from fleetlake.llm import binary_fuse, simhash
from fleetlake.llm.components import connected_components
from fleetlake.llm import exact_dedup
from fleetlake.llm.exact_dedup import find_copies, find_copies_since, save_snapshot
from fleetlake.llm.simhash import fingerprint_links, near_duplicates
from tests.llm import brute


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 50_000])
def test_filter_knows_its_keys(n):
    random = np.random.default_rng(n)
    keys, others = random.integers(-2**63, 2**63 - 1, n), random.integers(-2**63, 2**63 - 1, 20_000)
    made = binary_fuse.build(np.concatenate([keys, keys[:5]]))
    assert made.contains(keys).all()
    assert made.contains(others).mean() < 0.01
    assert n < 1000 or made.table.size < 1.5 * n


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_exact_copies_match_brute_force(odd_docs, odd_rows, digest_bytes):
    """One-byte digests collide all the time, so there the comparison of bytes has to settle the groups."""
    got = find_copies(odd_docs, digest_bytes).collect()
    want = brute.exact_groups(odd_rows)
    assert {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in got} == want
    assert len(got) == len(want)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_exact_copies_of_nothing(no_docs):
    assert find_copies(no_docs).columns[:5] == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert find_copies(no_docs).count() == 0


def test_later_batch_gives_the_groups_of_one_run_over_both(spark, odd_docs, odd_rows, tmp_path):
    docs = odd_docs.select("doc_id", "text")
    first, later = docs.filter("doc_id % 3 = 0 OR doc_id < 8"), docs.filter("coalesce(doc_id % 3, 1) <> 0")
    save_snapshot(first, str(tmp_path / "snapshot"))
    got = sorted(map(repr, find_copies_since(later, first, str(tmp_path / "snapshot")).collect()))
    assert got == sorted(map(repr, find_copies(first.unionByName(later)).collect()))


def test_without_room_for_filters_all_texts_are_compared(odd_docs, odd_rows, monkeypatch):
    want = sorted(map(repr, exact_dedup.drop_copies(odd_docs).collect()))
    monkeypatch.setattr(exact_dedup, "SCREENED_KEYS", 0)
    assert sorted(map(repr, exact_dedup.drop_copies(odd_docs).collect())) == want
    assert len(want) == len({text for _, text in brute.exact_groups(odd_rows)})


def test_near_duplicates_match_brute_force(odd_docs, odd_rows):
    got = near_duplicates(odd_docs, 3, 2).collect()
    prints = {i: brute.simhash(t) for i, t in odd_rows if i is not None}
    assert {r.doc_id: r.fingerprint for r in got if r.doc_id is not None} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == brute.components(prints, 2)
    assert len(got) == len(odd_rows)
    assert len({r.component_id for r in got}) < len({r.fingerprint for r in got})


def test_near_duplicates_of_nothing(no_docs):
    assert near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("distance,long_list", [(0, 4096), (1, 4096), (2, 4096), (2, 2), (3, 8), (6, 4096)])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, distance, long_list):
    """Also when lists count as long from a few members on and are posted again under more positions."""
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    make = random.Random(distance)
    prints = {make.getrandbits(64) for _ in range(30)}
    for start in list(prints)[:10]:
        for _ in range(12):
            start ^= sum(1 << b for b in make.sample(range(64), make.randint(1, distance + 2)))
            prints.add(start)
    signed = {p: p - 2**64 if p >> 63 else p for p in prints}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed.values()], "print long"), distance)
    label = {p: p for p in signed.values()} | {r.node: r.component for r in connected_components(links).collect()}
    want = brute.components({s: p for p, s in signed.items()}, distance)
    assert label == want


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, i) for i in range(1001, 1400)] + [(1000, 1000), (1001, 1000)]
    got = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1400)}
    assert len(got) == 601
