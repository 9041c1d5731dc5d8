import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import ppm
from fleetlake.llm.common import id_remainder
from fleetlake.llm.decontaminate import find_benchmark_items
from fleetlake.llm.jobs import license_scan_job, tokenizer_path
from fleetlake.llm.license_scan import NOTICES, PHRASES, scan_licenses
from fleetlake.llm.packing import encoder, pack_documents, plan
from fleetlake.llm.ppm import ORDER, build_trie, byte_runs, divide_runs, log_probability, score_texts, summed
from fleetlake.llm.quality import FEATURES, fit, fourier, isotonic, learned, score_quality, statistics, text_statistics
from fleetlake.llm.word_pieces import PieceCounter, count_pieces, vocabulary
from tests.llm import brute


def contained(text, item, k=5):
    def words(t):
        return [x for x in re.split(r"[\W_]+", (t or "").lower()) if x]

    def shingles(w, k):
        return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if k else set()

    width = min(k, len(words(item)))
    own = shingles(words(item), width)
    return len(own & shingles(words(text), width)) / len(own) if own else 0


def test_benchmark_items_match_brute_force(spark, odd_docs, odd_rows):
    texts = dict(odd_rows)
    split = texts[5].split()
    changed = " ".join(split[:10] + ["new"] + split[10:60])
    items = [
        (0, " ".join(split[10:40])), (1, changed), (2, texts[3]), (3, "two words"), (4, ""), (5, None),
        (6, " ".join(texts[72].split()[-30:])), (7, "Two, Words!"), (8, " ".join(["new"] * 3 + split[10:20])),
        (9, " ".join(texts[72].split()[30_000:30_003])), (10, split[7]), (11, " ".join(split[20:26])), (12, " ".join(split[3:7])),
    ]
    rows = find_benchmark_items(odd_docs, spark.createDataFrame(items + items[:2], "item_id long, text string")).collect()
    want = {
        (i, j): round(contained(t, item), 9) for i, t in set(odd_rows) for j, item in items if contained(t, item) >= 0.8
    }
    assert {(r.doc_id, r.item_id): round(r.containment, 9) for r in rows} == want
    assert len(rows) == len(want) > 10


def test_benchmark_search_without_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "one two three four five six")], none.schema)
    assert find_benchmark_items(odd_docs, none).count() == 0
    assert find_benchmark_items(no_docs, some).count() == 0


def test_licenses(spark):
    mit, notice = PHRASES[0].text, NOTICES[0].text
    cut = notice.replace("granted free", "granted to you free")
    rows = [
        (0, f"x {mit.upper()}. Under the MIT, license; {mit} license"), (1, "CC BY-NC-4.0 cc by nc"), (2, None), (3, ""),
        (4, f"été {notice}"), (5, f"a b c {cut} d"), (6, "under the mit"), (7, "cc by"), (8, "Apache License, Version 20"),
        (0, "cc by nc"), (None, "ÉAll rights reserved"),
    ]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    spans = {(r.doc_id, r.n_words): [(s.label, s.first_word, s.last_word, s.exact) for s in r.spans] for r in got}
    n = len(notice.split())
    assert spans == {
        (0, 14): [("mit", 1, 4, True), ("mit", 5, 8, True), ("mit", 9, 12, True)],
        (1, 8): [("cc-by-nc", 0, 2, True), ("cc-by-nc", 5, 7, True)],
        (2, 0): [], (3, 0): [], (4, n + 1): [("mit", 1, n, True)], (5, n + 6): [("mit", 3, n + 4, False)],
        (6, 3): [], (7, 2): [], (8, 4): [], (0, 3): [("cc-by-nc", 0, 2, True)], (None, 3): [],
    }


def test_one_changed_word_keeps_the_label(spark, no_docs):
    """Made-up notices with one word replaced, other licences and versions, and a very long text around one."""
    changed = {t.label: t.text.split() for t in NOTICES if len(t.text.split()) > 8}
    rows = [(i, " ".join([*w[:5], "other", *w[6:]]), "?") for i, w in enumerate(changed.values())]
    rows += [(90, "Creative Commons Attribution 3.0", "?"), (91, "the MIT license, Apache License Version 1.1", "?"),
             (92, "word " * 300_000 + " ".join(changed["isc"]), "?")]
    got = {r.doc_id: {s.label for s in r.spans} for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()}
    assert all(label in got[i] for i, label in enumerate(changed))
    assert (got[90], got[91], got[92]) == ({"cc-by"}, set(), {"isc"})
    assert scan_licenses(no_docs).collect() == []


def test_license_counts_match_a_plain_search(spark, sf001):
    rows = {r.doc_id: r for r in license_scan_job(spark, sf001).collect()}
    for doc_id, text in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute.lower(text))
        starts = [
            (i, p.label) for p in PHRASES for k in [p.text.split()] for i in range(len(words)) if words[i:i + len(k)] == k
        ]
        row, places = rows[doc_id], [i for i, _ in starts]
        assert (row.n_words, row.n_base) == (len(words), len(starts))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in starts}))


def test_token_ids_are_those_of_the_tokenizer_file():
    exact = Tokenizer.from_file(tokenizer_path())
    encode = encoder(open(tokenizer_path(), encoding="utf-8").read())
    for text in [
        "", " ", "a", " a  b", "a\n b", "a \nb", "a\n\n b c\t d ", "end ", "end\n ", "\n", "\nA. B\nC", "it's we'll 's", "1²½ é ​x",
        "a <|endoftext|> b", "\x00 　 y", "a\r\nb c", " \n x", "x  y z", "a.\n\nB c", "word.\nThe next,\nline ", "a b c",
    ]:
        assert encode(text) == np.array(exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_token_ids_of_many_lines_without_blanks():
    exact = Tokenizer.from_file(tokenizer_path())
    text = "\n".join(f"word{i}" for i in range(5000))  # a made-up word list
    assert encoder(open(tokenizer_path(), encoding="utf-8").read())(text) == np.array(
        exact.encode(text, add_special_tokens=False).ids, "<u4"
    ).tobytes()


def test_packed_pieces_rebuild_documents(odd_docs, odd_rows):
    size = 64
    rows = pack_documents(odd_docs, tokenizer_path(), size).collect()
    exact, by_doc, by_sequence = Tokenizer.from_file(tokenizer_path()), {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    repeated = {odd_rows[7][0], odd_rows[0][0], None}
    for doc_id, text in odd_rows:
        if doc_id in repeated:
            continue
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == size for r in pieces[1:])
        for r in pieces:
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / size + 1


def test_packing_nothing(no_docs):
    assert pack_documents(no_docs, tokenizer_path()).count() == 0


@pytest.mark.parametrize("counts", [
    {}, {1: 5}, {1024: 3}, {600: 10}, {513: 7, 511: 7}, {n: 40 + n % 7 for n in range(1, 1025)}, {n: 1 for n in range(1, 1025, 3)},
    {700: 100_000, 324: 30_000, 10: 2},
])
def test_plan_places_every_piece_once(counts):
    runs, held = plan(counts, 1024), {}
    for times, lengths in runs:
        assert times > 0 and sum(lengths) <= 1024
        for n in lengths:
            held[n] = held.get(n, 0) + times
    assert held == {n: c for n, c in counts.items() if c}
    least = max(-(-sum(n * c for n, c in counts.items()) // 1024), sum(c for n, c in counts.items() if n > 512))
    assert sum(times for times, _ in runs) <= 1.01 * least + 1


def test_piece_counts_match_greedy_matching(odd_docs, odd_rows):
    pieces = set(vocabulary(open(tokenizer_path(), encoding="utf-8").read()))
    longest = max(map(len, pieces))

    def greedy(word):
        n = 0
        while word:
            word = word[next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in pieces):]
            n += 1
        return n

    small = [(i, t) for i, t in odd_rows if len(t or "") < 5000]
    got = {(r.doc_id, r.n_words, r.n_pieces) for r in count_pieces(odd_docs, tokenizer_path()).collect()}
    for i, text in small:
        words = (text or "").encode().split()
        assert (i, len(words), sum(greedy(b" " + w) for w in words)) in got


def test_piece_counter_with_a_sparse_vocabulary():
    counter = PieceCounter([b"a", b"abcd", b"bc", b"b", b"d", b"ab", b"cde"])
    assert [counter[w] for w in (b"", b"abcd", b"abcx", b"abc", b"abbc", b"abcde", b"x", b"dd")] == [0, 1, 1, 1, 2, 1, 1, 2]


def whole_trie(texts):
    runs, counts = summed(np.concatenate([runs for runs, _ in byte_runs(texts)]))
    return build_trie(runs, counts, {})


def test_byte_model_gives_a_distribution():
    trie = whole_trie([b"abracadabra", b"banana band", b""])
    for context in (b"\0\0\0\0\0", b"racad", b"xxana", b"zzzzz", b"bandb"):
        runs = np.array([int.from_bytes(context[-ORDER:] + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (10 ** log_probability(trie, runs)).sum() == pytest.approx(1)


def test_byte_runs_follow_every_text():
    for runs, starts in byte_runs([b"ab", b"", b"c"]):
        assert [int(r) & 0xFFFF for r in runs] == [ord("a"), 0x6162, 0x6200, 0, ord("c"), 0x6300]
        assert list(starts) == [0, 3, 4]


def test_text_scores(odd_docs, odd_rows, no_docs):
    def out(i):
        return zlib.crc32(b"" if i is None else str(i).encode()) % 5 == 1

    counts = Counter(w for i, t in odd_rows if not out(i) for w in [*brute.words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    got = score_texts(odd_docs, id_remainder("doc_id", 5) == 1).collect()
    want = Counter()
    for i, text in odd_rows:
        tokens = [*brute.words(text), None]
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        want[i, out(i), len(tokens), sum(w in counts for w in tokens), total, round(base, 4)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert score_texts(no_docs, id_remainder("doc_id", 5) == 1).count() == 0


@pytest.mark.parametrize("frequent", [0, 500, 1_000_000])
def test_every_counted_run_takes_part_in_scores(spark, odd_rows, monkeypatch, frequent):
    """However few of the runs the tasks hold."""
    monkeypatch.setattr(ppm, "FREQUENT_RUNS", frequent)
    rows = [(i, t) for i, t in odd_rows[:40] + odd_rows[-14:] if i is not None]
    trie = whole_trie([(t or "").encode().lower() for i, t in rows if i % 3])
    want = Counter()
    for i, text in rows:
        (runs, _), = byte_runs([(text or "").encode().lower()])
        want[i, round(log_probability(trie, runs).sum(), 5)] += 1
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 3 == 0).collect()
    assert Counter((r.doc_id, round(r.score, 5)) for r in got) == want


def test_one_pair_of_bytes_before_most_runs(spark):
    """Made-up texts in which nearly every third byte follows "ab": its runs are divided, and scores stay those of the plain model."""
    make = random.Random(3)
    texts = ["".join("ab" + make.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(make.randint(0, 120))) for _ in range(60)]
    rows = list(enumerate([*texts, "", "b", "plain words", "ab" * 50, "été"]))
    runs, counts = summed(np.concatenate([r for r, _ in byte_runs([t.encode() for _, t in rows])]))
    grams = spark.createDataFrame(zip(runs.tolist(), counts.tolist(), [0] * len(runs)), "gram long, n long, held long")
    divided, shared = divide_runs(grams, parts=1 << 20, room=100)
    assert divided.count() == len(runs)
    assert divided.groupBy("part").count().agg(F.max("count")).first()[0] <= 100 < divided.filter("gram >> 8 & 65535 = 24930").count()
    assert all(len(shared[order][0]) for order in (0, 1, 2))

    model = brute.byte_contexts([t.encode() for i, t in rows if i % 3], ORDER)
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 3 == 0).collect()}
    assert got == pytest.approx({i: brute.byte_score(model, t.encode(), ORDER) for i, t in rows})


def test_isotonic_pools_violators():
    assert isotonic(np.array([0, 2, 1, 4]), np.array([2, 2, 2, 4])).tolist() == [0, 0.75, 0.75, 1]


def test_quality_on_held_out_labels(spark, sf001, odd_docs, no_docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = id_remainder("doc_id", 4) == 2
    scored = score_quality(spark.read.parquet(f"{sf001}/documents.parquet"), labels, ~held_out)
    right = scored.join(labels, "doc_id").filter(held_out).agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.93
    assert score_quality(odd_docs, labels, ~held_out).filter("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert {r.score for r in score_quality(odd_docs, labels.limit(0), ~held_out).collect()} == {1.0}
    assert score_quality(no_docs, labels, ~held_out).count() == 0


def test_quality_does_not_hang_on_certain_marks(spark, sf001):
    """Held-out documents get about the same scores if other marks stand where the training documents have theirs."""
    labels, held_out = spark.read.parquet(f"{sf001}/labels.parquet"), id_remainder("doc_id", 4) == 2
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = learned(text_statistics(docs), labels, ~held_out)
    rows = docs.filter(held_out).join(labels, "doc_id").select("text", "quality").collect()

    def right(marks):
        table = str.maketrans("!#$%&*|", marks)
        scores = model.share([statistics((r.text or "").translate(table).encode()) for r in rows])
        return np.mean([(s >= 0.7) == r.quality for s, r in zip(scores, rows) if not r.quality])

    assert min(right("@^~+=<>"), right("/{}[~<_")) > right("!#$%&*|") - 0.02


def test_quality_fit_is_a_ridge_regression(spark):
    """Against one computed from all rows at once; the statistics are made up."""
    random = np.random.default_rng(3)
    rows = [(i, random.normal(i % 2, 1, 15).tolist(), i % 2) for i in range(600)]
    model = fit(spark.createDataFrame(rows, "doc_id long, statistics array<double>, quality int"), ridge=1e-3)
    every = np.array([s for _, s, _ in rows])
    used = [(s, q) for i, s, q in rows if zlib.crc32(str(i).encode()) % 1000 // 4 % 5]
    x = fourier((np.array([s for s, _ in used]) - every.mean(0)) / every.std(0))
    penalty = np.sqrt(1e-3 * len(used) / FEATURES) * np.eye(x.shape[1])
    plain = np.linalg.lstsq(np.vstack([x, penalty]), np.array([q for _, q in used] + [0] * x.shape[1]), rcond=None)[0]
    assert model.weights == pytest.approx(plain, abs=1e-6)
