"""Scores texts with prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts with the counts of the bytes that follow
them. A byte is predicted from the longest known context; a context that never
saw it gives the share of an escape, which grows with its number of distinct
followers, and passes on to the context that is one byte shorter, where the
bytes already ruled out are excluded. Counts cover the whole training set, and
every run of bytes that was counted takes part. The trie is cut by the two bytes
before the predicted one: the part for some of these pairs holds all longer
contexts that end in them, so parts are built and asked apart from each other.
A pair with too many runs for one part is cut by the byte before it, and so on;
parts then share the counts of the shorter context. Tasks that score texts hold the results for the most frequent runs; the others
are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import slices, text_bytes, written

ORDER = 5
FREQUENT_RUNS = 1_000_000
PART_RUNS = 1_000_000
FREQUENT_WORDS = 500_000
BYTE = np.uint64(8)

Runs = tuple[np.ndarray, np.ndarray]  # distinct byte runs in order, and their counts


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows that ``held_out``, a condition on doc_id, does
    not hold for. Texts are lower-cased (A-Z); NULL counts as empty. ``score`` is
    the log10 probability of the text's bytes and its end. ``base_score`` is that
    of a smoothed word frequency model over the same training rows: tokens are
    the words and one end for each text, n_known of them occur in training.
    Without training rows every byte is equally likely.
    """
    texts = docs.select("doc_id", held_out.alias("held_out"), text_bytes().alias("text"))
    counts = written(count_parts(texts), "count-parts")
    words = written(counts.filter("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # at most FREQUENT_WORDS words can be this frequent
    frequent = {bytes(r["word"]): r["n"] for r in words.filter(F.col("n") * FREQUENT_WORDS >= total).toLocalIterator()}
    grams = counts.filter("gram IS NOT NULL").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
    runs = written(run_scores(written(grams, "byte-runs")), "run-scores")
    often = F.col("power") >= least_power(runs)
    table = runs.filter(often).select("gram", "power", "log").toArrow().sort_by("gram")

    parts = written(score_parts(texts, frequent, table, total, distinct), "score-parts")
    rare_runs = parts.select("row", F.explode("rare_runs").alias("gram")).join(runs.filter(~often), "gram")
    run_sums = rare_runs.groupBy("row").agg(F.sum("log").alias("rare_log"))
    rare = parts.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    share = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    sums = rare.groupBy("row").agg(F.sum(share).alias("rare_score"), F.count("n").alias("rare_known"))
    return parts.drop("rare", "rare_runs").join(sums, "row", "left").join(run_sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_log", F.lit(0.0))).alias("score"),
    )


def count_parts(texts: DataFrame) -> DataFrame:
    """Counts of words (the end of a text is the empty word) and of byte runs, summed over each batch.

    ``n`` counts in training texts. Runs of the others are counted in ``held``.
    """
    schema = pa.schema([("word", pa.binary()), ("gram", pa.int64()), ("n", pa.int64()), ("held", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            groups: tuple[list[bytes], list[bytes]] = [], []
            for text, learn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                groups[not learn].append(text.lower())
            words: Counter = Counter()
            for text in groups[0]:
                words.update(text.split())
            if groups[0]:
                words[b""] += len(groups[0])
            yield pa.record_batch([
                pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), pa.array(words.values(), pa.int64()),
                pa.nulls(len(words), pa.int64()),
            ], schema=schema)
            (learnt, n), (other, held) = map(counted_runs, groups)
            grams = np.union1d(learnt, other)
            counts = np.zeros((2, len(grams)), np.int64)
            counts[0, np.searchsorted(grams, learnt)] = n
            counts[1, np.searchsorted(grams, other)] = held
            yield pa.record_batch([
                pa.nulls(len(grams), pa.binary()), pa.array(grams.view(np.int64)), pa.array(counts[0]), pa.array(counts[1]),
            ], schema=schema)

    learn = F.coalesce(~F.col("held_out"), F.lit(False))
    return texts.select("text", learn.alias("learn")).mapInArrow(run, "word binary, gram long, n long, held long")


def counted_runs(texts: list[bytes]) -> Runs:
    """The distinct runs of some texts with their counts, summed block by block to bound a task's memory."""
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64)), *[summed(runs) for runs, _ in byte_runs(texts)]]
    runs, counts = map(np.concatenate, zip(*parts))
    return summed(runs, counts)


def summed(runs: np.ndarray, counts: np.ndarray | None = None) -> Runs:
    """The distinct runs in order, and the sums of their counts (how often each occurs, if there are none)."""
    if counts is None:
        runs = np.sort(runs)
    else:
        by_run = np.argsort(runs, kind="stable")
        runs, counts = runs[by_run], counts[by_run]
    first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])[:len(runs)])
    if counts is None:
        return runs[first], np.diff(np.append(first, len(runs)))
    return runs[first], np.add.reduceat(counts, first) if len(runs) else counts


def byte_runs(texts: list[bytes], block: int = 2 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For groups of texts: each byte with the ORDER bytes before it, as one number, and where texts start.

    Zero bytes stand before a text, and one marks its end.
    """
    at = 0
    while at < len(texts):
        group, held = [], 0
        while at < len(texts) and (not group or held + len(texts[at]) < block):
            group.append(texts[at])
            held += len(texts[at]) + 1 + ORDER
            at += 1
        pad = bytes(ORDER)
        data = np.frombuffer(b"".join(x for text in group for x in (pad, text, b"\0")), np.uint8)
        runs = np.zeros(len(data) - ORDER, np.uint64)
        for i in range(ORDER + 1):
            runs <<= BYTE
            runs |= data[i:len(data) - ORDER + i]
        lengths = np.array([len(text) + 1 for text in group])
        starts = np.cumsum(lengths + ORDER) - lengths - ORDER
        keep = np.ones(len(runs), bool)
        for i in range(ORDER):  # runs that end in the padding of the next text
            keep[starts[1:] - ORDER + i] = False
        yield runs[keep], np.cumsum(lengths) - lengths


@dataclass(frozen=True)
class Level:
    """One order of the trie: runs (context and byte) with counts, contexts with their sums."""

    runs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    #: what the followers of a context count in the context that is one byte shorter
    excluded: np.ndarray


def run_scores(grams: DataFrame) -> DataFrame:
    """(gram, power, log) for each run: how frequent it is in all texts, as a power, and the log10 of its last byte's probability."""
    # several parts for each task, so that tasks get about the same number of runs
    total = grams.count()
    parts = max(total // PART_RUNS + 1, 4 * int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    divided, shared = divide_runs(grams, parts, room=total // parts + 1)
    common = grams.sparkSession.sparkContext.broadcast(shared)

    def scored(part: pa.Table) -> pa.Table:
        runs, n = part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy()
        power = np.floor(8 * np.log2(n + part["held"].to_numpy())).astype(np.int32)
        return pa.table({
            "gram": part["gram"], "power": power, "log": log_probability(build_trie(runs, n, common.value), runs),
        })

    return divided.groupBy("part").applyInArrow(scored, "gram long, power int, log double")


def divide_runs(grams: DataFrame, parts: int, room: int) -> tuple[DataFrame, dict[int, Runs]]:
    """Adds the part of the trie that each run belongs to, and gives the runs that parts share, by order.

    A run goes by its shortest context, of two bytes or more, that at most ``room``
    runs have in common, and is shared after the shorter ones. With an even share of all runs as room,
    there are fewer than ``parts`` of those for each order, with up to 256 bytes after each.
    """

    def last(run: str, size: int) -> Column:
        return F.col(run).bitwiseAND(F.lit((1 << 8 * size) - 1))

    pairs = _runs(grams.filter("n > 0").groupBy(last("gram", 2).alias("run")).agg(F.sum("n").alias("n")))  # at most 65,536
    shared = {0: summed(pairs[0] & np.uint64(0xFF), pairs[1]), 1: pairs}
    divided = grams.withColumns({"before": F.shiftright("gram", 8), "crowded": F.lit(True)}).withColumn("key", last("before", 2))
    for order in range(2, ORDER):
        runs = divided.filter("crowded").groupBy(last("gram", order + 1).alias("run")).agg(
            F.sum("n").alias("n"), F.count("*").alias("size")
        )
        crowded = written(
            runs.groupBy(F.shiftright("run", 8).alias("context")).agg(
                F.sum("size").alias("size"), F.collect_list(F.struct("run", "n")).alias("runs")
            ).filter(F.col("size") > room).select("context", "runs"), "crowded-contexts",
        )
        shared[order] = _runs(crowded.select(F.inline("runs")).filter("n > 0"))
        divided = divided.join(F.broadcast(crowded.select("context")), last("before", order) == F.col("context"), "left")
        divided = divided.withColumn("crowded", F.col("context").isNotNull()).withColumn(
            "key", F.when(F.col("crowded"), last("before", order + 1)).otherwise(F.col("key"))
        ).drop("context")
    return divided.select("gram", "n", "held", F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part")), shared


def _runs(counts: DataFrame) -> Runs:
    table = counts.select("run", "n").toArrow()
    return summed(table["run"].to_numpy().view(np.uint64), table["n"].to_numpy())


def least_power(runs: DataFrame) -> int:
    """The power from which on there are at most ``FREQUENT_RUNS`` runs."""
    room, least = FREQUENT_RUNS, 1 << 30
    for row in sorted(runs.groupBy("power").count().collect(), reverse=True):  # a few hundred rows
        room -= row["count"]
        if room < 0:
            break
        least = row["power"]
    return least


def build_trie(runs: np.ndarray, counts: np.ndarray, shared: dict[int, Runs]) -> list[Level]:
    """Levels from the longest contexts down to none; lower counts are sums of the higher ones.

    ``shared`` has, by order, the runs of the whole training set after those
    contexts that other parts of the trie count as well.
    """
    levels = [summed(runs[counts > 0], counts[counts > 0])]
    for order in range(ORDER - 1, -1, -1):
        mask = np.uint64((1 << 8 * (order + 1)) - 1)
        level = levels[-1][0] & mask, levels[-1][1]
        if order in shared:
            level = completed(level, shared[order], np.unique((runs & mask) >> BYTE))
        levels.append(summed(*level))
    made = []
    for order, (runs, counts) in zip(range(ORDER, -1, -1), levels):
        contexts, first = np.unique(runs >> BYTE, return_index=True)
        followers = np.diff(np.append(first, len(runs)))
        excluded = np.zeros(len(contexts), np.int64)
        if order and len(runs):
            shorter, below = levels[ORDER - order + 1]
            at = np.searchsorted(shorter, runs & np.uint64((1 << 8 * order) - 1))
            excluded = np.add.reduceat(below[at], first)
        totals = np.add.reduceat(counts, first) if len(runs) else np.zeros(0, np.int64)
        made.append(Level(runs, counts, contexts, totals, followers, excluded))
    return made


def completed(own: Runs, shared: Runs, contexts: np.ndarray) -> Runs:
    """The runs of one part, with all shared ones after any of ``contexts`` in place of its own."""
    first, end = np.searchsorted(shared[0], contexts << BYTE), np.searchsorted(shared[0], (contexts + np.uint64(1)) << BYTE)
    found = end > first
    rows = np.concatenate([np.zeros(0, np.int64), *map(np.arange, first[found], end[found])])
    alone = ~np.isin(own[0] >> BYTE, contexts[found])
    return np.concatenate([own[0][alone], shared[0][rows]]), np.concatenate([own[1][alone], shared[1][rows]])


def _find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted


def log_probability(trie: list[Level], runs: np.ndarray) -> np.ndarray:
    """log10 of the probability of the last byte of each run after the bytes before it."""
    result, open_ = np.zeros(len(runs)), np.arange(len(runs))
    ruled_out = np.zeros(len(runs), np.int64)  # how many bytes longer contexts have excluded
    weight = np.zeros(len(runs), np.int64)  # and what they count in the present context
    for order, level in zip(range(ORDER, -1, -1), trie):
        run = runs[open_] & np.uint64((1 << 8 * (order + 1)) - 1)
        context, known = _find(level.contexts, run >> BYTE)
        at, seen = _find(level.runs, run)
        if known.any():
            novel = np.where(known, level.followers[context] - ruled_out, 0)
            whole = np.where(known, 2 * (level.totals[context] - weight), 0)
            share = np.where(seen, 2 * level.counts[at] - 1, novel)
            step = known & (whole > 0)
            result[open_[step]] += np.log10(share[step] / whole[step])
            ruled_out = np.where(known, level.followers[context], 0)
            weight = np.where(known, level.excluded[context], 0)
        open_, ruled_out, weight = open_[~seen], ruled_out[~seen], weight[~seen]
        if not len(open_):
            return result
    result[open_] -= np.log10(np.maximum(256 - ruled_out, 1))
    return result


class RunTable:
    """The log10 probabilities of the most frequent runs, given in order, hashed for fast lookup."""

    def __init__(self, runs: np.ndarray, power: np.ndarray, logs: np.ndarray) -> None:
        self.runs, self.logs = runs, logs
        self.bits = max(4, math.ceil(math.log2(2 * len(runs) + 1)))
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.values = np.zeros(1 << self.bits, np.float64)
        by_power = np.argsort(power, kind="stable")  # of runs with the same place the last, most frequent one stays
        place = self._place(runs[by_power])
        self.keys[place] = runs[by_power]
        self.values[place] = logs[by_power]

    def _place(self, runs: np.ndarray) -> np.ndarray:
        return ((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each run, 0 if it is not in the table, and the places of those that are not."""
        place = self._place(runs)
        found = self.values[place]
        missing = np.flatnonzero(self.keys[place] != runs)
        at, known = _find(self.runs, runs[missing])
        found[missing] = 0
        found[missing[known]] = self.logs[at[known]]
        return found, missing[~known]


def score_parts(texts: DataFrame, frequent: dict[bytes, int], table: pa.Table, total: int, distinct: int) -> DataFrame:
    """Scores without the words and byte runs that are not frequent; those are listed for joins."""
    whole = total + 0.5 * (distinct + 1)
    shares = {word: math.log10((n + 0.5) / whole) for word, n in frequent.items()}
    model = texts.sparkSession.sparkContext.broadcast(
        (shares, table["gram"].to_numpy().view(np.uint64), table["power"].to_numpy().astype(np.int16), table["log"].to_numpy())
    )
    schema = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
        ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.binary())),
        ("rare_runs", pa.list_(pa.int64())),
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, *runs_), row = model.value, TaskContext.get().partitionId() << 33
        table = RunTable(*runs_)
        for batch in (part for whole_ in batches for part in slices(whole_)):
            lowered = [text.lower() for text in batch.column(2).to_pylist()]
            tokens, found, base, rare = [], [], [], []
            for text in lowered:
                words = text.split()
                words.append(b"")
                values = [known.get(word) for word in words]
                others = [word for word, value in zip(words, values) if value is None] if None in values else []
                tokens.append(len(words))
                found.append(len(words) - len(others))
                base.append(math.fsum(filter(None, values)))
                rare.append(others)
            scores, rare_runs = [], []
            for runs, starts in byte_runs(lowered, 1 << 20):
                logs, missing = table.find(runs)
                scores.append(np.add.reduceat(logs, starts))
                ends = np.searchsorted(missing, np.append(starts, len(runs))).astype(np.int32)
                rare_runs.append(pa.ListArray.from_arrays(ends, runs[missing].view(np.int64)))
            rows = range(row, row + len(lowered))
            row += len(lowered)
            columns = [rows, batch.column(0), batch.column(1), tokens, found, base, np.concatenate(scores), rare, pa.concat_arrays(rare_runs)]
            yield pa.record_batch([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, schema)], schema=schema)

    return texts.select("doc_id", "held_out", "text").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rare array<binary>, "
        "rare_runs array<long>"
    )
