"""Packing tokenised documents into sequences of a fixed length, by linear grouping.

Lengths are whole numbers up to the sequence length, so their counts fit in a
table of that many rows however large the corpus is. The packing is planned on
those counts: large lengths are cut into groups of equal cardinality and rounded
up to the largest of their group, configurations are chosen for the few sizes
left, actual lengths take the places of the rounded ones, and small documents go
where they fit best. Each piece then finds its place from its length and its
number among the pieces of that length.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlake.llm.common import slices, text_bytes, written

#: How byte-level tokenizers split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
UNUSUAL_SPACE = re.compile(r" \s|\s $")
#: A single line end between other characters is always a token of its own.
LINE_END = re.compile(r"(?<=\S)\n(?=\S)")
REMEMBERED = 1000


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. A document is
    its token ids followed by ``end_id``; an empty or NULL text is ``end_id``
    alone. Only documents longer than ``size`` are cut, into pieces of ``size``
    tokens of which the first may be shorter. Repeated rows are packed each for
    itself.
    """
    pieces = written(tokenised_pieces(docs, tokenizer, size, end_id), "pieces")
    counts = written(pieces.groupBy("part", "length").agg(F.max("nth").alias("n")), "piece-counts")
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        places_of(plan(totals, size)), "length long, first long, last long, sequence long, offset long"
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(starts, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth") - 1)
    # the plan has a few rows for each of at most ``size`` lengths
    return ranked.join(
        F.broadcast(places.withColumnRenamed("length", "planned")),
        (F.col("length") == F.col("planned")) & F.col("rank").between(F.col("first"), F.col("last")),
    ).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset",
    )


def tokenised_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Pieces with the task that made them (part) and their number among its pieces of that length (nth, from 1)."""
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.uint32(end_id).astype("<u4").tobytes()
    schema = pa.schema([
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64()),
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(content.value), TaskContext.get().partitionId(), defaultdict(int)
        for batch in (part_ for whole in batches for part_ in slices(whole)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text.decode("utf-8", "replace")) + end
                stops = range(len(ids), 0, -4 * size)
                for piece, stop in enumerate(reversed(stops)):
                    start = max(0, stop - 4 * size)
                    length = (stop - start) // 4
                    seen[length] += 1
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(ids[start:stop]), part, seen[length]))
            columns = list(zip(*rows)) or [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, PIECES)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str):
    """A function from a text to its token ids as little-endian 32-bit numbers.

    A space that stands before a word always starts a token, so texts are cut
    there and at single line ends, and the ids of cuts of up to ``REMEMBERED``
    characters are remembered. Texts with other runs of white space are encoded
    as a whole, and those that hold a special token's string as the tokenizer
    file says.
    """
    from tokenizers import Tokenizer

    content = json.loads(tokenizer_json)
    special = [token["content"] for token in content["added_tokens"]]
    exact = Tokenizer.from_str(tokenizer_json)
    code = {**{chr(b): b for b in (*range(33, 127), *range(161, 173), *range(174, 256))}}
    others = [b for b in range(256) if b not in code.values()]
    code |= {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(code[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    plain = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def packed(text: str) -> bytes:
        return np.array(plain.encode_ordinary(text), "<u4").tobytes()

    class Known(dict):
        def __missing__(self, text: str) -> bytes:
            if len(self) > 400_000:
                self.clear()
            lines = LINE_END.split(text)
            found = self["\n"].join([self[line] for line in lines]) if len(lines) > 1 else packed(text)
            if len(text) <= REMEMBERED:
                self[text] = found
            return found

    known = Known()

    def encode(text: str) -> bytes:
        if any(token in text for token in special):
            return np.array(exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if not text or UNUSUAL_SPACE.search(text):
            return packed(text)
        first, *rest = text.split(" ")
        return b"".join([known[first] if first else b"", *[known[" " + word] for word in rest]])

    return encode


def plan(counts: dict[int, int], size: int, groups: int = 256, small: int = 0) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, lengths in each), for ``counts`` pieces of each length.

    Lengths up to ``small`` (a sixteenth of ``size`` by default) are small.
    """
    small = small or size // 16
    large = {n: c for n, c in counts.items() if n > small and c}
    members = _equal_groups(large, groups)
    rounded = {top: sum(c for _, c in group) for top, group in members.items()}
    runs: list[tuple[int, list[int]]] = []
    for times, config in _configurations(rounded, size):
        runs += _substitute(times, config, members)
    return _best_fit(runs, {n: c for n, c in counts.items() if n <= small and c}, size)


def _equal_groups(large: dict[int, int], groups: int) -> dict[int, list[list[int]]]:
    """Groups of neighbouring lengths with about as many pieces each, by their largest length."""
    share, made, held = sum(large.values()) / groups, {}, 0
    for length in sorted(large, reverse=True):
        if not made or held >= share:
            group, held = made.setdefault(length, []), 0
        group.append([length, large[length]])
        held += large[length]
    return made


def _configurations(rounded: dict[int, int], size: int) -> Iterator[tuple[int, list[int]]]:
    """Fills a sequence around the largest size left as fully as the other sizes allow, as often as they last."""
    left = dict(rounded)
    while left:
        top = max(left)
        config = [top, *_fullest({n: c - (n == top) for n, c in left.items()}, size - top)]
        times = min(left[n] // config.count(n) for n in set(config))
        yield times, config
        for n in config:
            left[n] -= times
        left = {n: c for n, c in left.items() if c}


def _fullest(left: dict[int, int], room: int) -> list[int]:
    """Sizes that fill ``room`` best, each used at most as often as it is left; few large ones before many small."""
    reach, steps = {0: []}, {0}
    sizes = sorted((n for n, c in left.items() if c and n <= room), reverse=True)
    for _ in range(room // min(sizes) if sizes else 0):
        new = {}
        for total in steps:
            for n in sizes:
                if total + n <= room and total + n not in reach and total + n not in new and reach[total].count(n) < left[n]:
                    new[total + n] = [*reach[total], n]
        reach |= new
        steps = set(new)
        if room in reach or not steps:
            break
    return reach[max(reach)]


def _substitute(times: int, config: list[int], members: dict[int, list[list[int]]]) -> Iterator[tuple[int, list[int]]]:
    """Puts actual lengths, the longest first, in the places of the rounded ones."""
    while times:
        if all(members[n][0][1] >= config.count(n) for n in config):
            run = min(times, *(members[n][0][1] // config.count(n) for n in config))
            lengths = [members[n][0][0] for n in config]
        else:
            run, lengths = 1, []
        for i, n in enumerate(config):
            if len(lengths) <= i:
                lengths.append(members[n][0][0])
            members[n][0][1] -= run
            if not members[n][0][1]:
                members[n].pop(0)
        times -= run
        yield run, lengths


def _best_fit(runs: list[tuple[int, list[int]]], small: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Gives each small piece, the longest first, to a sequence with the least room that takes it."""
    by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for times, lengths in runs:
        by_room[size - sum(lengths)].append((times, lengths))
    rooms = sorted(by_room)
    for length in sorted(small, reverse=True):
        left = small[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(left, size // length)
                times, lengths, room = left // each, [], size
            else:
                room, each = rooms[at], 1
                times, lengths = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
                if times > left:
                    by_room[room].append((times - left, lengths))
                    if len(by_room[room]) == 1:
                        insort(rooms, room)
                    times = left
            rest = room - each * length
            by_room[rest].append((times, [*lengths, *[length] * each]))
            if len(by_room[rest]) == 1:
                insort(rooms, rest)
            left -= times * each
    return [run for room in by_room.values() for run in room]


def places_of(runs: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first and last number of its pieces, sequence of the first, offset) for each place of each run."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for times, lengths in runs:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], used[length] + times - 1, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return rows
