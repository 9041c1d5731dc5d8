"""Repairs the turn structure of conversations by aligning them with the grammar of roles.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Its turns are aligned with each
feasible length of that alternating string by the Wagner-Fischer recurrence.
A walk that keeps every turn in place gives a first cost, and only the band of
cells that can beat it is filled (Ukkonen, 1985). The edits of all lengths with
the least cost are traced back, and the first of them in alphabetical order is
the audit.

Long conversations are aligned in segments. Between two segments only the
role that comes next matters, so the best audit for each of these states is all
that a segment hands to the following one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import slices, written

WHITE_SPACE = "\t\n\x0b\x0c\r "
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SEGMENT = 32
ROLES = {"u": "user", "a": "assistant"}
#: No two states differ by more than two insertions, so a state that costs more than that above another never wins.
CATCH_UP = 2 * INSERT
AUDITS = (
    "conv_id long, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
REPAIRED = "conv_id long, position long, role string, text string, edit string"


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it and which edits repair it at the least cost.

    Turns are taken by turn, then role and a digest of the text, NULLs first; a
    NULL role or text counts as empty. gaps counts the numbers missing between
    the first and the last turn. blank, duplicate and truncated count turns by
    their first fault: no text, role and text seen before, no mark at the end
    of the last sentence. illegal counts neighbours that may not follow each other.

    The audit has a letter for each edit. K keeps a turn and R gives it the role
    user or assistant (both cost 3 more for a truncated turn), D deletes it,
    which blank and duplicate turns require, and I inserts an empty turn.
    """
    core = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    marked = _ordered(turns).select(
        "conv_id", "turn", "role", "digest", (core == "").alias("blank"),
        (~F.right(core, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.col("blank"), "b").when(F.col("copy") > 1, "d").when(F.col("truncated"), "t").otherwise("")
    rows = marked.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).sortWithinPartitions(
        "conv_id", "turn", "role", "digest", "copy"
    )
    schema = pa.schema([
        ("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        ("audit", pa.string()),
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    if now:
                        done.append(now.close())
                    now = _Audit(conv_id)
                now.add(turn, initial, fault)
            if done:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if now:
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(now.close(), schema)], schema=schema)

    return rows.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault").mapInArrow(run, AUDITS)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 0), role, text, edit.

    ``audits`` is what ``audit_conversations`` gives for ``turns``. The turns of a
    conversation come out one after another in one partition, and tasks stream
    through them.
    """
    edits = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.lit(b"").alias("digest"), F.col("audit").alias("text"), F.lit(0).alias("place"))
    rows = edits.unionByName(_ordered(turns).withColumn("turn", F.col("turn").cast("long")).withColumn("place", F.lit(1)))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "turn", "role", "digest")
    schema = pa.schema([
        ("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string()),
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = _Repair(None, "")
        for batch in (part for whole in batches for part in slices(whole)):
            out = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    out += now.inserted()
                    now = _Repair(conv_id, text)
                else:
                    out += now.apply(role, text)
            if out:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        if out := now.inserted():
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return ordered.select("conv_id", "place", "role", "text").mapInArrow(run, REPAIRED)


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every conv_id in ``conversations`` and the SHA-256 of its repaired turns (role:text lines).

    A conversation without turns has no faults, an empty audit and the digest of an empty text.
    """
    audits = written(audit_conversations(turns), "audits")
    digests = _digests(repair_conversations(turns, audits))
    found = audits.join(digests.withColumnRenamed("conv_id", "repaired"), F.col("conv_id").eqNullSafe(F.col("repaired")), "left")
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )


@lru_cache(maxsize=1 << 16)
def moves(turns: str, state: str, last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest (cost, audit) from ``state`` over ``turns`` to each state that can follow.

    A state is the role written last: '' before the first, then s, u or a. In
    ``turns`` a letter stands for each turn: x if it has to go, else the initial
    of its role (o if no role has it), in upper case if it is truncated. The
    conversation ends after the ``last`` turns, with the assistant or with nothing.
    """
    found = {state: [(DELETE * len(turns), "D" * len(turns))]} if state in ("", "s") else {}
    for end in "a" if last else "ua":
        found.setdefault(end, []).append(align(turns, "a" if state == "u" else "u", end, least=int(state in ("", "s"))))
    if state == "":
        for i, turn in enumerate(turns):
            if turn in "sS":
                before = DELETE * i + TRUNCATED * turn.isupper()
                for end, (cost, audit) in moves(turns[i + 1:], "s", last).items():
                    found.setdefault(end, []).append((before + cost, "D" * i + "K" + audit))
    return {end: min(options) for end, options in found.items()}


def align(turns: str, first: str, end: str, least: int) -> tuple[int, str]:
    """The cheapest (cost, audit) that turns ``turns`` into u and a in alternation, from ``first`` to ``end``.

    ``least`` is the smallest length allowed. Columns count the roles still to be
    written, so that one table serves all lengths.
    """
    other = {"u": "a", "a": "u"}
    live = [turn != "x" for turn in turns]
    # the walk that keeps every turn in place and inserts what is missing at the end
    limit, expected = 0, first
    for turn in turns:
        limit += DELETE if turn == "x" else _place(turn, expected)
        expected = other[expected] if turn != "x" else expected
    length = sum(live)
    while length < least or (length + (first == end)) % 2:
        limit, length = limit + INSERT, length + 1
    slack = limit - sum(DELETE if turn == "x" else TRUNCATED * turn.isupper() for turn in turns)

    never = limit + 1
    left, widest = 0, sum(live) + slack // INSERT + 1
    table = [[INSERT * r if INSERT * r <= limit else never for r in range(widest + 1)]]
    for turn, alive in zip(reversed(turns), reversed(live)):
        left, below, row = left + alive, table[-1], [never] * (widest + 1)
        for r in range(max(0, left - slack), min(widest, left + slack // INSERT) + 1):
            cost = below[r] + DELETE
            if r:
                cost = min(cost, row[r - 1] + INSERT)
                if alive:
                    cost = min(cost, below[r - 1] + _place(turn, end if r % 2 else other[end]))
            row[r] = cost
        table.append(row)
    table.reverse()

    lengths = [r for r in range(least, widest + 1) if (r + (first == end)) % 2 == 0]
    cheapest = min(table[0][r] for r in lengths)
    audits = [_trace(turns, table, r, end, other) for r in lengths if table[0][r] == cheapest]
    return cheapest, min(audits)


def _trace(turns: str, table: list[list[int]], r: int, end: str, other: dict[str, str]) -> str:
    """The first audit in alphabetical order among the cheapest ones with ``r`` roles to write."""
    i, audit = 0, []
    while i < len(turns) or r:
        cost = table[i][r]
        if i < len(turns) and table[i + 1][r] + DELETE == cost:
            i, edit = i + 1, "D"
        elif r and table[i][r - 1] + INSERT == cost:
            r, edit = r - 1, "I"
        else:
            edit = "K" if turns[i].lower() == (end if r % 2 else other[end]) else "R"
            i, r = i + 1, r - 1
        audit.append(edit)
    return "".join(audit)


def _place(turn: str, role: str) -> int:
    return TRUNCATED * turn.isupper() + REROLE * (turn.lower() != role)


class _Audit:
    """Reads the turns of one conversation in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.waiting, self.audit = conv_id, 0, [], []
        self.states = {"": (0, "")}
        self.first = self.latest = None
        self.different, self.illegal, self.before = 0, 0, None
        self.faults = {"b": 0, "d": 0, "t": 0, "": 0}

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.different = turn, self.different + 1
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before, self.turns = initial, self.turns + 1
        self.faults[fault] += 1
        letter = initial if initial in ("s", "u", "a") else "o"
        if len(self.waiting) == SEGMENT:
            self._advance(last=False)
        self.waiting.append("x" if fault in ("b", "d") else letter.upper() if fault else letter)

    def close(self) -> tuple:
        self._advance(last=True)
        cost, audit = min(self.states[state] for state in ("", "a") if state in self.states)
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.different
        counts = self.faults["b"], self.faults["d"], self.faults["t"]
        return self.conv_id, self.turns, gaps, *counts, self.illegal, cost, "".join(self.audit) + audit

    def _advance(self, last: bool) -> None:
        turns, self.waiting = "".join(self.waiting), []
        found: dict[str, tuple[int, str]] = {}
        for state, (cost, audit) in self.states.items():
            for end, (more, edits) in moves(turns, state, last).items():
                found[end] = min(found.get(end, (cost + more, "Z")), (cost + more, audit + edits))
        cheapest = min(cost for cost, _ in found.values())
        if not last:
            found = {end: option for end, option in found.items() if option[0] <= cheapest + CATCH_UP}
        agreed = commonprefix([audit for _, audit in found.values()])
        self.audit.append(agreed)
        self.states = {end: (cost, audit[len(agreed):]) for end, (cost, audit) in found.items()}


class _Repair:
    """Applies the edits of one conversation to its turns as they come."""

    def __init__(self, conv_id: int | None, audit: str):
        self.conv_id, self.audit, self.at, self.position, self.expected = conv_id, audit, 0, 0, "u"

    def inserted(self) -> list[tuple]:
        rows = []
        while self.at < len(self.audit) and self.audit[self.at] == "I":
            rows.append(self._write("I", ROLES[self.expected], ""))
        return rows

    def apply(self, role: str, text: str) -> list[tuple]:
        rows, edit = self.inserted(), self.audit[self.at]
        if edit == "D":
            self.at += 1
        else:
            rows.append(self._write(edit, role if edit == "K" else ROLES[self.expected], text))
        return rows

    def _write(self, edit: str, role: str, text: str) -> tuple:
        row = self.conv_id, self.position, role, text, {"K": "kept", "R": "reroled", "I": "inserted"}[edit]
        self.at, self.position = self.at + 1, self.position + 1
        self.expected = "a" if role[:1] == "u" else "u"
        return row


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with NULLs filled and the digest that orders texts of the same turn and role."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )


def _digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256); expects turns in the order in which ``repair_conversations`` returns them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, lines = None, None
        for batch in batches:
            ids, digests = [], []
            for owner, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if lines:
                        ids.append(conv_id)
                        digests.append(lines.hexdigest())
                    conv_id, lines = owner, hashlib.sha256()
                lines.update((f"\n{role}:{text}" if position else f"{role}:{text}").encode())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
        if lines:
            yield pa.record_batch([pa.array([conv_id], pa.int64()), pa.array([lines.hexdigest()])], names=["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(run, "conv_id long, repaired_sha256 string")
