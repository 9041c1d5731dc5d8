"""Formats conversations for training: a state machine over roles and a declarative template.

The machine checks the order of turns. The template says which text stands
before and after a turn and whether its text counts towards the loss. Inside
texts, the first characters of control strings are escaped, so that no text can
open or close a turn and every text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import slices

SEGMENTS = "conv_id long, position long, segments array<struct<text:string,loss:boolean>>, in_order boolean"


@dataclass(frozen=True)
class Template:
    """``open`` + role + ``after_role`` + text + ``close`` for each turn; none of the three may hold a backslash."""

    open: str = "### "
    after_role: str = ": "
    close: str = " </turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"}),
    })

    def escape(self, text: str, *more: str) -> str:
        """Puts a backslash before every backslash and every place where a control string starts."""
        marks = "|".join(re.escape(mark.strip()) for mark in (self.open, self.close, *more))
        return re.sub(rf"(?s)\\|(?={marks}).", r"\\\g<0>", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        return [
            (self.open + self.escape(role, self.after_role) + self.after_role, False),
            (self.escape(text), role in self.learned), (self.close, False),
        ]

    def read(self, turn: str) -> tuple[str, str]:
        """The role and the text of one formatted turn."""
        if not (turn.startswith(self.open) and turn.endswith(self.close)):
            raise ValueError("not a formatted turn")
        inner = turn[len(self.open):len(turn) - len(self.close)]
        role = re.match(rf"(?s)(?:\\.|[^\\])*?(?={re.escape(self.after_role)})", inner)[0]
        return unescape(role), unescape(inner[len(role) + len(self.after_role):])


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: conv_id, position (from 0), its segments with loss flags, in_order.

    Turns are ordered by turn, then role and text, NULLs first; repeated rows
    stay. A NULL role or text counts as empty. ``in_order`` is false from the first turn on whose
    role may not follow the one before; such turns are formatted too. The turns of
    a conversation come out one after another in one partition. Tasks stream
    through them, so that a conversation of any length takes little memory.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, position, state, good = object(), 0, "", True
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conv_id != last:
                    last, position, state, good = conv_id, 0, "", True
                role = role or ""
                good = good and role in template.follows.get(state, ())
                segments = [{"text": t, "loss": loss} for t, loss in template.segments(role, text or "")]
                rows.append({"conv_id": conv_id, "position": position, "segments": segments, "in_order": good})
                position, state = position + 1, role
            yield pa.RecordBatch.from_pylist(rows, _schema())

    return ordered.select("conv_id", "role", "text").mapInArrow(run, SEGMENTS)


def _schema() -> pa.Schema:
    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    return pa.schema([
        ("conv_id", pa.int64()), ("position", pa.int64()), ("segments", pa.list_(segment)), ("in_order", pa.bool_()),
    ])


def digest_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Reads formatted conversations back, one row each.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of every turn),
    loss_chars and loss_sha256 (all text that counts towards the loss),
    formatted_chars, in_order. Expects turns as ``format_conversations`` returns
    them: those of a conversation one after another.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, now = pa.schema(list(zip(names, kinds))), None

        def close(c: list) -> tuple:
            return c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5], c[6]

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if now:
                        done.append(close(now))
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in row["segments"])
                role, text = template.read(whole)
                learned = "".join(unescape(s["text"]) for s in row["segments"] if s["loss"])
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(whole)
                now[6] = row["in_order"]
            if done:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], schema=schema)
        if now:
            yield pa.record_batch([pa.array([v], k) for v, k in zip(close(now), kinds)], schema=schema)

    return formatted.select("conv_id", "position", "segments", "in_order").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, in_order boolean",
    )
