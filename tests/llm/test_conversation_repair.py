"""Made-up conversations, compared with a plain search over all edits."""

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from fleetlake.llm import conversation_repair
from fleetlake.llm.conversation_repair import audit_conversations, repair_conversations, report_repairs

SCHEMA = "conv_id long, turn int, role string, text string, digest string, audit string, place string"
WHITE = "\t\n\x0b\x0c\r "


def faults(rows):
    """Each turn's first fault, in the order of the conversation."""
    seen, found = set(), []
    for _, role, text in rows:
        core = text.rstrip(WHITE)
        found.append("b" if not core else "d" if (role, text) in seen else "t" if core[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, repaired turns) by a search that always goes on from the cheapest and then least audit."""
    kinds, heap, done = faults(rows), [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        follow = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[follow]
        heapq.heappush(heap, (cost + 3, audit + "I", i, follow, out + ((name, ""),)))
        if i == len(rows):
            continue
        _, role, text = rows[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
        if kinds[i] not in ("b", "d"):
            more = 3 * (kinds[i] == "t")
            if role[:1] == follow or (role[:1] == "s" and last == ""):
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[:1], out + ((role, text),)))
            heapq.heappush(heap, (cost + more + 3, audit + "R", i + 1, follow, out + ((name, text),)))


def made_up(count, longest, seed):
    make = random.Random(seed)
    rows = []
    for conv_id in range(count):
        for turn in range(make.randint(1, longest)):
            role = make.choice(["user", "assistant"] * 3 + ["system", "", "tool"]) if make.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = make.choice(["", " \n", "Yes.", "No", "same."]) if make.random() < 0.3 else f"text {make.random()}" + make.choice(".!?.x")
            rows.append((conv_id, turn + make.choice([0, 0, 0, 2]), role, text))
    return rows


def expected(rows):
    digest = lambda text: hashlib.sha256(text.encode()).digest()
    clean = [(i, t, r or "", x or "") for i, t, r, x in rows]
    clean.sort(key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2].encode(), digest(r[3])))
    for conv_id, group in groupby(clean, key=lambda r: r[0]):
        turns = [r[1:] for r in group]
        kinds, numbers = faults(turns), [t for t, _, _ in turns if t is not None]
        initials = [r[:1] for _, r, _ in turns]
        cost, audit, out = cheapest(turns)
        yield conv_id, (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(kinds.count(k) for k in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
        )


@pytest.mark.parametrize("count,longest,segment", [(400, 7, 32), (60, 60, 5), (200, 9, 1), (3, 500, 32)])
def test_repairs_match_a_plain_search(spark, monkeypatch, count, longest, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    rows = made_up(count, longest, seed=longest)
    rows += [(9000, None, None, None), (9000, 3, "user", "Hi."), (9001, None, "assistant", None), (9002, 1, "system", "Only this.")]
    got = report_repairs(frame(spark, rows), frame(spark, rows)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == dict(expected(rows))
    assert len(got) == len({r[0] for r in rows})


def frame(spark, rows):
    return spark.createDataFrame([(*row, "?", "?", "?") for row in rows], SCHEMA)


def test_repaired_turns_follow_the_grammar_and_keep_very_long_texts(spark):
    long = "word " * 400_000 + "."
    rows = [(None, 0, "user", long), (None, 1, "user", "Again?"), (1, 0, "system", "Be brief."), (1, 1, "assistant", "Hello.")]
    turns = frame(spark, rows)
    repaired = sorted(repair_conversations(turns, audit_conversations(turns)).collect(), key=lambda r: (r.conv_id or 0, r.position))
    assert [(r.conv_id, r.role, r.edit) for r in repaired] == [
        (None, "user", "kept"), (None, "assistant", "reroled"), (1, "system", "kept"), (1, "user", "inserted"), (1, "assistant", "kept"),
    ]
    assert repaired[0].text == long
    assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in repaired if r.conv_id == 1))


def test_conversations_without_turns(spark):
    none = frame(spark, [])
    assert report_repairs(none, none).collect() == []
    row = report_repairs(none, frame(spark, [(4, 0, "user", "Hi.")])).first()
    assert tuple(row) == (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
