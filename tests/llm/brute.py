"""Plain versions of the operators, for tables small enough to compare everything with everything."""

import hashlib
import re
from collections import Counter, defaultdict
from math import log10

import xxhash


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def simhash(text, k=3):
    found = words(text)
    if not found:
        return 0
    shingles = [" ".join(found[i:i + k]) for i in range(max(1, len(found) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """The smallest id reachable from each of ``prints`` (id: fingerprint)."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def exact_groups(rows):
    """doc_id to (keep_id, size, sha256) for distinct (doc_id, text) rows."""
    groups = {}
    for doc_id, text in set((i, lower(t)) for i, t in rows):
        groups.setdefault(text, []).append(doc_id)
    return {
        (i, hashlib.sha256(t.encode()).hexdigest()): (max(ids, key=lambda x: (x is not None, x)), len(ids))
        for t, ids in groups.items() for i in ids
    }


def byte_contexts(texts, order):
    """What follows each context of up to ``order`` bytes; zero bytes stand before a text and one ends it."""
    after = defaultdict(Counter)
    for text in texts:
        data = bytes(order) + text + b"\0"
        for i in range(order, len(data)):
            for size in range(order + 1):
                after[data[i - size:i]][data[i]] += 1
    return after


def byte_score(after, text, order):
    """log10 of a text's probability: escapes to shorter contexts, without the bytes that longer ones have ruled out."""
    data, score = bytes(order) + text + b"\0", 0.0
    for i in range(order, len(data)):
        out = set()
        for size in range(order, -1, -1):
            counts = {b: n for b, n in after.get(data[i - size:i], {}).items() if b not in out}
            if not counts:
                continue
            whole = 2 * sum(counts.values())
            if data[i] in counts:
                score += log10((2 * counts[data[i]] - 1) / whole)
                break
            score += log10(len(counts) / whole)
            out |= set(counts)
        else:
            score -= log10(256 - len(out))
    return score
