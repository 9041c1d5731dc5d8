"""Counts word pieces in linear time, without building them (after Song et al., 2021).

Greedy longest-match tokenisation runs on a trie of the vocabulary. Each node has
a failure link, the node to go on from when the next byte does not fit, and the
number of pieces that are complete by then. Adding up these numbers gives the
length of a text in pieces.
"""

from __future__ import annotations

import json
from collections import deque
from functools import lru_cache

from pyspark.sql import DataFrame

from fleetlake.llm.common import map_batches, text_bytes

KNOWN_WORDS = 500_000


class PieceCounter(dict):
    """Word to number of pieces. Words seen lately are remembered, up to ``KNOWN_WORDS``."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        self.next: dict[int, int] = {}
        ends = {0: False}
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = self.next.setdefault(node << 8 | byte, len(ends))
                ends.setdefault(node, False)
            ends[node] = node > 0
        self.link: list[int | None] = [None] * len(ends)
        self.popped = [0] * len(ends)
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, child in self.next.items():
            children.setdefault(edge >> 8, []).append((edge & 255, child))
        above = deque([0])
        while above:
            parent = above.popleft()
            for byte, node in children.get(parent, ()):
                above.append(node)
                if ends[node]:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                back, pieces = self.link[parent], self.popped[parent]
                while back is not None and back << 8 | byte not in self.next:
                    pieces += self.popped[back]
                    back = self.link[back]
                if back is not None:
                    self.link[node], self.popped[node] = self.next[back << 8 | byte], pieces

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = pieces = self.count(word)
        return pieces

    def count(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary cannot spell is one unknown piece."""
        node, pieces, step, link, popped = 0, 0, self.next, self.link, self.popped
        for byte in word:
            while (after := step.get(node << 8 | byte)) is None:
                pieces += popped[node]
                if (node := link[node]) is None:
                    return 1
            node = after
        while node:
            pieces += popped[node]
            if (node := link[node]) is None:
                return 1
        return pieces


def count_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_pieces.

    ``tokenizer`` is the path of a byte-level tokenizer file, whose vocabulary is
    used. Words stand between ASCII white space; each is looked up behind one
    space, which marks the start of a word in the vocabulary. Empty and NULL
    texts have no words and no pieces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        pieces = docs.sparkSession.sparkContext.broadcast(vocabulary(file.read()))

    def counted(ids: list, texts: list) -> dict:
        known = _counter(pieces.value)
        words = [text.split() for text in texts]
        return {"doc_id": ids, "n_words": [len(w) for w in words], "n_pieces": [sum(map(known.__getitem__, w)) for w in words]}

    return map_batches(docs.select("doc_id", text_bytes().alias("text")), counted, "doc_id long, n_words long, n_pieces long")


def vocabulary(tokenizer_json: str) -> tuple[bytes, ...]:
    """The byte strings of a byte-level vocabulary, without special tokens."""
    content = json.loads(tokenizer_json)
    special = {token["content"] for token in content["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    code = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return tuple(bytes(code[c] for c in piece) for piece in content["model"]["vocab"] if piece not in special)


class _Spaced(PieceCounter):
    def count(self, word: bytes) -> int:
        return super().count(b" " + word)


@lru_cache(maxsize=1)
def _counter(pieces: tuple[bytes, ...]) -> _Spaced:
    return _Spaced(pieces)
