import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import token_files
from fleetlake.llm.token_files import documents_in, join_planes, read_tokens, split_planes, word_encoder, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_files_hold_what_the_tokenizer_gives(spark, odd_docs, odd_rows, tmp_path, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK", block)
    docs, rows = odd_docs, odd_rows
    if block == 7:  # every document then crosses blocks
        docs, rows = odd_docs.filter("length(text) < 3000 OR text IS NULL"), [r for r in odd_rows if len(r[1] or "") < 3000]
    folder = str(tmp_path / "tokens")
    write_tokens(docs, PATH, folder)
    got = read_tokens(spark, folder).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(PATH), 0
    for row in got:
        assert row.start == start
        start += len(row.ids) // 4
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    known = lambda pairs: sorted((-1 if i is None else i, zlib.crc32(ids)) for i, ids in pairs)
    assert known((r.doc_id, r.ids) for r in got) == known((i, ids_of(tokenizer, t)) for i, t in rows)


def test_words_are_encoded_like_whole_texts(sf001):
    tokenizer = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        encode = word_encoder(file.read())
    import pyarrow.parquet as pq

    texts = [t for t in pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist() if t][:200]
    # made up: white space of all kinds, marks, contractions, numbers, composed and special strings
    texts += ["don't STOP. it's 3.14, ok?!", "a b c\x1cd\x85e", "été ́x", "ΟΔΟΣ Σ. σ", "a<|endoftext|>b c",
              "<|ENDOFTEXT|>", "x.. y., 'S 'll.", "İstanbul ẞ ﬁ", "end.\n\n", "\x00 ﻿q", "1st. 2.", "漢字。かな. ok"]
    make = random.Random(3)
    texts += ["".join(make.choices("abcdefghijklmnopqrstuvwxyzéèüßñøıİÀŁǅªµK", k=make.randint(1, 12))) for _ in range(3000)]
    assert encode([t.encode() for t in texts]) == [ids_of(tokenizer, t)[:-4] for t in texts]


def test_new_words_are_encoded_together(monkeypatch):
    """Made-up words; what stands after a word is split from it only where the tokenizer does so too."""
    calls, make = [], token_files._latin_words

    class Counted:
        def __init__(self, model):
            self.words = make(model)

        def encode_ordinary(self, text):
            calls.append(text)
            return self.words.encode_ordinary(text)

    monkeypatch.setattr(token_files, "_latin_words", Counted)
    pick, letters = random.Random(5), "aeinorst\u00e9\u00f1\u00df\u0416\u4e2d\u0130\u03a3"
    marks = ["", "", ".", ",", "$$$", ".***", "!!", "'s", "'.", "-x", "\u201d.", "7.", "e\u0301.", "\u0301,", "\x00", "\x00.", "&\u0338"]
    texts = [" ".join("".join(pick.choices(letters, k=pick.randint(0, 9))) + pick.choice(marks) for _ in range(40)) for _ in range(50)]
    token_files.word_encoder.cache_clear()
    with open(PATH, encoding="utf-8") as file:
        found = word_encoder(file.read())([text.encode() for text in texts])
    token_files.word_encoder.cache_clear()
    tokenizer = Tokenizer.from_file(PATH)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(calls) == 1


def test_planes_give_back_their_ids():
    make = random.Random(1)
    for n in (1, 5, 70_000):
        block = np.array([make.choice([0, 7, 49_407, 2**32 - 1]) for _ in range(n)], "<u4").tobytes()
        planes = split_planes(block)
        assert join_planes(b"".join(planes), [len(p) for p in planes]) == block


def test_empty_table_and_unfinished_file(spark, no_docs, odd_docs, tmp_path):
    write_tokens(no_docs, PATH, str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).collect() == []
    write_tokens(odd_docs.filter(F.col("doc_id") < 20), PATH, str(tmp_path / "some"))
    (tmp_path / "some" / "tokens-999999-lost.bin").write_bytes(b"half a block of a lost task" * 9)
    assert read_tokens(spark, str(tmp_path / "some")).count() == odd_docs.filter(F.col("doc_id") < 20).count()
    with pytest.raises(ValueError):
        next(documents_in(str(tmp_path / "some"), "tokens-999999-lost.bin"))
