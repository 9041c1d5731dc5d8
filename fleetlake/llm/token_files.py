"""Binary files of token ids, stored as compressed byte planes.

Ids are cut into blocks of a fixed size. A block is transposed, so that all
first bytes of its ids stand together, then all second bytes and so on, and each
of these planes is compressed with zstandard: the upper planes hardly take any
room. A file ends with its chunk index (where each block lies, and the sizes of
its planes), the doc_id and length of every document, and the length of both:

    planes of block 0 | planes of block 1 | ... | index | documents | two 64-bit lengths | TOKPLANE

A task that is lost may leave an unfinished file behind, so the files that count
are those listed in the table ``files`` beside them.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import slices, text_bytes

MAGIC = b"TOKPLANE"
BLOCK = 1 << 16
ID_BYTES = 4
REMEMBERED = 200_000
#: Marks the end of a word for the byte pair merges; no letter has this byte.
WORD_END = "\x00"
LAST_LATIN = "\u024f"
#: Marks after a word are a token sequence of their own; an apostrophe may belong to the word.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
FILES = "part int, file string, documents long, ids long"
#: Bytes of text that are encoded, and of ids that are returned, at a time.
TEXT_BYTES = BATCH_BYTES = 4 << 20


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> None:
    """Writes the token ids of all documents to a new folder, in ascending doc_id order, NULLs first.

    ``tokenizer`` is the path of a tokenizer file that drops white space and
    lower-cases texts. A document is its ids followed by ``end_id``; an empty or
    NULL text is ``end_id`` alone. Repeated rows are written each for itself;
    texts that share a doc_id come in the order of a hash of them.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    by_id = docs.select("doc_id", text_bytes().alias("text"), F.xxhash64("text").alias("hash"))
    order = [F.col("doc_id").asc_nulls_first(), F.col("hash")]
    ordered = by_id.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    end = np.uint32(end_id).astype("<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, writer = word_encoder(content.value), TaskContext.get().partitionId(), None
        for batch in (part_ for whole in batches for part_ in slices(whole, TEXT_BYTES)):
            if batch.num_rows and writer is None:
                writer = _Writer(folder, f"tokens-{part:06}-{uuid.uuid4().hex[:8]}.bin")
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                writer.add(doc_id, ids + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "file": writer.name, "documents": len(writer.doc_ids), "ids": writer.ids}],
                pa.schema([("part", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]),
            )

    ordered.mapInArrow(run, FILES).write.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids before it in all files), ids (little-endian 32-bit numbers)."""
    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    # one row for each file, so that a single task can add up their sizes
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                rows, size = [], 0
                for doc_id, ids in documents_in(folder, name):
                    rows.append((doc_id, start, ids))
                    start, size = start + len(ids) // ID_BYTES, size + len(ids)
                    if size > BATCH_BYTES:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return placed.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, ids binary")


def documents_in(folder: str, name: str) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, ids) of every document in one file, reading a block at a time."""
    system, path = _file_system(folder)
    with system.open_input_file(f"{path}/{name}") as file:
        size = file.size()
        index_size, documents_size, magic = struct.unpack("<qq8s", file.read_at(24, size - 24))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a complete file of token ids")
        footer = file.read_at(index_size + documents_size, size - 24 - index_size - documents_size)
        index, documents = _table(footer[:index_size]), _table(footer[index_size:])
        blocks = (
            join_planes(file.read_at(sum(row["planes"]), row["offset"]), row["planes"])
            for at in range(index.num_rows) for row in index.slice(at, 1).to_pylist()
        )
        held, at = b"", 0
        for batch in documents.to_batches(max_chunksize=BLOCK):
            for doc_id, length in zip(*(column.to_pylist() for column in batch.columns)):
                parts, missing = [], length * ID_BYTES
                while missing > len(held) - at:
                    parts.append(held[at:])
                    missing -= len(held) - at
                    held, at = next(blocks), 0
                parts.append(held[at:at + missing])
                at += missing
                yield doc_id, b"".join(parts)


def split_planes(block: bytes) -> list[bytes]:
    """The bytes of a block's ids, compressed plane by plane."""
    planes = np.frombuffer(block, np.uint8).reshape(-1, ID_BYTES).T
    return [zstandard.compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def join_planes(data: bytes, sizes: list[int]) -> bytes:
    """The block whose compressed planes, of the given sizes, stand in ``data`` one after another."""
    ends = np.cumsum(sizes).tolist()
    planes = [np.frombuffer(zstandard.decompress(data[end - n:end]), np.uint8) for end, n in zip(ends, sizes)]
    return np.stack(planes, axis=1).tobytes()


class _Writer:
    def __init__(self, folder: str, name: str):
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        self.name, self.file = name, system.open_output_stream(f"{path}/{name}")
        self.doc_ids, self.lengths, self.index = [], [], []
        self.waiting, self.size, self.ids, self.offset = [], 0, 0, 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // ID_BYTES)
        self.ids += len(ids) // ID_BYTES
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BLOCK * ID_BYTES:
            data = b"".join(self.waiting)
            whole = len(data) - len(data) % (BLOCK * ID_BYTES)
            for at in range(0, whole, BLOCK * ID_BYTES):
                self._write(data[at:at + BLOCK * ID_BYTES])
            self.waiting, self.size = [data[whole:]], len(data) - whole

    def close(self) -> None:
        if self.size:
            self._write(b"".join(self.waiting))
        planes = pa.schema([("offset", pa.int64()), ("planes", pa.list_(pa.int64()))])
        index = _packed(pa.Table.from_pylist(self.index, planes))
        documents = _packed(pa.table([pa.array(self.doc_ids, pa.int64()), pa.array(self.lengths, pa.int64())], ["doc_id", "length"]))
        self.file.write(index + documents + struct.pack("<qq8s", len(index), len(documents), MAGIC))
        self.file.close()

    def _write(self, block: bytes) -> None:
        planes = split_planes(block)
        self.index.append({"offset": self.offset, "planes": [len(plane) for plane in planes]})
        self.file.write(b"".join(planes))
        self.offset += sum(map(len, planes))


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _table(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named as Spark names it (file:/a/b, hdfs://host/a, s3://bucket/a or /a/b)."""
    if re.match("file:|/", folder):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(folder)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from UTF-8 texts to their token ids as little-endian 32-bit numbers.

    White space separates tokens and is dropped, so words are encoded once and
    remembered, without the marks after them. Texts that may hold a
    special token's string are encoded as a whole.
    """
    # a task has one core, and every further thread would keep memory of its own
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
    model = json.loads(tokenizer_json)["model"]
    latin = _latin_words(model)
    last = np.zeros(max(model["vocab"].values()) + 1, bool)  # tokens that end a word
    last[[number for token, number in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
    known: dict[bytes, bytes] = {}

    def learn(words: Iterable[bytes]) -> None:
        simple, texts, others = [], [], []
        for word in words:
            text = word.decode("utf-8", "replace").lower()
            if text.isalpha() and max(text) <= LAST_LATIN:
                simple.append(word)
                texts.append(text + WORD_END)
            else:
                others.append(word)
        # all at once, then cut after the tokens that end a word
        ids = np.array(latin.encode_ordinary("".join(texts)), "<u4")
        data, ends = ids.tobytes(), ((np.flatnonzero(last[ids]) + 1) * ID_BYTES).tolist()
        known.update((word, data[start:end]) for word, start, end in zip(simple, [0, *ends], ends))
        for at in range(0, len(others), 1000):
            some = others[at:at + 1000]
            texts = [word.decode("utf-8", "replace") for word in some]
            for word, found in zip(some, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                known[word] = _packed_ids(found.ids)

    def encode(texts: list[bytes]) -> list[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
        # on bytes, lower() changes A-Z only, which the tokenizer does as well
        lower = [text.lower() for text in texts]
        plain = [not any(token in text for token in special) for text in lower]
        split = [text.split() if simple else [] for text, simple in zip(lower, plain)]
        new = set().union(*split).difference(known)
        marked = {}
        for word in new:
            if word[-1] in MARKS and (bare := word.rstrip(MARKS)) and bare.decode("utf-8", "replace").lower().isalpha():
                marked[word] = bare, word[len(bare):]
        learn({part for parts in marked.values() for part in parts if part not in known} | (new - marked.keys()))
        for word, (bare, marks) in marked.items():
            known[word] = known[bare] + known[marks]
        return [
            b"".join([known[word] for word in words]) if simple
            else _packed_ids(tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)
            for text, words, simple in zip(texts, split, plain)
        ]

    return encode


def _latin_words(model: dict) -> tiktoken.Encoding:
    """Encodes a lower-case word of Latin letters followed by ``WORD_END`` as the tokenizer's merges do.

    In the tokenizer's file a character stands for each byte: itself for visible
    ones, and those from 256 on for the others in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    suffix, ranks = model["end_of_word_suffix"], {}
    for token, number in model["vocab"].items():
        word, end = (token[:-len(suffix)], WORD_END) if token.endswith(suffix) else (token, "")
        if all(char in byte_of for char in word):
            ranks[bytes(byte_of[char] for char in word) + end.encode()] = number
    return tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})


def _packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
