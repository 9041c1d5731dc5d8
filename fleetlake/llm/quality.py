"""Quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features stand in for a Gaussian kernel. The normal equations of
the ridge fit are sums over documents, so tasks add them up where the documents
are and only a matrix of fixed size comes together. Isotonic regression then
turns raw scores into shares of good documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import id_remainder, map_batches, slices, text_bytes, written

FEATURES = 200
BINS = 2000
STATISTICS = (
    "log_bytes", "log_words", "upper", "digit", "other_letter", "space", "line", "stop", "symbol", "mean_word",
    "distinct", "repeated", "marked_words", "capital_words", "mark_only_words",
)
MARKS = string.punctuation.encode()
#: Marks that words of plain prose often end in.
CLOSING = b".,;:?'\")"
UNUSUAL = bytes(set(MARKS) - set(CLOSING))
#: ASCII classes as shares of a text's bytes: capitals, digits, bytes beyond ASCII, blanks, line ends, sentence marks, other marks.
CLASSES = (
    range(65, 91), range(48, 58), range(128, 256), (32, 9), (10, 13), tuple(b".,;:?'-"), tuple(b'!"#$%&()*+/<=>@[\\]^_`{|}~'),
)


@dataclass(frozen=True)
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    #: raw scores from which on a step of the calibration holds, and the steps
    bounds: np.ndarray
    steps: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier((statistics - self.mean) / self.scale) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        if not len(self.steps):
            return np.ones(len(statistics))
        return np.interp(self.raw(statistics), self.bounds, self.steps)

    def share(self, rows: list) -> np.ndarray:
        """Scores from 0 to 1 for lists of statistics."""
        return np.clip(self.score(np.array(rows).reshape(-1, len(STATISTICS))), 0, 1)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.7) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1, higher is better), predicted (1 from ``threshold`` on).

    ``labels`` has doc_id and quality (1 good, 0 bad; others and NULLs are left
    out). Only labels of rows where ``learn``, a condition on doc_id, holds are
    used. Scores depend on the text alone; a NULL text is an empty one. Without
    any labels nothing speaks against a document, and all score 1.
    """
    known = written(text_statistics(docs), "text-statistics")
    model = known.sparkSession.sparkContext.broadcast(learned(known, labels, learn))

    def scored(ids: list, statistics: list) -> dict:
        scores = model.value.share(statistics)
        return {"doc_id": ids, "score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return map_batches(known, scored, "doc_id long, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all columns, whose texts ``score_quality`` gives ``threshold`` or more."""
    known = text_statistics(docs.filter(learn))
    model = docs.sparkSession.sparkContext.broadcast(learned(known, labels, learn))
    place = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(model.value.share([statistics(text or b"") for text in texts]) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def mark_bad(texts: DataFrame, docs: DataFrame, labels: DataFrame, threshold: float = 0.7, most: int = 20_000) -> DataFrame:
    """``texts`` with ``bad`` in place of ``text``: whether the text scores below ``threshold``.

    The classifier learns from at most ``most`` labelled rows of ``docs``, chosen by
    a hash of their doc_id. A NULL text is an empty one; without labels no text is bad.
    """
    chosen = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality"
    ).limit(most)
    known = text_statistics(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    model = texts.sparkSession.sparkContext.broadcast(learned(known, chosen, F.lit(True)))
    kept = [name for name in texts.columns if name != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            scores = model.value.share([statistics(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist()])
            yield batch.select(kept).append_column("bad", pa.array(scores < threshold))

    return texts.mapInArrow(run, texts.drop("text").schema.add("bad", "boolean"))


def learned(known: DataFrame, labels: DataFrame, learn: Column) -> Model:
    """The model fitted to the labelled rows of ``known`` (doc_id, statistics) where ``learn`` holds."""
    marked = labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return fit(written(known.join(marked, "doc_id").filter(learn), "training-statistics"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics): the numbers named in ``STATISTICS`` for each whole text."""

    def measured(ids: list, texts: list) -> dict:
        return {"doc_id": ids, "statistics": [statistics(text) for text in texts]}

    return map_batches(docs.select("doc_id", text_bytes().alias("text")), measured, "doc_id long, statistics array<double>")


def statistics(text: bytes) -> list[float]:
    size, words = max(1, len(text)), text.split()
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ends = bytes([word[-1] for word in words])
    starts = bytes([word[0] for word in words])
    return [
        np.log1p(len(text)), np.log1p(len(words)), *[counts[list(c)].sum() / size for c in CLASSES],
        np.log(size / n), len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        (len(ends) - len(ends.translate(None, UNUSUAL))) / n,
        (len(starts) - len(starts.translate(None, bytes(range(65, 91))))) / n,
        (len(words) - len(text.translate(None, MARKS).split())) / n,
    ]


def fourier(standard: np.ndarray, width: float = 4.0) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel of the given width, and a constant."""
    random = np.random.default_rng(7)
    directions = random.normal(0, 1 / width, (len(STATISTICS), FEATURES))
    waves = np.cos(standard @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(standard))])


def fit(training: DataFrame, ridge: float = 1e-3) -> Model:
    """Fits on four fifths of the training documents and calibrates on the others."""
    places = range(len(STATISTICS))
    moments = training.agg(*[f(F.col("statistics")[i]) for i in places for f in (F.avg, F.stddev_pop)]).first()
    if moments[0] is None:
        return Model(*[np.zeros(0)] * 5)
    mean, scale = np.array(moments[::2]), np.maximum(np.array(moments[1::2]), 1e-6)
    calibrate = F.floor(id_remainder("doc_id", 1000) / 4) % 5 == 0
    size = FEATURES + 2
    sums = np.zeros(size * size)
    cells = normal_equations(training.filter(~calibrate), mean, scale).groupBy("cell").agg(F.sum("value").alias("value"))
    table = cells.toArrow()  # one row per cell of a matrix of fixed size
    sums[table["cell"].to_numpy()] = table["value"].to_numpy()
    square = sums.reshape(size, size)
    n = max(1.0, square[-2, -2])
    weights = np.linalg.solve(square[:-1, :-1] + ridge * n / FEATURES * np.eye(size - 1), square[:-1, -1])
    model = Model(mean, scale, weights, np.zeros(0), np.zeros(0))

    def binned(ids: list, rows: list, quality: list) -> dict:
        raw = np.clip(model.raw(np.array(rows).reshape(-1, len(STATISTICS))), -0.5, 1.5)
        return {"bin": np.rint((raw + 0.5) * BINS / 2).astype(np.int64), "quality": quality}

    bins = map_batches(
        training.filter(calibrate).select("doc_id", "statistics", F.col("quality").cast("long")), binned, "bin long, quality long"
    ).groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("n")).orderBy("bin").toArrow()
    if not bins.num_rows:
        return Model(mean, scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    raw = bins["bin"].to_numpy() * 2 / BINS - 0.5
    return Model(mean, scale, weights, raw, isotonic(bins["good"].to_numpy(), bins["n"].to_numpy()))


def normal_equations(training: DataFrame, mean: np.ndarray, scale: np.ndarray) -> DataFrame:
    """(cell, value): each task's sums of products of all features and the label."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            rows = np.array(batch.column(0).to_pylist()).reshape(-1, len(STATISTICS))
            features = np.column_stack([fourier((rows - mean) / scale), batch.column(1).to_numpy()])
            total += features.T @ features
        if total.any():
            yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    return training.select("statistics", F.col("quality").cast("double")).mapInArrow(run, "cell long, value double")


def isotonic(good: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to ``good / n``, by pooling neighbours that violate the order."""
    pools: list[list[float]] = []
    for g, size in zip(good, n):
        pools.append([float(g), float(size), 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g2, n2, k2 = pools.pop()
            pools[-1] = [pools[-1][0] + g2, pools[-1][1] + n2, pools[-1][2] + k2]
    return np.concatenate([np.full(int(k), g / size) for g, size, k in pools])
