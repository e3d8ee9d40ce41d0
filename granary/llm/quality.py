"""Text quality from how well two dictionaries compress a text.

One zstandard dictionary holds well-written samples, the other bad ones.  The
dictionary that is closer to a text compresses it to fewer bytes.  A logistic
curve turns the normalised difference of the two sizes into a probability; as
short texts leave less evidence, it also sees the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.staging import Stage
from granary.sources.files import read_source

# Labelled texts used per class, about, each one whole: one half fills the
# dictionary, the other fits the curve.
SAMPLE_PER_CLASS = 2_000
DICTIONARY_BYTES = 400_000
PIECE_BYTES = 4_096
LEVEL = 6
ACCEPT_FROM = 0.3
FIGURES = 5  # in the evidence of a text


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scorer(self):
        """A function from texts to scores between 0 and 1."""
        compressors = compressor(self.good), compressor(self.bad)

        def score(texts: list[str | None]) -> np.ndarray:
            x = np.array([evidence(t, *compressors) for t in texts]).reshape(len(texts), -1)
            return sigmoid(np.c_[(x - self.center) / self.scale, np.ones(len(x))] @ self.weights)
        return score


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words)


def evidence(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, ...]:
    raw = (text or "").encode()
    size, g, b = len(raw) + 16, len(good.compress(raw)), len(bad.compress(raw))
    return (b - g) / size, (b - g) / (b + g), (b - g) / size ** 0.5, np.log(size), g / size


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def dictionary(texts: list[str | None]) -> bytes:
    """What whole ``texts`` have most in common; all of them if they fit."""
    raw = [text.encode() for text in texts if text]
    if sum(map(len, raw)) <= DICTIONARY_BYTES:
        return b"\n".join(raw) + b"\n" * 8  # zstandard takes no dictionary of fewer than 8 bytes
    # Pieces, as training needs several samples, however few texts there are.
    pieces = [text[at:at + PIECE_BYTES] for text in raw for at in range(0, len(text), PIECE_BYTES)]
    return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=200, d=8).as_bytes()


def fit_curve(good: bytes, bad: bytes, x: np.ndarray, y: np.ndarray, shares: tuple[float, float]) -> QualityModel:
    """Fit on the evidence ``x`` of texts with labels ``y``; ``shares`` are the
    true shares of labels 0 and 1, so that scores stay probabilities when the
    sample is balanced."""
    center, scale = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(FIGURES), np.ones(FIGURES))
    z = np.c_[(x - center) / scale, np.ones(len(x))]
    counts = np.maximum(np.bincount(y, minlength=2), 1)
    row = (np.array(shares) / counts)[y] * len(y)
    weights = np.zeros(FIGURES + 1)
    for _ in range(50):
        p = sigmoid(z @ weights)
        slope = z.T @ (row * (p - y)) + 0.01 * weights
        weights -= np.linalg.solve((z * (row * p * (1 - p) + 1e-9)[:, None]).T @ z + 0.01 * np.eye(FIGURES + 1), slope)
    return QualityModel(good, bad, center, scale, weights)


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on labelled documents whose crc32 of the id is not divisible by 5.
    About ``SAMPLE_PER_CLASS`` texts of each class are read, whole, picked by a
    hash of their ids."""
    known = labels.where("quality in (0, 1) and doc_id is not null and crc32(cast(doc_id as string)) % 5 <> 0")
    known = known.select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = dict(known.groupBy("quality").count().collect())
    total = sum(counts.values()) or 1
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    wanted = [SAMPLE_PER_CLASS / max(counts.get(value, 0), 1) for value in (0, 1)]
    picked = known.where(draw < F.when(F.col("quality") == 1, wanted[1]).otherwise(wanted[0]))
    stage = Stage(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")
                      .select("text", "quality", F.xxhash64("doc_id", "quality").alias("place")), "labelled-texts")
    first_half = F.pmod("place", F.lit(2)) == 0
    words = sorted(stage.table.where(first_half).collect(), key=lambda r: (r.place, r.text or ""))
    bad, good = (dictionary([r.text for r in words if r.quality == value]) for value in (0, 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = compressor(good), compressor(bad)
        for batch in batches:
            found = [[float(v) for v in evidence(t.as_py(), *compressors)] for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.float64()))], names=["quality", "x"])
    rows = (stage.table.where(~first_half).select("text", "quality")
                 .mapInArrow(measure, "quality int, x array<double>").collect())
    stage.drop()
    rows.sort()  # sums of numbers depend on their order, if slightly
    return fit_curve(good, bad, np.array([r.x for r in rows]).reshape(len(rows), FIGURES),
                     np.array([r.quality for r in rows], int), tuple(counts.get(v, 0) / total for v in (0, 1)))


def score_documents(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` per row.  Whole texts are scored; null and empty
    texts get the score of an empty text.  Keys may be null or repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = [score([t.as_py()])[0] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])
    return (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
                .mapInArrow(run, "doc_id bigint, score double"))


def accepted_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose own text scores ``ACCEPT_FROM`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([bool(score([t.as_py()])[0] >= ACCEPT_FROM) for t in batch.column(text)], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_source(spark, sf_dir, "documents")
    model = train(docs, read_source(spark, sf_dir, "labels"))
    return (score_documents(docs, model)
            .select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"), "score",
                    (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted")))
