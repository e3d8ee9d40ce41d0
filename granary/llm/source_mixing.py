"""Sampling of documents so that sources, languages and topics get target
shares of the tokens.

The shares are raked by iterative proportional fitting: the token weight of
every (source, language, topic) cell is scaled until each of the three
marginals meets its target.  What a cell should weigh over what it has is the
probability with which its documents are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.staging import Stage
from granary.llm.wordhash import join_words, word_hashes
from granary.sources.files import read_source

MARGINALS = ["source", "lang", "topic"]
# Targets are the present shares to this power: below 1 large groups give way
# to small ones.
TEMPERATURE = 0.9
TOPICS = 8
TOPIC_WORDS = 256
PASSES_PER_WRITE = 2
TOLERANCE = 0.01
# Part of the sample that may be lacking because cells are too small.
LACKING = 0.001
MAX_WRITES = 6


def word_profile(text: str | None) -> tuple[int, bytes]:
    """Number of words, and how many fall in each of ``TOPIC_WORDS`` hashed
    classes, as little-endian integers of the smallest width that holds them."""
    words = word_hashes(join_words(text, fold=True))
    counts = np.bincount((words >> np.uint64(40)).astype(np.int64) % TOPIC_WORDS, minlength=TOPIC_WORDS)
    return len(words), counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def directions(profiles: list[bytes]) -> np.ndarray:
    """Word counts damped and scaled to length 1, a row per profile; texts
    without words have zeros."""
    x = np.zeros((len(profiles), TOPIC_WORDS))
    widths = np.array([len(p) // TOPIC_WORDS for p in profiles], int)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        x[rows] = np.frombuffer(b"".join(profiles[i] for i in rows), f"<u{width}").reshape(-1, TOPIC_WORDS)
    x = np.sqrt(x)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def profile_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, source, lang, n_tokens, profile)`` per row; tokens are words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_profile(t.as_py()) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([n for n, _ in found], pa.int64()), pa.array([p for _, p in found], pa.binary())],
                names=["doc_id", "source", "lang", "n_tokens", "profile"])
    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col("source").cast("string"), F.col("lang").cast("string"),
                       F.col(text).cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, source string, lang string, n_tokens bigint, profile binary")


def fit_topics(profiles: DataFrame, topics: int = TOPICS, passes: int = 20) -> np.ndarray:
    """Topic centres by k-means on the word profiles of all texts.

    Every task adds up its own rows, so that only sums reach the driver.  The
    first centres are distinct profiles, picked by hash.
    """
    profiles = profiles.where("n_tokens > 0").select("profile")
    first = profiles.distinct().orderBy(F.xxhash64("profile"), "profile").limit(topics).collect()
    centres = directions([bytes(r.profile) for r in first]) if first else np.zeros((1, TOPIC_WORDS))

    def add_up(centres: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(centres)
            for batch in batches:
                x = directions(batch.column(0).to_pylist())
                sums += np.eye(len(centres))[(x @ centres.T).argmax(1)].T @ x
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])
        return run
    for _ in range(passes if first else 0):
        parts = profiles.mapInArrow(add_up(centres), "sums binary").collect()
        sums = sum(np.frombuffer(r.sums).reshape(centres.shape) for r in parts)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        before, centres = centres, np.where(length > 0, sums / np.maximum(length, 1e-9), centres)
        if np.allclose(before, centres, rtol=0, atol=1e-9):
            break
    return centres


def assign_topics(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """``profiles`` with the nearest ``topic`` in place of the profile."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = (directions(batch.column(4).to_pylist()) @ centres.T).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(topic, pa.int32())],
                                             names=["doc_id", "source", "lang", "n_tokens", "topic"])
    return profiles.mapInArrow(run, "doc_id bigint, source string, lang string, n_tokens bigint, topic int")


def share_targets(cells: DataFrame, column: str, temperature: float = TEMPERATURE) -> DataFrame:
    """Target weights ``(column, target)``: present shares to the power of
    ``temperature``; ``rake`` scales them to shares."""
    return cells.groupBy(column).agg(F.pow(F.sum("tokens").cast("double"), F.lit(temperature)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep_share: float | None = None) -> DataFrame:
    """``cells`` with a ``weight`` whose sums over each column in ``targets``
    meet that column's target shares of ``keep_share`` of all tokens; without
    it, of as many tokens as the raked proportions allow (see ``fill``).

    A cell never weighs more than the tokens it has; where a target asks for
    more, it is met as nearly as that allows.  Passes end when every target is
    met within ``TOLERANCE``, when they bring no more than that, or after
    ``MAX_WRITES`` rounds.  ``cells`` has ``tokens`` and one row per
    combination.  A value without a target, or with one of 0, gets no weight.
    """
    keys = cells.columns
    budget = (1.0 if keep_share is None else keep_share) * (cells.agg(F.sum("tokens")).first()[0] or 0)
    table = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column, target in targets.items():
        total = target.agg(F.sum("target")).first()[0] or 1.0
        goal = target.select(F.col(column).alias("value"), (F.col("target") / total * budget).alias(f"goal_{column}"))
        table = (table.join(goal, F.col(column).eqNullSafe(F.col("value")), "left").drop("value")
                      .fillna(0.0, [f"goal_{column}"]))

    def factor(column: str) -> Column:
        now = F.sum("weight").over(Window.partitionBy(column))
        return F.coalesce(F.col(f"goal_{column}") / F.nullif(now, F.lit(0.0)), F.lit(0.0))
    stage, last = Stage(table, "cells"), float("inf")
    for _ in range(MAX_WRITES):
        table = stage.table
        for column in list(targets) * PASSES_PER_WRITE:
            wanted = F.col("weight") * factor(column)
            table = table.withColumn("weight", wanted if keep_share is None else F.least(F.col("tokens"), wanted))
        before, stage = stage, Stage(table, "cells")
        before.drop()
        misses = stage.table.select([factor(c).alias(f"off_{i}") for i, c in enumerate(targets)])
        worst = misses.agg(*[F.max(F.when(F.col(c) > 0, F.abs(F.col(c) - 1))) for c in misses.columns]).first()
        miss = max((w or 0.0) for w in worst)
        if miss <= TOLERANCE or last - miss <= TOLERANCE:
            break
        last = miss
    raked = stage.table.select(*keys, "weight")
    return fill(raked) if keep_share is None else raked


def fill(raked: DataFrame) -> DataFrame:
    """Weights that add up to all tokens, scaled down in whole percent until
    the cells have what they should weigh.

    Cells may lack ``LACKING`` of the sample in all: else a single document
    of a rare kind would decide how much of everything else is kept.
    """
    scaled = {percent: F.col("weight") * (percent / 100) for percent in range(1, 101)}
    lacking = raked.agg(F.sum("weight").alias("all"),
                        *[F.sum(F.greatest(w - F.col("tokens"), F.lit(0.0))).alias(str(p)) for p, w in scaled.items()]).first()
    most = max((p for p in scaled if (lacking[str(p)] or 0.0) <= LACKING * p / 100 * (lacking["all"] or 0.0)), default=1)
    return raked.withColumn("weight", F.least(F.col("tokens"), scaled[most]))


def draw(*by: str, seed: int = 17) -> Column:
    """A number from 0 to below 1, the same for rows that agree in ``by``."""
    return F.pmod(F.xxhash64(F.lit(seed), *by), F.lit(1 << 53)) / F.lit(float(1 << 53))


def sampling_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", temperature: float = TEMPERATURE,
                  seed: int = 17, keep_share: float | None = None) -> DataFrame:
    """``(doc_id, source, lang, topic, n_tokens, probability, sampled)`` per
    row.

    A document's probability is its cell's raked share of the cell's tokens.
    The sample is as large as the raked proportions allow, or has ``keep_share``
    of all tokens.
    Null sources and languages are groups
    of their own.  Texts without words have no tokens and a probability of 0
    only if their cell has none.  Rows that repeat a key are drawn together;
    rows with a null key all get the same draw.
    """
    profiles = Stage(profile_words(docs, key, text), "profiles")
    known = Stage(assign_topics(profiles.table, fit_topics(profiles.table)), "topics").table
    profiles.drop()
    cells = Stage(known.groupBy(*MARGINALS).agg(F.sum("n_tokens").alias("tokens")), "cells").table
    raked = rake(cells, {c: share_targets(cells, c, temperature) for c in MARGINALS}, keep_share)
    ratio = F.coalesce(F.col("weight") / F.nullif("tokens", F.lit(0)), F.lit(0.0))
    chances = raked.select(*[F.col(c).alias(f"of_{c}") for c in MARGINALS], ratio.alias("probability"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in MARGINALS]
    return known.join(chances, same).select("doc_id", *MARGINALS, "n_tokens", "probability",
                                            (draw("doc_id", seed=seed) < F.col("probability")).alias("sampled"))


def source_mix(spark, sf_dir: str) -> DataFrame:
    """Sampling probabilities and draws for the whole document table."""
    return sampling_plan(read_source(spark, sf_dir, "documents"))
