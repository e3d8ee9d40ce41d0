"""Texts that are equal but for white space, found by exchanging compressed
fingerprints.

Every stored part of the table sends its sorted 64-bit fingerprints to the
owners of hash ranges, as Golomb-coded gaps.  An owner answers with one bit
per fingerprint: seen more than once or not.  Only texts with such a bit are
shuffled, to compare their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.exchange import runs
from granary.llm.sieve import sift
from granary.llm.staging import Stage, shuffle_partitions
from granary.sources.files import read_source

WHITE_SPACE = b" \t\n\v\f\r"
_FACTS = "doc_id bigint, n_chars bigint, text_sha256 string, fingerprint bigint"


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Ascending 64-bit values as gaps: the part above ``k`` bits in unary,
    then the low ``k`` bits.  Returns ``k`` and the packed bits."""
    gaps = np.diff(values, prepend=values[:1] * 0)
    k = max(int(values[-1]) // len(values), 1).bit_length() - 1
    high = (gaps >> np.uint64(k)).astype(np.int64)
    unary = np.zeros(int(high.sum()) + len(high), np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    low = (gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)
    return k, np.packbits(np.concatenate([unary, low.astype(np.uint8).ravel()])).tobytes()


def golomb_decode(k: int, count: int, packed: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(packed, np.uint8))
    ends = np.flatnonzero(bits[: len(bits) - k * count])[:count] if count else np.empty(0, np.int64)
    high = np.diff(ends, prepend=-1) - 1
    start = ends[-1] + 1 if count else 0
    low = bits[start:start + k * count].reshape(count, k).astype(np.uint64) @ (np.uint64(1) << np.arange(k, dtype=np.uint64))
    return np.cumsum((high.astype(np.uint64) << np.uint64(k)) + low.astype(np.uint64))


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chars, digests, marks = [], [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            digest = hashlib.sha256(text.encode().translate(None, WHITE_SPACE))
            chars.append(len(text))
            digests.append(digest.hexdigest())
            marks.append(int.from_bytes(digest.digest()[:8], "big") >> 1)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chars, pa.int64()), pa.array(digests, pa.string()),
                                          pa.array(marks, pa.int64())],
                                         names=["doc_id", "n_chars", "text_sha256", "fingerprint"])


def _send(owners: int):
    width = (1 << 63) // owners + 1

    def send(table: pa.Table) -> pa.Table:
        origin = table.column("origin")[0].as_py()
        values = np.unique(table.column("fingerprint").to_numpy()).view(np.uint64)
        rows = []
        for at, n in zip(*runs(values // np.uint64(width))):
            owner = int(values[at]) // width
            k, packed = golomb_encode(values[at:at + n] - np.uint64(owner * width))
            rows.append({"owner": owner, "origin": origin, "n": int(n), "k": k, "packed": packed})
        return pa.Table.from_pylist(rows, pa.schema([("owner", pa.int32()), ("origin", pa.int32()), ("n", pa.int32()),
                                                     ("k", pa.int32()), ("packed", pa.binary())]))
    return send


def _answer(table: pa.Table) -> pa.Table:
    rows = table.select(["owner", "origin", "n", "k", "packed"]).to_pylist()
    lists = [golomb_decode(r["k"], r["n"], r["packed"]) for r in rows]
    _, place, seen = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    bits = np.split(seen[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return table.select(["origin", "owner", "n"]).append_column(
        "bitmap", pa.array([np.packbits(b).tobytes() for b in bits], pa.binary()))


def _mark(facts: pa.Table, answers: pa.Table) -> pa.Table:
    marks = facts.column("fingerprint").to_numpy()
    values, place, here = np.unique(marks, return_inverse=True, return_counts=True)
    # Owners are ranges, so their answers in order follow the sorted values.
    parts = answers.sort_by("owner").column("bitmap").to_pylist()
    sizes = answers.sort_by("owner").column("n").to_pylist()
    elsewhere = np.concatenate([np.unpackbits(np.frombuffer(p, np.uint8))[:n] for p, n in zip(parts, sizes)] or [here[:0]])
    suspect = (here > 1) | elsewhere.astype(bool)
    return facts.select(["doc_id", "n_chars", "text_sha256"]).append_column("suspect", pa.array(suspect[place]))


def group_equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` per row.

    Texts are equal when identical after deleting space, tab, line feed,
    vertical tab, form feed and carriage return; null counts as empty.  Of
    equal texts the one with the most characters stays, then the smallest
    key.  A null key loses to any other.  Rows that repeat the staying key
    with an equal text all count as kept.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    facts = Stage(texts.mapInArrow(_facts, _FACTS).withColumn("origin", F.spark_partition_id()), "fingerprints").table
    owners = shuffle_partitions(docs.sparkSession)
    sent = facts.select("origin", "fingerprint").groupBy("origin").applyInArrow(
        _send(owners), "owner int, origin int, n int, k int, packed binary")
    answers = sent.groupBy("owner").applyInArrow(_answer, "origin int, owner int, n int, bitmap binary")
    marked = Stage(facts.groupBy("origin").cogroup(answers.groupBy("origin")).applyInArrow(
        _mark, "doc_id bigint, n_chars bigint, text_sha256 string, suspect boolean"), "suspects").table

    suspects = marked.where("suspect")
    bare = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE.decode(), "")
    # Rows can share a key, so a text belongs to a group only by its own digest.
    own = texts.select(bare.alias("bare")).withColumn("own_sha256", F.sha2(F.col("bare").cast("binary"), 256))
    verified = (sift(own, "own_sha256", suspects, "text_sha256")
                .groupBy(F.col("own_sha256").alias("text_sha256")).agg(F.min("bare").alias("low"), F.max("bare").alias("high"))
                .select("text_sha256", (F.col("low") == F.col("high")).alias("equal")))
    groups = (suspects.groupBy("text_sha256")
                      .agg(F.count("*").alias("size"), F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id"))).alias("best"))
                      .join(verified, "text_sha256", "left").where("coalesce(equal, true)")
                      .select("text_sha256", "size", (-F.col("best.id")).alias("best_id")))
    joined = marked.join(groups, "text_sha256", "left")
    keep = F.coalesce("best_id", "doc_id")
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
                         F.coalesce(F.col("doc_id") == keep, F.col("size").isNull()).alias("kept"), "text_sha256")


def exact_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Groups of equal texts over the whole document table."""
    return group_equal_texts(read_source(spark, sf_dir, "documents"))
