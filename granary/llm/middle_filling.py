"""Fill-in-the-middle training texts, cut at token ends that a learned index
predicts.

Where the k-th token of a text ends is nearly a straight line in k.  Each text's
index is a few line segments whose error stays within one byte, and that error
for every token.  A cut is then looked up without splitting the text again, so
an index that is stored once serves any number of epochs with cuts of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.files import read_source

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# How far a boundary may lie from its segment's line, in characters.
MAX_ERROR = 126
FIRST_REACH = 512

_INDEX = ("doc_id bigint, text string, n bigint, "
          "segments array<struct<rank: bigint, at: bigint, slope: double>>, residuals binary")
_SEGMENT = pa.struct([("rank", pa.int64()), ("at", pa.int64()), ("slope", pa.float64())])


def token_ends(text: str) -> np.ndarray:
    """0 and the end of every token, in characters.  A token is a word with the
    white space before it, or the white space at the end of the text."""
    raw = text.encode()
    codes = np.frombuffer(raw, np.uint8) if len(raw) == len(text) else np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.concatenate(([0], ends, [len(text)] if len(text) and space[-1] else [])).astype(np.int64)


def fit_segments(ends: np.ndarray) -> tuple[list[dict], np.ndarray]:
    """Lines through ``ends``, each as long as one slope can serve all its
    boundaries within ``MAX_ERROR``, and what each boundary lies beside its line."""
    segments, residuals, first, reach = [], np.zeros(len(ends), np.int8), 0, FIRST_REACH
    while first < len(ends):
        steps = np.arange(1, min(reach, len(ends) - first))
        rise = ends[first + 1:first + 1 + len(steps)] - ends[first]
        low = np.maximum.accumulate((rise - MAX_ERROR) / steps)
        high = np.minimum.accumulate((rise + MAX_ERROR) / steps)
        fits = int(np.searchsorted(low > high, True))
        if fits == len(steps) and first + 1 + fits < len(ends):
            reach *= 4
            continue
        slope = float(low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0
        line = np.floor(slope * np.arange(fits + 1)).astype(np.int64)
        residuals[first:first + fits + 1] = ends[first:first + fits + 1] - ends[first] - line
        segments.append({"rank": first, "at": int(ends[first]), "slope": slope})
        first, reach = first + fits + 1, FIRST_REACH
    return segments, residuals


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, segments, residuals = [], [], []
        for text in batch.column(1):
            ends = token_ends(text.as_py())
            lines, beside = fit_segments(ends)
            n.append(len(ends) - 1)
            segments.append(lines)
            residuals.append(beside.tobytes())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(n, pa.int64()), pa.array(segments, pa.list_(_SEGMENT)), pa.array(residuals, pa.binary())],
            names=["doc_id", "text", "n", "segments", "residuals"])


def index_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text, n, segments, residuals)`` per row: each text with its
    number of tokens and the index of their ends.  Null counts as empty, which
    has no tokens; keys may be null or repeat."""
    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
                       ).mapInArrow(_index, _INDEX)


def token_end(rank: Column) -> Column:
    """Where the token of this rank ends, from ``segments`` and ``residuals``."""
    line = F.element_at(F.filter("segments", lambda s: s.rank <= rank), -1)
    byte = F.conv(F.hex(F.substring("residuals", rank.cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    beside = F.when(byte > 127, byte - 256).otherwise(byte)
    return line["at"] + F.floor(line["slope"] * (rank - line["rank"])) + beside


def rearrange(indexed: DataFrame, seed: int, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` per row of
    ``index_tokens``' result.

    ``rate`` percent of the texts are cut at two random token ends; the form is
    ``spm`` (suffix, prefix, middle) for ``suffix_first`` percent of those, else
    ``psm``.  The others stay ``plain``, as do empty texts and texts that hold a
    marker.  Draws depend on ``seed`` and the key only, so repeated keys are cut
    at the same ranks; all rows without a key share theirs.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)

    def draw(number: int) -> Column:
        return F.conv(F.substring("digest", 8 * number + 1, 8), 16, 10).cast("bigint")
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    drawn = indexed.withColumn("digest", digest).select(
        "doc_id", "text", "n", "segments", "residuals",
        F.when((F.col("text") == "") | marked | (draw(2) % 100 >= rate), "plain")
         .when(draw(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        (draw(0) % (F.col("n") + 1)).alias("one"), (draw(1) % (F.col("n") + 1)).alias("two"))
    cut = F.col("form") != "plain"
    ends = drawn.select("doc_id", "text", "n", "form",
                        F.when(cut, token_end(F.least("one", "two"))).alias("prefix_chars"),
                        F.when(cut, token_end(F.greatest("one", "two"))).alias("middle_end"))
    first, last = F.col("prefix_chars").cast("int"), F.col("middle_end").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, last - first)
    suffix = F.substring("text", last + 1, F.length("text"))
    output = (F.when(~cut, F.col("text"))
               .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
               .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    return ends.select("doc_id", "n", "form", "prefix_chars", (F.col("middle_end") - F.col("prefix_chars")).alias("middle_chars"),
                       output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` gave this output and form."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
             .otherwise(F.concat(parts[1], parts[3], parts[2])))


def middle_filling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a training text, with digests of the text and of what
    it restores to."""
    texts = rearrange(index_tokens(read_source(spark, sf_dir, "documents")), seed=42)
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
