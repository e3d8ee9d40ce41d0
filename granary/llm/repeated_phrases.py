"""Removal of passages that an earlier document already has.

1. Owners of hash ranges confirm which 13-word windows recur; the document
   with the smallest id keeps them.
2. That document cuts its recurring windows out as passages, for the blocks
   of documents where they occur again.
3. Each block compiles its passages into an Aho-Corasick automaton and runs
   every one of its documents through it.  The automaton holds short anchor
   phrases so close together that every window has one; a hit is extended
   word by word, so that only equal words count.
"""

from __future__ import annotations

import bisect
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.exchange import pack_hashes, runs, unpack
from granary.llm.staging import shuffle_partitions
from granary.llm.wordhash import join_words, window_hashes, word_hashes
from granary.sources.files import read_source

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Any window then holds a whole anchor.
ANCHOR_STEP = WINDOW_WORDS - ANCHOR_WORDS + 1

_OWNED = "block int, owners binary, hashes binary, targets binary"
_PASSAGES = "target int, owner bigint, passage string"
_KEPT = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"


def _windows(text: str | None) -> np.ndarray:
    return np.unique(window_hashes(word_hashes(join_words(text)), WINDOW_WORDS))


def _find_owners(blocks: int):
    def find(table: pa.Table) -> pa.Table:
        keys = np.repeat(unpack(table, "ids", np.int64), unpack(table, "counts", np.int32))
        values = unpack(table, "hashes", np.uint64)
        order = np.lexsort((keys, values))
        keys, values = keys[order], values[order]
        start, length = runs(values)
        owner = np.repeat(keys[start], length) if len(start) else keys
        later = keys > owner
        owner, values, target = owner[later], values[later], keys[later] % blocks
        order = np.lexsort((target, values, owner, owner % blocks))
        owner, values, target = owner[order], values[order], target[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1]) | (target[1:] != target[:-1])
        owner, values, target = owner[new], values[new], target[new].astype(np.int32)
        rows = [(int(owner[at] % blocks), *(x[at:at + n].tobytes() for x in (owner, values, target)))
                for at, n in zip(*runs(owner % blocks))]
        columns = list(zip(*rows)) if rows else [[]] * 4
        return pa.table([pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
                        names=["block", "owners", "hashes", "targets"])
    return find


def _cut_passages(docs: pa.Table, owned: pa.Table) -> pa.Table:
    owners, values, targets = (unpack(owned, c, t) for c, t in
                               (("owners", np.int64), ("hashes", np.uint64), ("targets", np.int32)))
    order = np.lexsort((values, owners))
    owners, values, targets = owners[order], values[order], targets[order]
    spans = {int(owners[at]): (at, at + n) for at, n in zip(*runs(owners))}
    out = ([], [], [])
    for key, text in zip(docs.column("key").to_pylist(), docs.column("text")):
        if key not in spans:
            continue
        low, high = spans[key]
        joined = join_words(text.as_py())
        words, windows = joined.split(b" "), window_hashes(word_hashes(joined), WINDOW_WORDS)
        mine = values[low:high]
        recurs = np.flatnonzero(np.isin(windows, mine))
        for part in np.split(recurs, np.flatnonzero(np.diff(recurs) > 1) + 1) if len(recurs) else ():
            passage = b" ".join(words[part[0]:part[-1] + WINDOW_WORDS]).decode()
            here = np.isin(mine, windows[part])
            for target in np.unique(targets[low:high][here]):
                for column, value in zip(out, (int(target), key, passage)):
                    column.append(value)
    return pa.table([pa.array(out[0], pa.int32()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string())],
                    names=["target", "owner", "passage"])


class PhraseFinder:
    """An automaton over the anchors of passages, each with its owner's id."""

    def __init__(self, passages: list[tuple[int, str]]):
        self.passages = [(owner, text.split(" ")) for owner, text in passages]
        anchors: dict[str, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.passages):
            for at in range(0, len(words) - ANCHOR_WORDS + 1, ANCHOR_STEP):
                anchors.setdefault(f" {' '.join(words[at:at + ANCHOR_WORDS])} ", []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for phrase, places in anchors.items():
            self.automaton.add_word(phrase, places)
        if anchors:
            self.automaton.make_automaton()

    def repeated(self, key: int | None, joined: str) -> list[tuple[int, int]]:
        """Word ranges of a text that repeat a passage of a smaller key."""
        if key is None or not len(self.automaton):
            return []
        words, ends, checked, found = [], [], {}, []
        for end, places in self.automaton.iter(f" {joined} "):
            if not words:
                words = joined.split(" ")
                ends = list(accumulate(len(w) + 1 for w in words))
            at = bisect.bisect_left(ends, end) - ANCHOR_WORDS + 1
            for number, offset in places:
                owner, passage = self.passages[number]
                if owner >= key or checked.get((number, at - offset), 0) > at:
                    continue
                low, high = at, at + ANCHOR_WORDS
                back, ahead = offset, offset + ANCHOR_WORDS
                while low and back and words[low - 1] == passage[back - 1]:
                    low, back = low - 1, back - 1
                while high < len(words) and ahead < len(passage) and words[high] == passage[ahead]:
                    high, ahead = high + 1, ahead + 1
                checked[number, at - offset] = high
                if high - low >= WINDOW_WORDS:
                    found.append((low, high))
        return found


def _strip(docs: pa.Table, passages: pa.Table) -> pa.Table:
    finder = PhraseFinder(list(zip(passages.column("owner").to_pylist(), passages.column("passage").to_pylist())))
    keys, counts, removed, kept = docs.column("key").to_pylist(), [], [], []
    for key, text in zip(keys, docs.column("text")):
        joined = join_words(text.as_py()).decode()
        n = joined.count(" ") + 1 if joined else 0
        found = finder.repeated(key, joined)
        gone = np.zeros(n, bool)
        for low, high in found:
            gone[low:high] = True
        counts.append(n)
        removed.append(int(gone.sum()))
        kept.append(" ".join(w for w, g in zip(joined.split(" "), gone) if not g) if found else joined)
    return pa.table([pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` per row of ``docs``.

    A word goes if it lies in 13 consecutive words that also stand in a
    document with a smaller key; repeats within one document stay.  Kept
    words are joined by one space.  A null text has no words.  Rows without a
    key keep everything and take nothing from others; rows that repeat a key
    take nothing from each other.  Other columns are ignored.
    """
    blocks = 2 * shuffle_partitions(docs.sparkSession)
    owned = (pack_hashes(docs, key, text, _windows, blocks)
             .groupBy("bucket").applyInArrow(_find_owners(blocks), _OWNED))
    texts = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    texts = texts.withColumn("block", F.coalesce(F.pmod("key", F.lit(blocks)), F.pmod(F.xxhash64("text"), F.lit(blocks)))
                             .cast("int")).groupBy("block")
    passages = texts.cogroup(owned.groupBy("block")).applyInArrow(_cut_passages, _PASSAGES)
    return texts.cogroup(passages.groupBy("target")).applyInArrow(_strip, _KEPT)


def repeated_passage_removal(spark, sf_dir: str) -> DataFrame:
    """What repeated-passage removal leaves of every document, with a digest
    of the kept words."""
    kept = remove_repeated_passages(read_source(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
