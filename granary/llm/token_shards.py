"""Token ids in shard files with keyed access.

Documents lie in key order, cut into shards.  A shard is one row of a Parquet
table: the raw ids of its documents, where each ends, and a minimal perfect
hash that leads from a key to its document in constant time.  A stored
fingerprint tells keys that the shard does not have.  Spark's own writer
commits the shards, so they can lie in any store and a lost executor leaves
nothing half written.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from granary.llm.exchange import runs
from granary.llm.staging import Stage, shuffle_partitions
from granary.llm.wordhash import mix
from granary.sources.files import read_source

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARD_TOKENS = 4_000_000
MAX_PIECES = 1_000_000
TEXTS_AT_ONCE = 500
KEYS_PER_BUCKET = 4

SHARD = ("shard_id bigint, n_docs bigint, n_tokens bigint, id_bytes int, has_null_key boolean, keys binary, "
         "ends binary, seeds binary, places binary, fingerprints binary, payload binary")
_RECORD = "doc_id bigint, shard_id bigint, place bigint, local_start bigint, n_tokens bigint, ids_crc32 bigint"


class PerfectHash:
    """Distinct 64-bit keys to distinct slots ``0 .. n-1``.  Keys fall into
    small buckets; each bucket has the first seed that sends its keys to free
    slots."""

    def __init__(self, seeds: np.ndarray, size: int):
        self.seeds, self.size = seeds, size

    @staticmethod
    def _slots(keys: np.ndarray, seeds: np.ndarray | int, size: int) -> np.ndarray:
        seeds = np.asarray(seeds, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mix(keys ^ mix(seeds + np.uint64(1))) % np.uint64(size)).astype(np.int64)

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) % np.uint64(len(self.seeds))).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        size = len(keys)
        index = cls(np.zeros(size // KEYS_PER_BUCKET + 1, np.uint32), size)
        bucket = index._buckets(keys)
        order = np.argsort(bucket, kind="stable")
        start, length = runs(bucket[order])
        free = np.ones(size, bool)
        for i in np.argsort(-length, kind="stable"):
            own = keys[order[start[i]:start[i] + length[i]]]
            seed, step = 0, 64
            while True:
                tries = np.arange(seed, seed + step)
                slots = cls._slots(own[None, :], tries[:, None], size)
                fits = free[slots].all(axis=1)
                if len(own) > 1:
                    ordered = np.sort(slots, axis=1)
                    fits &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    hit = int(np.argmax(fits))
                    break
                seed, step = seed + step, min(step * 2, 65536)
            index.seeds[bucket[order[start[i]]]] = seed + hit
            free[slots[hit]] = False
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return self._slots(keys, self.seeds[self._buckets(keys)], self.size)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(0xD1B54A32D192ED03)) >> np.uint64(32)).astype(np.uint32)


class WordTokenizer:
    """The tokenizer never looks past a space or line break, so each piece
    between them is encoded once and its ids are reused.  A mark that ends a
    piece after a letter has ids of its own, so that a word with and without it
    is encoded once, too."""

    MARKS = frozenset(".,;:!?")
    LETTERS = frozenset(ascii_letters)

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        known = self.pieces
        if len(known) > MAX_PIECES:
            known.clear()
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(known)
        marked = [p for p in new if p[-1:] in self.MARKS and p[-2:-1] in self.LETTERS]
        whole = list(new.difference(marked).union([p[:-1] for p in marked], self.MARKS).difference(known))
        for piece, done in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            known[piece] = array("I", done.ids).tobytes()
        for piece in marked:
            known[piece] = known[piece[:-1]] + known[piece[-1]]
        return [np.frombuffer(b"".join([known[p] for p in pieces]), "<u4") for pieces in split]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _build_shard(shard_id: int, keys: list[int | None], ids: list[np.ndarray], id_type: str) -> dict:
    nulls = keys.count(None)
    named = np.array(keys[nulls:], np.int64)
    first, _ = runs(named)
    distinct = named[first].view(np.uint64)
    index = PerfectHash.build(distinct)
    places, prints = np.zeros(len(first), np.uint32), np.zeros(len(first), np.uint32)
    slots = index.slots(distinct) if len(distinct) else np.empty(0, np.int64)
    places[slots], prints[slots] = first + nulls, _fingerprint(distinct)
    ends = np.cumsum([len(x) for x in ids])
    return {"shard_id": shard_id, "n_docs": len(keys), "n_tokens": int(ends[-1]), "id_bytes": int(id_type[-1]),
            "has_null_key": nulls > 0, "keys": np.concatenate([np.zeros(nulls, np.int64), named]).tobytes(),
            "ends": ends.astype(np.int64).tobytes(), "seeds": index.seeds.tobytes(), "places": places.tobytes(),
            "fingerprints": prints.tobytes(), "payload": np.concatenate(ids).astype(id_type).tobytes()}


_SHARD_ARROW = pa.schema([("shard_id", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()),
                          ("has_null_key", pa.bool_()), *((c, pa.binary()) for c in (
                              "keys", "ends", "seeds", "places", "fingerprints", "payload"))])


class Shard:
    """One shard as read back."""

    def __init__(self, row: dict):
        self.row = row
        self.keys, self.ends = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["ends"], np.int64)
        self.places, self.prints = (np.frombuffer(row[c], np.uint32) for c in ("places", "fingerprints"))
        self.index = PerfectHash(np.frombuffer(row["seeds"], np.uint32), len(self.places))
        self.payload = np.frombuffer(row["payload"], f"<u{row['id_bytes']}")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of the first document of each key, -1 where there is none."""
        if not self.index.size:
            return np.full(len(keys), -1)
        keys = np.asarray(keys, np.int64).view(np.uint64)
        slots = self.index.slots(keys)
        return np.where(self.prints[slots] == _fingerprint(keys), self.places[slots].astype(np.int64), -1)

    def ids(self, place: int) -> np.ndarray:
        return self.payload[self.ends[place - 1] if place else 0:self.ends[place]]


def _shard_writer(definition: str, end_id: int, shard_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        id_type = "<u2" if max(tokenizer.tokenizer.get_vocab_size(), end_id + 1) <= 65536 else "<u4"
        number, held, keys, ids = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for key, found in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist())):
                    keys.append(key)
                    ids.append(np.append(found, end_id).astype(id_type))
                    held += len(ids[-1])
                    if held >= shard_tokens:
                        yield pa.RecordBatch.from_pylist([_build_shard(number, keys, ids, id_type)], _SHARD_ARROW)
                        number, held, keys, ids = number + 1, 0, [], []
        if keys:
            yield pa.RecordBatch.from_pylist([_build_shard(number, keys, ids, id_type)], _SHARD_ARROW)
    return write


def write_token_shards(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text",
                       end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> Stage:
    """Encode every text, append ``end_id`` and write the shards.

    Null keys come first, null texts count as empty, and documents that repeat
    a key stand side by side; their order is that of their texts.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = (texts.repartitionByRange(2 * shuffle_partitions(docs.sparkSession), "doc_id")
                    .sortWithinPartitions("doc_id", "text"))
    return Stage(ordered.mapInArrow(_shard_writer(definition, end_id, shard_tokens), SHARD), "token-shards")


def _list_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = Shard(row)
            n = len(shard.keys)
            first = shard.find(shard.keys)
            nulls = int(shard.places.min()) if len(shard.places) else n
            # Later documents of a repeated key follow its first one.
            place = np.arange(n)
            if nulls < n and not (shard.keys[first[nulls:]] == shard.keys[nulls:]).all():
                raise ValueError(f"the index of shard {row['shard_id']} does not fit its keys")
            starts = np.concatenate(([0], shard.ends[:-1]))
            sums = [zlib.crc32(shard.ids(p).astype("<u4").tobytes()) for p in place]
            keys = pa.array(shard.keys, mask=place < nulls)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(np.full(n, row["shard_id"])), pa.array(place), pa.array(starts),
                 pa.array(shard.ends - starts), pa.array(sums, pa.int64())],
                names=["doc_id", "shard_id", "place", "local_start", "n_tokens", "ids_crc32"])


def list_documents(shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` per document, read through the
    shards' indexes; ``start`` counts the ids of all documents before it."""
    # One small row per shard: the only data that a single task sees whole.
    before = Window.orderBy("shard_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard_id", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    return (shards.mapInArrow(_list_documents, _RECORD).join(offsets, "shard_id")
                  .select("doc_id", (F.col("offset") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"))


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as token shards, and what the shards hold."""
    shards = write_token_shards(read_source(spark, sf_dir, "documents"), read_tokenizer())
    return list_documents(shards.table)
