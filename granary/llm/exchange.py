"""Exchange of hash sets between documents and the owners of hash ranges.

A shuffled row per hash would cost many times the hash itself.  Here every
task packs what it has for one owner into one row: document ids, how many
hashes each has there, and the hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.wordhash import mix

# Small lots keep the rows, and what a task holds at a time, small.
PACK_HASHES = 250_000
PACKED = "bucket int, ids binary, counts binary, sizes binary, hashes binary"
PACKED_SCHEMA = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()),
                           ("sizes", pa.binary()), ("hashes", pa.binary())])


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal values."""
    starts = np.flatnonzero(np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))) \
        if len(sorted_values) else np.empty(0, np.int64)
    return starts, np.diff(np.append(starts, len(sorted_values)))


def unpack(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def _packer(hashes: Callable[[str | None], np.ndarray], buckets: int, with_sizes: bool):
    def flush(ids: list[int], found: list[np.ndarray]) -> Iterator[dict]:
        keys, sizes = np.array(ids, np.int64), np.array([len(f) for f in found], np.int32)
        if with_sizes:
            yield {"bucket": int(mix(keys[:1].view(np.uint64))[0] % buckets), "ids": keys.tobytes(),
                   "counts": np.zeros(len(keys), np.int32).tobytes(), "sizes": sizes.tobytes(), "hashes": b""}
        values = np.concatenate(found)
        owner = (values >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(owner.astype(np.uint16 if buckets < 65536 else np.uint32), kind="stable")
        docs = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)[order]
        values, owner = values[order], owner[order]
        for start, length in zip(*runs(owner)):
            part = docs[start:start + length]
            first, count = runs(part)
            yield {"bucket": int(owner[start]), "ids": keys[part[first]].tobytes(),
                   "counts": count.astype(np.int32).tobytes(), "sizes": b"",
                   "hashes": values[start:start + length].tobytes()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, total = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(key)
                found.append(hashes(text.as_py()))
                total += len(found[-1])
                if total >= PACK_HASHES:
                    yield pa.RecordBatch.from_pylist(list(flush(ids, found)), PACKED_SCHEMA)
                    ids, found, total = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist(list(flush(ids, found)), PACKED_SCHEMA)
    return pack


def pack_hashes(docs: DataFrame, key: str, text: str, hashes: Callable[[str | None], np.ndarray],
                buckets: int, with_sizes: bool = False) -> DataFrame:
    """Packed rows of every document's distinct hashes, by owning bucket.
    ``with_sizes`` adds rows that list all documents with their numbers of
    hashes, also those without any."""
    return (docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), F.col(text).cast("string"))
                .mapInArrow(_packer(hashes, buckets, with_sizes), PACKED))
