"""Documents whose sets of word shingles are nearly equal, by a grouped
prefix join.

Two sets can only be similar if they share one of the rarest shingles of
each, the *prefix*.  The join runs in these steps:

1. Owners of hash ranges count in how many documents each shingle occurs
   and report the ones that occur in several.
2. A document goes on only if enough of its shingles recur.  Its prefix is
   then taken in the order of those counts.
3. Documents with the same set become one class, and classes with the same
   prefix and size one group.
4. Groups that share a prefix shingle, directly or over others, form a
   cluster.  Clusters are split into pairs of blocks of bounded size.
5. Within a pair of blocks, groups meet over their prefix shingles.  Pairs of
   groups whose sizes differ too much are dropped; the others are expanded to
   their classes, and exact overlaps confirm the links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.components import connected_components
from granary.llm.exchange import pack_hashes, runs, unpack
from granary.llm.staging import Stage, shuffle_partitions
from granary.llm.wordhash import join_words, window_hashes, word_hashes
from granary.sources.files import read_source

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BLOCK_SHINGLES = 1_000_000

_COUNTED = "block int, ids binary, counts binary, sizes binary, hashes binary, seen binary"
_PROFILE = ("doc_id bigint, n_shingles bigint, set_key binary, prefix array<bigint>, shingles binary")


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingle hashes of a text; fewer words than a shingle has make
    one shingle, no words none."""
    words = word_hashes(join_words(text, fold=True))
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, max(len(words), 1))))


def _count_shingles(blocks: int):
    """In the owner of a hash range: the shingles that several documents hold,
    packed for the documents' blocks, and the size lists passed on."""
    def count(table: pa.Table) -> pa.Table:
        rows = []
        lists = table.column("sizes").to_pylist()
        for ids, sizes in zip(table.column("ids").to_pylist(), lists):
            if sizes:
                keys, n = np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int32)
                home = keys % blocks
                for b in np.unique(home):
                    here = home == b
                    rows.append((int(b), keys[here].tobytes(), np.zeros(here.sum(), np.int32).tobytes(),
                                 n[here].tobytes(), b"", b""))
        keys = np.repeat(unpack(table, "ids", np.int64), unpack(table, "counts", np.int32))
        values = unpack(table, "hashes", np.uint64)
        order = np.argsort(values)
        start, length = runs(values[order])
        often = np.repeat(length > 1, length)
        order, seen = order[often], np.repeat(length, length)[often].astype(np.uint32)
        keys, values = keys[order], values[order]
        home = keys % blocks
        order = np.lexsort((keys, home))
        keys, values, seen, home = keys[order], values[order], seen[order], home[order]
        for at, n in zip(*runs(home)):
            part = slice(at, at + n)
            first, count_ = runs(keys[part])
            rows.append((int(home[at]), keys[part][first].tobytes(), count_.astype(np.int32).tobytes(), b"",
                         values[part].tobytes(), seen[part].tobytes()))
        columns = list(zip(*rows)) if rows else [[]] * 6
        return pa.table([pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
                        names=["block", "ids", "counts", "sizes", "hashes", "seen"])
    return count


def _profile(percent: int):
    """In a block of documents: each one's size and, if enough of its
    shingles recur, its prefix and its recurring shingles."""
    def profile(table: pa.Table) -> pa.Table:
        sized = table.filter(pa.compute.greater(pa.compute.binary_length(table.column("sizes")), 0))
        docs, place = np.unique(unpack(sized, "ids", np.int64), return_inverse=True)
        sizes = np.zeros(len(docs), np.int64)
        np.maximum.at(sizes, place, unpack(sized, "sizes", np.int32))
        keys = np.repeat(unpack(table, "ids", np.int64), unpack(table, "counts", np.int32))
        values, seen = unpack(table, "hashes", np.uint64), unpack(table, "seen", np.uint32)
        order = np.lexsort((values, seen, keys))
        keys, values = keys[order], values[order]
        out = {int(d): (int(n), None, None, None) for d, n in zip(docs, sizes)}
        for at, n in zip(*runs(keys)):
            doc, size = int(keys[at]), out[int(keys[at])][0]
            need = (percent * size + 99) // 100
            mine = values[at:at + n]
            shared = np.unique(mine)  # a repeated row brings its shingles twice
            if len(shared) < n:
                mine = mine[np.sort(np.unique(mine, return_index=True)[1])]
            if len(shared) < need:
                continue
            own = b"" if len(shared) == size else doc.to_bytes(8, "little", signed=True)
            key = hashlib.blake2b(shared.tobytes() + own, digest_size=16).digest()
            prefix = mine[: len(shared) - need + 1]
            out[doc] = (size, key, prefix.view(np.int64), shared.tobytes())
        columns = list(zip(*out.values())) if out else [[]] * 4
        return pa.table([pa.array(list(out), pa.int64()), pa.array(columns[0], pa.int64()),
                         pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.list_(pa.int64())),
                         pa.array(columns[3], pa.binary())],
                        names=["doc_id", "n_shingles", "set_key", "prefix", "shingles"])
    return profile


def near_groups(prefixes: list[np.ndarray], sizes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each group, itself and the later ones that share a prefix shingle and
    whose size allows an overlap of ``percent`` of the union."""
    owner = np.repeat(np.arange(len(prefixes)), [len(p) for p in prefixes])
    _, shingle = np.unique(np.concatenate(prefixes), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders, start = owner[order], np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    at = np.concatenate(([0], np.cumsum([len(p) for p in prefixes])))
    for i in range(len(prefixes)):
        met = np.unique(np.concatenate([holders[start[s]:start[s + 1]] for s in shingle[at[i]:at[i + 1]]]))
        met = met[met >= i]
        yield i, met[100 * np.minimum(sizes[met], sizes[i]) >= percent * np.maximum(sizes[met], sizes[i])]


def join_groups(sizes: np.ndarray, prefixes: list[bytes], sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every class the first one that it is linked with, directly or over
    others.  Classes already linked are not compared again."""
    groups: dict[tuple[int, bytes], list[int]] = {}
    for i, key in enumerate(zip(sizes.tolist(), prefixes)):
        groups.setdefault(key, []).append(i)
    members = [np.array(m) for m in groups.values()]
    lengths = np.array([len(s) for s in sets])
    ends = np.cumsum(lengths)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    root, held = np.arange(len(sets)), np.zeros(shingle.max() + 1, bool)
    for g, near in near_groups([np.frombuffer(p, np.int64) for _, p in groups], np.array([n for n, _ in groups]), percent):
        expanded = np.concatenate([members[k] for k in near])
        for i in members[g]:
            others = expanded[root[expanded] != root[i]]
            if not len(others):
                continue
            mine = shingle[ends[i] - lengths[i]:ends[i]]
            held[mine] = True
            common = np.array([np.count_nonzero(held[shingle[ends[k] - lengths[k]:ends[k]]]) for k in others])
            held[mine] = False
            linked = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
            if len(linked):
                roots = np.unique(root[np.append(linked, i)])
                root[np.isin(root, roots)] = roots[0]
        if not root.any():
            break
    return root


def _confirm(percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        ids, sizes = table.column("class_id").to_numpy(), table.column("n_shingles").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        prefixes = [np.asarray(p, np.int64).tobytes() for p in table.column("prefix").to_pylist()]
        root = join_groups(sizes, prefixes, sets, percent)
        linked = root != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})
    return confirm


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([len(shingle_set(t.as_py())) for t in batch.column(0)], pa.int64())],
                                         names=["n_shingles"])


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per document.

    A-Z count as a-z.  Documents link when their sets of five-word shingles
    overlap by ``percent`` of their union or more; ``component_id`` is the
    smallest id reachable over links.  Null and blank texts have no shingles
    and link with nothing.  Rows that repeat a key count as one document; rows
    without a key have their size and no component.  Other columns are ignored.
    """
    spark = docs.sparkSession
    parts = shuffle_partitions(spark)
    packed = pack_hashes(docs, key, text, shingle_set, 2 * parts, with_sizes=True)
    counted = packed.groupBy("bucket").applyInArrow(_count_shingles(2 * parts), _COUNTED)
    profiles = Stage(counted.groupBy("block").applyInArrow(_profile(percent), _PROFILE), "profiles").table

    recurring = profiles.where("set_key is not null")
    classes = recurring.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    members = recurring.select("doc_id", "set_key").join(classes, "set_key").select("doc_id", "class_id")
    single = (recurring.join(classes.select("class_id"), F.col("doc_id") == F.col("class_id"))
                       .select("class_id", "n_shingles", "prefix", "shingles"))
    single = single.withColumn("group_key", F.xxhash64("n_shingles", "prefix"))
    postings = (single.groupBy("group_key").agg(F.min("class_id").alias("group_id"), F.first("prefix").alias("prefix"))
                      .select("group_id", F.explode("prefix").alias("shingle")))
    first = postings.groupBy("shingle").agg(F.min("group_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = connected_components(postings.join(first, "shingle").select("group_id", "hub"))

    groups = single.groupBy("group_key").agg(F.min("class_id").alias("group_id"))
    clustered = (single.join(groups, "group_key").join(near, F.col("group_id") == F.col("node"), "left")
                       .select("class_id", "n_shingles", "prefix", "shingles",
                               F.coalesce("component", "group_id").alias("cluster")))
    load = (clustered.groupBy("cluster").agg(F.count("*").alias("n"), F.sum(F.octet_length("shingles") / 8).alias("weight"))
                     .where("n > 1").select("cluster", F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    mine, other = F.pmod(F.xxhash64("class_id"), "blocks").cast("int"), F.col("other")
    pairs = (clustered.join(load, "cluster").withColumn("mine", mine)
                      .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                      .select("cluster", F.least("mine", other).alias("low"), F.greatest("mine", other).alias("high"),
                              "class_id", "n_shingles", "prefix", "shingles"))
    # Written first: a task that ran this and the next Python function at once would
    # need two worker processes, and later jobs fill the memory of both.
    links = Stage(pairs.groupBy("cluster", "low", "high").applyInArrow(_confirm(percent), "a bigint, b bigint"), "links")
    found = connected_components(links.table)
    links.drop()

    labelled = (members.join(found, F.col("class_id") == F.col("node"), "left")
                       .select("doc_id", F.coalesce("component", "class_id").alias("component_id")))
    nameless = docs.where(F.col(key).isNull()).select(F.col(text).cast("string")).mapInArrow(_sizes, "n_shingles bigint")
    return (profiles.select("doc_id", "n_shingles").join(labelled, "doc_id", "left")
                    .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
                    .unionByName(nameless, allowMissingColumns=True))


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole document table."""
    return similar_documents(read_source(spark, sf_dir, "documents"))
