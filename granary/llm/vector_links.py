"""Nearly parallel embedding vectors, by a forest of random-projection trees.

A tree splits the vectors of a label by random directions until a leaf is
small.  Vectors close to a split go to both sides, so close neighbours rarely
part, and the trees err independently.  Leaves are compared in blocks; a pair
that meets in several leaves counts in the first one only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.components import connected_components
from granary.llm.staging import Stage
from granary.llm.wordhash import mix
from granary.sources.files import read_source

SIMILAR = 0.98
TREES = 6
LEAF_VECTORS = 1_000
# Rows from which a node's splits are fitted; all rows then follow them.
FIT_ROWS = 2_000
FIT_DEPTH = 6
# Half-width of the overlap at a split, in standard deviations of the
# projected distance between two vectors that are just similar enough.
SPILL = 0.75
# A split that leaves one side with more than this share is not worth making.
WORST_SHARE = 0.85

_UNIT = "vec_id bigint, space string, digest binary, unit binary"


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for key, label, vector in zip(*(c.to_pylist() for c in batch.columns)):
            usable = key is not None and label is not None and vector and None not in vector
            values = np.array(vector if usable else [], float)
            peak = np.abs(values).max(initial=0.0)
            if usable and np.isfinite(peak) and peak > 0:
                values = values / peak + 0.0
                out.append((key, f"{len(values)}:{label}", hashlib.blake2b(values.tobytes(), digest_size=16).digest(),
                            (values / np.linalg.norm(values)).tobytes()))
            else:
                out.append((key, None, None, None))
        columns = list(zip(*out)) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.binary(), pa.binary()))],
            names=["vec_id", "space", "digest", "unit"])


def _direction(node: int, place: int, size: int) -> np.ndarray:
    v = np.random.default_rng([node % (1 << 63), place]).standard_normal(size)
    return v / np.linalg.norm(v)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), float).reshape(len(rows), -1)


def _spill_width(size: int, similar: float) -> float:
    return SPILL * np.sqrt((2 - 2 * similar) / size)


def _fit(similar: float):
    """Split points of a node's subtree, NaN where a leaf begins."""
    def fit(table: pa.Table) -> pa.Table:
        node, total = table.column("node")[0].as_py(), table.column("n")[0].as_py()
        x = _matrix(table.column("unit"))
        cuts = np.full(2 ** FIT_DEPTH, np.nan)
        width, scale = _spill_width(x.shape[1], similar), total / len(x)
        todo = [(1, np.arange(len(x)))]
        while todo:
            place, rows = todo.pop()
            if place >= len(cuts) or len(rows) * scale <= LEAF_VECTORS or len(rows) < 20:
                continue
            along = x[rows] @ _direction(node, place, x.shape[1])
            cut = float(np.median(along))
            sides = rows[along <= cut + width], rows[along >= cut - width]
            if max(map(len, sides)) <= WORST_SHARE * len(rows):
                cuts[place] = cut
                todo += [(2 * place, sides[0]), (2 * place + 1, sides[1])]
        return pa.table([pa.array([node], pa.int64()), pa.array([cuts.tobytes()], pa.binary())], names=["node", "cuts"])
    return fit


def _descend(similar: float):
    """Send vectors down their node's subtree; ``final`` marks nodes that
    could not be split."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            for node in np.unique(nodes):
                part = batch.filter(pa.array(nodes == node))
                x, cuts = _matrix(part.column(2)), np.frombuffer(part.column(3)[0].as_py(), float)
                width, todo = _spill_width(x.shape[1], similar), [(1, np.arange(len(x)))]
                while todo:
                    place, rows = todo.pop()
                    if place < len(cuts) and not np.isnan(cuts[place]):
                        along = x[rows] @ _direction(int(node), place, x.shape[1])
                        todo += [(2 * place, rows[along <= cuts[place] + width]),
                                 (2 * place + 1, rows[along >= cuts[place] - width])]
                    elif len(rows):
                        below = int(mix(np.array([node], np.int64).view(np.uint64) + np.uint64(place)).view(np.int64)[0])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), below)), part.column(1).take(pa.array(rows)),
                             part.column(2).take(pa.array(rows)), pa.array(np.full(len(rows), place == 1))],
                            names=["node", "rep", "unit", "final"])
    return descend


def _compare(similar: float):
    """Links within a block or between two: per vector how many others it
    meets here first, and to which smaller one it is connected."""
    def compare(table: pa.Table) -> pa.Table:
        reps, copies = table.column("rep").to_numpy(), table.column("copies").to_numpy()
        block, first, second = (table.column(c).to_numpy() for c in ("mine", "low", "high"))
        node, x = table.column("node")[0].as_py(), _matrix(table.column("unit"))
        close = x @ x.T >= similar
        np.fill_diagonal(close, False)
        if first[0] != second[0]:
            close &= block[:, None] != block[None, :]
        earlier = [[n for n in leaves if n < node] for leaves in table.column("leaves").to_pylist()]
        names, place = np.unique(np.array([n for own in earlier for n in own], np.int64), return_inverse=True)
        counted = close
        if len(names):
            holds = np.zeros((len(reps), len(names)), np.float32)
            holds[np.repeat(np.arange(len(reps)), [len(own) for own in earlier]), place] = 1
            counted = close & (holds @ holds.T == 0)
        low = reps.copy()
        linked = np.flatnonzero(close.any(axis=1))
        among = close[np.ix_(linked, linked)]
        while len(linked):
            best = np.minimum(low[linked], np.where(among, low[linked][None, :], np.iinfo(np.int64).max).min(axis=1))
            if (best == low[linked]).all():
                break
            low[linked] = best
        links = counted @ copies
        some = (links > 0) | (low != reps)
        return pa.table({"rep": reps[some], "links": links[some], "low": low[some]})
    return compare


def _leaves(vectors: DataFrame, similar: float) -> DataFrame:
    """``(node, rep, unit)``: every distinct vector in its leaves."""
    spaces = vectors.groupBy("space").agg(F.count("*").alias("n"))
    # A label that fits into one leaf needs one tree.
    trees = F.when(F.col("n") > LEAF_VECTORS, TREES).otherwise(1)
    rows = (vectors.join(spaces, "space").withColumn("tree", F.explode(F.sequence(F.lit(1), trees)))
                   .select(F.xxhash64("space", "tree").alias("node"), "rep", "unit", F.lit(False).alias("final")))
    done, stage = [], Stage(rows, "tree-nodes")
    while True:
        table = stage.table
        large = table.where("not final").groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > LEAF_VECTORS)
        large = Stage(large, "large-nodes").table
        done.append(table.join(large, "node", "left_anti").select("node", "rep", "unit"))
        if large.isEmpty():
            return done[0] if len(done) == 1 else _union(done)
        draw = F.pmod(F.xxhash64("node", "unit"), F.lit(1 << 30)) / F.lit(float(1 << 30))
        cuts = (table.join(large, "node").where(draw * F.col("n") < FIT_ROWS).select("node", "n", "unit")
                     .groupBy("node").applyInArrow(_fit(similar), "node bigint, cuts binary"))
        stage = Stage(table.join(cuts, "node").select("node", "rep", "unit", "cuts").mapInArrow(
            _descend(similar), "node bigint, rep bigint, unit binary, final boolean"), "tree-nodes")


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.union(table)
    return out


def link_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 similar: float = SIMILAR) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row.

    Vectors link when their labels and lengths are equal and their cosine is
    ``similar`` or more.  Vectors that are null, empty or zero, or that hold
    null, NaN or infinite values, and vectors without a label or key link
    with nothing.  The smallest key of a component is kept.  Each row that
    repeats a key counts as a vector of its own, with its own links.
    """
    source = embeddings.select(F.col(key).cast("bigint").alias("vec_id"), F.col(label).cast("string").alias("label"),
                               F.col(vector).cast("array<double>").alias("vector"))
    units = Stage(source.mapInArrow(_normalise, _UNIT), "unit-vectors").table
    usable = units.where("space is not null")
    # Different vectors can share a key, so each gets a number, settled by the write.
    distinct = Stage(usable.groupBy("space", "digest").agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies"),
                                                           F.first("unit").alias("unit"))
                           .withColumn("rep", F.monotonically_increasing_id()), "distinct-vectors").table
    leaves = Stage(_leaves(distinct.select("space", "rep", "unit"), similar), "leaves").table
    places = leaves.groupBy("rep").agg(F.sort_array(F.collect_set("node")).alias("leaves"))
    load = leaves.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select(
        "node", F.ceil(F.col("n") / (2 * LEAF_VECTORS)).cast("int").alias("blocks"))
    other = F.col("other")
    pairs = (leaves.join(load, "node").join(places, "rep").join(distinct.select("rep", "copies"), "rep")
                   .withColumn("mine", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .withColumn("low", F.least("mine", other)).withColumn("high", F.greatest("mine", other)))
    found = Stage(pairs.groupBy("node", "low", "high").applyInArrow(_compare(similar), "rep bigint, links bigint, low bigint"),
                  "vector-links").table
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = connected_components(found.select("rep", "low"))
    classes = (distinct.select("space", "digest", "copies", "lowest", "rep").join(links, "rep", "left")
                       .join(named, F.col("rep") == F.col("node"), "left")
                       .withColumn("component", F.coalesce("component", "rep")))
    lowest = classes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    linked = (usable.select("vec_id", "space", "digest").join(classes.join(lowest, "component"), ["space", "digest"])
                    .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    alone = units.where("space is null").select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_vectors(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole embedding table."""
    return link_vectors(read_source(spark, sf_dir, "embeddings"))
