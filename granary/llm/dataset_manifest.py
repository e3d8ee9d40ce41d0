"""A Merkle manifest of a dataset: one root digest for all rows, and for each
row the proof that it is among them.

Rows are the leaves of one tree per source; the sources' roots are the leaves of
a tree of their own.  Digests travel by time-forward processing: a node is
labelled by its level and place, children send their digests to the parent's
label in a priority queue, and the queue hands them out in that order.  Between
blocks of a tree the sorted shuffle is the queue, within a block a heap.  A sweep
in reversed order then sends every node what its leaves need for their proofs.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.letters import ascii_lower
from granary.llm.staging import Stage
from granary.sources.files import read_source

FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK_NODES = FAN_OUT ** BLOCK_LEVELS

_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_STEPS = "array<struct<before: string, after: string>>"


def field_digest(*values: Column) -> Column:
    """SHA-256 of the values one after another, each as its number of UTF-8
    bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))
                  .cast("binary"), 256)


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_above(nodes: int) -> int:
    """How many levels a block climbs in a tree that has so many nodes left:
    to the root, or ``BLOCK_LEVELS`` where the tree has several blocks."""
    return min(next(k for k in range(64) if FAN_OUT ** k >= nodes), BLOCK_LEVELS)


def sweep_forward(leaves: list[str], height: int) -> tuple[dict[tuple[int, int], list[str]], str]:
    """The children's digests of every node ``(level, place)`` above
    consecutive leaves, and the digest of the only node at ``height``."""
    queue = [(1, place // FAN_OUT, place, digest) for place, digest in enumerate(leaves)]
    nodes = {}
    while queue[0][0] <= height:
        node, children = queue[0][:2], []
        while queue and queue[0][:2] == node:
            children.append(heapq.heappop(queue)[3])
        nodes[node] = children
        heapq.heappush(queue, (node[0] + 1, node[1] // FAN_OUT, node[1], _hash(children)))
    return nodes, queue[0][3]


def sweep_back(leaves: list[str], height: int, above: list[dict]) -> list[list[dict]]:
    """For every leaf the steps to the root: the digests before and after it
    among its siblings, then level by level those of its ancestors.  ``above``
    has the steps of the node at ``height``."""
    nodes, _ = sweep_forward(leaves, height)
    queue, found = [(-height, 0, above)], []
    while queue:
        level, place, steps = heapq.heappop(queue)
        if level == 0:
            found.append(steps)
            continue
        children = nodes[-level, place]
        for at in range(len(children)):
            own = {"before": "".join(children[:at]), "after": "".join(children[at + 1:])}
            heapq.heappush(queue, (level + 1, FAN_OUT * place + at, [own, *steps]))
    return found


def _top(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    n, place = block.column("n")[0].as_py(), block.column("place")[0].as_py()
    _, digest = sweep_forward(block.column("digest").to_pylist(), levels_above(n))
    return pa.table({"tree": block.column("tree")[:1], "place": pa.array([place // BLOCK_NODES], pa.int64()),
                     "n": pa.array([-(-n // BLOCK_NODES)], pa.int64()), "digest": pa.array([digest], pa.string())})


def _deliver(block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    steps = sweep_back(block.column("digest").to_pylist(), levels_above(block.column("n")[0].as_py()),
                       above.column("steps")[0].as_py())
    subroot = pa.array([above.column("subroot")[0].as_py()] * len(block), pa.string())
    return (block.drop_columns(["block"]).append_column("subroot", subroot)
                 .append_column("steps", pa.array(steps, pa.list_(_STEP))))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, counted from 0 in the order of their ``tree``,
    and ``n``, the size of the tree.  A tree may span many partitions; only
    their counts meet in one task."""
    keys = [F.asc_nulls_first(c) for c in ("tree", *order)]
    lined = Stage(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .withColumn("line", F.monotonically_increasing_id()), "manifest-lines").table
    part = F.shiftright("line", 33)
    own = Window.partitionBy("of_tree")
    earlier = own.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (lined.groupBy(part.alias("in_part"), F.col("tree").alias("of_tree"))
                   .agg(F.min("line").alias("first"), F.count("*").alias("size"))
                   .select("in_part", "of_tree", F.sum("size").over(own).alias("n"),
                           (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (lined.join(counts, (part == F.col("in_part")) & F.col("tree").eqNullSafe(F.col("of_tree")))
                 .withColumn("place", F.col("line") + F.col("shift")).drop("line", "in_part", "of_tree", "shift"))


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK_NODES))


def _rise(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their blocks, and so on until every tree has
    come to its root."""
    levels = [leaves]
    while not levels[-1].where("n > 1").isEmpty():
        tops = _in_blocks(levels[-1].select("tree", "place", "n", "digest")).groupBy("tree", "block").applyInArrow(
            _top, "tree string, place bigint, n bigint, digest string")
        levels.append(Stage(tops, "manifest-nodes").table)
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``steps`` and the ``subroot`` of their tree, given
    ``(tree, place, subroot, steps)`` of every tree's root."""
    for nodes in reversed(levels):
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
        above = _in_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(
            _deliver, f"{fields}, subroot string, steps {_STEPS}")
    return above


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(F.concat(step.before, below, step.after).cast("binary"), 256))


def build_manifest(rows: DataFrame) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``steps``, the proof.

    ``rows`` has ``tree`` (a string), ``doc_id`` and ``digest``, and may have
    more columns.  The leaves of a tree ascend by ``doc_id``, nulls first, then
    by digest.  While a level has several nodes, each run of 16 is hashed to a
    node of the next.  The trees' roots, ordered by name with null first, make
    up the last tree in the same way.  No rows give no rows.
    """
    leaves = Stage(rows.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves").table
    # The row number only lets many equal rows spread over several partitions.
    levels = _rise(_placed(leaves, ["doc_id", "digest", "row"]).drop("row"))
    names = levels[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _rise(_placed(names, ["name"]))
    root = top[-1].select("digest").first()
    # toDF gives the columns an identity of their own: a single tree's root is also the first level.
    summit = (top[-1].select("tree", "place", "digest", F.array().cast(_STEPS))
                     .toDF("tree", "place", "subroot", "steps"))
    above = _descend(top, summit).select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"),
                                         F.col("digest").alias("subroot"), "steps")
    return _descend(levels, above).drop("place", "n").withColumn("root", F.lit(root and root.digest))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, used to check a copy in which every fifth
    document, by the CRC-32 of its id, has lost its capital letters."""
    docs = read_source(spark, sf_dir, "documents")

    def leaf(text: Column) -> Column:
        return field_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = build_manifest(docs.select(F.col("source").alias("tree"), "doc_id", leaf(F.col("text")).alias("digest"),
                                      F.when(changed, leaf(ascii_lower(F.col("text")))).alias("copy_digest")))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step.before, step.after)), "")
    return (rows.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                        fold(F.coalesce("copy_digest", "digest"), F.col("steps")).alias("folded_root"))
                .withColumn("verified", F.col("folded_root") == F.col("root")))
