"""Connected components of a link table by alternating large and small stars.

Links never leave the executors.  Every partition first contracts its own
links to stars; each following pass links every node to the smallest
neighbour known so far, until nothing changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.staging import Stage


class DisjointSets:
    """Sets of integers, each named by its smallest member."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        root = x
        while (up := self.parent.get(root, root)) != root:
            root = up
        while x != root:
            self.parent[x], x = root, self.parent.get(x, x)
        return root

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets = DisjointSets()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sets.join(a, b)
    nodes = list(sets.parent)
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([sets.find(n) for n in nodes], pa.int64())],
        names=["node", "low"])


def _star_pass(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "node")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("seen"))
    large = (both.join(lowest, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.least("seen", "node").alias("low"))
                 .distinct())
    best = large.groupBy("node").agg(F.min("low").alias("best"))
    return (large.join(best, "node").where("low <> best").select(F.col("low").alias("node"), F.col("best").alias("low"))
                 .union(best).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node that is not itself the
    smallest of its component.

    ``links`` has two bigint columns without nulls, in any order and with any
    repeats; a link of a node to itself adds nothing.  No links give no rows.
    """
    links = links.toDF("a", "b").where("a <> b")
    stage = Stage(links.mapInArrow(_contract, "node bigint, low bigint"), "links")
    mark = None
    while True:
        now = stage.table.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            return stage.table.toDF("node", "component")
        mark, before = now, stage
        stage = Stage(_star_pass(before.table), "links")
        before.drop()
