"""Grow a table for load tests by repeated doubling of a key.

Each round appends a copy of every current row with the key doubled.  After
r rounds a source row appears C(r, j) times with key * 2**j, for j = 0..r.
That closed form is produced directly: every row is exploded into 2**r
copies numbered i, and copy i takes key << popcount(i).  It is a generator,
not a join.  So that no task writes 2**r times its input split, the input
is first spread over proportionally more tasks (a shuffle of the input
only, never of the copies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each task writes at most this many times its share of the input.
COPIES_PER_TASK = 16


def _doubled(key: Column, times: Column) -> Column:
    """``key`` x 2**``times``, or an error where that needs more than 64 bits."""
    grown = F.call_function("shiftleft", key, times)
    return F.when(F.call_function("shiftright", grown, times) == key, grown).when(
        key.isNotNull(), F.raise_error(F.lit("a doubled key needs more than 64 bits")))


def amplify(df: DataFrame, key: str, rounds: int, spread: bool = True) -> DataFrame:
    """``df`` grown by ``rounds`` doublings of ``key``.  A key that outgrows 64
    bits fails the job, as do negative ``rounds``."""
    if rounds < 0:
        raise ValueError("rounds must not be negative")
    if spread and 2 ** rounds > COPIES_PER_TASK:
        base = max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
        df = df.repartition(base * (2 ** rounds // COPIES_PER_TASK))
    copy = F.explode(F.sequence(F.lit(0), F.lit(2 ** rounds - 1))).alias("_copy")
    cols = [c for c in df.columns]
    exploded = df.select(*cols, copy)
    return exploded.select(*[
        _doubled(F.col(f"`{c}`"), F.bit_count("_copy")).alias(c) if c == key else F.col(c)
        for c in cols])
