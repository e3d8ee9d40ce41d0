"""Set algebra over key columns, each answered with one shuffle.

Every side is reduced to its distinct keys and tagged; one grouped pass over
the union then tells which sides hold each key.  NULL keys are left out, as
they never equal anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tagged(sides: dict[str, DataFrame], key: str) -> DataFrame:
    parts = [df.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
               .withColumn("_side", F.lit(name)) for name, df in sides.items()]
    return reduce(DataFrame.unionByName, parts)


def key_membership(sides: dict[str, DataFrame], key: str) -> DataFrame:
    """One row per non-NULL key with the sorted list of sides holding it."""
    return (_tagged(sides, key).groupBy(key)
            .agg(F.sort_array(F.collect_set("_side")).alias("sides")))


def keys_in_all(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Keys present in both (set intersection)."""
    return (a.select(key).where(F.col(key).isNotNull()).distinct()
             .join(b.select(key), on=key, how="left_semi"))


def keys_in_any(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Keys present in either, each once (set union)."""
    return (a.select(key).unionByName(b.select(key))
             .where(F.col(key).isNotNull()).distinct())


def keys_only_in(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Keys of ``a`` absent from ``b`` (set difference, as an anti join)."""
    return (a.select(key).where(F.col(key).isNotNull()).distinct()
             .join(b.select(key).where(F.col(key).isNotNull()), on=key, how="left_anti"))


def keys_in_exactly_one(a: DataFrame, b: DataFrame, key: str,
                        a_label: str, b_label: str) -> DataFrame:
    """Keys held by exactly one side, with that side's label (symmetric
    difference)."""
    membership = key_membership({a_label: a, b_label: b}, key)
    return (membership.where(F.size("sides") == 1)
            .select(key, F.element_at("sides", 1).alias("side")))
