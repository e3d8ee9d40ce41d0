"""Top-k with ties and keep-the-maximum, without a single-partition window.

Ranking a whole table with ``Window.orderBy`` moves every row into one task.
Here the k largest distinct values are found first (a bounded top-k of at
most k rows), ranked on that tiny set, and joined back by value.  The join
side has at most k rows, so broadcasting it is always safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_values(df: DataFrame, value: str, k: int) -> DataFrame:
    """The k largest distinct non-NULL values of ``value`` with their dense
    rank (1 = largest)."""
    best = (df.select(value).where(F.col(value).isNotNull()).distinct()
              .orderBy(F.col(value).desc()).limit(k))
    return best.withColumn("_rank", F.row_number().over(Window.orderBy(F.col(value).desc())))


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_column: str | None = None) -> DataFrame:
    """Rows whose ``value`` is among the k highest distinct values; all ties
    at every rank are kept.  Optionally adds the dense rank."""
    ranks = F.broadcast(top_k_values(df, value, k))
    joined = df.join(ranks, on=value, how="inner")
    if rank_column:
        return joined.withColumnRenamed("_rank", rank_column)
    return joined.drop("_rank")


def keep_max(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum; all ties are kept."""
    return top_k_with_ties(df, value, 1)


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """At most k rows by ``order``; ties at the cut are broken by the order's
    later keys (add a unique key last for a deterministic answer)."""
    return df.orderBy(*order).limit(k)
