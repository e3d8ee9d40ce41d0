"""Nest child values into a sorted array per parent, and flatten it again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_sorted(children: DataFrame, parent_key: str, value: Column, name: str) -> DataFrame:
    """One row per parent key with the ascending array of its non-NULL values;
    repeated values are kept.  Aggregating on the key alone keeps the
    shuffle narrow; join the result to the parent rows afterwards."""
    return (children.groupBy(parent_key)
            .agg(F.sort_array(F.collect_list(value)).alias(name)))


def attach_nested(parents: DataFrame, nested: DataFrame, parent_key: str, name: str) -> DataFrame:
    """Left-join nested arrays to parents; a parent without children gets []."""
    return (parents.join(nested, on=parent_key, how="left")
            .withColumn(name, F.coalesce(F.col(name), F.array().cast(nested.schema[name].dataType))))


def flatten(df: DataFrame, array_column: str, name: str, keep_empty: bool = False) -> DataFrame:
    """One row per array element; an empty array drops its row unless
    ``keep_empty``, which then yields one row with NULL."""
    explode = F.explode_outer if keep_empty else F.explode
    others = [c for c in df.columns if c != array_column]
    return df.select(*others, explode(array_column).alias(name))
