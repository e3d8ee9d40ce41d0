"""Typed snapshots: every source table whole under a date, as Parquet, so that
a later reader needs no declared schema."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import as_date
from granary.session import new_lake, run_concurrently
from granary.sources.files import read_source
from granary.sources.lake import Lake
from granary.specs import RETAIL_SPECS


def describe_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: its position, name and type, the number of
    rows, and in how many of them it is NULL; one pass over the table."""
    columns = [F.struct(F.lit(place).alias("column_position"), F.lit(field.name).alias("column_name"),
                        F.lit(field.dataType.simpleString()).alias("column_type"), F.count("*").alias("row_count"),
                        F.count_if(F.col("`" + field.name.replace("`", "``") + "`").isNull()).alias("null_count"))
               for place, field in enumerate(df.schema.fields, 1)]
    return df.agg(F.array(*columns).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))


def land_typed(lake: Lake, sources: dict[str, DataFrame], ds: dt.date | str) -> DataFrame:
    """Land every table under ``ds``, replacing only an earlier landing of that
    date, and describe the landed copies."""
    ds = as_date(ds)
    paths = run_concurrently([lambda n=name, t=table: lake.land_parquet(t, n, ds) for name, table in sources.items()])
    return reduce(DataFrame.unionAll, [describe_columns(lake.spark.read.parquet(path), name)
                                       for name, path in zip(sources, paths)])


def bronze_typed_snapshot(spark: SparkSession, source_dir: str, ds: str = "2025-03-10") -> DataFrame:
    """All retail source tables landed under ``ds``, described column by column."""
    sources = {spec.name: read_source(spark, source_dir, spec.name) for spec in RETAIL_SPECS}
    return land_typed(Lake(spark, new_lake(spark, "snapshots")), sources, ds)


BRONZE_TYPED_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, CAST({place} AS INTEGER) AS column_position, '{name}' AS column_name, "
    f"'{kind}' AS column_type, count(*) AS row_count, count(*) - count({name}) AS null_count FROM {spec.name}"
    for spec in RETAIL_SPECS for place, (name, kind) in enumerate(spec.columns, 1))
