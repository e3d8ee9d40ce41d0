"""One name per id, so that joining facts to names never repeats a fact row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import new_lake
from granary.sources.files import read_source
from granary.sources.lake import Lake

NAMED_TABLES = {
    "shoppers": ("id", "fullname"), "products": ("product_id", "product_name"), "aisles": ("aisle_id", "aisle"),
    "departments": ("department_id", "department"), "location_areas": ("area_id", "area"), "store_types": ("store_type_id", "type"),
}


def settle_names(tables: Mapping[str, DataFrame], columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """The most frequent name of every id, among equals the last in code point
    order, with the number of different names and of named rows."""
    named = reduce(DataFrame.union, [
        tables[table].select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("id"), F.col(name).alias("name"))
        for table, (key, name) in columns.items()]).where("name is not null")
    counted = named.groupBy("table_name", "id", "name").agg(F.count("*").alias("n"))
    return (counted.groupBy("table_name", "id")
                   .agg(F.max(F.struct("n", "name"))["name"].alias("name"), F.count("*").alias("spellings"), F.sum("n").alias("name_rows")))


def master_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the settled names of every named source table, and read them back."""
    lake = Lake(spark, new_lake(spark, "names"))
    tables = {table: read_source(spark, source_dir, table) for table in NAMED_TABLES}
    lake.replace(settle_names(tables, NAMED_TABLES), "gold", "master_names")
    return lake.read("gold", "master_names")


MASTER_NAMES_SQL = "WITH n AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS id, {name} AS name FROM {table} WHERE {name} IS NOT NULL"
    for table, (key, name) in NAMED_TABLES.items()) + """),
c AS (SELECT table_name, id, name, count(*) AS k FROM n GROUP BY ALL)
SELECT table_name, id, first(name ORDER BY k DESC, name DESC) AS name, count(*) AS spellings, CAST(sum(k) AS BIGINT) AS name_rows
FROM c GROUP BY table_name, id
"""
