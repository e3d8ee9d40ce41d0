"""Table layout: bucketed storage, load-test amplification and the layout
experiment.

A table bucketed on key columns stores every row of one key value in one
bucket file, so a later grouping or join on those keys reads the buckets
directly and needs no shuffle.  Files are compressed with the Parquet codec
chosen here.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.amplify import amplify
from granary.session import new_lake
from granary.sources.files import read_source

LAYOUT_KEYS = ("order_id", "client_id", "store_id")
# One task counts a whole bucket, so larger tables get more buckets.
BUCKETS, ROWS_PER_BUCKET = 8, 1_000_000
# Rows of a grown table that one task writes, about.
GROWN_ROWS_PER_TASK = 5_000_000


def distribute(df: DataFrame, table: str, keys: list[str], buckets: int, path: str,
               codec: str = "zstd", files_per_bucket: int | None = None) -> DataFrame:
    """Store ``df`` as catalog table ``table`` at ``path``, hashed on ``keys``
    into ``buckets`` buckets and compressed; returns the stored table.

    Rows are first gathered by bucket.  A large bucket is written by several
    tasks, each with a file of its own, and small ones share a task, so that no
    task grows with the table.  With ``files_per_bucket``, every bucket is dealt
    into at most that many files by a hash of all columns instead."""
    bucket = F.pmod(F.hash(*keys), F.lit(buckets))
    if files_per_bucket is None:
        df = df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")
    else:
        share = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_bucket))
        df = df.repartition(buckets * files_per_bucket, bucket, share)
    (df.write.mode("overwrite").format("parquet")
       .bucketBy(buckets, *keys).option("compression", codec).option("path", path)
       .saveAsTable(table))
    return df.sparkSession.table(table)


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def distribute_by_key(spark: SparkSession, source_dir: str, keys: list[str] | None = None,
                      buckets: int = 8) -> DataFrame:
    """Source order lines stored bucketed on ``keys`` (default: client_id)
    and read back whole."""
    keys = keys or ["client_id"]
    root = new_lake(spark, "layout")
    orders = read_source(spark, source_dir, "order_lines")
    return distribute(orders, _table_name("order_lines_by_" + "_".join(keys)), keys, buckets,
                      f"{root}/order_lines_bucketed")


def amplify_rows(spark: SparkSession, source_dir: str, rounds: int = 4,
                 rows_per_task: int = GROWN_ROWS_PER_TASK) -> DataFrame:
    """Grow the order table by ``rounds`` doublings of ``order_id``, write the
    grown table and read it back.

    The order rows are first dealt into ranges that grow to about
    ``rows_per_task`` rows each.  Tasks and files then stay short and even
    however large the table is, and like rows stay together, which compresses
    well.  ORC takes less time to write than Parquet here."""
    path = f"{new_lake(spark, 'layout')}/order_lines_amplified"
    orders = read_source(spark, source_dir, "order_lines")
    tasks = max(1, -(-orders.count() * 2 ** rounds // rows_per_task))
    dealt = orders.repartitionByRange(tasks, *orders.columns)
    grown = amplify(dealt, "order_id", rounds, spread=False)
    grown.write.mode("overwrite").orc(path)
    return spark.read.schema(grown.schema).orc(path)


@dataclass
class LayoutExperiment:
    """Tables of each layout and the seconds each grouped count took."""
    tables: dict[str, str] = field(default_factory=dict)
    seconds: dict[tuple[str, str], float] = field(default_factory=dict)


def grouped_counts(df: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Rows per value of ``key``; ``as_text`` writes the value as text so
    counts of keys of different types can share one column."""
    value = F.col("key_value").cast("string") if as_text else F.col("key_value")
    return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(key).alias("grouped_by"), value.alias("key_value"), "rows"))


def run_layout_experiment(df: DataFrame, root: str, keys: tuple[str, ...] = LAYOUT_KEYS,
                          buckets: int | None = None) -> tuple[LayoutExperiment, DataFrame]:
    """Store ``df`` unbucketed and bucketed on each key, time a grouped count
    per layout and key (executed to a no-op sink), check that every layout
    gives the same counts, and return the counts once.

    The returned counts for each key come from the layout bucketed on that
    key, whose plan has no exchange.  The number of ``buckets`` follows the
    rows unless it is given.
    """
    spark = df.sparkSession
    as_text = len({df.schema[k].dataType for k in keys}) > 1
    exp = LayoutExperiment()
    plain = _table_name("order_lines_plain")
    df.write.mode("overwrite").format("parquet").option("path", f"{root}/plain").saveAsTable(plain)
    exp.tables["unbucketed"] = plain
    buckets = buckets or max(BUCKETS, -(-spark.table(plain).count() // ROWS_PER_BUCKET))
    for key in keys:
        name = _table_name(f"order_lines_by_{key}")
        distribute(df, name, [key], buckets, f"{root}/by_{key}")
        exp.tables[key] = name
    for layout, name in exp.tables.items():
        for key in keys:
            start = time.perf_counter()
            grouped_counts(spark.table(name), key).write.format("noop").mode("overwrite").save()
            exp.seconds[(layout, key)] = time.perf_counter() - start
    tagged = reduce(DataFrame.unionByName, [
        grouped_counts(spark.table(name), key, as_text).withColumn("_layout", F.lit(layout))
        for layout, name in exp.tables.items() for key in keys])
    disagreements = (tagged.groupBy("grouped_by", "key_value")
                     .agg(F.min("rows").alias("lo"), F.max("rows").alias("hi"),
                          F.count(F.lit(1)).alias("layouts"))
                     .where((F.col("lo") != F.col("hi")) | (F.col("layouts") != len(exp.tables))))
    if disagreements.limit(1).count():
        raise AssertionError("layouts disagree on grouped counts")
    result = reduce(DataFrame.unionByName,
                    [grouped_counts(spark.table(exp.tables[key]), key, as_text) for key in keys])
    return exp, result


def layout_group_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_source(spark, source_dir, "order_lines")
    root = new_lake(spark, "layout")
    experiment, counts = run_layout_experiment(orders, root)
    times = [(layout, key, seconds) for (layout, key), seconds in experiment.seconds.items()]
    (spark.createDataFrame(times, "layout string, grouped_by string, seconds double")
          .coalesce(1).write.parquet(f"{root}/audit/seconds"))
    return counts


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------

DISTRIBUTE_BY_KEY_SQL = "SELECT * FROM order_lines"
AMPLIFY_ROWS_SQL = """
SELECT order_id * CAST(pow(2, bit_count(CAST(i AS INTEGER))) AS BIGINT) AS order_id,
       product_id, client_id, store_id, quantity, order_date
FROM order_lines, range(16) r(i)
"""
LAYOUT_GROUP_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS grouped_by, {k} AS key_value, count(*) AS rows FROM order_lines GROUP BY {k}"
    for k in LAYOUT_KEYS)
