"""Merging the small files of a partitioned table, without changing a row.

Many small loads leave many small files, and every later query pays for opening
them.  A merge writes the whole table anew beside the old files and then points
the catalog at it by one metadata change, so readers see the table whole at any
time and a merge that breaks off leaves it as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.sources.files import path_exists

FILE_BYTES = 128 * 1024 * 1024
LOTS_PER_FILE = 8
# Spark's readers skip folders whose names begin with an underscore.
RECORD = "_merged_files"


def _folder(path: Column) -> Column:
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def file_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(folder, files, bytes, address)`` per partition folder of the Parquet
    table at ``path``, from the file listing alone.  ``address`` is the folder's
    name as the rows read from it give it, with special characters encoded."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(path))
    return (files.groupBy(_folder(F.col("path")).alias("folder"))
                 .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"),
                      F.min(_folder(F.col("_metadata.file_path"))).alias("address")))


def table_location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'")
    return described.first()["data_type"]


def merge_record(spark: SparkSession, table: str) -> DataFrame:
    """``(folder, files_before, files, bytes)`` as the last merge left them."""
    return spark.read.parquet(f"{table_location(spark, table)}/{RECORD}")


def _unmerged(spark: SparkSession, path: str, now: DataFrame) -> bool:
    """Whether a folder has several files that no merge has written."""
    several = now.where("files > 1")
    if path_exists(spark, f"{path}/{RECORD}"):
        several = several.join(spark.read.parquet(f"{path}/{RECORD}"), ["folder", "files", "bytes"], "left_anti")
    return not several.isEmpty()


def merge_table(spark: SparkSession, table: str, partition_by: str, staging_root: str,
                file_bytes: int = FILE_BYTES) -> bool:
    """Merge the files of every partition of ``table`` (registered by
    ``quality.repair.create_file_table``) and tell whether there was anything
    to merge.

    A partition of up to ``file_bytes`` gets one file, a larger one several of
    about that size, each written by a task of its own.  Rows without a
    partition value are a partition too.  ``merge_record`` lists the files of
    every partition before and after.  A table that changes during the merge
    keeps its old files, and the merge raises.  The old files stay in place for
    the retention policy to remove.
    """
    old, new = table_location(spark, table), f"{staging_root.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"
    spark.sql(f"REFRESH TABLE {table}")
    wanted = F.ceil(F.col("bytes") / file_bytes)
    # Written first: a small table of known size, which Spark can broadcast.
    file_counts(spark, old).withColumn("wanted", wanted).write.parquet(f"{new}/_files_before")
    before = spark.read.parquet(f"{new}/_files_before")
    if not _unmerged(spark, old, before):
        return False

    # Partitions are laid end to end and cut into lots.  A task writes those that
    # start in its lot, or one file of a large one, so it never has much more
    # than a file to sort.
    most, in_all = before.agg(F.max("wanted"), F.sum("bytes")).first()
    lot = max(1, min(file_bytes // LOTS_PER_FILE, in_all // spark.sparkContext.defaultParallelism))
    tasks = in_all // lot + most
    start = F.sum("bytes").over(Window.orderBy("folder")) - F.col("bytes")
    rows = spark.table(table)
    columns = rows.columns
    # The place of a row in its file spreads rows evenly, repeated ones too, and
    # is the same when a lost task runs again.
    placed = rows.select("*", _folder(F.col("_metadata.file_path")).alias("_folder"),
                         F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"))
    parts = before.select(F.col("address").alias("_folder"), F.col("wanted").alias("_wanted"), F.floor(start / lot).alias("_first"))
    task = F.col("_first") + F.pmod("_place", "_wanted")
    (placed.join(parts, "_folder").repartitionById(tasks, task.cast("int")).select(columns)
           .write.partitionBy(partition_by).mode("append").parquet(new))

    (file_counts(spark, new).join(before.select("folder", F.col("files").alias("files_before")), "folder")
        .select("folder", "files_before", "files", "bytes").write.parquet(f"{new}/{RECORD}"))
    if not file_counts(spark, old).exceptAll(before.drop("wanted")).isEmpty():
        raise RuntimeError(f"{table} changed while its files were merged; it keeps its old files")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    spark.sql(f"REFRESH TABLE {table}")
    return True
