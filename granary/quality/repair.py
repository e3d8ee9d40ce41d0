"""Repair of an append-only fact table by an atomic rewrite.

Appending a day twice leaves repeated rows, and bad rows sometimes have to
be deleted by a predicate.  Plain Parquet tables cannot delete in place, so
the repaired rows are written to a new staging location first and the
catalog table is then pointed at it with one metadata change.  Until that
switch, readers see the old table whole; a failure while writing leaves it
untouched, and the old files stay in place for the retention policy to
remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def create_file_table(spark: SparkSession, table: str, path: str) -> None:
    """Register ``table`` over Parquet files whose partitions are discovered
    from the folders rather than listed in the catalog, so that switching its
    location switches every partition at once."""
    key = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    finally:
        spark.conf.set(key, before)


def repaired_rows(df: DataFrame, delete_where: Column) -> DataFrame:
    """Distinct rows for which the delete predicate is not true (a NULL
    predicate keeps the row)."""
    return df.dropDuplicates().where(~F.coalesce(delete_where, F.lit(False)))


def repair_table(spark: SparkSession, table: str, delete_where: Column, staging_root: str,
                 partition_by: str | None = None) -> DataFrame:
    """Rewrite catalog table ``table`` (registered by ``create_file_table``)
    without repeated rows and without rows matching ``delete_where``, then
    switch the table to the new files."""
    staging = f"{staging_root.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"
    current = spark.table(table)
    if partition_by:
        # Range partitioning on (partition column, other columns) satisfies the
        # deduplication and keeps the files per partition value few.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        others = [c for c in current.columns if c != partition_by]
        current = current.repartitionByRange(parts, partition_by, *others)
    writer = repaired_rows(current, delete_where).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(staging)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{staging}'")
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)
