"""Lake layout: bronze landings, silver tables and gold marts under one root.

``bronze/<table>/ingest_date=<ds>/`` holds a raw landing as delimited text;
``silver/<table>/`` and ``gold/<table>/`` hold Parquet.  Landing a date again
replaces only that date's folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.files import path_exists, read_delimited, replace_partitions, write_delimited
from granary.specs import TableSpec

INGEST_COLUMN = "ingest_date"


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def landing_path(self, table: str, ds: dt.date) -> str:
        return f"{self.path('bronze', table)}/{INGEST_COLUMN}={ds.isoformat()}"

    # bronze ---------------------------------------------------------------
    def land(self, df: DataFrame, table: str, ds: dt.date) -> str:
        """Land rows unchanged as delimited text under ``ds``, replacing an
        earlier landing of the same date only."""
        path = self.landing_path(table, ds)
        write_delimited(df, path)
        return path

    def land_days(self, df: DataFrame, table: str, day: Column, days: list[dt.date]) -> None:
        """``land`` for many dates at once: each row under the date that ``day``
        gives, if it is among ``days``.  The text of many days is compressed."""
        dated = df.withColumn(INGEST_COLUMN, day).where(F.col(INGEST_COLUMN).isin(days))
        write_delimited(dated, self.path("bronze", table), partition_by=INGEST_COLUMN, compression="gzip")
        found = {r[0] for r in dated.select(INGEST_COLUMN).distinct().collect()}
        for ds in sorted(set(days) - found):
            if path_exists(self.spark, self.landing_path(table, ds)):
                self.land(df.limit(0), table, ds)

    def land_parquet(self, df: DataFrame, table: str, ds: dt.date) -> str:
        """Land rows unchanged as Parquet under ``ds``, with their own types,
        replacing an earlier landing of the same date only."""
        path = self.landing_path(f"{table}_parquet", ds)
        df.write.mode("overwrite").parquet(path)
        return path

    def read_landing(self, spec: TableSpec, ds: dt.date) -> DataFrame:
        """A landing read back under the source schema (by position)."""
        return read_delimited(self.spark, self.landing_path(spec.name, ds), spec.schema)

    def read_landings(self, spec: TableSpec) -> DataFrame:
        """Every landing of a table, with ``ingest_date`` from the folder name."""
        schema = spec.schema.add(INGEST_COLUMN, "date")
        return read_delimited(self.spark, self.path("bronze", spec.name), schema)

    # silver and gold --------------------------------------------------------
    def replace(self, df: DataFrame, layer: str, table: str,
                partition_by: str | None = None) -> str:
        path = self.path(layer, table)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def append(self, df: DataFrame, layer: str, table: str,
               partition_by: str | None = None) -> str:
        path = self.path(layer, table)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def replace_days(self, df: DataFrame, layer: str, table: str, column: str,
                     days: list[dt.date]) -> str:
        """Replace the listed days of a date-partitioned table; a listed day
        without rows is emptied, other days stay as they are."""
        path = self.path(layer, table)
        replace_partitions(df.where(F.col(column).isin(days)), path, column, days)
        return path

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))
