"""Intermediate tables in the shared folder, so that a lost executor costs a
reread and not a recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.session import new_lake


class Stage:
    """A written intermediate table; ``drop`` removes the files it wrote."""

    def __init__(self, df: DataFrame, label: str):
        self.spark: SparkSession = df.sparkSession
        self.path = new_lake(self.spark, label)
        df.write.parquet(self.path)
        self.table = self.spark.read.parquet(self.path)

    def drop(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
