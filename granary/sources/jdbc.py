"""Database sources and sinks over Spark's JDBC data source.

* Reads split an id range into parallel partitions; Spark adds ``OR id IS
  NULL`` to the first range, so rows with a NULL id are read exactly once.
* Filters and column choice can run inside the database through a subquery.
* Replacing a table truncates it and refills it, so its declared definition
  (types, constraints, distribution) survives; appends go in batches.
* A day of facts is staged in a work table and swapped into the target in
  one database transaction, so a failed or repeated publish never leaves a
  day half-written or doubled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 10_000


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A whole table, read in ``num_partitions`` ranges of ``partition_column``
    when bounds are given (the bounds only shape the ranges; no row is
    filtered by them)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def day_query(table: str, columns: list[str], date_column: str, day: dt.date) -> str:
    """A subquery that filters one day and projects columns in the database."""
    cols = ", ".join(columns)
    return f"(SELECT {cols} FROM {table} WHERE {date_column} = DATE '{day.isoformat()}') day_rows"


def read_day(spark: SparkSession, url: str, table: str, columns: list[str], date_column: str,
             day: dt.date, properties: Mapping[str, str], id_column: str | None = None,
             id_bounds: tuple[int, int] | None = None, num_partitions: int = 8) -> DataFrame:
    """One day of a table with the filter and projection done in the database,
    optionally in parallel ranges of ``id_column`` (which must be listed)."""
    if id_column is not None and id_column not in columns:
        raise ValueError("the range column must be one of the selected columns")
    lower, upper = id_bounds if id_bounds else (None, None)
    return read_table(spark, url, day_query(table, columns, date_column, day), properties,
                      id_column if id_bounds else None, lower, upper,
                      num_partitions if id_bounds else None).select(*columns)


def replace_rows(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                 batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Empty ``table`` and refill it, keeping its definition."""
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
       .option("truncate", True).option("batchsize", batch_size)
       .options(**properties).save())


def append_rows(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Append rows in batches; existing rows are not touched."""
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
       .option("batchsize", batch_size).options(**properties).save())


def execute(spark: SparkSession, url: str, statements: list[str],
            properties: Mapping[str, str]) -> None:
    """Run statements in one database transaction from the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def swap_day(df: DataFrame, url: str, table: str, staging_table: str, date_column: str,
             day: dt.date, properties: Mapping[str, str],
             batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Publish one day: stage the rows, then delete the day and insert the
    staged rows in one transaction.  Rerunning gives the same table."""
    replace_rows(df, url, staging_table, properties, batch_size)
    day_literal = f"DATE '{day.isoformat()}'"
    cols = ", ".join(df.columns)
    execute(df.sparkSession, url, [
        f"DELETE FROM {table} WHERE {date_column} = {day_literal}",
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging_table}",
    ], properties)


def bulk_load_columns(df: DataFrame, url: str, table: str, column_map: Mapping[str, str],
                      properties: Mapping[str, str], batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Append the mapped source columns into chosen target columns; the
    table's other columns get their defaults (NULL)."""
    selected = df.select(*[df[src].alias(dst) for src, dst in column_map.items()])
    append_rows(selected, url, table, properties, batch_size)
