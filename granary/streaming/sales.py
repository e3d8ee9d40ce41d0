"""Live sales totals over order rows that may arrive more than once.

The rows that have been counted are kept in files, one folder for each
micro-batch, and not in the memory of the stream.  A micro-batch looks its rows
up among those of the dates that it holds, keeps the new ones and adds them to
the totals.  A batch that breaks off is replayed from what the batches before it
have left, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.streaming.orders import sold_rows, store_totals
from granary.streaming.upserts import complete_folders, read_latest, write_changes

KEYS = ["store_id", "order_date"]
TOTALS_SCHEMA = "store_id bigint, order_date date, sold_lines bigint, units bigint"


def count_batch(arrived: DataFrame, batch_id: int, path: str) -> None:
    """Add the rows of one micro-batch that no earlier one has counted to the
    totals at ``path``."""
    spark, rows = arrived.sparkSession, sold_rows(arrived)
    counted = complete_folders(spark, f"{path}/rows", before=batch_id)
    new = rows.withColumn("_counted", F.lit(False))
    if counted:
        first, last = arrived.agg(F.min("order_date"), F.max("order_date")).first()
        earlier = spark.read.schema(rows.schema).parquet(*counted).where(F.col("order_date").between(first, last))
        new = new.union(earlier.withColumn("_counted", F.lit(True)))
    folder = f"{path}/rows/{batch_id:019d}-rows-{uuid.uuid4().hex}"
    (new.groupBy(*rows.columns).agg(F.max("_counted").alias("_counted"))
        .where("not _counted").drop("_counted").write.parquet(folder))

    added = store_totals(spark.read.schema(rows.schema).parquet(folder)).withColumn("_changed", F.lit(True))
    before = read_latest(spark, f"{path}/totals", KEYS, TOTALS_SCHEMA, before=batch_id).withColumn("_changed", F.lit(False))
    changes = (added.union(before).groupBy(*KEYS)
                    .agg(F.sum("sold_lines").alias("sold_lines"), F.sum("units").alias("units"), F.max("_changed").alias("_changed"))
                    .where("_changed").drop("_changed"))
    write_changes(changes, batch_id, f"{path}/totals", KEYS, TOTALS_SCHEMA)


def run_store_sales(orders: DataFrame, path: str, checkpoint: str, name: str) -> None:
    """Count the order rows that have arrived and stop.  ``name`` is a view of
    the whole newest totals, renewed by every micro-batch."""
    def show() -> None:
        read_latest(orders.sparkSession, f"{path}/totals", KEYS, TOTALS_SCHEMA).createOrReplaceTempView(name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, batch_id, path)
        show()

    show()
    (orders.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start().awaitTermination())
