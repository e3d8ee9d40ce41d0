"""Results of streaming aggregations that change, kept as a log of changes.

Every attempt to write a micro-batch makes a folder of its own, and a folder
counts only once Spark has marked its write complete.  A write that breaks off
therefore takes nothing away, its replay adds the same rows again, and readers
find a whole result at any time.  Now and then a batch writes the whole result
instead of its changes, so that reading does not slow down with the stream's age.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

WHOLE_EVERY = 50


def complete_folders(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """Completely written folders from the newest whole result on; only those of
    micro-batches ``before`` the given one, if any."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted(str(f.getPath().getParent().toString()) for f in fs.globStatus(pattern) or [])
    if before is not None:
        folders = [f for f in folders if int(f.rsplit("/", 1)[1].split("-")[0]) < before]
    whole = [i for i, folder in enumerate(folders) if "-whole-" in folder.rsplit("/", 1)[1]]
    return folders[whole[-1]:] if whole else folders


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str, before: int | None = None) -> DataFrame:
    """The newest row of each key; no rows before the first complete batch.
    NULL is a key value like any other.  ``before`` gives the result as it was
    before that micro-batch."""
    folders = complete_folders(spark, path, before)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, _batch bigint").parquet(*folders)
    values = [c for c in rows.columns if c not in (*keys, "_batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_newest"))
    return newest.select(*keys, "_newest.*").select(*[c for c in rows.columns if c != "_batch"])


def write_changes(changes: DataFrame, batch_id: int, path: str, keys: list[str], schema: str,
                  whole_every: int = WHOLE_EVERY) -> None:
    """Add the changed rows of one micro-batch to the result at ``path``."""
    rows, kind = changes.withColumn("_batch", F.lit(batch_id).cast("bigint")), "changes"
    if batch_id % whole_every == whole_every - 1:
        before = read_latest(changes.sparkSession, path, keys, schema)
        new = changes.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
        kept = before.join(new, same, "left_anti").withColumn("_batch", F.lit(batch_id).cast("bigint"))
        rows, kind = rows.unionByName(kept), "whole"
    rows.write.parquet(f"{path}/{batch_id:019d}-{kind}-{uuid.uuid4().hex}")


def start_upsert_sink(counts: DataFrame, path: str, checkpoint: str, keys: list[str],
                      available_now: bool = True, state_partitions: int | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Run an aggregation in update mode and keep its changes at ``path``,
    which belongs to this checkpoint: a new checkpoint needs a new path.
    ``name`` is a view of the whole newest result, renewed by every micro-batch.

    ``state_partitions`` sets how many partitions hold the aggregation
    state.  A stream fixes that number when it first starts and keeps it in
    its checkpoint, so it is chosen here for the expected number of keys
    rather than inherited from the session's batch shuffle setting."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema)

    def show() -> None:
        if name:
            read_latest(counts.sparkSession, path, keys, schema).createOrReplaceTempView(name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, path, keys, schema)
        show()

    show()

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    if state_partitions is None:
        return writer.start()
    spark = counts.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_upsert(counts: DataFrame, path: str, checkpoint: str, keys: list[str],
               state_partitions: int | None = None, name: str | None = None) -> None:
    """Process what has arrived and stop."""
    query = start_upsert_sink(counts, path, checkpoint, keys, state_partitions=state_partitions, name=name)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
