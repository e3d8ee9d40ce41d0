"""Order streams: one store's order rows adjusted, enriched with client names
and matched against alert rules.

Order files (delimited text with a header) arrive in a folder and are read
under the fixed order schema, so header lines never become data.  Every
transformation is stateless, and joins are stream-static: clients and rules
are static tables.  Results go to a Parquet sink whose checkpoint makes a
restarted query continue without repeating or losing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from granary.operators.range_join import match_rules
from granary.sources.files import NULL_MARKER, path_exists
from granary.specs import ORDER_LINES

ADJUSTED_COLUMNS = ["order_id", "product_id", "client_id", "order_quantity", "order_date"]
ALERT_COLUMNS = ["order_id", "product_id", "client_name", "order_quantity", "order_date"]


def read_order_stream(spark: SparkSession, directory: str, max_files_per_trigger: int = 1,
                      schema=None) -> DataFrame:
    """Order files as a stream under a fixed schema, one file per trigger by
    default; the header line of every file is skipped."""
    return (spark.readStream.schema(schema or ORDER_LINES.schema)
            .option("header", True).option("sep", ",").option("quote", '"')
            .option("escape", '"').option("nullValue", NULL_MARKER)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .csv(directory))


def stream_like(spark: SparkSession, sample: DataFrame, directory: str, fmt: str = "csv",
                **options: str) -> DataFrame:
    """A file stream that takes its schema from a batch sample."""
    return spark.readStream.schema(sample.schema).options(**options).format(fmt).load(directory)


def adjust_orders(orders: DataFrame, store_id: int, factor: float = 1.5) -> DataFrame:
    """Rows of one store with ``order_quantity`` = quantity x factor rounded
    half up to two places."""
    return (orders.where(F.col("store_id") == F.lit(store_id))
            .select("order_id", "product_id", "client_id",
                    F.round(F.col("quantity") * F.lit(float(factor)), 2).cast("double")
                    .alias("order_quantity"), "order_date"))


def enrich_orders(adjusted: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``client_name`` from the static client table; unknown and NULL
    client ids are dropped and a client with k name rows gives k rows.

    Spark picks the join by the size of the client table."""
    names = clients.select("client_id", "client_name")
    return (adjusted.join(names, on="client_id", how="inner")
            .select("order_id", "product_id", "client_id", "client_name", "order_quantity",
                    "order_date"))


def order_alerts(enriched: DataFrame, rules: DataFrame) -> DataFrame:
    """One alert per order row and rule whose ranges strictly contain it."""
    return match_rules(enriched, rules, "order_quantity", "order_date").select(*ALERT_COLUMNS)


def sold_rows(orders: DataFrame) -> DataFrame:
    """Rows that count as sales: those with an order id, date and quantity."""
    return (orders.select(*ORDER_LINES.source_columns)
                  .where("order_id is not null and order_date is not null and quantity is not null"))


def store_totals(rows: DataFrame) -> DataFrame:
    """Rows and units per store and day."""
    return rows.groupBy("store_id", "order_date").agg(F.count("*").alias("sold_lines"), F.sum("quantity").alias("units"))


def store_sales(orders: DataFrame) -> DataFrame:
    """Counted rows and units per store and day.  Rows equal in every column
    count once, however far apart they arrive, so the stream remembers every row
    that it has counted.  ``sales.run_store_sales`` gives the same totals where
    those rows outgrow the executors' memory."""
    return store_totals(sold_rows(orders).dropDuplicates())


def start_parquet_sink(stream: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to a durable Parquet sink.  ``available_now`` processes
    what has arrived and stops; otherwise the query keeps running."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def preview_in_memory(stream: DataFrame, name: str, mode: str = "append") -> StreamingQuery:
    """Expose a stream's output as an in-memory SQL table named ``name``.
    The rows are held on the driver, so this is for small previews and
    tests only; production output goes to ``start_parquet_sink``."""
    return stream.writeStream.format("memory").queryName(name).outputMode(mode).start()


def publish_sink(stream: DataFrame, name: str, path: str) -> None:
    """Name the Parquet sink of ``stream`` in SQL, before the stream starts or
    while it runs.  Every query by that name sees what has been committed by
    then."""
    spark = stream.sparkSession
    if not path_exists(spark, path):
        # A file without rows gives the columns until the first commit.
        spark.createDataFrame([], stream.schema).write.parquet(path)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`")


def run_to_sink(stream: DataFrame, path: str, checkpoint: str) -> None:
    query = start_parquet_sink(stream, path, checkpoint)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
