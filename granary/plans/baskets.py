"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.plans import retail
from granary.sources.files import read_source

BLOCK_PRODUCTS = 1_000
ROWS_PER_TASK = 500_000


def bought_together(orders: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every two products that share an order: in how many orders they meet,
    how many hold each, and the lift over products bought independently.

    ``orders`` has ``order_id`` and ``product_id``; rows without a product are
    left out, and repeats in an order count once.  The products of a large order
    are dealt into blocks of about ``block_products``; each two blocks meet in a
    group of their own, so that one huge order is paired by many tasks.
    """
    held = orders.where("product_id is not null").select("order_id", "product_id").distinct()
    large = (held.groupBy("order_id").agg(F.ceil(F.count("*") / block_products).cast("int").alias("blocks"))
                 .where("blocks > 1"))
    dealt = (held.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                 .withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    # Few rows make many pairs, so the tasks follow the rows, not their bytes.
    total, rows = held.agg(F.count_distinct("order_id"), F.count("*")).first()
    tasks = max(int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    groups = ["order_id", "low", "high"]
    left = dealt.select("order_id", F.col("block").alias("low"), F.col("other").alias("high"), F.col("product_id").alias("product_a"))
    right = dealt.select("order_id", F.col("other").alias("low"), F.col("block").alias("high"), F.col("product_id").alias("product_b"))
    pairs = (left.repartition(tasks, *groups).join(right.repartition(tasks, *groups), groups).where("product_a < product_b")
                 .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))

    single = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    return (pairs.join(single.toDF("product_a", "orders_a"), "product_a").join(single.toDF("product_b", "orders_b"), "product_b")
                 .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                         (F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b")))
                         .alias("lift")))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs over all cleaned orders."""
    return bought_together(retail.clean_orders(read_source(spark, source_dir, "order_lines"), for_write=False))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM ({retail.FACT_ORDER_SQL}) f WHERE product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * CAST((SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""
