"""Reports over the retail mart and the stock-out fact.

Reports read the mart as lazily planned DataFrames (``mart_frames``) so that
Catalyst sees the whole plan and prunes columns down to the source scans.
Aggregations are pushed below joins where the join only adds attributes:
order quantities are summed per product and month before the product
dimension is joined, which turns a join of every order line into a join of
one row per product and month and keeps hot products from skewing it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.scalar import register_square_plus_one, square_plus_one
from granary.operators.ranking import top_k_with_ties
from granary.operators.setops import keys_in_all, keys_in_any, keys_in_exactly_one, keys_only_in
from granary.plans import retail, stockouts
from granary.session import new_lake
from granary.sources.files import read_source
from granary.sources.lake import Lake
from granary.specs import AISLES, DEPARTMENTS, LOCATION_AREAS, PRODUCTS, SHOPPERS, STORE_TYPES, STORES


@dataclass
class MartFrames:
    fact_order: DataFrame
    dim_client: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame


def mart_frames(sources: dict[str, DataFrame]) -> MartFrames:
    """The gold tables as plans over the source tables (nothing written)."""
    areas = retail.clean(sources["location_areas"], LOCATION_AREAS)
    return MartFrames(
        fact_order=retail.fact_order(retail.clean_orders(sources["order_lines"], for_write=False)),
        dim_client=retail.dim_client(retail.clean(sources["shoppers"], SHOPPERS), areas),
        dim_product=retail.dim_product(retail.clean(sources["products"], PRODUCTS),
                                       retail.clean(sources["departments"], DEPARTMENTS),
                                       retail.clean(sources["aisles"], AISLES)),
        dim_store=retail.dim_store(retail.clean(sources["stores"], STORES),
                                   retail.clean(sources["store_types"], STORE_TYPES), areas),
    )


def stockout_fact_all(events: DataFrame) -> DataFrame:
    """fact_out_of_stock over every landing day: distinct known products per
    day whose valid event date equals the landing day."""
    parsed = stockouts.with_event_date(events)
    return stockouts.stockout_fact(
        parsed.where(F.col("event_date") == F.col("landed_date"))
        .select("product_id", F.col("event_date").alias("process_date")))


def units_by_department_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units per calendar year, month and department name."""
    monthly = (fact.groupBy("product_id", F.year("order_date").alias("year"),
                            F.month("order_date").alias("month"))
               .agg(F.sum("quantity").alias("units")))
    joined = monthly.join(products.select("product_id", "department_name"),
                          on="product_id", how="left")
    return (joined.groupBy("year", "month", "department_name")
            .agg(F.sum("units").cast("bigint").alias("units")))


def product_days_by_department_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Out-of-stock product-days per year, month and department name."""
    monthly = (fact.groupBy("product_id", F.year("process_date").alias("year"),
                            F.month("process_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("days")))
    joined = monthly.join(products.select("product_id", "department_name"),
                          on="product_id", how="left")
    return (joined.groupBy("year", "month", "department_name")
            .agg(F.sum("days").cast("bigint").alias("product_days")))


def units_by_store_area_month(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Units per calendar year, month, store type and store area; units are
    summed per store and month before the store dimension is joined."""
    monthly = (fact.groupBy("store_id", F.year("order_date").alias("year"),
                            F.month("order_date").alias("month"))
               .agg(F.sum("quantity").alias("units")))
    joined = monthly.join(stores, on="store_id", how="left")
    return (joined.groupBy("year", "month", "store_type_name", "location_area_name")
            .agg(F.sum("units").cast("bigint").alias("units")))


def top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """Products whose unit totals are among the k highest totals, ties kept."""
    totals = (fact.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units")))
    return (top_k_with_ties(totals, "units", k, rank_column="units_rank")
            .select("product_id", "units", F.col("units_rank").cast("int").alias("units_rank")))


# ---------------------------------------------------------------------------
# Entry points over a folder of source tables
# ---------------------------------------------------------------------------

def department_units_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per department and month through all three layers: the sources
    are rebuilt into silver and gold, and the report reads the mart."""
    lake = Lake(spark, new_lake(spark, "retail"))
    retail.rebuild_retail(retail.read_sources(spark, source_dir), lake)
    return units_by_department_month(retail.read_fact_order(lake), lake.read("gold", "dim_product"))


def store_units_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per store type and area per month, to check how the mart
    covers the store network (fact rows of unknown stores count under NULL
    names)."""
    mart = mart_frames(retail.read_sources(spark, source_dir))
    return units_by_store_area_month(mart.fact_order, mart.dim_store)


def top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = mart_frames(retail.read_sources(spark, source_dir))
    return top_products(mart.fact_order, 10)


def stockout_days_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = mart_frames(retail.read_sources(spark, source_dir))
    fact = stockout_fact_all(read_source(spark, source_dir, "stockout_events"))
    return product_days_by_department_month(fact, mart.dim_product)


def _ordered_and_stocked(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = retail.ordered_keys(read_source(spark, source_dir, "order_lines"), "product_id")
    stocked = stockout_fact_all(read_source(spark, source_dir, "stockout_events"))
    return orders, stocked


def products_ordered_and_stocked_out(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, stocked = _ordered_and_stocked(spark, source_dir)
    return keys_in_all(orders, stocked, "product_id")


def products_ordered_or_stocked_out(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, stocked = _ordered_and_stocked(spark, source_dir)
    return keys_in_any(orders, stocked, "product_id")


def products_ordered_xor_stocked_out(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, stocked = _ordered_and_stocked(spark, source_dir)
    return keys_in_exactly_one(orders, stocked, "product_id", "ordered_only", "stockout_only")


def products_never_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    products = retail.clean(read_source(spark, source_dir, "products"), PRODUCTS)
    orders = retail.ordered_keys(read_source(spark, source_dir, "order_lines"), "product_id")
    return keys_only_in(products, orders, "product_id")


def clients_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client dimension rows of clients with at least one order (semi join)."""
    sources = retail.read_sources(spark, source_dir)
    mart = mart_frames(sources)
    orders = retail.ordered_keys(sources["order_lines"], "client_id").where(F.col("client_id").isNotNull())
    return mart.dim_client.join(orders, on="client_id", how="left_semi")


def quantity_square_plus_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Square plus one of every order quantity, through the SQL function."""
    name = register_square_plus_one(spark)
    view = f"order_lines_{new_lake(spark).rsplit('-', 1)[1]}"
    read_source(spark, source_dir, "order_lines").createOrReplaceTempView(view)
    return spark.sql(f"SELECT order_id, quantity, {name}(quantity) AS squared_plus_one FROM {view}")


def quantity_square_plus_one_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same through the column expression."""
    orders = read_source(spark, source_dir, "order_lines")
    return orders.select("order_id", "quantity",
                         square_plus_one(F.col("quantity")).alias("squared_plus_one"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------

DEPARTMENT_UNITS_BY_MONTH_SQL = f"""
SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
       p.department_name, CAST(sum(f.quantity) AS BIGINT) AS units
FROM ({retail.FACT_ORDER_SQL}) f LEFT JOIN ({retail.DIM_PRODUCT_SQL}) p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
"""
STORE_UNITS_BY_AREA_SQL = f"""
SELECT CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
       s.store_type_name, s.location_area_name, CAST(sum(f.quantity) AS BIGINT) AS units
FROM ({retail.FACT_ORDER_SQL}) f LEFT JOIN ({retail.DIM_STORE_SQL}) s ON f.store_id = s.store_id
GROUP BY 1, 2, 3, 4
"""
TOP_PRODUCTS_BY_UNITS_SQL = f"""
WITH totals AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units
  FROM ({retail.FACT_ORDER_SQL}) f WHERE product_id IS NOT NULL GROUP BY product_id),
ranked AS (SELECT *, CAST(dense_rank() OVER (ORDER BY units DESC) AS INTEGER) AS units_rank FROM totals)
SELECT product_id, units, units_rank FROM ranked WHERE units_rank <= 10
"""
STOCKOUT_FACT_ALL_SQL = stockouts.FACT_OUT_OF_STOCK_SQL
STOCKOUT_DAYS_BY_DEPARTMENT_SQL = f"""
SELECT CAST(year(f.process_date) AS INTEGER) AS year, CAST(month(f.process_date) AS INTEGER) AS month,
       p.department_name, count(*) AS product_days
FROM ({STOCKOUT_FACT_ALL_SQL}) f LEFT JOIN ({retail.DIM_PRODUCT_SQL}) p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
"""
_ORDERED = f"SELECT DISTINCT product_id FROM ({retail.FACT_ORDER_SQL}) f WHERE product_id IS NOT NULL"
_STOCKED = f"SELECT DISTINCT product_id FROM ({STOCKOUT_FACT_ALL_SQL}) s WHERE product_id IS NOT NULL"
PRODUCTS_ORDERED_AND_STOCKED_OUT_SQL = f"{_ORDERED} INTERSECT {_STOCKED}"
PRODUCTS_ORDERED_OR_STOCKED_OUT_SQL = f"{_ORDERED} UNION {_STOCKED}"
PRODUCTS_ORDERED_XOR_STOCKED_OUT_SQL = f"""
SELECT product_id, 'ordered_only' AS side FROM ({_ORDERED} EXCEPT {_STOCKED})
UNION ALL
SELECT product_id, 'stockout_only' AS side FROM ({_STOCKED} EXCEPT {_ORDERED})
"""
PRODUCTS_NEVER_ORDERED_SQL = f"""
SELECT DISTINCT product_id FROM ({retail.SILVER_PRODUCTS_SQL}) p
WHERE product_id IS NOT NULL AND product_id NOT IN ({_ORDERED})
"""
CLIENTS_WITH_ORDERS_SQL = f"""
SELECT * FROM ({retail.DIM_CLIENT_SQL}) c
WHERE EXISTS (SELECT 1 FROM ({retail.FACT_ORDER_SQL}) f WHERE f.client_id = c.client_id)
"""
QUANTITY_SQUARE_PLUS_ONE_SQL = """
SELECT order_id, quantity, CAST(quantity AS BIGINT) * CAST(quantity AS BIGINT) + 1 AS squared_plus_one
FROM order_lines
"""
