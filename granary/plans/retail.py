"""Retail lakehouse: raw landings, cleaned silver tables and a star-schema mart.

Layers
------
* bronze: each source table landed unchanged as delimited text under the run
  date; the orders landing holds only the order day (run date minus one).
* silver: tables cleaned by their :mod:`granary.specs` spec; silver orders are
  partitioned by ``order_date`` and replaced a day at a time.
* gold: ``dim_client``, ``dim_product``, ``dim_store``, ``dim_date`` (rebuilt
  on every run) and ``fact_order`` (partitioned by ``order_date``; a run
  replaces its day, so reruns never duplicate facts).

Jobs report rows read, dropped and written per table through Spark
observations, which are collected during the writes with no extra pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import as_date, calendar_columns, day_before
from granary.operators.conform import conform
from granary.session import new_lake, run_concurrently
from granary.sources.files import read_source
from granary.sources.lake import Lake
from granary.specs import (AISLES, DEPARTMENTS, LOCATION_AREAS, ORDER_LINES, PRODUCTS,
                           RETAIL_SPECS, SHOPPERS, SHOPPERS_LEGACY, SNAPSHOT_SPECS,
                           STORE_TYPES, STORES, TableSpec)

FACT_ORDER_COLUMNS = ["order_id", "product_id", "client_id", "store_id", "quantity",
                      "order_date", "order_month"]
FACT_ORDER_SCHEMA = ("order_id bigint, product_id bigint, client_id bigint, store_id bigint, "
                     "quantity int, order_date date, order_month int")
SILVER_TABLES = {
    "order_lines": "orders", "shoppers": "clients", "products": "products",
    "stores": "stores", "aisles": "aisles", "departments": "departments",
    "location_areas": "location_areas", "store_types": "store_types",
}


# ---------------------------------------------------------------------------
# Transforms
# ---------------------------------------------------------------------------

def clean(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Silver form of a lookup or master table."""
    return conform(df, spec)


def clean_orders(df: DataFrame, days: list[dt.date] | None = None,
                 read_rows: Observation | None = None, for_write: bool = True) -> DataFrame:
    """Silver orders: required id, date and quantity, the month added, rows
    equal in every column kept once.  ``days`` limits the result to those
    order dates (pushed down to the scan).

    Copies are combined before the shuffle.  For a write the rows are then
    rebalanced by date, so that the number of files follows the data: a small
    day becomes one file and a large one is split.
    """
    if days is not None:
        df = df.where(F.col("order_date").isin(days))
    rows = df.select(*ORDER_LINES.source_columns)
    if read_rows is not None:
        rows = rows.observe(read_rows, F.count(F.lit(1)).alias("rows"))
    required = rows.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull()
                            & F.col("quantity").isNotNull())
    distinct = required.withColumn("order_month", F.month("order_date")).dropDuplicates()
    return distinct.hint("rebalance", "order_date") if for_write else distinct


def ordered_keys(orders: DataFrame, key: str) -> DataFrame:
    """``key`` of every source row that cleaning keeps, with repeats: enough
    for semi, anti and set operations, which ignore copies."""
    return orders.where("order_id is not null and order_date is not null and quantity is not null").select(key)


def dim_client(clients: DataFrame, areas: DataFrame) -> DataFrame:
    """Cleaned clients with their area name; an unknown or NULL area gives
    NULL, and an area id with two spellings gives two rows."""
    return (clients.join(areas, on="location_area_id", how="left")
            .select("client_id", "client_name", "location_area_name")
            .dropDuplicates())


def dim_product(products: DataFrame, departments: DataFrame, aisles: DataFrame) -> DataFrame:
    """Cleaned products with department and aisle names (left joins)."""
    return (products.join(departments, on="department_id", how="left")
            .join(aisles, on="aisle_id", how="left")
            .select("product_id", "product_name", "department_name", "aisle_name"))


def dim_store(stores: DataFrame, store_types: DataFrame, areas: DataFrame) -> DataFrame:
    """Cleaned stores with store type and area names (left joins); stores of
    an unknown type keep a NULL type name."""
    return (stores.join(store_types, on="store_type_id", how="left")
            .join(areas, on="location_area_id", how="left")
            .select("store_id", "store_type_name", "location_area_name"))


def dim_date(orders: DataFrame) -> DataFrame:
    """One calendar row per order date present in cleaned orders."""
    dates = orders.select(F.col("order_date").alias("date")).where(F.col("date").isNotNull())
    return dates.distinct().select("date", *calendar_columns(F.col("date")))


def fact_order(orders: DataFrame) -> DataFrame:
    return orders.select(*FACT_ORDER_COLUMNS)


# ---------------------------------------------------------------------------
# Load metrics
# ---------------------------------------------------------------------------

@dataclass
class LoadReport:
    """Rows read, dropped and written per table of one load run."""
    ds: dt.date | None = None
    tables: dict[str, dict[str, int]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def record(self, table: str, read: Observation, written: Observation) -> None:
        rows_read = int(read.get.get("rows", 0) or 0)
        rows_written = int(written.get.get("rows", 0) or 0)
        self.tables[table] = {"rows_read": rows_read, "rows_written": rows_written,
                              "rows_dropped": rows_read - rows_written}

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        rows = [(name, m["rows_read"], m["rows_written"], m["rows_dropped"])
                for name, m in self.tables.items()]
        return spark.createDataFrame(
            rows, "table_name string, rows_before bigint, rows_after bigint, rows_dropped bigint")


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eight retail source tables by name."""
    return {spec.name: read_source(spark, source_dir, spec.name) for spec in RETAIL_SPECS}


def _clean_snapshot(lake: Lake, report: LoadReport, spec: TableSpec, raw: DataFrame) -> None:
    counted, read = _observed(raw, f"{spec.name}_read")
    cleaned, written = _observed(clean(counted, spec), f"{spec.name}_written")
    lake.replace(cleaned, "silver", SILVER_TABLES[spec.name])
    report.record(spec.name, read, written)


def _rebuild_dimensions(lake: Lake, report: LoadReport) -> None:
    """Rebuild the four dimensions from silver, as concurrent jobs."""
    clients = lake.read("silver", "clients")
    areas = lake.read("silver", "location_areas")
    run_concurrently([
        lambda: lake.replace(dim_client(clients, areas), "gold", "dim_client"),
        lambda: lake.replace(dim_product(lake.read("silver", "products"),
                                         lake.read("silver", "departments"),
                                         lake.read("silver", "aisles")), "gold", "dim_product"),
        lambda: lake.replace(dim_store(lake.read("silver", "stores"),
                                       lake.read("silver", "store_types"), areas),
                             "gold", "dim_store"),
        lambda: lake.replace(dim_date(read_silver_orders(lake)), "gold", "dim_date"),
    ])
    repeated = (lake.read("gold", "dim_client").groupBy("client_id").count()
                .where(F.col("count") > 1).count())
    report.notes["dim_client_repeated_ids"] = repeated


def read_silver_orders(lake: Lake) -> DataFrame:
    return (lake.spark.read.schema(FACT_ORDER_SCHEMA).parquet(lake.path("silver", "orders"))
            .select(*FACT_ORDER_COLUMNS))


def read_fact_order(lake: Lake) -> DataFrame:
    return (lake.spark.read.schema(FACT_ORDER_SCHEMA).parquet(lake.path("gold", "fact_order"))
            .select(*FACT_ORDER_COLUMNS))


def land_snapshots(lake: Lake, sources: Mapping[str, DataFrame], ds: dt.date) -> None:
    """Land every lookup and master table in full under ``ds`` (concurrent
    jobs, one per table)."""
    run_concurrently([
        (lambda spec=spec: lake.land(sources[spec.name].select(*spec.source_columns), spec.name, ds))
        for spec in SNAPSHOT_SPECS])


def _clean_snapshots(lake: Lake, report: LoadReport, raw: Mapping[str, DataFrame]) -> None:
    run_concurrently([(lambda spec=spec: _clean_snapshot(lake, report, spec, raw[spec.name]))
                      for spec in SNAPSHOT_SPECS])


def land_order_day(lake: Lake, orders: DataFrame, ds: dt.date) -> None:
    """Land the order rows of the day before ``ds`` under ``ds``."""
    day = day_before(ds)
    lake.land(orders.where(F.col("order_date") == F.lit(day))
              .select(*ORDER_LINES.source_columns), ORDER_LINES.name, ds)


def load_retail_day(sources: Mapping[str, DataFrame], lake: Lake, ds: dt.date) -> LoadReport:
    """Daily load for run date ``ds``: land the sources, clean them to silver,
    rebuild the dimensions and replace the order day in silver orders and
    ``fact_order``.  Running a date again gives the same tables."""
    ds = as_date(ds)
    report = LoadReport(ds=ds)
    run_concurrently([lambda: land_snapshots(lake, sources, ds),
                      lambda: land_order_day(lake, sources[ORDER_LINES.name], ds)])
    _load_landed(lake, report, ds, lake.read_landing(ORDER_LINES, ds), [day_before(ds)])
    return report


def load_retail_days(sources: Mapping[str, DataFrame], lake: Lake, runs: list[dt.date]) -> LoadReport:
    """The daily loads of many run dates in one: each order day is landed under
    its own run date by one write, the master tables under the last."""
    report = LoadReport(ds=max(runs))
    orders = sources[ORDER_LINES.name].select(*ORDER_LINES.source_columns)
    run_concurrently([lambda: land_snapshots(lake, sources, report.ds),
                      lambda: lake.land_days(orders, ORDER_LINES.name, F.date_add("order_date", 1), runs)])
    landed = lake.read_landings(ORDER_LINES).where(F.col("ingest_date").isin(runs)).drop("ingest_date")
    _load_landed(lake, report, report.ds, landed, [day_before(ds) for ds in runs])
    return report


def _load_landed(lake: Lake, report: LoadReport, ds: dt.date, orders: DataFrame, days: list[dt.date]) -> None:
    """Clean the landings to silver, replace the order days in the fact and
    rebuild the dimensions."""
    _clean_snapshots(lake, report, {spec.name: lake.read_landing(spec, ds) for spec in SNAPSHOT_SPECS})
    read = Observation("orders_read")
    cleaned, written = _observed(clean_orders(orders, read_rows=read), "orders_written")
    lake.replace_days(cleaned, "silver", "orders", "order_date", days)
    report.record(ORDER_LINES.name, read, written)

    loaded = read_silver_orders(lake).where(F.col("order_date").isin(days))
    lake.replace_days(fact_order(loaded), "gold", "fact_order", "order_date", days)
    _rebuild_dimensions(lake, report)


def rebuild_silver(sources: Mapping[str, DataFrame], lake: Lake) -> LoadReport:
    """Replace every silver table, orders over all dates, from the sources."""
    report = LoadReport()
    _clean_snapshots(lake, report, sources)
    read = Observation("orders_read")
    cleaned, written = _observed(clean_orders(sources[ORDER_LINES.name], read_rows=read),
                                 "orders_written")
    lake.replace(cleaned, "silver", "orders", partition_by="order_date")
    report.record(ORDER_LINES.name, read, written)
    return report


def rebuild_dimensions(lake: Lake, report: LoadReport) -> None:
    """Rebuild the four dimensions from the silver tables in ``lake``."""
    _rebuild_dimensions(lake, report)


def rebuild_retail(sources: Mapping[str, DataFrame], lake: Lake) -> LoadReport:
    """Rebuild silver, the dimensions, the calendar and ``fact_order`` from
    every source order date, replacing earlier contents."""
    report = rebuild_silver(sources, lake)
    lake.replace(fact_order(read_silver_orders(lake)), "gold", "fact_order",
                 partition_by="order_date")
    _rebuild_dimensions(lake, report)
    return report


def latest_order_date(orders: DataFrame) -> dt.date:
    """The newest order date present (one aggregated value)."""
    value = orders.agg(F.max("order_date")).first()[0]
    if value is None:
        raise ValueError("no order dates to load")
    return value


# ---------------------------------------------------------------------------
# Entry points over a folder of source tables
# ---------------------------------------------------------------------------

def _silver_query(spec: TableSpec):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        lake = Lake(spark, new_lake(spark, "retail"))
        report = LoadReport()
        _clean_snapshot(lake, report, spec, read_source(spark, source_dir, spec.name))
        return lake.read("silver", SILVER_TABLES[spec.name]).select(*spec.silver_columns)
    run.__doc__ = f"Clean ``{spec.name}`` into its silver table and read it back."
    return run


silver_aisles = _silver_query(AISLES)
silver_departments = _silver_query(DEPARTMENTS)
silver_location_areas = _silver_query(LOCATION_AREAS)
silver_store_types = _silver_query(STORE_TYPES)
silver_shoppers = _silver_query(SHOPPERS)
silver_products = _silver_query(PRODUCTS)
silver_stores = _silver_query(STORES)


def silver_shoppers_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier client cleaner: the area column is removed before
    deduplication, so rows differing only in area collapse."""
    lake = Lake(spark, new_lake(spark, "retail"))
    report = LoadReport()
    _clean_snapshot(lake, report, SHOPPERS_LEGACY, read_source(spark, source_dir, "shoppers"))
    return lake.read("silver", "clients").select(*SHOPPERS_LEGACY.silver_columns)


def silver_orders_day(spark: SparkSession, source_dir: str, day: dt.date | None = None) -> DataFrame:
    """Clean one order day (default: the newest) and replace it in silver."""
    orders = read_source(spark, source_dir, ORDER_LINES.name)
    day = as_date(day) if day else latest_order_date(orders)
    lake = Lake(spark, new_lake(spark, "retail"))
    lake.replace_days(clean_orders(orders, [day]), "silver", "orders", "order_date", [day])
    return read_silver_orders(lake).where(F.col("order_date") == F.lit(day))


def retail_daily_load(spark: SparkSession, source_dir: str, ds: dt.date | None = None) -> DataFrame:
    """Run the daily load for ``ds`` (default: the day after the newest order
    date) and return ``fact_order`` for the order day."""
    sources = read_sources(spark, source_dir)
    ds = as_date(ds) if ds else latest_order_date(sources["order_lines"]) + dt.timedelta(days=1)
    lake = Lake(spark, new_lake(spark, "retail"))
    load_retail_day(sources, lake, ds)
    return read_fact_order(lake).where(F.col("order_date") == F.lit(day_before(ds)))


def retail_full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the whole mart and return ``fact_order``."""
    lake = Lake(spark, new_lake(spark, "retail"))
    rebuild_retail(read_sources(spark, source_dir), lake)
    return read_fact_order(lake)


def bronze_snapshot_tables(spark: SparkSession, source_dir: str,
                           ds: dt.date | None = None) -> DataFrame:
    """Land the seven lookup and master tables under ``ds`` and report the
    rows each landing holds, counted from the landed files."""
    sources = read_sources(spark, source_dir)
    ds = as_date(ds) if ds else latest_order_date(sources["order_lines"]) + dt.timedelta(days=1)
    lake = Lake(spark, new_lake(spark, "retail"))
    land_snapshots(lake, sources, ds)
    counts = [lake.read_landing(spec, ds).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(spec.name).alias("table_name"), F.lit(ds).alias("ingest_date"),
                      "row_count") for spec in SNAPSHOT_SPECS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def bronze_orders_day(spark: SparkSession, source_dir: str, ds: dt.date | None = None) -> DataFrame:
    """Land the order rows of the day before ``ds`` and read the landing back."""
    orders = read_source(spark, source_dir, ORDER_LINES.name)
    ds = as_date(ds) if ds else latest_order_date(orders) + dt.timedelta(days=1)
    lake = Lake(spark, new_lake(spark, "retail"))
    land_order_day(lake, orders, ds)
    return lake.read_landing(ORDER_LINES, ds).withColumn("ingest_date", F.lit(ds))


def _dimension_query(table: str, specs: tuple[TableSpec, ...], build, columns: list[str]):
    """A query that cleans only the silver tables one dimension needs,
    publishes that dimension and reads it back."""
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        lake = Lake(spark, new_lake(spark, "retail"))
        report = LoadReport()
        run_concurrently([
            (lambda spec=spec: _clean_snapshot(lake, report, spec,
                                               read_source(spark, source_dir, spec.name)))
            for spec in specs])
        lake.replace(build(lake), "gold", table)
        return lake.read("gold", table).select(*columns)
    run.__doc__ = f"Clean the inputs of ``{table}``, publish it and read it back."
    return run


dim_client_table = _dimension_query(
    "dim_client", (SHOPPERS, LOCATION_AREAS),
    lambda lake: dim_client(lake.read("silver", "clients"), lake.read("silver", "location_areas")),
    ["client_id", "client_name", "location_area_name"])
dim_product_table = _dimension_query(
    "dim_product", (PRODUCTS, DEPARTMENTS, AISLES),
    lambda lake: dim_product(lake.read("silver", "products"), lake.read("silver", "departments"),
                             lake.read("silver", "aisles")),
    ["product_id", "product_name", "department_name", "aisle_name"])
dim_store_table = _dimension_query(
    "dim_store", (STORES, STORE_TYPES, LOCATION_AREAS),
    lambda lake: dim_store(lake.read("silver", "stores"), lake.read("silver", "store_types"),
                           lake.read("silver", "location_areas")),
    ["store_id", "store_type_name", "location_area_name"])


def dim_date_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the calendar of every cleaned order date and read it back."""
    lake = Lake(spark, new_lake(spark, "retail"))
    orders = clean_orders(read_source(spark, source_dir, ORDER_LINES.name), for_write=False)
    lake.replace(dim_date(orders), "gold", "dim_date")
    return lake.read("gold", "dim_date").select("date", "day", "month", "quarter", "year",
                                                "week_day", "week")


def retail_day_audit(spark: SparkSession, source_dir: str, ds: dt.date | None = None) -> DataFrame:
    """Rows landed, kept and dropped per table by one daily load (default
    run date: the day after the newest order date), from the metrics the
    load observes while it writes."""
    sources = read_sources(spark, source_dir)
    ds = as_date(ds) if ds else latest_order_date(sources["order_lines"]) + dt.timedelta(days=1)
    lake = Lake(spark, new_lake(spark, "retail"))
    return load_retail_day(sources, lake, ds).to_dataframe(spark)


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after cleaning per source table, from the metrics the
    silver rebuild observes while it writes."""
    lake = Lake(spark, new_lake(spark, "retail"))
    report = rebuild_silver(read_sources(spark, source_dir), lake)
    return report.to_dataframe(spark)


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL (source tables registered under their names)
# ---------------------------------------------------------------------------

SILVER_AISLES_SQL = "SELECT DISTINCT aisle_id, aisle AS aisle_name FROM aisles WHERE aisle IS NOT NULL"
SILVER_DEPARTMENTS_SQL = ("SELECT DISTINCT department_id, department AS department_name "
                          "FROM departments WHERE department IS NOT NULL")
SILVER_LOCATION_AREAS_SQL = ("SELECT DISTINCT area_id AS location_area_id, area AS location_area_name "
                             "FROM location_areas WHERE area IS NOT NULL")
SILVER_STORE_TYPES_SQL = ("SELECT DISTINCT store_type_id, type AS store_type_name "
                          "FROM store_types WHERE type IS NOT NULL")
SILVER_SHOPPERS_SQL = ("SELECT DISTINCT id AS client_id, fullname AS client_name, location_area_id "
                       "FROM shoppers WHERE fullname IS NOT NULL")
SILVER_SHOPPERS_LEGACY_SQL = ("SELECT DISTINCT id AS client_id, fullname AS client_name "
                              "FROM shoppers WHERE fullname IS NOT NULL")
SILVER_PRODUCTS_SQL = ("SELECT DISTINCT product_id, product_name, aisle_id, department_id "
                       "FROM products WHERE product_name IS NOT NULL")
SILVER_STORES_SQL = "SELECT DISTINCT store_id, location_area_id, store_type_id FROM stores"

FACT_ORDER_SQL = """
SELECT DISTINCT order_id, product_id, client_id, store_id, quantity, order_date,
       CAST(month(order_date) AS INTEGER) AS order_month
FROM order_lines
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
"""
SILVER_ORDERS_DAY_SQL = f"""
SELECT * FROM ({FACT_ORDER_SQL}) f
WHERE order_date = (SELECT max(order_date) FROM order_lines)
"""
RETAIL_DAILY_LOAD_SQL = SILVER_ORDERS_DAY_SQL
RETAIL_FULL_REBUILD_SQL = FACT_ORDER_SQL

BRONZE_ORDERS_DAY_SQL = """
SELECT order_id, product_id, client_id, store_id, quantity, order_date,
       CAST((SELECT max(order_date) FROM order_lines) + INTERVAL 1 DAY AS DATE) AS ingest_date
FROM order_lines
WHERE order_date = (SELECT max(order_date) FROM order_lines)
"""
BRONZE_SNAPSHOT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, "
    f"CAST((SELECT max(order_date) FROM order_lines) + INTERVAL 1 DAY AS DATE) AS ingest_date, "
    f"count(*) AS row_count FROM {t}"
    for t in ("shoppers", "products", "stores", "aisles", "departments", "location_areas",
              "store_types"))

DIM_CLIENT_SQL = f"""
SELECT DISTINCT c.client_id, c.client_name, a.location_area_name
FROM ({SILVER_SHOPPERS_SQL}) c
LEFT JOIN ({SILVER_LOCATION_AREAS_SQL}) a ON c.location_area_id = a.location_area_id
"""
DIM_PRODUCT_SQL = f"""
SELECT p.product_id, p.product_name, d.department_name, a.aisle_name
FROM ({SILVER_PRODUCTS_SQL}) p
LEFT JOIN ({SILVER_DEPARTMENTS_SQL}) d ON p.department_id = d.department_id
LEFT JOIN ({SILVER_AISLES_SQL}) a ON p.aisle_id = a.aisle_id
"""
DIM_STORE_SQL = f"""
SELECT s.store_id, t.store_type_name, a.location_area_name
FROM ({SILVER_STORES_SQL}) s
LEFT JOIN ({SILVER_STORE_TYPES_SQL}) t ON s.store_type_id = t.store_type_id
LEFT JOIN ({SILVER_LOCATION_AREAS_SQL}) a ON s.location_area_id = a.location_area_id
"""
DIM_DATE_SQL = """
SELECT DISTINCT order_date AS date,
       CAST(day(order_date) AS INTEGER) AS day,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(year(order_date) AS INTEGER) AS year,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS week_day,
       CAST(weekofyear(order_date) AS INTEGER) AS week
FROM order_lines
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
"""
RETAIL_DAY_AUDIT_SQL = f"""
WITH counts AS (
  SELECT 'order_lines' AS table_name,
         (SELECT count(*) FROM order_lines
          WHERE order_date = (SELECT max(order_date) FROM order_lines)) AS rows_before,
         (SELECT count(*) FROM ({SILVER_ORDERS_DAY_SQL})) AS rows_after
  UNION ALL SELECT 'shoppers', (SELECT count(*) FROM shoppers), (SELECT count(*) FROM ({SILVER_SHOPPERS_SQL}))
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM ({SILVER_PRODUCTS_SQL}))
  UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM ({SILVER_STORES_SQL}))
  UNION ALL SELECT 'aisles', (SELECT count(*) FROM aisles), (SELECT count(*) FROM ({SILVER_AISLES_SQL}))
  UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM ({SILVER_DEPARTMENTS_SQL}))
  UNION ALL SELECT 'location_areas', (SELECT count(*) FROM location_areas), (SELECT count(*) FROM ({SILVER_LOCATION_AREAS_SQL}))
  UNION ALL SELECT 'store_types', (SELECT count(*) FROM store_types), (SELECT count(*) FROM ({SILVER_STORE_TYPES_SQL}))
)
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_dropped FROM counts
"""
CLEANING_AUDIT_SQL = f"""
WITH counts AS (
  SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS rows_before,
         (SELECT count(*) FROM ({FACT_ORDER_SQL})) AS rows_after
  UNION ALL SELECT 'shoppers', (SELECT count(*) FROM shoppers), (SELECT count(*) FROM ({SILVER_SHOPPERS_SQL}))
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM ({SILVER_PRODUCTS_SQL}))
  UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM ({SILVER_STORES_SQL}))
  UNION ALL SELECT 'aisles', (SELECT count(*) FROM aisles), (SELECT count(*) FROM ({SILVER_AISLES_SQL}))
  UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM ({SILVER_DEPARTMENTS_SQL}))
  UNION ALL SELECT 'location_areas', (SELECT count(*) FROM location_areas), (SELECT count(*) FROM ({SILVER_LOCATION_AREAS_SQL}))
  UNION ALL SELECT 'store_types', (SELECT count(*) FROM store_types), (SELECT count(*) FROM ({SILVER_STORE_TYPES_SQL}))
)
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_dropped FROM counts
"""
