"""What happened day by day: spells without stock, sales lost in them, rates
carried over gaps, and the demand to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.plans import rates, reports, retail, stockouts
from granary.session import new_lake
from granary.sources.files import read_source
from granary.sources.lake import Lake

SEASON_DAYS = 28
FORECAST_DAYS = 14


def spells(events: DataFrame) -> DataFrame:
    """Runs of consecutive dates on which a product was reported out of stock,
    on whatever day the report came, with the number of reports.  Events without
    a product or a valid date are left out."""
    daily = (stockouts.with_event_date(events).where("product_id is not null and event_date is not null")
             .groupBy("product_id", F.col("event_date").alias("day")).agg(F.count("*").alias("reports")))
    # Within a run, dates and row numbers grow alike.
    number = F.row_number().over(Window.partitionBy("product_id").orderBy("day"))
    return (daily.withColumn("run", F.date_sub("day", number)).groupBy("product_id", "run")
                 .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                      F.count("*").cast("int").alias("days"), F.sum("reports").alias("reports")).drop("run"))


def lost_units(orders: DataFrame, out_of_stock: DataFrame) -> DataFrame:
    """Units each product would have sold on its days out of stock at its pace
    on the other days.  Days are those with any order; the other days' units are
    what remains of all sales, so no table of products by days is needed."""
    days = orders.select(F.col("order_date").alias("process_date")).distinct()
    out = out_of_stock.join(days, "process_date", "left_semi").select("product_id", F.col("process_date").alias("order_date"))
    sold = orders.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units"))
    open_sales = (sold.join(out, ["product_id", "order_date"], "left_anti")
                      .groupBy("product_id").agg(F.sum("units").alias("open_units")))
    counted = (out.groupBy("product_id").agg(F.count("*").alias("out_days"))
                  .withColumn("open_days", F.lit(days.count()) - F.col("out_days")).join(open_sales, "product_id", "left")
                  .withColumn("open_units", F.coalesce("open_units", F.lit(0))))
    pace = F.col("open_units") / F.when(F.col("open_days") > 0, F.col("open_days"))
    return counted.select("product_id", "out_days", "open_days", "open_units", (F.col("out_days") * pace).alias("lost_units"))


def carried_rates(responses: DataFrame) -> DataFrame:
    """One rate per base, currency and calendar date from the first valid rate
    to the newest request: that of the date, or the last one before it with its
    age in days."""
    last = responses.agg(F.max("request_date")).first()[0]
    valid = rates.accepted_rates(rates.parse_bodies(responses, "fetched_at")[0], "fetched_at", "response_id")
    known = (valid.withColumn("rate", F.col("rate").try_cast("decimal(16,6)")).where("rate is not null")
                  .groupBy("currency_base", "currency", "rate_date")
                  .agg(F.max_by("rate", F.struct("fetched_at", "response_id")).alias("rate")))
    after = F.lead("rate_date").over(Window.partitionBy("currency_base", "currency").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(after, 1), F.lit(last).cast("date"))
    return (known.withColumn("until", until).withColumn("day", F.explode(F.sequence("rate_date", "until")))
                 .select("currency_base", "currency", F.col("day").alias("rate_date"), "rate",
                         F.datediff("day", "rate_date").alias("days_old")))


def forecast_units(orders: DataFrame, first_day: dt.date, days: int = FORECAST_DAYS) -> DataFrame:
    """``(store_id, order_date, forecast)`` for every store that sold anything
    before ``first_day``: its mean units on the same weekday in the four weeks
    before, where a day without sales counts as 0.  Only rows dated before
    ``first_day`` are read."""
    past = orders.where((F.col("order_date") < F.lit(first_day)) & F.col("store_id").isNotNull())
    season = past.where(F.col("order_date") >= F.lit(first_day - dt.timedelta(days=SEASON_DAYS)))
    weekly = (season.groupBy("store_id", F.weekday("order_date").alias("weekday"))
                    .agg((F.sum("quantity") / (SEASON_DAYS // 7)).alias("mean")))
    last_day = first_day + dt.timedelta(days=days - 1)
    ahead = (past.select("store_id").distinct()
                 .withColumn("order_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
                 .withColumn("weekday", F.weekday("order_date")))
    return ahead.join(weekly, ["store_id", "weekday"], "left").select(
        "store_id", "order_date", F.coalesce("mean", F.lit(0.0)).alias("forecast"))


# ---------------------------------------------------------------------------
# Entry points over a folder of source tables
# ---------------------------------------------------------------------------

def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.clean_orders(read_source(spark, source_dir, "order_lines"), for_write=False)


def stockout_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods without stock per product, late reports included."""
    return spells(read_source(spark, source_dir, "stockout_events"))


def stockout_lost_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lost while products were out of stock."""
    return lost_units(_orders(spark, source_dir), reports.stockout_fact_all(read_source(spark, source_dir, "stockout_events")))


def rate_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exchange rates for every calendar date."""
    return carried_rates(read_source(spark, source_dir, "rate_responses"))


def store_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the forecast for the two weeks after the newest order, and compare
    the same method with the last two weeks of sales."""
    orders = _orders(spark, source_dir).where("store_id is not null")
    latest = retail.latest_order_date(orders)
    lake = Lake(spark, new_lake(spark, "forecast"))
    lake.replace(forecast_units(orders, latest + dt.timedelta(days=1)), "gold", "store_forecast")
    sold = orders.groupBy("store_id", "order_date").agg(F.sum("quantity").alias("units"))
    tested = forecast_units(orders, latest - dt.timedelta(days=FORECAST_DAYS - 1))
    return tested.join(sold, ["store_id", "order_date"], "left").select(
        "store_id", "order_date", F.coalesce("units", F.lit(0)).alias("units"), "forecast")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------

STOCKOUT_SPELLS_SQL = f"""
WITH daily AS (SELECT product_id, event_date AS day, count(*) AS reports FROM ({stockouts.EVENTS_PARSED_SQL}) e
               WHERE product_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS run FROM daily)
SELECT product_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(reports) AS BIGINT) AS reports
FROM runs GROUP BY product_id, run
"""
STOCKOUT_LOST_UNITS_SQL = f"""
WITH f AS ({retail.FACT_ORDER_SQL}), d AS (SELECT DISTINCT order_date FROM f),
o AS (SELECT product_id, process_date FROM ({stockouts.FACT_OUT_OF_STOCK_SQL}) s WHERE process_date IN (SELECT order_date FROM d)),
grid AS (SELECT p.product_id, d.order_date, o.process_date IS NOT NULL AS gone
         FROM (SELECT DISTINCT product_id FROM o) p CROSS JOIN d
         LEFT JOIN o ON o.product_id = p.product_id AND o.process_date = d.order_date),
sold AS (SELECT product_id, order_date, sum(quantity) AS units FROM f GROUP BY 1, 2)
SELECT g.product_id, count(*) FILTER (WHERE gone) AS out_days, count(*) FILTER (WHERE NOT gone) AS open_days,
       CAST(coalesce(sum(units) FILTER (WHERE NOT gone), 0) AS BIGINT) AS open_units,
       count(*) FILTER (WHERE gone) * CAST(coalesce(sum(units) FILTER (WHERE NOT gone), 0) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE NOT gone), 0) AS lost_units
FROM grid g LEFT JOIN sold s ON s.product_id = g.product_id AND s.order_date = g.order_date
GROUP BY g.product_id
"""
RATE_SERIES_SQL = f"""
WITH valid AS (SELECT json_extract_string(body, '$.base') AS currency_base, r.symbol AS currency, r.request_date AS rate_date,
                      CAST(json_extract(body, '$.rates.' || r.symbol) AS DECIMAL(16,6)) AS rate, fetched_at, response_id
               FROM rate_responses r WHERE response_id IN (
                 SELECT response_id FROM ({rates.RATE_PARSED_SQL}) p
                 WHERE status = 200 AND success AND body_date = request_date
                   AND json_type(j, '$.rates.' || symbol) IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER'))),
best AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY currency_base, currency, rate_date
                                                        ORDER BY fetched_at DESC, response_id DESC) = 1),
days AS (SELECT DISTINCT currency_base, currency, CAST(unnest(generate_series(min(rate_date),
                (SELECT max(request_date) FROM rate_responses), INTERVAL 1 DAY)) AS DATE) AS day
         FROM best GROUP BY currency_base, currency)
SELECT d.currency_base, d.currency, d.day AS rate_date, b.rate, CAST(d.day - b.rate_date AS INTEGER) AS days_old
FROM days d ASOF JOIN best b ON d.currency_base = b.currency_base AND d.currency = b.currency AND d.day >= b.rate_date
"""
STORE_DEMAND_FORECAST_SQL = f"""
WITH f AS (SELECT * FROM ({retail.FACT_ORDER_SQL}) o WHERE store_id IS NOT NULL), e AS (SELECT max(order_date) AS last FROM f),
days AS (SELECT CAST(last - CAST(i AS INTEGER) AS DATE) AS order_date FROM e, range(14) r(i)),
stores AS (SELECT DISTINCT store_id FROM f, e WHERE order_date < last - 13)
SELECT s.store_id, d.order_date,
       CAST(coalesce((SELECT sum(quantity) FROM f WHERE f.store_id = s.store_id AND f.order_date = d.order_date), 0) AS BIGINT) AS units,
       coalesce((SELECT sum(quantity) / 4.0 FROM f, e WHERE f.store_id = s.store_id AND f.order_date < last - 13
                 AND f.order_date >= last - 41 AND dayofweek(f.order_date) = dayofweek(d.order_date)), 0.0) AS forecast
FROM stores s CROSS JOIN days d
"""
