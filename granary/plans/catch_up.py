"""The whole lakehouse brought up to date over a range of run dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import as_date
from granary.plans import rates, retail, stockouts
from granary.session import new_lake, run_concurrently
from granary.sources.files import read_source
from granary.sources.lake import Lake

FIRST_RUN, LAST_RUN = dt.date(2025, 1, 6), dt.date(2025, 5, 6)


def catch_up(sources: Mapping[str, DataFrame], lake: Lake, first: dt.date, last: dt.date) -> DataFrame:
    """Do the daily loads of all run dates from ``first`` to ``last`` at once.

    Every table ends as the daily loads would leave it, one after another and in
    any order; loading a range again, or one that overlaps, changes nothing.
    Master tables and dimensions do not depend on the date, so they are loaded
    once, as landed under ``last``.  Returns the rows of each run date in each
    fact table, 0 where there are none.
    """
    first, last = as_date(first), as_date(last)
    runs = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    run_concurrently([lambda: retail.load_retail_days(sources, lake, runs),
                      lambda: stockouts.load_stockouts(sources["stockout_events"], lake, runs),
                      lambda: rates.load_rates(sources["rate_responses"], lake, runs)])
    facts = {"fact_order": (retail.read_fact_order(lake), F.date_add("order_date", 1)),
             "fact_out_of_stock": (stockouts.read_fact(lake), F.col("process_date")),
             "fact_currency_rate": (rates.read_fact(lake), F.col("rate_date"))}
    counted = reduce(DataFrame.union, [
        fact.groupBy(day.alias("run_date")).agg(F.count("*").alias("fact_rows")).select("run_date", F.lit(name).alias("fact_table"), "fact_rows")
        for name, (fact, day) in facts.items()])
    wanted = (lake.spark.createDataFrame([(r,) for r in runs], "run_date date")
                  .withColumn("fact_table", F.explode(F.array(*map(F.lit, facts)))))
    return wanted.join(counted, ["run_date", "fact_table"], "left").select(
        "run_date", "fact_table", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))


def lakehouse_catch_up(spark: SparkSession, source_dir: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """Load four months of orders, out-of-stock events and rates in one job."""
    sources = retail.read_sources(spark, source_dir) | {
        name: read_source(spark, source_dir, name) for name in ("stockout_events", "rate_responses")}
    return catch_up(sources, Lake(spark, new_lake(spark, "catch-up")), first, last)


LAKEHOUSE_CATCH_UP_SQL = f"""
WITH runs AS (SELECT CAST(unnest(generate_series(DATE '{FIRST_RUN}', DATE '{LAST_RUN}', INTERVAL 1 DAY)) AS DATE) AS run_date),
rows_ AS (SELECT CAST(order_date + 1 AS DATE) AS run_date, 'fact_order' AS fact_table FROM ({retail.FACT_ORDER_SQL}) o
          UNION ALL SELECT process_date, 'fact_out_of_stock' FROM ({stockouts.FACT_OUT_OF_STOCK_SQL}) s
          UNION ALL SELECT rate_date, 'fact_currency_rate' FROM
            (SELECT DISTINCT currency_base, currency, rate_date, CAST(rate AS DECIMAL(16,6)) FROM ({rates.RATE_ROWS_SQL}) r) q)
SELECT r.run_date, t.fact_table, (SELECT count(*) FROM rows_ x WHERE x.run_date = r.run_date AND x.fact_table = t.fact_table) AS fact_rows
FROM runs r, (VALUES ('fact_order'), ('fact_out_of_stock'), ('fact_currency_rate')) t(fact_table)
"""
