"""Out-of-stock feed: raw payload landing, silver events and fact_out_of_stock.

The feed returns, per request date, a JSON array of ``{product_id, date}``
events.  Landed rows carry ``landed_date`` (the request date) and the event
date as sent.  A day ``d`` counts the events landed on ``d`` whose valid date
is ``d``; late reports (an earlier date) and events dated ``d`` but landed on
another day do not count for ``d``.

Every job replaces the days it loads, in silver and in the fact, so a rerun
or an overlapping backfill never duplicates rows.  A backfill over many
dates is one Spark job, not one job per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import as_date, days_before, parse_feed_date
from granary.session import new_lake
from granary.sources.feeds import (STOCKOUT_PAYLOAD_SCHEMA, TransportFactory, date_requests, failed_requests, fetch,
                                   log_requests, stockout_events)
from granary.sources.files import read_source, replace_partitions
from granary.sources.lake import Lake

EVENT_SCHEMA = "landed_date date, product_id bigint, date string"
STOCKOUT_SCHEMA = "product_id bigint, process_date date"


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", parse_feed_date(F.col("date")))


def clean_stockouts(events: DataFrame, days: list[dt.date]) -> DataFrame:
    """Silver stock-outs of the listed landing days: one row per distinct
    (product_id, event date) whose date equals its landing day.  A NULL
    product id is kept as its own value."""
    landed = events.where(F.col("landed_date").isin(days))
    parsed = with_event_date(landed)
    return (parsed.where(F.col("event_date") == F.col("landed_date"))
            .select("product_id", F.col("event_date").alias("process_date"))
            .dropDuplicates())


def stockout_fact(silver: DataFrame) -> DataFrame:
    """Fact rows: distinct known products per process date."""
    return (silver.where(F.col("product_id").isNotNull())
            .select("product_id", "process_date").dropDuplicates())


def land_payloads(events: DataFrame, lake: Lake, days: list[dt.date]) -> None:
    """Land the feed rows of the listed days raw, one folder per landing day;
    landing a day again replaces only that day."""
    raw = events.where(F.col("landed_date").isin(days)).select("landed_date", "product_id", "date")
    replace_partitions(raw.select("product_id", "date", "landed_date"),
                       lake.path("bronze", "stockout_events"), "landed_date", days)


def read_landed(lake: Lake) -> DataFrame:
    return (lake.spark.read.schema("product_id bigint, date string, landed_date date")
            .parquet(lake.path("bronze", "stockout_events"))
            .select("landed_date", "product_id", "date"))


def load_stockouts(events: DataFrame, lake: Lake, days: list[dt.date]) -> None:
    """Land, clean and publish the listed days in one run."""
    days = sorted({as_date(d) for d in days})
    land_payloads(events, lake, days)
    silver = clean_stockouts(read_landed(lake), days)
    lake.replace_days(silver, "silver", "stockouts", "process_date", days)
    fact = stockout_fact(read_silver(lake).where(F.col("process_date").isin(days)))
    lake.replace_days(fact, "gold", "fact_out_of_stock", "process_date", days)


def request_and_load(lake: Lake, days: list[dt.date], send: Callable[[DataFrame], DataFrame],
                     report_only: bool = False) -> DataFrame:
    """Ask the feed once for each listed day and load what it answers.

    ``send`` turns rows with a ``request_date`` into the same rows with
    ``status`` and ``body``.  Every answer is logged whole before it is parsed.
    The landing, silver and fact rows of a day are replaced only if its request
    succeeded with a JSON array; other days keep what they had and stop nobody.
    Returns per day its status, the length of the array and the fact rows now
    there.  Failed days are named in an error at the end, unless the caller wants
    the report only.
    """
    days = sorted({as_date(d) for d in days})
    answers = log_requests(send(date_requests(lake.spark, days)), lake, "stockout_requests")
    elements = F.size(F.from_json("body", STOCKOUT_PAYLOAD_SCHEMA))
    answers = (date_requests(lake.spark, days).join(answers, "request_date", "left")
               .withColumn("elements", F.when((F.col("status") == 200) & (elements >= 0), elements).cast("bigint")))
    good = [r[0] for r in answers.where("elements is not null").select("request_date").collect()]
    if good:
        lake.replace_days(answers.select("status", "body", "request_date"), "bronze", "stockout_responses", "request_date", good)
        landed = lake.read("bronze", "stockout_responses").where(F.col("request_date").isin(good))
        load_stockouts(stockout_events(landed), lake, good)
    if not report_only:
        unread = F.when(F.col("elements").isNull() & (F.col("status") == 200), F.lit(None).cast("int")).otherwise(F.col("status"))
        failed_requests(answers.withColumn("status", unread), ["request_date"])
    loaded = (read_fact(lake) if lake.exists("gold", "fact_out_of_stock") else lake.spark.createDataFrame([], STOCKOUT_SCHEMA))
    counts = (loaded.where(F.col("process_date").isin(days)).groupBy(F.col("process_date").alias("request_date"))
                    .agg(F.count("*").alias("fact_rows")))
    return (answers.join(counts, "request_date", "left")
                   .select("request_date", "status", "elements", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")))


def fetch_and_load(lake: Lake, days: list[dt.date], make_transport: TransportFactory,
                   partitions: int = 8) -> DataFrame:
    """``request_and_load`` over a web service."""
    return request_and_load(lake, days, lambda requests: fetch(requests, make_transport, partitions))


def read_silver(lake: Lake) -> DataFrame:
    return (lake.spark.read.schema(STOCKOUT_SCHEMA).parquet(lake.path("silver", "stockouts"))
            .select("product_id", "process_date"))


def read_fact(lake: Lake) -> DataFrame:
    return (lake.spark.read.schema(STOCKOUT_SCHEMA)
            .parquet(lake.path("gold", "fact_out_of_stock"))
            .select("product_id", "process_date"))


def landed_days(events: DataFrame) -> list[dt.date]:
    """Distinct landing days (one small aggregate)."""
    return sorted(r[0] for r in events.select("landed_date").distinct().collect()
                  if r[0] is not None)


def latest_landed_day(events: DataFrame) -> dt.date:
    value = events.agg(F.max("landed_date")).first()[0]
    if value is None:
        raise ValueError("no landed feed days")
    return value


def quarantine_status(events: DataFrame) -> DataFrame:
    """Every feed row with its parsed date and a status: 'bad_date',
    'null_product', 'late' (dated before its landing day) or 'ok'."""
    parsed = with_event_date(events)
    status: Column = (F.when(F.col("event_date").isNull(), "bad_date")
                      .when(F.col("product_id").isNull(), "null_product")
                      .when(F.col("event_date") < F.col("landed_date"), "late")
                      .otherwise("ok"))
    return parsed.select("landed_date", "product_id", "date", "event_date",
                         status.alias("status"))


def lateness(events: DataFrame) -> DataFrame:
    """Events per landing day and days between event date and landing day
    (0 = on time); rows without a valid date are left out."""
    parsed = with_event_date(events).where(F.col("event_date").isNotNull())
    return (parsed.groupBy("landed_date",
                           F.datediff("landed_date", "event_date").alias("days_late"))
            .agg(F.count(F.lit(1)).alias("events")))


# ---------------------------------------------------------------------------
# Entry points over a folder of source tables
# ---------------------------------------------------------------------------

def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "stockout_events")


def silver_stockouts_day(spark: SparkSession, source_dir: str,
                         ds: dt.date | None = None) -> DataFrame:
    """Clean one landing day (default: the newest) into silver stock-outs."""
    events = _events(spark, source_dir)
    ds = as_date(ds) if ds else latest_landed_day(events)
    lake = Lake(spark, new_lake(spark, "stockouts"))
    lake.replace_days(clean_stockouts(events, [ds]), "silver", "stockouts", "process_date", [ds])
    return read_silver(lake).where(F.col("process_date") == F.lit(ds))


def stockout_daily_load(spark: SparkSession, source_dir: str,
                        ds: dt.date | None = None) -> DataFrame:
    """Daily load of one run date (default: the newest landing day)."""
    events = _events(spark, source_dir)
    ds = as_date(ds) if ds else latest_landed_day(events)
    lake = Lake(spark, new_lake(spark, "stockouts"))
    load_stockouts(events, lake, [ds])
    return read_fact(lake).where(F.col("process_date") == F.lit(ds))


def stockout_backfill(spark: SparkSession, source_dir: str,
                      days: list[dt.date] | None = None) -> DataFrame:
    """Backfill a list of dates in one job (default: the 29 days before the
    day after the newest landing)."""
    events = _events(spark, source_dir)
    if days is None:
        days = days_before(latest_landed_day(events) + dt.timedelta(days=1), 29)
    lake = Lake(spark, new_lake(spark, "stockouts"))
    load_stockouts(events, lake, days)
    return read_fact(lake).where(F.col("process_date").isin([as_date(d) for d in days]))


def fact_out_of_stock_all(spark: SparkSession, source_dir: str) -> tuple[Lake, DataFrame]:
    """Load every landed day and return the lake and the whole fact."""
    events = _events(spark, source_dir)
    lake = Lake(spark, new_lake(spark, "stockouts"))
    load_stockouts(events, lake, landed_days(events))
    return lake, read_fact(lake)


def stockout_rows_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume check: fact rows per process date, in date order."""
    _, fact = fact_out_of_stock_all(spark, source_dir)
    return (fact.groupBy("process_date").agg(F.count(F.lit(1)).alias("fact_rows"))
            .orderBy("process_date"))


def stockout_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed quality: how late events are reported, per landing day."""
    return lateness(_events(spark, source_dir))


def stockouts_append_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier cleaner: every landed payload at once, the date kept as sent
    text, repeated events dropped, appended to silver.

    The text date partitions the table through a copy of the column, because
    a partition folder cannot tell an empty value from NULL."""
    events = _events(spark, source_dir)
    cleaned = events.select("product_id", F.col("date").alias("process_date")).dropDuplicates()
    lake = Lake(spark, new_lake(spark, "stockouts"))
    lake.append(cleaned.withColumn("date_partition", F.col("process_date")),
                "silver", "stockouts_text", partition_by="date_partition")
    return (spark.read.schema("product_id bigint, process_date string, date_partition string")
            .parquet(lake.path("silver", "stockouts_text")).select("product_id", "process_date"))


def stockout_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every feed row; rejected rows go to a quarantine table and the
    rest on to silver.  Returns both, read back."""
    events = _events(spark, source_dir)
    lake = Lake(spark, new_lake(spark, "stockouts"))
    checked = quarantine_status(events)
    rejected = F.col("status").isin("bad_date", "null_product")
    lake.replace(checked.where(rejected), "quarantine", "stockout_events")
    lake.replace(checked.where(~rejected), "silver", "stockout_events_checked")
    return (lake.read("quarantine", "stockout_events")
            .unionByName(lake.read("silver", "stockout_events_checked")))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------

FEED_DATE_SQL = (r"CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?') "
                 r"THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END")
EVENTS_PARSED_SQL = f"SELECT landed_date, product_id, date, {FEED_DATE_SQL} AS event_date FROM stockout_events"

SILVER_STOCKOUTS_DAY_SQL = f"""
SELECT DISTINCT product_id, event_date AS process_date FROM ({EVENTS_PARSED_SQL}) e
WHERE landed_date = (SELECT max(landed_date) FROM stockout_events) AND event_date = landed_date
"""
STOCKOUT_DAILY_LOAD_SQL = f"""
SELECT DISTINCT product_id, process_date FROM ({SILVER_STOCKOUTS_DAY_SQL}) s
WHERE product_id IS NOT NULL
"""
FACT_OUT_OF_STOCK_SQL = f"""
SELECT DISTINCT product_id, event_date AS process_date FROM ({EVENTS_PARSED_SQL}) e
WHERE event_date = landed_date AND product_id IS NOT NULL
"""
STOCKOUT_BACKFILL_SQL = f"""
SELECT * FROM ({FACT_OUT_OF_STOCK_SQL}) f
WHERE process_date BETWEEN (SELECT max(landed_date) FROM stockout_events) - INTERVAL 28 DAY
                       AND (SELECT max(landed_date) FROM stockout_events)
"""
STOCKOUT_ROWS_PER_DAY_SQL = f"""
SELECT process_date, count(*) AS fact_rows FROM ({FACT_OUT_OF_STOCK_SQL}) f
GROUP BY process_date ORDER BY process_date
"""
STOCKOUT_LATENESS_SQL = f"""
SELECT landed_date, CAST(landed_date - event_date AS INTEGER) AS days_late, count(*) AS events
FROM ({EVENTS_PARSED_SQL}) e WHERE event_date IS NOT NULL GROUP BY 1, 2
"""
STOCKOUTS_APPEND_ALL_SQL = """
SELECT DISTINCT product_id, date AS process_date FROM stockout_events
"""
STOCKOUT_QUARANTINE_SQL = f"""
SELECT landed_date, product_id, date, event_date,
       CASE WHEN event_date IS NULL THEN 'bad_date'
            WHEN product_id IS NULL THEN 'null_product'
            WHEN event_date < landed_date THEN 'late'
            ELSE 'ok' END AS status
FROM ({EVENTS_PARSED_SQL}) e
"""
