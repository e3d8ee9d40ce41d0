"""Out-of-stock event streams: running counts, daily windows and filters.

Counts keep every late row in its own date or window, so no watermark can
drop state.  They run in update mode: each micro-batch emits only the counts
it changed, which ``granary.streaming.upserts`` keeps and reads back.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import parse_feed_date, utc_midnight

RUNNING_COUNT_SCHEMA = "date date, events bigint"
WINDOW_COUNT_SCHEMA = "product_id bigint, window_start timestamp, window_end timestamp, events bigint"
EVENT_SCHEMA = "landed_date date, product_id bigint, date string"
COMPARISONS: dict[str, Callable[[Column, Column], Column]] = {
    "equal": operator.eq, "less": operator.lt, "greater": operator.gt,
}


def read_event_stream(spark: SparkSession, directory: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed feed events (JSON Lines files) as a stream."""
    return (spark.readStream.schema(EVENT_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).json(directory))


def running_count(events: DataFrame) -> DataFrame:
    """Events per parsed event date; invalid dates form the NULL group."""
    return (events.select(parse_feed_date(F.col("date")).alias("date"))
            .groupBy("date").agg(F.count(F.lit(1)).alias("events")))


def window_count(events: DataFrame) -> DataFrame:
    """Events per product and one-day UTC window of the event date; rows
    without a valid date are left out."""
    day = parse_feed_date(F.col("date"))
    timed = (events.select("product_id", utc_midnight(day).alias("ts"))
             .where(F.col("ts").isNotNull()))
    return (timed.groupBy("product_id", F.window("ts", "1 day"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("product_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "events"))


def filter_products(events: DataFrame, product_id: int, comparison: str) -> DataFrame:
    """Rows whose product id compares true with ``product_id``; NULL ids
    never match."""
    test = COMPARISONS[comparison](F.col("product_id"), F.lit(product_id))
    return events.where(test).select("landed_date", "product_id", "date")
