"""HTTP feeds fetched from executors and landed as raw responses.

A request table (one row per request) is spread over ``partitions`` tasks
and fetched with ``mapInPandas``; each task builds its own transport once
(for example to obtain an access token) and records the status and raw body
of every request.  Responses are landed before anything parses them, so a
retried task repeats requests but never loses or half-parses a payload, and
the partition count caps the load on the remote service.

The transport is a callable ``request -> (status, body)`` made by a
factory, so tests inject a fake one and production passes a real client.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.json_bodies import number_map
from granary.sources.lake import Lake

Transport = Callable[[dict], tuple[int, str]]
TransportFactory = Callable[[], Transport]

RESPONSE_COLUMNS = "status int, body string, fetched_at timestamp"
STOCKOUT_PAYLOAD_SCHEMA = "array<struct<product_id: bigint, date: string>>"


def date_requests(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    """One request row per date (listing a date twice asks once)."""
    return (spark.createDataFrame([(d,) for d in sorted(set(dates))], "request_date date"))


def rate_requests(spark: SparkSession, dates: list[dt.date], symbols: list[str],
                  base: str) -> DataFrame:
    """One request per date and currency symbol against ``base``."""
    return (date_requests(spark, dates)
            .withColumn("symbol", F.explode(F.array(*[F.lit(s) for s in sorted(set(symbols))])))
            .withColumn("base", F.lit(base)))


def fetch(requests: DataFrame, make_transport: TransportFactory, partitions: int) -> DataFrame:
    """Each request row with the ``status``, raw ``body`` and time of its
    response."""
    request_columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in requests.schema)
    out_schema = f"{request_columns}, {RESPONSE_COLUMNS}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            statuses, bodies, times = [], [], []
            for request in batch.to_dict("records"):
                status, body = transport(request)
                statuses.append(status)
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            yield batch.assign(status=statuses, body=bodies, fetched_at=times)

    return requests.repartition(partitions).mapInPandas(run, out_schema)


def log_requests(responses: DataFrame, lake: Lake, table: str) -> DataFrame:
    """Add responses, failed ones too, to the log of all requests at bronze
    ``table``, and return those of this run from there.  Reading them again thus
    sends no request a second time."""
    run_id = uuid.uuid4().hex
    lake.append(responses.withColumn("run_id", F.lit(run_id)), "bronze", table, partition_by="run_id")
    return lake.read("bronze", table).where(F.col("run_id") == run_id)


def failed_requests(responses: DataFrame, names: list[str]) -> None:
    """Raise an error that names every request without a status of 200."""
    failed = responses.where(~F.col("status").eqNullSafe(200)).select(*names, "status").distinct().orderBy(*names).collect()
    if failed:
        raise RuntimeError("feed requests failed: " + "; ".join(
            f"{', '.join(str(r[n]) for n in names)} (status {r.status})" for r in failed))


def stockout_events(responses: DataFrame) -> DataFrame:
    """Landed out-of-stock payloads (a JSON array per request date) as one
    event row per array element."""
    elements = F.explode(F.from_json(F.col("body"), STOCKOUT_PAYLOAD_SCHEMA))
    return (responses.select(F.col("request_date").alias("landed_date"), elements.alias("e"))
            .select("landed_date", "e.product_id", "e.date"))


def read_rate_archive(spark: SparkSession, root: str) -> DataFrame:
    """An archive of bare ``{code: rate}`` files laid out as
    ``<root>/<date or latest>/<code>_<base>.json`` read as one table:
    request_date (NULL under ``latest``), requested symbol, base, and one row
    per code and rate in the file.  Each file is read whole; the folder and
    file names come from the file path."""
    files = spark.read.text(f"{root.rstrip('/')}/*/*.json", wholetext=True)
    path = F.col("_metadata.file_path")
    parts = F.split(path, "/")
    folder = F.element_at(parts, -2)
    name = F.element_at(parts, -1)
    # A value that is no number costs only itself.
    whole = F.concat(F.lit('{"rates":'), F.col("value"), F.lit("}"))
    rates = F.map_filter(number_map(whole, "rates"), lambda _, rate: rate.isNotNull())
    return (files.select(
                F.when(folder.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                       F.try_to_date(folder, "yyyy-MM-dd")).alias("request_date"),
                F.regexp_extract(name, r"^([^_]+)_", 1).alias("symbol"),
                F.regexp_extract(name, r"_([^_/]+)\.json$", 1).alias("base"),
                F.explode(rates).alias("code", "rate")))
