"""Exchange-rate feed: landed responses, parsed bodies, silver rates and
fact_currency_rate, plus the currency-symbol lookup.

One HTTP request asks for one currency (``symbol``) against a base on one
``request_date`` (NULL for "latest").  A response is kept for a day only when
its status is 200 and its body is a complete JSON object with ``success``
true, a ``date`` equal to the request date (stale answers are dropped) and a
number under ``rates`` for the requested symbol; other codes in ``rates`` are
ignored.  Repeated fetches with equal bodies give one rate row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import as_date
from granary.functions.json_bodies import is_json_object, rate_fields, symbol_map
from granary.session import new_lake
from granary.sources.feeds import TransportFactory, failed_requests, fetch, log_requests, rate_requests
from granary.sources.files import read_source, replace_partitions
from granary.sources.lake import Lake

RATE_COLUMNS = ["currency_base", "currency", "rate_date", "rate_month", "rate"]
SILVER_RATE_SCHEMA = ("currency_base string, currency string, rate_month int, rate double, "
                      "rate_date date")
FACT_RATE_SCHEMA = ("currency_base string, currency string, rate_month int, rate decimal(16,6), "
                    "rate_date date")


def parse_bodies(responses: DataFrame, *more: str) -> tuple[DataFrame, DataFrame]:
    """Split responses into parsed rows, with ``more`` of their columns, and
    rows whose body is not one complete JSON object (HTML, truncated text), kept
    raw for quarantine."""
    ok = is_json_object(F.col("body"))
    parsed = (responses.where(ok)
              .select("response_id", "request_date", "symbol", "status", *more,
                      *rate_fields(F.col("body"))))
    rejected = responses.where(~ok).select("response_id", "body")
    return parsed, rejected


def accepted_rates(parsed: DataFrame, *more: str) -> DataFrame:
    """Rates of requested symbols from successful, current answers, one row per
    answer, with ``more`` of the answers' columns."""
    rate = F.try_element_at("rates", F.col("symbol"))
    return (parsed
            .where((F.col("status") == 200) & F.coalesce(F.col("success"), F.lit(False))
                   & (F.col("body_date") == F.col("request_date")))
            .select(F.col("base").alias("currency_base"), F.col("symbol").alias("currency"),
                    F.col("request_date").alias("rate_date"),
                    F.month("request_date").alias("rate_month"), rate.alias("rate"), *more)
            .where(F.col("rate").isNotNull()))


def valid_rates(parsed: DataFrame) -> DataFrame:
    """``accepted_rates`` with equal rows kept once."""
    return accepted_rates(parsed).dropDuplicates()


def clean_rates(responses: DataFrame, days: list[dt.date]) -> DataFrame:
    """Silver rates (rate as double) for the listed request dates."""
    parsed, _ = parse_bodies(responses.where(F.col("request_date").isin(days)))
    return valid_rates(parsed)


def to_fact(silver: DataFrame) -> DataFrame:
    """Mart form: rate as decimal(16,6); values out of range become NULL, and
    rates that are equal once rounded are one row."""
    return silver.withColumn("rate", F.col("rate").try_cast("decimal(16,6)")).dropDuplicates()


def rate_gaps_frame(responses: DataFrame) -> DataFrame:
    """Requested (date, currency) pairs over every dated request that gave no
    valid rate: all answers failed, were stale, or lacked the code."""
    dated = responses.where(F.col("request_date").isNotNull())
    requested = dated.select(F.col("request_date").alias("rate_date"),
                             F.col("symbol").alias("currency")).distinct()
    parsed, _ = parse_bodies(dated)
    got = valid_rates(parsed).select("rate_date", "currency")
    return requested.join(got, ["rate_date", "currency"], "left_anti")


def missing_currencies(responses: DataFrame, silver: DataFrame, days: list[dt.date]) -> list[tuple]:
    """Requested (date, symbol) pairs that produced no rate; bounded by the
    number of requested currencies per day."""
    requested = (responses.where(F.col("request_date").isin(days))
                 .select(F.col("request_date").alias("rate_date"), F.col("symbol").alias("currency"))
                 .distinct())
    got = silver.select("rate_date", "currency")
    return [tuple(r) for r in requested.join(got, ["rate_date", "currency"], "left_anti").collect()]


def load_rates(responses: DataFrame, lake: Lake, days: list[dt.date],
               fail_on_missing: bool = False) -> list[tuple]:
    """Land the day's responses raw (with their status), write silver rates
    and replace the days in ``fact_currency_rate``.  Returns the requested
    currencies that gave no rate, or raises when ``fail_on_missing``."""
    days = sorted({as_date(d) for d in days})
    landed = responses.where(F.col("request_date").isin(days))
    lake.replace_days(landed, "bronze", "rate_responses", "request_date", days)
    raw = lake.spark.read.parquet(lake.path("bronze", "rate_responses"))
    silver = clean_rates(raw, days)
    lake.replace_days(silver, "silver", "rates", "rate_date", days)
    written = read_silver(lake).where(F.col("rate_date").isin(days))
    lake.replace_days(to_fact(written), "gold", "fact_currency_rate", "rate_date", days)
    missing = missing_currencies(raw, written, days)
    lake.replace(lake.spark.createDataFrame(missing, "rate_date date, currency string"),
                 "audit", "missing_rates")
    if missing and fail_on_missing:
        raise RuntimeError(f"requested currencies without a rate: {missing}")
    return missing


def land_answers(answers: DataFrame, lake: Lake) -> DataFrame:
    """Log every answer, and land for each request date and currency the newest
    successful one (status 200, latest ``fetched_at``, then ``response_id``).  A
    repeated request replaces an earlier landing, a failed one never does.
    Requests for the latest rate have no date, which is a value of its own.
    Returns the landed answers of the dates asked for."""
    mine = log_requests(answers, lake, "rate_requests")
    asked = mine.select("request_date").distinct()
    log = lake.read("bronze", "rate_requests").where("status = 200")
    again = log.join(asked.toDF("asked_date"), F.col("request_date").eqNullSafe(F.col("asked_date")), "left_semi")
    newest = F.max_by(F.struct("response_id", "status", "fetched_at", "body"), F.struct("fetched_at", "response_id"))
    landed = again.groupBy("request_date", "symbol").agg(newest.alias("newest")).select("request_date", "symbol", "newest.*")
    replace_partitions(landed, lake.path("bronze", "rate_answers"), "request_date")
    return lake.read("bronze", "rate_answers").join(asked.toDF("asked_date"),
                                                    F.col("request_date").eqNullSafe(F.col("asked_date")), "left_semi")


def load_answers(answers: DataFrame, lake: Lake) -> DataFrame:
    """Land answers as they came, load silver and ``fact_currency_rate`` from
    what was landed, and report per request date and currency: how many answers
    came and failed, the landed one, and its rate."""
    landed = land_answers(answers, lake)
    days = [r[0] for r in landed.select("request_date").distinct().collect() if r[0] is not None]
    load_rates(landed, lake, days)
    rate = read_fact(lake).where(F.col("rate_date").isin(days)).select(
        F.col("rate_date").alias("request_date"), F.col("currency").alias("symbol"), "rate")
    asked = (answers.groupBy("request_date", "symbol")
                    .agg(F.count("*").alias("requests"),
                         F.count_if(~F.col("status").eqNullSafe(200)).alias("failed_requests")))
    same = F.col("request_date").eqNullSafe(F.col("landed_date")) & F.col("symbol").eqNullSafe(F.col("landed_symbol"))
    kept = landed.select(F.col("request_date").alias("landed_date"), F.col("symbol").alias("landed_symbol"), "response_id", "body")
    return (asked.join(kept, same, "left").join(rate, ["request_date", "symbol"], "left")
                 .select("request_date", "symbol", "requests", "failed_requests", "response_id", "body", "rate"))


def fetch_and_load(lake: Lake, days: list[dt.date], symbols: list[str], base: str,
                   make_transport: TransportFactory, partitions: int = 8) -> list[tuple]:
    """Ask the feed once for each listed day and currency, land the whole
    answers, and load the successful ones.  Currencies without a rate are
    returned; failed requests are named in an error once the others are loaded,
    and keep what an earlier run loaded for them."""
    days = sorted({as_date(d) for d in days})
    fetched = fetch(rate_requests(lake.spark, days, symbols, base), make_transport, partitions)
    answers = log_requests(fetched.withColumn("response_id", F.xxhash64("request_date", "symbol", "base")), lake, "fetched_rates")
    missing = load_rates(land_answers(answers.drop("run_id"), lake), lake, days)
    failed_requests(answers, ["request_date", "symbol"])
    return missing


def read_silver(lake: Lake) -> DataFrame:
    return (lake.spark.read.schema(SILVER_RATE_SCHEMA).parquet(lake.path("silver", "rates"))
            .select(*RATE_COLUMNS))


def read_fact(lake: Lake) -> DataFrame:
    return (lake.spark.read.schema(FACT_RATE_SCHEMA)
            .parquet(lake.path("gold", "fact_currency_rate")).select(*RATE_COLUMNS))


def rate_archive(responses: DataFrame) -> DataFrame:
    """Every rate of every successful body: one row per response and code."""
    parsed, _ = parse_bodies(responses)
    ok = parsed.where(F.coalesce(F.col("success"), F.lit(False)) & F.col("rates").isNotNull())
    return ok.select("response_id", "request_date", "symbol", "base", "body_date",
                     F.explode("rates").alias("code", "rate"))


def symbol_lookup(payloads: DataFrame) -> DataFrame:
    """Code-to-name rows of the latest successful symbols payload.

    ``max_by`` picks the latest payload with a partial aggregate, so no
    payload list is gathered anywhere."""
    valid = (payloads.select("fetched_at", symbol_map(F.col("body")).alias("symbols"))
             .where(F.col("symbols").isNotNull()))
    latest = valid.agg(F.max_by("symbols", "fetched_at").alias("symbols"))
    return latest.select(F.explode("symbols").alias("code", "name"))


# ---------------------------------------------------------------------------
# Entry points over a folder of source tables
# ---------------------------------------------------------------------------

def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "rate_responses")


def latest_request_day(responses: DataFrame) -> dt.date:
    value = responses.agg(F.max("request_date")).first()[0]
    if value is None:
        raise ValueError("no dated rate requests")
    return value


def rate_body_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every landed body; unparseable bodies go to a quarantine table."""
    lake = Lake(spark, new_lake(spark, "rates"))
    parsed, rejected = parse_bodies(_responses(spark, source_dir))
    lake.replace(rejected, "quarantine", "rate_bodies")
    return parsed


def rate_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every answer of the rate feed and load the rates that it holds."""
    return load_answers(_responses(spark, source_dir), Lake(spark, new_lake(spark, "rates")))


def silver_rates_day(spark: SparkSession, source_dir: str, ds: dt.date | None = None) -> DataFrame:
    """Flatten one request day (default: the newest) into silver rates."""
    responses = _responses(spark, source_dir)
    ds = as_date(ds) if ds else latest_request_day(responses)
    lake = Lake(spark, new_lake(spark, "rates"))
    lake.replace_days(clean_rates(responses, [ds]), "silver", "rates", "rate_date", [ds])
    return read_silver(lake).where(F.col("rate_date") == F.lit(ds))


def rate_daily_load(spark: SparkSession, source_dir: str, ds: dt.date | None = None) -> DataFrame:
    """Daily load for one request day (default: the newest); returns the
    day's ``fact_currency_rate`` rows."""
    responses = _responses(spark, source_dir)
    ds = as_date(ds) if ds else latest_request_day(responses)
    lake = Lake(spark, new_lake(spark, "rates"))
    load_rates(responses, lake, [ds])
    return read_fact(lake).where(F.col("rate_date") == F.lit(ds))


def rate_archive_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return rate_archive(_responses(spark, source_dir))


def rate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested currencies per day that produced no rate."""
    return rate_gaps_frame(_responses(spark, source_dir))


def currency_symbol_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the symbols lookup table and read it back."""
    lake = Lake(spark, new_lake(spark, "rates"))
    lake.replace(symbol_lookup(read_source(spark, source_dir, "symbol_payloads")),
                 "gold", "currency_symbols")
    return lake.read("gold", "currency_symbols")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------

RATE_PARSED_SQL = """
SELECT response_id, request_date, symbol, status, j,
       CAST(json_extract(j, '$.success') AS BOOLEAN) AS success,
       json_extract_string(j, '$.base') AS base,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(json_extract_string(j, '$.date'), '%Y-%m-%d') AS DATE) END AS body_date
FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
      FROM rate_responses) r
WHERE j IS NOT NULL
"""
RATE_ROWS_SQL = f"""
SELECT DISTINCT base AS currency_base, symbol AS currency, request_date AS rate_date,
       CAST(month(request_date) AS INTEGER) AS rate_month,
       CAST(json_extract(j, '$.rates.' || symbol) AS DOUBLE) AS rate
FROM ({RATE_PARSED_SQL}) p
WHERE status = 200 AND success AND body_date = request_date
  AND json_type(j, '$.rates.' || symbol) IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER')
"""
SILVER_RATES_DAY_SQL = f"""
SELECT * FROM ({RATE_ROWS_SQL}) r
WHERE rate_date = (SELECT max(request_date) FROM rate_responses)
"""
RATE_DAILY_LOAD_SQL = f"""
SELECT currency_base, currency, rate_date, rate_month, CAST(rate AS DECIMAL(16,6)) AS rate
FROM ({SILVER_RATES_DAY_SQL}) s
"""
RATE_ARCHIVE_TABLE_SQL = f"""
SELECT response_id, request_date, symbol, base, body_date, k AS code,
       CAST(json_extract(j, '$.rates."' || k || '"') AS DOUBLE) AS rate
FROM ({RATE_PARSED_SQL}) p, unnest(json_keys(j, '$.rates')) u(k)
WHERE success AND json_type(j, '$.rates') = 'OBJECT'
"""
RATE_BODY_PARSE_SQL = f"""
SELECT response_id, request_date, symbol, status, success,
       CAST(json_extract(j, '$.timestamp') AS BIGINT) AS body_timestamp, base, body_date,
       json_transform(j, '{{"rates": "MAP(VARCHAR, DOUBLE)"}}').rates AS rates
FROM ({RATE_PARSED_SQL}) p
"""
RATE_GAPS_SQL = f"""
SELECT DISTINCT request_date AS rate_date, symbol AS currency FROM rate_responses
WHERE request_date IS NOT NULL
EXCEPT
SELECT rate_date, currency FROM ({RATE_ROWS_SQL}) r
"""
RATE_FEED_LOAD_SQL = f"""
WITH asked AS (SELECT request_date, symbol, count(*) AS requests,
                      count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS failed_requests
               FROM rate_responses GROUP BY 1, 2),
landed AS (SELECT * FROM rate_responses WHERE status = 200
           QUALIFY row_number() OVER (PARTITION BY request_date, symbol ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT a.request_date, a.symbol, a.requests, a.failed_requests, l.response_id, l.body,
       (SELECT CAST(json_extract(p.j, '$.rates.' || p.symbol) AS DECIMAL(16,6)) FROM ({RATE_PARSED_SQL}) p
        WHERE p.response_id = l.response_id AND p.success AND p.body_date = p.request_date
          AND json_type(p.j, '$.rates.' || p.symbol) IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER')) AS rate
FROM asked a LEFT JOIN landed l ON l.request_date IS NOT DISTINCT FROM a.request_date AND l.symbol = a.symbol
"""
CURRENCY_SYMBOL_LOOKUP_SQL = """
WITH valid AS (
  SELECT fetched_at, j FROM (
    SELECT fetched_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM symbol_payloads) s
  WHERE j IS NOT NULL AND CAST(json_extract(j, '$.success') AS BOOLEAN)
    AND json_type(j, '$.symbols') = 'OBJECT'),
latest AS (SELECT j FROM valid ORDER BY fetched_at DESC LIMIT 1)
SELECT k AS code, json_extract_string(j, '$.symbols."' || k || '"') AS name
FROM latest, unnest(json_keys(j, '$.symbols')) u(k)
"""
