"""Feed values, keys and files at their limits, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from granary.functions.dates import parse_feed_date
from granary.operators.amplify import amplify
from granary.plans import rates, retail
from granary.session import new_lake
from granary.sources.lake import Lake

DAY = dt.date(2025, 1, 6)


def responses(spark, *members):
    rows = [(i, DAY, "USD", 200, f'{{"success": true, "base": "VLT", "date": "2025-01-06", {m}')
            for i, m in enumerate(members)]
    return spark.createDataFrame(rows, "response_id bigint, request_date date, symbol string, status int, body string")


def test_a_bad_rate_does_not_hide_a_good_one(spark):
    parsed, rejected = rates.parse_bodies(responses(
        spark, '"rates": {"AAA": "x", "USD": 1.5}}', '"rates": {"USD": "NaN"}}', '"rates": {"USD": 2}}',
        '"rates": {"USD": 3}} <html>', '"x": 1}'))
    assert {r.response_id: r.rates for r in parsed.collect()} == {
        0: {"AAA": None, "USD": 1.5}, 1: {"USD": None}, 2: {"USD": 2.0}, 4: None}
    assert [r.response_id for r in rejected.collect()] == [3]
    assert sorted(r.rate for r in rates.valid_rates(parsed).collect()) == [1.5, 2.0]


def test_rates_equal_after_rounding_are_one_fact(spark):
    silver = rates.clean_rates(responses(spark, '"rates": {"USD": 1.2345671}}', '"rates": {"USD": 1.2345672}}'), [DAY])
    assert [r.rate for r in rates.to_fact(silver).collect()] == [Decimal("1.234567")]


def test_feed_dates_need_a_possible_time_and_end(spark):
    texts = ["2025-01-06", "2025-01-06T23:59:59Z", "2025-01-06T99:99", "2025-01-06T24:00", "2025-01-06\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_feed_date(F.col("t"))).collect()
    assert [r[0] for r in found] == [DAY, DAY, None, None, None]


def test_twelve_rounds_and_an_overflow(spark):
    grown = amplify(spark.createDataFrame([(3,), (None,)], "k bigint"), "k", 12).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in grown}[3 * 64] == 924 and {r.k: r["count"] for r in grown}[None] == 4096
    with pytest.raises(Exception, match="64 bits"):
        amplify(spark.createDataFrame([(1 << 61,)], "k bigint"), "k", 2).collect()


def test_a_small_day_is_one_file(spark):
    lines = spark.range(865).select(F.col("id").alias("order_id"), *[F.lit(1).cast("bigint").alias(c) for c in (
        "product_id", "client_id", "store_id")], F.lit(2).alias("quantity"), F.lit(DAY).alias("order_date"))
    lake = Lake(spark, new_lake(spark, "test"))
    lake.replace_days(retail.clean_orders(lines.repartition(5), [DAY]), "silver", "orders", "order_date", [DAY])
    assert len(lake.read("silver", "orders").inputFiles()) == 1
