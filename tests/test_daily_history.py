"""Loads over many dates, live totals and baskets, on made-up rows."""

import datetime as dt
import itertools
import os

from granary.plans import baskets, catch_up, histories, rates, retail, stockouts
from granary.sources.files import read_source, write_delimited
from granary.sources.lake import Lake
from granary.streaming import orders as order_streams
from granary.streaming import sales
from granary.streaming.upserts import run_upsert


def test_large_orders_are_paired_whole(spark):
    orders = [(1, p) for p in range(40)] + [(2, 3), (2, 5), (2, 5), (2, None), (3, 5)]
    found = baskets.bought_together(spark.createDataFrame(orders, "order_id bigint, product_id bigint"), block_products=7)
    rows = {(r.product_a, r.product_b): r for r in found.collect()}
    assert set(rows) == set(itertools.combinations(range(40), 2))
    assert rows[3, 5][2:5] == (2, 2, 3) and rows[3, 5].lift == 2 * 3 / (2 * 3)


def test_baskets_are_paired_in_tasks_of_few_rows(spark, monkeypatch):
    monkeypatch.setattr(baskets, "ROWS_PER_TASK", 2)
    orders = [(o, p) for o in range(20) for p in (1, 2)] + [(1, None)]
    found = baskets.bought_together(spark.createDataFrame(orders, "order_id bigint, product_id bigint"))
    assert "high#" in (plan := found._jdf.queryExecution().toString()) and ", 20), REPARTITION_BY_NUM" in plan
    assert [r[:5] for r in found.collect()] == [(1, 2, 20, 20, 20)]


def test_catching_up_equals_daily_loads_in_any_order(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    sources = retail.read_sources(spark, folder) | {n: read_source(spark, folder, n) for n in ("stockout_events", "rate_responses")}
    days = [dt.date(2025, 3, d) for d in (4, 5, 6)]
    daily, whole = Lake(spark, f"{scratch}/daily"), Lake(spark, f"{scratch}/whole")
    for ds in (days[1], days[2], days[0]):
        retail.load_retail_day(sources, daily, ds)
        stockouts.load_stockouts(sources["stockout_events"], daily, [ds])
        rates.load_rates(sources["rate_responses"], daily, [ds])
    catch_up.catch_up(sources, whole, days[0], days[1])
    catch_up.catch_up(sources, whole, days[0], days[2])
    tables = [("silver", t) for t in (*retail.SILVER_TABLES.values(), "stockouts", "rates")] + [("gold", t) for t in (
        "fact_order", "fact_out_of_stock", "fact_currency_rate", "dim_client", "dim_product", "dim_store", "dim_date")]
    for layer, table in tables:
        one, other = daily.read(layer, table), whole.read(layer, table)
        assert one.exceptAll(other.select(one.columns)).isEmpty() and one.count() == other.count(), table


def test_live_totals_survive_a_restart_and_repeats(spark, scratch):
    day, schema = dt.date(2025, 1, 1), "order_id bigint, product_id bigint, client_id bigint, store_id bigint, quantity int, order_date date"
    loads = [[(1, 1, 1, 7, 2, day), (2, None, 1, None, 5, day), (3, 1, 1, 7, None, day)],
             [(1, 1, 1, 7, 2, day), (1, 1, 1, 7, 3, day), (2, None, 1, None, 5, day)]]
    seen = []
    for number, rows in enumerate(loads):
        write_delimited(spark.createDataFrame(rows, schema), f"{scratch}/in/{number}")
        stream = order_streams.read_order_stream(spark, f"{scratch}/in/*")
        run_upsert(order_streams.store_sales(stream), f"{scratch}/out", f"{scratch}/checkpoint", ["store_id", "order_date"],
                   state_partitions=2, name="live_totals")
        seen.append(sorted(((r.store_id, r.sold_lines, r.units) for r in spark.table("live_totals").collect()), key=str))
    assert seen == [[(7, 1, 2), (None, 1, 5)], [(7, 2, 5), (None, 1, 5)]]


def test_live_totals_count_rows_against_files(spark, scratch):
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    schema = "order_id bigint, product_id bigint, client_id bigint, store_id bigint, quantity int, order_date date"
    loads = [[(1, 1, 1, 7, 2, first), (1, 1, 1, 7, 2, first), (2, None, 1, None, 5, first), (3, 1, 1, 7, None, first)],
             [(1, 1, 1, 7, 2, first), (1, 1, 1, 7, 3, first), (2, None, 1, None, 5, first), (4, 1, 1, 7, 0, second)],
             [(5, 1, 1, 7, 1, None), (4, 1, 1, 7, 0, second)]]
    expected = [[(7, 1, 1, 2), (None, 1, 1, 5)], [(7, 1, 2, 5), (7, 2, 1, 0), (None, 1, 1, 5)]]

    def shown():
        return sorted(((r.store_id, r.order_date.day, r.sold_lines, r.units) for r in spark.table("counted_sales").collect()), key=str)
    for number, rows in enumerate(loads):
        write_delimited(spark.createDataFrame(rows, schema), f"{scratch}/in/{number}")
        stream = order_streams.read_order_stream(spark, f"{scratch}/in/*", 10)
        sales.run_store_sales(stream, f"{scratch}/out", f"{scratch}/checkpoint", "counted_sales")
        assert shown() == expected[min(number, 1)]
    # The stream's state holds no rows, and a replayed batch adds nothing.
    assert not os.path.exists(f"{scratch}/checkpoint/state")
    sales.count_batch(spark.createDataFrame(loads[1], schema), 1, f"{scratch}/out")
    sales.run_store_sales(stream, f"{scratch}/out", f"{scratch}/checkpoint", "counted_sales")
    assert shown() == expected[1]


def test_forecasts_never_look_ahead(spark):
    first = dt.date(2025, 3, 3)
    past = [(s, first - dt.timedelta(days=i), 10 * s) for s in (1, 2) for i in range(1, 60) if i % 7 or s == 1]
    schema = "store_id bigint, order_date date, quantity int"
    found = {}
    for future in (5, 5000):
        rows = past + [(1, first, future), (3, first, future)]
        forecast = histories.forecast_units(spark.createDataFrame(rows, schema), first).collect()
        found[future] = {(r.store_id, r.order_date): r.forecast for r in forecast}
    assert found[5] == found[5000] and len(found[5]) == 28
    assert found[5][1, first] == 10 and found[5][2, first] == 0 and found[5][2, first + dt.timedelta(days=1)] == 20
