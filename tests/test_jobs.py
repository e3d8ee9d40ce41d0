"""Whole jobs: reruns, daily loads against a rebuild, plans, streams and repair."""

import datetime as dt
import os

from pyspark.sql import functions as F

from granary.films import reports as films
from granary.functions.scalar import register_square_plus_one, square_plus_one
from granary.plans import layout, retail, stockouts
from granary.quality.checks import approx_column_profile, column_profile
from granary.quality.repair import create_file_table, repair_table
from granary.sources.files import read_source, write_delimited
from granary.sources.lake import Lake
from granary.specs import ORDER_LINES
from granary.streaming import orders as order_streams


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_daily_loads_are_idempotent_and_add_up_to_a_rebuild(spark, data_root, scratch):
    sources = retail.read_sources(spark, os.path.join(data_root, "sf0.001"))
    lake = Lake(spark, f"{scratch}/daily")
    days = [r[0] for r in sources["order_lines"].select("order_date").distinct()
            .where(F.col("order_date").isNotNull()).orderBy("order_date").limit(3).collect()]
    runs = [d + dt.timedelta(days=1) for d in days]
    for ds in [runs[1], runs[0], runs[2], runs[1]]:
        retail.load_retail_day(sources, lake, ds)
    daily = retail.read_fact_order(lake)
    full = Lake(spark, f"{scratch}/full")
    retail.rebuild_retail(sources, full)
    expected = retail.read_fact_order(full).where(F.col("order_date").isin(days))
    assert multiset(daily) == multiset(expected)
    assert retail.read_silver_orders(lake).count() == daily.count()


def test_stockout_backfill_reruns_leave_no_duplicates(spark, data_root, scratch):
    events = read_source(spark, os.path.join(data_root, "odd"), "stockout_events")
    lake = Lake(spark, scratch)
    days = stockouts.landed_days(events)
    stockouts.load_stockouts(events, lake, days[:10])
    stockouts.load_stockouts(events, lake, days[5:15])
    once = Lake(spark, f"{scratch}/once")
    stockouts.load_stockouts(events, once, days[:15])
    assert multiset(stockouts.read_fact(lake)) == multiset(stockouts.read_fact(once))


def test_day_filter_reaches_the_scan(spark, data_root):
    orders = read_source(spark, os.path.join(data_root, "sf0.001"), ORDER_LINES.name)
    plan = retail.clean_orders(orders, [dt.date(2025, 2, 1)])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(order_date" in plan or "PushedFilters: [EqualTo(order_date" in plan


def test_grouping_a_bucketed_table_needs_no_exchange(spark, data_root, scratch):
    orders = read_source(spark, os.path.join(data_root, "sf0.001"), ORDER_LINES.name)
    stored = layout.distribute(orders, "orders_bucketed_test", ["client_id"], 4, f"{scratch}/b")
    plan = layout.grouped_counts(stored, "client_id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert stored.count() == orders.count()


def test_larger_tables_get_more_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_BUCKET", 100)
    experiment, counts = layout.run_layout_experiment(spark.range(2000).selectExpr("id % 500 AS k"), scratch, ("k",))
    described = spark.sql(f"DESCRIBE FORMATTED {experiment.tables['k']}").where("col_name = 'Num Buckets'").first()
    assert described["data_type"] == "20"
    assert counts.count() == 500


def test_approximate_profile_is_within_five_percent(spark, data_root):
    orders = read_source(spark, os.path.join(data_root, "sf0.01"), ORDER_LINES.name)
    exact = {r.column_name: r.distinct_values for r in column_profile(orders).collect()}
    for r in approx_column_profile(orders).collect():
        assert abs(r.approx_distinct - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_square_plus_one_sql_equals_column_form(spark):
    df = spark.createDataFrame([(1, -3), (2, None), (3, 999)], "id int, q int")
    df.createOrReplaceTempView("sq_test")
    name = register_square_plus_one(spark)
    via_sql = spark.sql(f"SELECT id, {name}(q) AS v FROM sq_test")
    via_col = df.select("id", square_plus_one(F.col("q")).alias("v"))
    assert multiset(via_sql) == multiset(via_col) == [(1, 10), (2, None), (3, 998002)]


def test_alert_stream_restarts_without_duplicates(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    orders = read_source(spark, src, ORDER_LINES.name).select(*ORDER_LINES.source_columns)
    incoming = f"{scratch}/incoming"
    write_delimited(orders.where(F.col("order_date") < F.lit(dt.date(2025, 3, 1))).repartition(3),
                    f"{incoming}/part1")
    rules = read_source(spark, src, "alert_rules")
    clients = retail.clean(read_source(spark, src, "shoppers"), retail.SHOPPERS)

    def run():
        stream = order_streams.read_order_stream(spark, f"{incoming}/*")
        alerts = order_streams.order_alerts(
            order_streams.enrich_orders(order_streams.adjust_orders(stream, 1007), clients), rules)
        order_streams.run_to_sink(alerts, f"{scratch}/sink", f"{scratch}/checkpoint")
        return spark.read.parquet(f"{scratch}/sink")

    first = run().count()
    assert run().count() == first
    write_delimited(orders.where(F.col("order_date") >= F.lit(dt.date(2025, 3, 1))).repartition(2),
                    f"{incoming}/part2")
    batch = order_streams.order_alerts(
        order_streams.enrich_orders(order_streams.adjust_orders(orders, 1007), clients), rules)
    assert multiset(run()) == multiset(batch)


def test_repair_keeps_rows_where_the_predicate_is_null(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (1, dt.date(2025, 1, 1)),
                                (2, dt.date(2025, 2, 1)), (3, None)], "p bigint, d date")
    df.write.parquet(f"{scratch}/fact")
    create_file_table(spark, "repair_test", f"{scratch}/fact")
    repaired = repair_table(spark, "repair_test", F.col("d") > F.lit(dt.date(2025, 1, 15)),
                            f"{scratch}/staging")
    assert multiset(repaired.select("p", "d")) == [(1, dt.date(2025, 1, 1)), (3, None)]


def test_film_reports_on_hand_built_rows(spark):
    # Made-up films, actors and customers for the test.
    t = films.FilmTables(
        film=spark.createDataFrame([(1, "A 1", "d", 3, 10.0, "G"), (2, "B 2", "d", 5, 20.0, "PG"),
                                    (3, "C 3", "d", 4, 30.0, "R")],
                                   "film_id bigint, title string, description string, "
                                   "rental_duration int, replacement_cost double, rating string"),
        actor=spark.createDataFrame([(10, "Ann", "Lee"), (11, "Ann", "Lee"), (12, "Bo", None)],
                                    "actor_id bigint, first_name string, last_name string"),
        film_actor=spark.createDataFrame([(10, 1), (11, 1), (12, 1), (10, 2), (99, 2)],
                                         "actor_id bigint, film_id bigint"),
        category=spark.createDataFrame([(1, "Kids"), (2, "Drama")], "category_id bigint, name string"),
        film_category=spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 1)],
                                            "film_id bigint, category_id bigint"),
        inventory=spark.createDataFrame([(100, 1)], "inventory_id bigint, film_id bigint"),
        rental=spark.createDataFrame([(100, 7)], "inventory_id bigint, customer_id bigint"),
        customer=spark.createDataFrame([(7, 70, 1)], "customer_id bigint, address_id bigint, active int"),
        address=spark.createDataFrame([(70, 700)], "address_id bigint, city_id bigint"),
        city=spark.createDataFrame([(700, "a-town")], "city_id bigint, city string"),
    )
    catalogue = {(r.film_id, r.category_name): r.actors for r in films.film_catalogue(t).collect()}
    assert catalogue == {(1, "Kids"): ["Ann Lee", "Ann Lee"], (1, "Drama"): ["Ann Lee", "Ann Lee"],
                         (2, "Drama"): ["Ann Lee"], (3, "Kids"): []}
    forms = [films.films_not_in_inventory(t), films.films_not_in_inventory_outer(t),
             films.films_not_in_inventory_except(t)]
    assert all(multiset(f) == [(2, "B 2"), (3, "C 3")] for f in forms)
    assert multiset(films.costliest_category(t)) == [("Drama", 30.0), ("Kids", 40.0)][1:]
    top = multiset(films.top_actors_by_rental_duration(t, 10))
    assert top[0] == ("Ann", "Lee", 11)
    assert multiset(films.top_category_by_city_pattern(t)) == sorted(
        [("Drama", 3, 'for "-" - cities'), ("Drama", 3, 'for "a" - cities'),
         ("Kids", 3, 'for "-" - cities'), ("Kids", 3, 'for "a" - cities')], key=str)


def test_rule_join_is_an_equi_join(spark):
    from granary.operators.range_join import match_rules
    orders = spark.createDataFrame([(1, 5.0, dt.date(2025, 2, 10))], "id int, q double, d date")
    rules = spark.createDataFrame([(9.0, 2.0, dt.date(2025, 2, 15), dt.date(2025, 2, 1))],
                                  "quantity_less_than double, quantity_greater_than double, "
                                  "date_less_than date, date_greater_than date")
    plan = match_rules(orders, rules, "q", "d")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_landings_read_back_exactly(spark, data_root, scratch):
    from granary.specs import SNAPSHOT_SPECS
    sources = retail.read_sources(spark, os.path.join(data_root, "odd"))
    lake = Lake(spark, scratch)
    ds = dt.date(2025, 3, 1)
    retail.land_snapshots(lake, sources, ds)
    retail.land_snapshots(lake, sources, ds)
    for spec in SNAPSHOT_SPECS:
        landed = lake.read_landing(spec, ds)
        assert multiset(landed) == multiset(sources[spec.name].select(*spec.source_columns)), spec.name


def test_rate_load_is_idempotent_and_reports_gaps(spark, data_root, scratch):
    import pytest
    from granary.plans import rates
    responses = read_source(spark, os.path.join(data_root, "sf0.001"), "rate_responses")
    days = sorted(r[0] for r in responses.select("request_date").distinct().collect() if r[0])[:5]
    lake = Lake(spark, scratch)
    missing_first = rates.load_rates(responses, lake, days)
    first = multiset(rates.read_fact(lake))
    missing_again = rates.load_rates(responses, lake, days[1:3])
    assert multiset(rates.read_fact(lake)) == first
    gaps = {(r.rate_date, r.currency) for r in rates.rate_gaps_frame(responses)
            .where(F.col("rate_date").isin(days)).collect()}
    assert set(missing_first) == gaps
    assert set(missing_again) <= gaps
    if gaps:
        with pytest.raises(RuntimeError):
            rates.load_rates(responses, lake, days, fail_on_missing=True)


def test_window_count_keeps_late_rows(spark, scratch):
    from granary.streaming import stockouts as stockout_streams
    from granary.streaming.upserts import read_latest, run_upsert
    first = spark.createDataFrame([(dt.date(2025, 1, 6), 1, "2025-01-06"),
                                   (dt.date(2025, 1, 7), 1, "2025-01-07")],
                                  stockout_streams.EVENT_SCHEMA)
    late = spark.createDataFrame([(dt.date(2025, 1, 20), 1, "2025-01-06"),
                                  (dt.date(2025, 1, 20), 2, "bad")],
                                 stockout_streams.EVENT_SCHEMA)
    first.coalesce(1).write.json(f"{scratch}/in/a")

    def run():
        counts = stockout_streams.window_count(
            stockout_streams.read_event_stream(spark, f"{scratch}/in/*"))
        keys = ["product_id", "window_start"]
        run_upsert(counts, f"{scratch}/out", f"{scratch}/chk", keys, state_partitions=2)
        latest = read_latest(spark, f"{scratch}/out", keys, stockout_streams.WINDOW_COUNT_SCHEMA)
        return {(r.product_id, r.window_start.date()): r.events for r in latest.collect()}

    assert run() == {(1, dt.date(2025, 1, 6)): 1, (1, dt.date(2025, 1, 7)): 1}
    late.coalesce(1).write.json(f"{scratch}/in/b")
    assert run() == {(1, dt.date(2025, 1, 6)): 2, (1, dt.date(2025, 1, 7)): 1}


def test_product_filter_stream_equals_batch(spark, data_root, scratch):
    from granary.streaming import orders as order_streams
    from granary.streaming import stockouts as stockout_streams
    events = read_source(spark, os.path.join(data_root, "odd"), "stockout_events")
    events.repartition(3).write.json(f"{scratch}/in")
    for i, comparison in enumerate(["equal", "less", "greater"]):
        stream = stockout_streams.read_event_stream(spark, f"{scratch}/in")
        matched = stockout_streams.filter_products(stream, 25, comparison)
        order_streams.run_to_sink(matched, f"{scratch}/out{i}", f"{scratch}/chk{i}")
        batch = stockout_streams.filter_products(events, 25, comparison)
        assert multiset(spark.read.parquet(f"{scratch}/out{i}").select(*batch.columns)) == multiset(batch)


def test_backfill_days():
    from granary.functions.dates import days_before
    days = days_before(dt.date(2025, 3, 1), 29)
    assert len(days) == 29 and days[0] == dt.date(2025, 1, 31) and days[-1] == dt.date(2025, 2, 28)


def test_grown_table_is_dealt_into_even_files(spark, scratch):
    # Invented order rows, half of them without an order id.
    orders = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("order_id"),
        *[(F.col("id") % n).alias(c) for c, n in (("product_id", 501), ("client_id", 97), ("store_id", 7))],
        F.lit(2).alias("quantity"), F.lit("2025-01-06").cast("date").alias("order_date"))
    orders.coalesce(1).write.parquet(f"{scratch}/order_lines.parquet")
    grown = layout.amplify_rows(spark, scratch, rounds=2, rows_per_task=2000)
    files = [r["count"] for r in grown.groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == 16000 and len(files) >= 6 and max(files) <= 4000
