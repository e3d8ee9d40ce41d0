"""Streaming results that are read while they grow, feeds that are fetched and
loaded, and text that looks like a NULL marker."""

import datetime as dt
import os

import pytest

from granary.plans import rates, stockouts
from granary.sources.files import read_delimited, write_delimited
from granary.sources.lake import Lake
from granary.streaming.orders import publish_sink, run_to_sink, stream_like
from granary.streaming.upserts import read_latest, write_changes

COUNTS = "k int, events bigint"


def test_broken_and_replayed_batches_lose_no_count(spark, scratch):
    path = f"{scratch}/counts"

    def write(batch, rows):
        write_changes(spark.createDataFrame(rows, COUNTS), batch, path, ["k"], COUNTS, whole_every=3)

    def latest():
        return {r.k: r.events for r in read_latest(spark, path, ["k"], COUNTS).collect()}

    assert latest() == {}
    write(0, [(1, 1), (None, 1)])
    write(1, [(1, 2), (2, 1)])
    # A write that broke off leaves files without Spark's mark of completion.
    broken = next(f for f in os.listdir(path) if f.startswith(f"{1:019d}"))
    os.remove(f"{path}/{broken}/_SUCCESS")
    assert latest() == {1: 1, None: 1}
    write(1, [(1, 2), (2, 1)])
    assert latest() == {1: 2, 2: 1, None: 1}
    write(2, [(None, 5)])
    write(2, [(None, 5)])
    assert any("-whole-" in f for f in os.listdir(path))
    assert latest() == {1: 2, 2: 1, None: 5}
    write(3, [(2, 7)])
    assert latest() == {1: 2, 2: 7, None: 5}


def test_published_sink_shows_later_rows(spark, scratch):
    sample = spark.createDataFrame([(1, "a")], "v int, t string")
    sample.write.json(f"{scratch}/in/a")
    stream = stream_like(spark, sample, f"{scratch}/in/*", "json")
    publish_sink(stream, "live_rows", f"{scratch}/sink")
    assert spark.table("live_rows").count() == 0
    run_to_sink(stream, f"{scratch}/sink", f"{scratch}/chk")
    assert spark.sql("SELECT v, t FROM live_rows").collect() == [(1, "a")]
    spark.createDataFrame([(2, "b")], "v int, t string").write.json(f"{scratch}/in/b")
    run_to_sink(stream, f"{scratch}/sink", f"{scratch}/chk")
    assert spark.table("live_rows").count() == 2


def test_text_like_the_null_marker_survives(spark, scratch):
    rows = [(1, "\\N"), (2, "\\\\N"), (3, None), (4, ""), (5, "\\N\n"), (6, "N"), (7, "a\\N")]
    write_delimited(spark.createDataFrame(rows, "id int, t string"), f"{scratch}/text")
    assert sorted(map(tuple, read_delimited(spark, f"{scratch}/text", "id int, t string").collect())) == rows


def _transport(folder, answer):
    """A made-up service that notes every request it gets as a file."""
    def make():
        def ask(request):
            name = "-".join(str(request[k]) for k in ("request_date", "symbol") if k in request)
            with open(f"{folder}/{name}", "a") as log:
                log.write("x")
            return answer(request)
        return ask
    return make


def _requests(folder):
    return {name: os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder)}


@pytest.mark.parametrize("status", [200, 502, None])
def test_stockout_feed_asks_once_per_day(spark, scratch, status):
    os.mkdir(f"{scratch}/log")
    lake, days = Lake(spark, f"{scratch}/lake"), [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]

    def answer(request):
        day = str(request["request_date"])[:10]
        return (status if day == "2025-01-02" else 200), f'[{{"product_id": 7, "date": "{day}"}}]'

    if status == 200:
        stockouts.fetch_and_load(lake, days, _transport(f"{scratch}/log", answer))
        assert sorted(map(tuple, stockouts.read_fact(lake).collect())) == [(7, d) for d in days]
    else:
        with pytest.raises(RuntimeError, match="2025-01-02"):
            stockouts.fetch_and_load(lake, days, _transport(f"{scratch}/log", answer))
        assert sorted(map(tuple, stockouts.read_fact(lake).collect())) == [(7, days[0])]
    assert _requests(f"{scratch}/log") == {"2025-01-01": 1, "2025-01-02": 1}


def test_a_failed_request_keeps_the_earlier_landing(spark, scratch):
    lake, days = Lake(spark, f"{scratch}/lake"), [dt.date(2025, 1, d) for d in (1, 2, 3)]

    # Made-up answers: all good, then one error, one broken body and one new list.
    def first(requests):
        return requests.selectExpr("request_date", "200 as status", """'[{"product_id": 1, "date": "' || request_date || '"}]' as body""")

    def second(requests):
        return requests.selectExpr("request_date", "if(day(request_date) = 1, 503, 200) as status",
                                   """if(day(request_date) = 2, 'oops', '[{"product_id": 2, "date": "2025-01-03"}, {}]') as body""")
    stockouts.request_and_load(lake, days, first)
    report = stockouts.request_and_load(lake, days, second, report_only=True)
    assert sorted(map(tuple, report.collect())) == [(days[0], 503, None, 1), (days[1], 200, None, 1), (days[2], 200, 2, 1)]
    assert sorted(map(tuple, stockouts.read_fact(lake).collect())) == [(1, days[0]), (1, days[1]), (2, days[2])]
    assert lake.read("bronze", "stockout_requests").count() == 6


def test_a_repeated_rate_request_replaces_only_by_success(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    schema = "response_id bigint, request_date date, symbol string, fetched_at timestamp, status int, body string"

    def answer(number, status, rate, day=dt.date(2025, 1, 1)):
        body = f'{{"success": true, "base": "EUR", "date": "2025-01-01", "rates": {{"USD": {rate}}}}}'
        return number, day, "USD", dt.datetime(2025, 1, 1, number), status, body
    load = [[answer(1, 200, 1.5), answer(2, 500, 9), answer(3, 200, 7, None)], [answer(4, 500, 9)], [answer(5, 200, 2.5)]]
    found = []
    for rows in load:
        report = rates.load_answers(spark.createDataFrame(rows, schema), lake)
        found.append(sorted((r.request_date is None, r.requests, r.failed_requests, r.response_id, r.rate and float(r.rate))
                            for r in report.collect()))
    assert found == [[(False, 2, 1, 1, 1.5), (True, 1, 0, 3, None)], [(False, 1, 1, 1, 1.5)], [(False, 1, 0, 5, 2.5)]]


def test_rate_feed_asks_once_per_day_and_currency(spark, scratch):
    os.mkdir(f"{scratch}/log")
    lake, day = Lake(spark, f"{scratch}/lake"), dt.date(2025, 1, 1)

    def answer(request):
        rate = '"USD": 1.25' if request["symbol"] == "USD" else ""
        return 200, f'{{"success": true, "base": "EUR", "date": "2025-01-01", "rates": {{{rate}}}}}'

    missing = rates.fetch_and_load(lake, [day], ["USD", "GBP"], "EUR", _transport(f"{scratch}/log", answer))
    assert missing == [(day, "GBP")]
    assert [(r.currency, float(r.rate)) for r in rates.read_fact(lake).collect()] == [("USD", 1.25)]
    assert _requests(f"{scratch}/log") == {"2025-01-01-USD": 1, "2025-01-01-GBP": 1}
