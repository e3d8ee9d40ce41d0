"""Round trips through the file formats and the feed fetcher."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from granary.sources.feeds import date_requests, failed_requests, fetch, rate_requests, stockout_events
from granary.sources.files import (read_avro, read_delimited, read_json, replace_partitions,
                                   write_avro, write_delimited, write_json_lines)
from granary.sources.jdbc import day_query

# Made-up client names with quotes, line breaks, blanks and accents.
TRICKY = [
    (1, 'says "hi", then leaves', 5),
    (2, "two\nlines", None),
    (3, "  padded  ", 7),
    (4, "", 8),
    (5, None, 9),
    (6, "Zoë Ångström", 10),
    (7, "tab\there", 11),
    (8, ",", 12),
]
DDL = "id bigint, fullname string, location_area_id bigint"


@pytest.mark.parametrize("sep", [",", "\t"])
def test_delimited_round_trip_keeps_every_value(spark, scratch, sep):
    df = spark.createDataFrame(TRICKY, DDL).repartition(3)
    write_delimited(df, f"{scratch}/out", sep=sep)
    back = read_delimited(spark, f"{scratch}/out", DDL, sep=sep)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_json_lines_append_and_nulls(spark, scratch):
    df = spark.createDataFrame([(1, None, 3), (2, 5, None)], "a bigint, b bigint, c bigint")
    write_json_lines(df, f"{scratch}/j")
    write_json_lines(df, f"{scratch}/j", mode="append")
    back = read_json(spark, f"{scratch}/j", "a bigint, b bigint, c bigint")
    assert sorted(back.collect(), key=str) == sorted(df.collect() * 2, key=str)


def test_avro_round_trip_with_nulls_and_dates(spark, scratch):
    df = spark.createDataFrame([(1, None, dt.date(2025, 1, 6)), (None, "x", None)],
                               "a bigint, b string, d date")
    write_avro(df, f"{scratch}/a", record_name="sample")
    assert sorted(read_avro(spark, f"{scratch}/a").collect(), key=str) == sorted(df.collect(), key=str)


def test_replace_partitions_empties_listed_days_without_rows(spark, scratch):
    path = f"{scratch}/t"
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    df = spark.createDataFrame([(1, d1), (2, d2), (3, d3)], "v int, d date")
    replace_partitions(df, path, "d", [d1, d2, d3])
    replace_partitions(df.where(F.col("d") == d1).withColumn("v", F.lit(10)), path, "d", [d1, d2])
    back = sorted(tuple(r) for r in spark.read.parquet(path).select("v", "d").collect())
    assert back == [(3, d3), (10, d1)]


def test_fetch_with_fake_transport(spark):
    # Made-up responses for the test: one payload per date, one failure.
    def make_transport():
        def transport(request):
            day = request["request_date"].isoformat()
            if day == "2025-01-03":
                return 502, "<html>bad gateway</html>"
            return 200, f'[{{"product_id": 1, "date": "{day}"}}, {{"product_id": 2, "date": "{day}"}}]'
        return transport

    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 2)]
    landed = fetch(date_requests(spark, days), make_transport, partitions=2)
    assert landed.count() == 2
    failed_requests(landed, ["request_date"])
    events = stockout_events(landed)
    assert events.count() == 4
    failing = fetch(date_requests(spark, [dt.date(2025, 1, 3)]), make_transport, partitions=1)
    with pytest.raises(RuntimeError):
        failed_requests(failing, ["request_date"])


def test_rate_requests_cover_every_date_and_symbol(spark):
    reqs = rate_requests(spark, [dt.date(2025, 1, 1), dt.date(2025, 1, 2)], ["AAA", "BBB", "AAA"], "VLT")
    assert reqs.count() == 4


def test_day_query_pushes_filter_and_projection():
    sql = day_query("orders", ["order_id", "quantity"], "order_date", dt.date(2025, 1, 6))
    assert sql == ("(SELECT order_id, quantity FROM orders WHERE order_date = DATE '2025-01-06') "
                   "day_rows")


def test_rate_archive_tree(spark, scratch):
    # Made-up archive files for the test: bare {code: rate} objects.
    import os
    for folder, name, body in [("2021-06-20", "USD_EUR.json", '{"USD": 1.19}'),
                               ("2021-06-20", "GBP_EUR.json", '{"GBP": 0.86, "XYZ": 2, "BAD": "n/a", "NIL": null}'),
                               ("latest", "USD_EUR.json", '{"USD": 1.2}')]:
        os.makedirs(f"{scratch}/arch/{folder}", exist_ok=True)
        with open(f"{scratch}/arch/{folder}/{name}", "w") as fh:
            fh.write(body)
    from granary.sources.feeds import read_rate_archive
    got = sorted((tuple(r) for r in read_rate_archive(spark, f"{scratch}/arch").collect()), key=str)
    assert got == sorted([
        (dt.date(2021, 6, 20), "USD", "EUR", "USD", 1.19),
        (dt.date(2021, 6, 20), "GBP", "EUR", "GBP", 0.86),
        (dt.date(2021, 6, 20), "GBP", "EUR", "XYZ", 2.0),
        (None, "USD", "EUR", "USD", 1.2)], key=str)


def test_convert_and_table_management(spark, scratch):
    from granary.plans.exports import convert_to_parquet, create_table, drop_table, truncate_table
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    write_delimited(df, f"{scratch}/csv")
    back = convert_to_parquet(spark, f"{scratch}/csv", f"{scratch}/pq")
    assert sorted(back.collect()) == sorted(df.collect())
    table = create_table(spark, "mgmt_test", "id INT, name STRING", f"{scratch}/t")
    df.write.insertInto("mgmt_test")
    df.write.insertInto("mgmt_test")
    assert table.columns == ["id", "name"]
    assert spark.table("mgmt_test").count() == 4
    truncate_table(spark, "mgmt_test")
    assert spark.table("mgmt_test").count() == 0
    assert spark.table("mgmt_test").columns == ["id", "name"]
    drop_table(spark, "mgmt_test")


def test_small_files_are_merged(spark, scratch):
    from glob import glob

    from granary.sources.files import merge_files
    df = spark.range(100).selectExpr("id", "id % 2 AS part")
    df.repartition(20).write.partitionBy("part").parquet(f"{scratch}/small")
    merged = merge_files(spark, f"{scratch}/small", f"{scratch}/merged", "part")
    assert sorted(merged.collect()) == sorted(df.collect())
    assert len(glob(f"{scratch}/merged/part=*/*.parquet")) == 2 < len(glob(f"{scratch}/small/part=*/*.parquet"))
    assert merge_files(spark, f"{scratch}/small", f"{scratch}/plain").count() == 100


def test_parquet_landing_keeps_types_and_other_days(spark, scratch):
    from granary.sources.lake import Lake
    lake = Lake(spark, scratch)
    df = spark.createDataFrame([(1, "\\N", dt.date(2025, 1, 1)), (2, None, None)], "id int, t string, d date")
    first = lake.land_parquet(df, "things", dt.date(2025, 1, 1))
    second = lake.land_parquet(df, "things", dt.date(2025, 1, 2))
    lake.land_parquet(df.limit(1), "things", dt.date(2025, 1, 2))
    assert spark.read.parquet(first).schema == df.schema
    assert sorted(spark.read.parquet(first).collect()) == sorted(df.collect())
    assert spark.read.parquet(second).count() == 1


def test_json_is_read_without_a_schema_from_whole_files_and_several_paths(spark, scratch):
    import os
    for name, body in [("a", '{"v": 1}\n{"v": 2, "t": "x"}\n'), ("b", '{"v": 3}\n'), ("whole", '[\n{"v": 4},\n{"t": "y"}\n]')]:
        os.mkdir(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/part.json", "w") as file:
            file.write(body)
    lines = read_json(spark, [f"{scratch}/a", f"{scratch}/b"])
    assert sorted(map(tuple, lines.select("v", "t").collect())) == [(1, None), (2, "x"), (3, None)]
    whole = read_json(spark, f"{scratch}/whole", multiline=True)
    assert {tuple(r) for r in whole.select("v", "t").collect()} == {(4, None), (None, "y")}


def test_rows_of_one_key_are_written_by_several_tasks(spark, scratch):
    from glob import glob

    from granary.plans.layout import distribute
    df = spark.range(1000).selectExpr("CAST(NULL AS INT) AS k", "id")
    table = distribute(df, "one_key_table", ["k"], 4, f"{scratch}/t", files_per_bucket=4)
    assert sorted(r.id for r in table.collect()) == list(range(1000))
    assert 1 < len(glob(f"{scratch}/t/*.parquet")) <= 4
    spark.sql("DROP TABLE one_key_table")


def test_a_large_bucket_gets_several_files_by_its_size(spark, scratch):
    from glob import glob

    from granary.plans.layout import distribute
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "100k")
    try:
        table = distribute(spark.range(200_000).selectExpr("7 AS k", "id"), "large_bucket_table", ["k"], 4, f"{scratch}/t")
    finally:
        spark.conf.set(key, before)
    assert table.count() == 200_000 and len(glob(f"{scratch}/t/*.parquet")) > 1
    spark.sql("DROP TABLE large_bucket_table")


def test_landings_of_many_days_are_compressed(spark, scratch):
    import datetime as dt
    from glob import glob

    from pyspark.sql import functions as F

    from granary.sources.lake import Lake
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    Lake(spark, scratch).land_days(spark.createDataFrame([(1, d) for d in days], "id int, day date"), "t", F.col("day"), days)
    assert len(glob(f"{scratch}/bronze/t/*/*.csv.gz")) == 2 and not glob(f"{scratch}/bronze/t/*/*.csv")
