"""Merging small files: same rows, fewer files, and a table that stays whole."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from granary.quality.repair import create_file_table
from granary.sources.files import read_source
from granary.sources.merging import _folder, file_counts, merge_record, merge_table, table_location


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def orders(spark, data_root, scratch):
    """Orders of the odd tables, each date in up to four files."""
    source = read_source(spark, os.path.join(data_root, "odd"), "order_lines")
    source.repartition(4).write.partitionBy("order_date").parquet(f"{scratch}/orders")
    table = "orders_" + scratch.rsplit("-", 1)[1].lower()
    create_file_table(spark, table, f"{scratch}/orders")
    yield table, source
    spark.sql(f"DROP TABLE {table}")


def test_each_date_gets_one_file_and_a_second_merge_changes_nothing(spark, orders, scratch):
    table, source = orders
    before = {r.folder: r.files for r in file_counts(spark, f"{scratch}/orders").collect()}
    assert max(before.values()) > 1 and "order_date=__HIVE_DEFAULT_PARTITION__" in before
    assert merge_table(spark, table, "order_date", f"{scratch}/merged")
    place = table_location(spark, table)
    assert rows(spark.table(table).select(source.columns)) == rows(source)
    assert {r.folder: r.files for r in file_counts(spark, place).collect()} == dict.fromkeys(before, 1)
    assert {r.folder: r.files_before for r in merge_record(spark, table).collect()} == before
    assert not merge_table(spark, table, "order_date", f"{scratch}/merged")
    assert table_location(spark, table) == place


def test_a_large_date_gets_several_files_of_like_size(spark, scratch):
    # One row repeated many times must spread over the files as others do.
    many = spark.range(60_000).selectExpr("if(id % 3 = 0, 7, id) AS order_id", "if(id < 59000, 1, 2) AS day")
    many.repartition(6).write.partitionBy("day").parquet(f"{scratch}/many")
    table = "many_" + scratch.rsplit("-", 1)[1].lower()
    create_file_table(spark, table, f"{scratch}/many")
    size = {r.folder: r.bytes for r in file_counts(spark, f"{scratch}/many").collect()}["day=1"]
    assert merge_table(spark, table, "day", f"{scratch}/merged", file_bytes=size // 3 + 1)
    files = spark.table(table).selectExpr("_metadata.file_path AS file", "day").groupBy("file", "day").count().collect()
    counts = sorted(r["count"] for r in files if r.day == 1)
    assert len(counts) == 3 and counts[-1] < 1.1 * counts[0]
    assert [r["count"] for r in files if r.day == 2] == [1000]
    assert not merge_table(spark, table, "day", f"{scratch}/merged", file_bytes=size // 3 + 1)
    # A later load is merged again, with all that was there.
    spark.range(5).selectExpr("id AS order_id", "2 AS day").write.partitionBy("day").mode("append").parquet(
        table_location(spark, table))
    assert merge_table(spark, table, "day", f"{scratch}/merged", file_bytes=size // 3 + 1)
    assert spark.table(table).count() == 60_005
    spark.sql(f"DROP TABLE {table}")


def test_a_merge_that_breaks_off_leaves_the_table_whole(spark, orders, scratch, monkeypatch):
    table, source = orders
    place = table_location(spark, table)
    real = spark.sql

    def fails_at_the_switch(text, *args, **kwargs):
        if text.startswith("ALTER"):
            raise RuntimeError("catalog is away")
        return real(text, *args, **kwargs)
    monkeypatch.setattr(spark, "sql", fails_at_the_switch)
    with pytest.raises(RuntimeError, match="catalog is away"):
        merge_table(spark, table, "order_date", f"{scratch}/merged")
    monkeypatch.undo()
    assert table_location(spark, table) == place
    assert rows(spark.table(table).select(source.columns)) == rows(source)
    assert merge_table(spark, table, "order_date", f"{scratch}/merged")


def test_no_task_writes_many_more_dates_than_others(spark, scratch):
    days = 4 * spark.sparkContext.defaultParallelism
    many = spark.range(days * 50).selectExpr("id AS order_id", f"id % {days} AS day")
    many.repartition(2).write.partitionBy("day").parquet(f"{scratch}/days")
    table = "days_" + scratch.rsplit("-", 1)[1].lower()
    create_file_table(spark, table, f"{scratch}/days")
    assert merge_table(spark, table, "day", f"{scratch}/merged")
    files = spark.table(table).selectExpr("_metadata.file_name AS file", "day").distinct().collect()
    written = Counter(r.file.split("-")[1] for r in files)
    assert len(files) == days and max(written.values()) <= 6
    spark.sql(f"DROP TABLE {table}")


def test_the_folder_of_a_row_takes_no_pattern_search(spark):
    # It is worked out for every row that a merge reads.
    paths = [("file:/lake/orders/day=1/part-0.parquet",), ("hdfs://lake:9000/a b/day=x y/part.parquet",)]
    folders = spark.createDataFrame(paths, "path string").select(_folder(F.col("path")))
    assert [r[0] for r in folders.collect()] == ["day=1", "day=x y"]
    assert "regexp" not in folders._jdf.queryExecution().optimizedPlan().toString()


def test_values_that_folder_names_encode_keep_their_rows(spark, scratch):
    values = ["a b", "50%", "x:y", "a/b", "\u00e9#?", "p=q", "a+b", "two\nlines", "", None]
    named = spark.createDataFrame([(i, v) for i, v in enumerate(values * 2)], "id int, name string")
    named.repartition(3).write.partitionBy("name").parquet(f"{scratch}/named")
    table = "named_" + scratch.rsplit("-", 1)[1].lower()
    create_file_table(spark, table, f"{scratch}/named")
    before = rows(spark.table(table))
    assert merge_table(spark, table, "name", f"{scratch}/merged")
    assert rows(spark.table(table)) == before and len(before) == 20
    assert not merge_table(spark, table, "name", f"{scratch}/merged")
    spark.sql(f"DROP TABLE {table}")
