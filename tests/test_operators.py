"""Operators on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from granary.functions.dates import calendar_columns, month_name_padded, parse_feed_date
from granary.operators.amplify import amplify
from granary.operators.conform import conform
from granary.operators.nesting import attach_nested, flatten, nest_sorted
from granary.operators.range_join import match_rules
from granary.operators.ranking import keep_max, top_k_with_ties
from granary.operators.setops import keys_in_all, keys_in_any, keys_in_exactly_one, keys_only_in
from granary.specs import PRODUCTS, SHOPPERS, TableSpec

D = dt.date


def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_conform_collapses_equal_rows_and_keeps_key_conflicts(spark):
    # Made-up client rows for the test.
    df = spark.createDataFrame(
        [(1, "Ann", 5), (1, "Ann", 5), (1, " Ann", 5), (1, "ANN", 5), (2, None, 5), (None, "Bo", None)],
        SHOPPERS.ddl)
    out = rows(conform(df, SHOPPERS))
    assert out == sorted([(1, "Ann", 5), (1, " Ann", 5), (1, "ANN", 5), (None, "Bo", None)], key=_key)


def test_spec_rejects_unknown_columns():
    try:
        TableSpec("t", (("a", "int"),), required=("b",))
    except ValueError:
        return
    raise AssertionError("unknown required column accepted")


def test_conform_keeps_nan_as_a_value(spark):
    spec = TableSpec("t", (("k", "int"), ("v", "double")), required=("v",))
    df = spark.createDataFrame([(1, float("nan")), (2, None)], spec.ddl)
    assert [r.k for r in conform(df, spec).collect()] == [1]


def test_calendar_pairs_iso_week_with_calendar_year(spark):
    df = spark.createDataFrame([(D(2021, 1, 3),), (D(2024, 12, 30),)], "d date")
    got = {r[0]: tuple(r[1:]) for r in df.select("d", *calendar_columns(F.col("d"))).collect()}
    assert got[D(2021, 1, 3)] == (3, 1, 1, 2021, 1, 53)
    assert got[D(2024, 12, 30)] == (30, 12, 4, 2024, 2, 1)


def test_month_name_is_padded_to_nine(spark):
    df = spark.createDataFrame([(D(2025, 5, 1),), (D(2025, 9, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(month_name_padded(F.col("d"))).collect()] == \
        ["May      ", "September", None]


def test_feed_dates(spark):
    texts = ["2025-01-06", "2025-01-06T00:00:00", "2025-01-06 10:30", "2025/01/06", "",
             None, "2025-02-30", "06-01-2025", "2025-01-06Tjunk", " 2025-01-06"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_date(F.col("t"))).collect()]
    assert got == [D(2025, 1, 6)] * 3 + [None] * 7


RULES_DDL = "quantity_less_than double, quantity_greater_than double, date_less_than date, date_greater_than date"


def test_rules_are_strict_and_repeat_for_overlaps(spark):
    orders = spark.createDataFrame([
        (1, 5.0, D(2025, 2, 10)),   # inside two overlapping rules
        (2, 9.0, D(2025, 2, 10)),   # on the upper quantity bound
        (3, 5.0, D(2025, 2, 1)),    # on the first rule's date bound, inside the second
        (4, None, D(2025, 2, 10)),  # no quantity
        (5, 5.0, None),             # no date
    ], "id int, q double, d date")
    rules = spark.createDataFrame([
        (9.0, 2.0, D(2025, 2, 15), D(2025, 2, 1)),
        (6.0, 4.0, D(2025, 3, 1), D(2025, 1, 1)),
        (None, 1.0, D(2025, 3, 1), D(2025, 1, 1)),   # NULL bound never matches
        (6.0, 5.0, D(2025, 3, 1), D(2025, 1, 1)),    # empty quantity range
    ], RULES_DDL)
    assert rows(match_rules(orders, rules, "q", "d").select("id")) == [(1,), (1,), (3,)]


def test_rules_of_any_length_match_as_by_brute_force(spark):
    days = [D(1, 1, 1), D(1969, 12, 31), D(1970, 1, 2), D(2025, 2, 10), D(2025, 2, 11), D(2031, 1, 1), D(9999, 12, 30)]
    bounds = [(a, b) for a in days for b in [*days, D(9999, 12, 31)]]
    orders = spark.createDataFrame([(i, 5.0, d) for i, d in enumerate(days)], "id int, q double, d date")
    rules = spark.createDataFrame([(9.0, 2.0, high, low) for low, high in bounds], RULES_DDL)
    expected = sorted((i,) for i, d in enumerate(days) for low, high in bounds if low < d < high)
    matched = match_rules(orders, rules, "q", "d")
    assert matched.columns == orders.columns
    assert rows(matched.select("id")) == expected


def test_top_k_keeps_all_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 3), ("e", 3), ("f", 1), ("g", None)],
                               "k string, v int")
    got = rows(top_k_with_ties(df, "v", 3, rank_column="r").select("k", "v", "r"))
    assert got == [("a", 5, 1), ("b", 5, 1), ("c", 4, 2), ("d", 3, 3), ("e", 3, 3)]
    assert rows(keep_max(df, "v").select("k")) == [("a",), ("b",)]


def test_amplify_matches_repeated_doubling(spark):
    df = spark.createDataFrame([(3, "x"), (None, "y"), (-2, "z")], "k bigint, t string")
    brute = df
    for _ in range(4):
        brute = brute.unionByName(brute.withColumn("k", F.col("k") * 2))
    assert rows(amplify(df, "k", 4)) == rows(brute)
    assert amplify(df, "k", 4).count() == 3 * 16


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "p bigint")
    b = spark.createDataFrame([(2,), (3,), (None,)], "p bigint")
    assert rows(keys_in_all(a, b, "p")) == [(2,)]
    assert rows(keys_in_any(a, b, "p")) == [(1,), (2,), (3,)]
    assert rows(keys_only_in(a, b, "p")) == [(1,)]
    assert rows(keys_in_exactly_one(a, b, "p", "left", "right")) == [(1, "left"), (3, "right")]


def test_nest_and_flatten(spark):
    films = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "film_id int, title string")
    cast = spark.createDataFrame([(1, "Zed"), (1, "Amy"), (1, "Amy"), (1, None), (2, None)],
                                 "film_id int, name string")
    nested = attach_nested(films, nest_sorted(cast, "film_id", F.col("name"), "names"), "film_id", "names")
    got = {r.film_id: r.names for r in nested.collect()}
    assert got == {1: ["Amy", "Amy", "Zed"], 2: [], 3: []}
    assert flatten(nested, "names", "name").count() == 3
    assert flatten(nested, "names", "name", keep_empty=True).count() == 5


def test_products_spec_matches_source_columns():
    assert PRODUCTS.silver_columns == ["product_id", "product_name", "aisle_id", "department_id"]


def test_branch_counts_subsets_of_a_cached_table(spark):
    from granary.quality.checks import branch
    df = spark.range(100)
    assert branch(df, {"small": F.col("id") < 10, "even": F.col("id") % 2 == 0}) == \
        {"small": 10, "even": 50}


def test_memory_preview_of_a_stream(spark, scratch):
    import os
    from granary.streaming.orders import preview_in_memory
    os.makedirs(f"{scratch}/in")
    spark.createDataFrame([(1,), (2,)], "v int").write.mode("overwrite").json(f"{scratch}/in/a")
    stream = spark.readStream.schema("v int").json(f"{scratch}/in/*")
    query = preview_in_memory(stream, "preview_test")
    query.processAllAvailable()
    query.stop()
    assert sorted(r.v for r in spark.table("preview_test").collect()) == [1, 2]


def test_explore_cast(spark):
    from granary.films.reports import explore_cast
    # Made-up cast rows for the test.
    flat = spark.createDataFrame(
        [("Ann", "Lee", "T1", 2006, 25.0, 1), ("Bo", "Lee", "T2", 2006, 10.0, 9), ("Cy", None, "T1", 2007, 30.0, 1)],
        "first_name string, last_name string, title string, release_year int, replacement_cost double, language_id int")
    langs = spark.createDataFrame([(1, "English")], "language_id int, name string")
    e = explore_cast(flat, langs, "T1")
    assert e.cast_of_title.count() == 2 and e.costly_rows.count() == 2
    assert e.release_years.count() == 2 and e.surnames.count() == 2
    assert [tuple(r) for r in e.rows_per_surname.collect()] == [("Lee", 2), (None, 1)]
    assert sorted((r.first_name, r.language) for r in e.with_language.collect()) == \
        [("Ann", "English"), ("Bo", None), ("Cy", "English")]


def test_compare_tables_reports_columns_then_rows(spark):
    from granary.quality.checks import compare_tables
    a = spark.createDataFrame([(1, "x", 5), (1, "x", 5), (2, None, 6)], "id int, name string, extra int")
    b = spark.createDataFrame([(1, "x", True), (3, "z", False)], "id int, name string, flag boolean")
    diff = compare_tables(a, b)
    assert (diff.only_left_columns, diff.only_right_columns) == (["extra"], ["flag"])
    assert rows(diff.rows) == sorted([("left_only", 1, "x", 1), ("left_only", 2, None, 1),
                                      ("right_only", 3, "z", 1)], key=_key)


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master, self.checkpoint = master, None

    def getConf(self):
        return _Conf()

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master):
        self.sparkContext = _Context(master)


def test_lake_root_without_checkpoint_setting():
    import pytest
    from granary.session import checkpoint_root
    local = _Session("local[2]")
    root = checkpoint_root(local)
    assert local.sparkContext.getCheckpointDir().startswith(root)
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))
