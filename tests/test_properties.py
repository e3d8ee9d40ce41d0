"""Properties: results do not depend on partitioning, and feed dates parse as
a plain-Python reading of the same rule does."""

import datetime as dt
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from granary.functions.dates import FEED_DATE_PATTERN, parse_feed_date
from granary.plans import reports, retail
from granary.quality.checks import column_profile


def python_feed_date(text):
    if text is None or not re.match(FEED_DATE_PATTERN, text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


two = st.integers(0, 39).map(lambda n: f"{n:02d}")
feed_texts = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.builds(lambda y, m, d, sep, tail: f"{y:04d}{sep}{m}{sep}{d}{tail}",
              st.integers(1900, 2100), two, two, st.sampled_from(["-", "/", ".", ""]),
              st.sampled_from(["", "T00:00:00", " 10:30", "T12:00:00.5Z", "T23:59:59+02:00",
                               "Tjunk", " ", "T1:2", "x"])),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(feed_texts, min_size=50, max_size=200))
def test_feed_dates_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_feed_date(F.col("t")).alias("d")).collect()}
    assert got == {i: python_feed_date(t) for i, t in enumerate(texts)}


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_results_do_not_depend_on_partition_count(spark, data_root):
    source = os.path.join(data_root, "odd")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set(key, parts)
            orders = retail.read_sources(spark, source)["order_lines"].repartition(int(parts) + 2)
            mart = reports.mart_frames({**retail.read_sources(spark, source), "order_lines": orders})
            results.append((_multiset(reports.units_by_department_month(mart.fact_order, mart.dim_product)),
                            _multiset(retail.clean_orders(orders)),
                            _multiset(column_profile(orders))))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1]
