"""Data-quality checks that work on any table.

Each check is one aggregation plan: counts, distinct counts and bounds come
from per-column groupings, per-key checks group once by the key, and row
comparisons group a tagged union once instead of joining on every column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.dates import month_name_padded
from granary.operators.conform import drop_reasons
from granary.plans import rates, reports, retail
from granary.session import new_lake
from granary.sources.files import read_source
from granary.sources.lake import Lake
from granary.specs import ORDER_LINES, PRODUCTS, RETAIL_SPECS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, duplicates and NULL rows included."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, non-NULL values, distinct non-NULL values and the
    smallest and largest value in the column's own order, as text.

    Each column is grouped on its own and the groups are then summarized.
    A Parquet scan of one column reads only that column, so the branches
    together read the table once, and each shuffle carries one column's
    values combined map-side, where a single multi-distinct aggregation
    would copy every row once per column."""
    parts = []
    for c in df.columns:
        per_value = df.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_value.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0))
            .cast("bigint").alias("non_null"),
            F.count("v").alias("distinct_values"),
            F.min("v").cast("string").alias("min_value"),
            F.max("v").cast("string").alias("max_value"),
        ).select(F.lit(c).alias("column_name"), "row_count", "non_null", "distinct_values",
                 "min_value", "max_value"))
    return _union(parts)


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact rows and a HyperLogLog++ distinct estimate, all in
    one pass with fixed-size sketches (relative standard error ``rsd``)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.approx_count_distinct(F.col(c), rsd).alias(f"_a{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                              F.col(f"_a{i}").cast("double").alias("approx_distinct"))
                     for i, c in enumerate(df.columns)])
    return one.select(F.inline(rows))


def key_check(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows, distinct non-NULL keys, rows with a NULL key and keys held by
    more than one row; one grouping by the key feeds all four."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.col(key)).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), True)).alias("repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "row_count",
             "distinct_keys", "null_keys", "repeated_keys")


def rows_per_month_name(df: DataFrame, date_column: str) -> DataFrame:
    """Rows per English month name (years merged); NULL dates form a group."""
    return (df.groupBy(month_name_padded(F.col(date_column)).alias("month_name"))
            .agg(F.count(F.lit(1)).alias("order_rows")))


def branch(df: DataFrame, predicates: dict[str, Column], level=None) -> dict[str, int]:
    """Cache one table and count several filtered subsets of it, then free
    the cache.  A table is cached at one storage level at a time: a second
    ``persist`` with another level is ignored, so the cache is released
    before the level changes."""
    from pyspark import StorageLevel

    cached = df.persist(level or StorageLevel.MEMORY_AND_DISK)
    try:
        return {name: cached.where(p).count() for name, p in predicates.items()}
    finally:
        cached.unpersist()


def column_differences(a: DataFrame, b: DataFrame) -> tuple[list[str], list[str]]:
    """Columns only in ``a`` and columns only in ``b``."""
    return ([c for c in a.columns if c not in b.columns],
            [c for c in b.columns if c not in a.columns])


@dataclass
class TableDiff:
    """Columns present on one side only, and the row differences over the
    shared columns."""
    only_left_columns: list[str]
    only_right_columns: list[str]
    rows: DataFrame


def compare_tables(a: DataFrame, b: DataFrame) -> TableDiff:
    """Report the column lists first, then compare rows on shared columns."""
    only_a, only_b = column_differences(a, b)
    shared = [c for c in a.columns if c in b.columns]
    return TableDiff(only_a, only_b, table_diff(a.select(*shared), b.select(*shared)))


def table_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose copy counts differ between ``a`` and ``b``, compared on all
    columns with NULLs equal: side 'left_only' with a - b copies or
    'right_only' with b - a copies.  One grouped pass over a tagged union;
    both sides must have the same columns (see ``compare_tables``)."""
    only_a, only_b = column_differences(a, b)
    if only_a or only_b:
        raise ValueError(f"columns differ: only left {only_a}, only right {only_b}")
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    counted = tagged.groupBy(*cols).agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    diff = counted.where(F.col("_na") != F.col("_nb"))
    return diff.select(
        F.when(F.col("_na") > F.col("_nb"), "left_only").otherwise("right_only").alias("side"),
        *cols, F.abs(F.col("_na") - F.col("_nb")).cast("bigint").alias("copies"))


def order_drop_report(orders: DataFrame) -> DataFrame:
    """Source order rows that cleaning drops: incomplete rows (all copies)
    and extra copies of complete rows, with the reason."""
    cols = ORDER_LINES.source_columns
    groups = orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("k"))
    reason = drop_reasons(list(ORDER_LINES.required))
    out = groups.select(*cols, "k", reason.alias("reason"))
    dropped = (F.when(F.col("reason").isNotNull(), F.col("k"))
               .when(F.col("k") > 1, F.col("k") - 1))
    return (out.select(*cols, F.coalesce(F.col("reason"), F.lit("duplicate")).alias("reason"),
                       dropped.cast("bigint").alias("dropped_rows"))
            .where(F.col("dropped_rows").isNotNull()))


# Warehouse rules the mart's declared DDL imposes: (rule, violation test).
MART_RULES = {
    "dim_client": [
        ("dim_client.client_name", lambda: F.col("client_name").isNull()
         | (F.length("client_name") > 64)),
        ("dim_client.location_area_name", lambda: F.length("location_area_name") > 64),
    ],
    "dim_product": [
        ("dim_product.product_name", lambda: F.col("product_name").isNull()
         | (F.length("product_name") > 256)),
        ("dim_product.department_name", lambda: F.length("department_name") > 128),
        ("dim_product.aisle_name", lambda: F.length("aisle_name") > 128),
    ],
    "dim_store": [
        ("dim_store.store_type_name", lambda: F.length("store_type_name") > 64),
        ("dim_store.location_area_name", lambda: F.length("location_area_name") > 64),
    ],
    "fact_currency_rate": [
        ("fact_currency_rate.currency", lambda: F.length("currency") != 3),
        ("fact_currency_rate.rate", lambda: F.col("rate").isNull()
         | (F.abs(F.col("rate")) >= F.lit(1e10))),
    ],
}


def contract_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each rule, counted in one pass per table.  Lengths count
    characters; a NULL test result is not a violation."""
    parts = []
    for table, rules in MART_RULES.items():
        counts = tables[table].agg(*[F.count(F.when(test(), True)).alias(f"_r{i}")
                                     for i, (_, test) in enumerate(rules)])
        pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations"))
                          for i, (name, _) in enumerate(rules)])
        parts.append(counts.select(F.inline(pairs)))
    return _union(parts)


# ---------------------------------------------------------------------------
# Entry points over a folder of source tables
# ---------------------------------------------------------------------------

def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_counts({s.name: read_source(spark, source_dir, s.name) for s in RETAIL_SPECS})


def order_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(read_source(spark, source_dir, ORDER_LINES.name))


def order_approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_column_profile(read_source(spark, source_dir, ORDER_LINES.name))


def mart_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key check of the four dimensions as a rebuild writes them."""
    lake = Lake(spark, new_lake(spark, "retail"))
    report = retail.rebuild_silver(retail.read_sources(spark, source_dir), lake)
    retail.rebuild_dimensions(lake, report)
    return _union([
        key_check(lake.read("gold", "dim_client"), "client_id", "dim_client"),
        key_check(lake.read("gold", "dim_product"), "product_id", "dim_product"),
        key_check(lake.read("gold", "dim_store"), "store_id", "dim_store"),
        key_check(lake.read("gold", "dim_date"), "date", "dim_date"),
    ])


def order_rows_per_month_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return rows_per_month_name(read_source(spark, source_dir, ORDER_LINES.name), "order_date")


def product_table_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw products against their silver form."""
    raw = read_source(spark, source_dir, PRODUCTS.name).select(*PRODUCTS.source_columns)
    return compare_tables(raw, retail.clean(raw, PRODUCTS)).rows


def orders_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the dropped-order report next to silver orders and read it back."""
    lake = Lake(spark, new_lake(spark, "retail"))
    lake.replace(order_drop_report(read_source(spark, source_dir, ORDER_LINES.name)),
                 "quarantine", "orders")
    return lake.read("quarantine", "orders")


def mart_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    mart = reports.mart_frames(retail.read_sources(spark, source_dir))
    responses = read_source(spark, source_dir, "rate_responses")
    parsed, _ = rates.parse_bodies(responses.where(F.col("request_date").isNotNull()))
    return contract_violations({
        "dim_client": mart.dim_client, "dim_product": mart.dim_product,
        "dim_store": mart.dim_store, "fact_currency_rate": rates.valid_rates(parsed),
    })


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, count(*) AS row_count FROM {s.name}" for s in RETAIL_SPECS)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count({c}) AS non_null, "
    f"count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value, "
    f"CAST(max({c}) AS VARCHAR) AS max_value FROM order_lines" for c in ORDER_LINES.source_columns)

KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
       count(DISTINCT {key}) AS distinct_keys, count(*) - count({key}) AS null_keys,
       (SELECT count(*) FROM (SELECT {key} FROM ({sql}) x WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys
       FROM ({sql}) t"""
    for name, key, sql in (("dim_client", "client_id", retail.DIM_CLIENT_SQL),
                           ("dim_product", "product_id", retail.DIM_PRODUCT_SQL),
                           ("dim_store", "store_id", retail.DIM_STORE_SQL),
                           ("dim_date", "date", retail.DIM_DATE_SQL)))

ORDER_ROWS_PER_MONTH_NAME_SQL = """
SELECT rpad(monthname(order_date), 9, ' ') AS month_name, count(*) AS order_rows
FROM order_lines GROUP BY 1
"""

TABLE_DIFF_SQL = f"""
WITH a AS (SELECT product_id, product_name, aisle_id, department_id, count(*) AS n
           FROM products GROUP BY ALL),
     b AS (SELECT product_id, product_name, aisle_id, department_id, count(*) AS n
           FROM ({retail.SILVER_PRODUCTS_SQL}) s GROUP BY ALL),
     j AS (SELECT coalesce(a.product_id, b.product_id) AS product_id,
                  coalesce(a.product_name, b.product_name) AS product_name,
                  coalesce(a.aisle_id, b.aisle_id) AS aisle_id,
                  coalesce(a.department_id, b.department_id) AS department_id,
                  coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
           FROM a FULL JOIN b
             ON a.product_id IS NOT DISTINCT FROM b.product_id
            AND a.product_name IS NOT DISTINCT FROM b.product_name
            AND a.aisle_id IS NOT DISTINCT FROM b.aisle_id
            AND a.department_id IS NOT DISTINCT FROM b.department_id)
SELECT CASE WHEN na > nb THEN 'left_only' ELSE 'right_only' END AS side,
       product_id, product_name, aisle_id, department_id, CAST(abs(na - nb) AS BIGINT) AS copies
FROM j WHERE na <> nb
"""

ORDERS_QUARANTINE_SQL = """
WITH g AS (SELECT order_id, product_id, client_id, store_id, quantity, order_date, count(*) AS k
           FROM order_lines GROUP BY ALL),
r AS (SELECT *, CASE WHEN order_id IS NULL THEN 'missing order_id'
                     WHEN order_date IS NULL THEN 'missing order_date'
                     WHEN quantity IS NULL THEN 'missing quantity'
                     WHEN k > 1 THEN 'duplicate' END AS reason FROM g)
SELECT order_id, product_id, client_id, store_id, quantity, order_date, reason,
       CAST(CASE WHEN reason = 'duplicate' THEN k - 1 ELSE k END AS BIGINT) AS dropped_rows
FROM r WHERE reason IS NOT NULL
"""

MART_CONTRACT_CHECK_SQL = f"""
WITH c AS ({retail.DIM_CLIENT_SQL}), p AS ({retail.DIM_PRODUCT_SQL}), s AS ({retail.DIM_STORE_SQL}),
r AS (SELECT * FROM ({rates.RATE_ROWS_SQL}) x WHERE rate_date IS NOT NULL)
SELECT 'dim_client.client_name' AS rule,
       (SELECT count(*) FROM c WHERE client_name IS NULL OR length(client_name) > 64) AS violations
UNION ALL SELECT 'dim_client.location_area_name', (SELECT count(*) FROM c WHERE length(location_area_name) > 64)
UNION ALL SELECT 'dim_product.product_name', (SELECT count(*) FROM p WHERE product_name IS NULL OR length(product_name) > 256)
UNION ALL SELECT 'dim_product.department_name', (SELECT count(*) FROM p WHERE length(department_name) > 128)
UNION ALL SELECT 'dim_product.aisle_name', (SELECT count(*) FROM p WHERE length(aisle_name) > 128)
UNION ALL SELECT 'dim_store.store_type_name', (SELECT count(*) FROM s WHERE length(store_type_name) > 64)
UNION ALL SELECT 'dim_store.location_area_name', (SELECT count(*) FROM s WHERE length(location_area_name) > 64)
UNION ALL SELECT 'fact_currency_rate.currency', (SELECT count(*) FROM r WHERE length(currency) <> 3)
UNION ALL SELECT 'fact_currency_rate.rate', (SELECT count(*) FROM r WHERE rate IS NULL OR abs(rate) >= 1e10)
"""
