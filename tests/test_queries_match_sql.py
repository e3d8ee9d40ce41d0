"""Every query with expected-result SQL returns the same rows as DuckDB running
that SQL over the same Parquet tables, on the small tables and on the odd
copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from granary.plans import baskets, catch_up, exports, histories, layout, rates, reports, retail, snapshots, stockouts
from granary.quality import checks, names
from tests.oracle import assert_same, duckdb_over

CASES = [
    (retail.silver_location_areas, retail.SILVER_LOCATION_AREAS_SQL),
    (retail.silver_aisles, retail.SILVER_AISLES_SQL),
    (retail.silver_departments, retail.SILVER_DEPARTMENTS_SQL),
    (retail.silver_store_types, retail.SILVER_STORE_TYPES_SQL),
    (retail.silver_shoppers, retail.SILVER_SHOPPERS_SQL),
    (retail.silver_products, retail.SILVER_PRODUCTS_SQL),
    (retail.silver_stores, retail.SILVER_STORES_SQL),
    (retail.silver_orders_day, retail.SILVER_ORDERS_DAY_SQL),
    (retail.silver_shoppers_legacy, retail.SILVER_SHOPPERS_LEGACY_SQL),
    (retail.dim_date_table, retail.DIM_DATE_SQL),
    (retail.dim_client_table, retail.DIM_CLIENT_SQL),
    (retail.dim_product_table, retail.DIM_PRODUCT_SQL),
    (retail.dim_store_table, retail.DIM_STORE_SQL),
    (retail.retail_daily_load, retail.RETAIL_DAILY_LOAD_SQL),
    (retail.retail_full_rebuild, retail.RETAIL_FULL_REBUILD_SQL),
    (retail.bronze_snapshot_tables, retail.BRONZE_SNAPSHOT_TABLES_SQL),
    (snapshots.bronze_typed_snapshot, snapshots.BRONZE_TYPED_SNAPSHOT_SQL),
    (retail.bronze_orders_day, retail.BRONZE_ORDERS_DAY_SQL),
    (retail.cleaning_audit, retail.CLEANING_AUDIT_SQL),
    (retail.retail_day_audit, retail.RETAIL_DAY_AUDIT_SQL),
    (stockouts.stockout_daily_load, stockouts.STOCKOUT_DAILY_LOAD_SQL),
    (stockouts.stockout_backfill, stockouts.STOCKOUT_BACKFILL_SQL),
    (stockouts.silver_stockouts_day, stockouts.SILVER_STOCKOUTS_DAY_SQL),
    (stockouts.stockouts_append_all, stockouts.STOCKOUTS_APPEND_ALL_SQL),
    (stockouts.stockout_rows_per_day, stockouts.STOCKOUT_ROWS_PER_DAY_SQL),
    (stockouts.stockout_quarantine, stockouts.STOCKOUT_QUARANTINE_SQL),
    (stockouts.stockout_lateness, stockouts.STOCKOUT_LATENESS_SQL),
    (rates.rate_daily_load, rates.RATE_DAILY_LOAD_SQL),
    (rates.silver_rates_day, rates.SILVER_RATES_DAY_SQL),
    (rates.rate_archive_table, rates.RATE_ARCHIVE_TABLE_SQL),
    (rates.currency_symbol_lookup, rates.CURRENCY_SYMBOL_LOOKUP_SQL),
    (rates.rate_body_parse, rates.RATE_BODY_PARSE_SQL),
    (reports.department_units_by_month, reports.DEPARTMENT_UNITS_BY_MONTH_SQL),
    (reports.top_products_by_units, reports.TOP_PRODUCTS_BY_UNITS_SQL),
    (reports.stockout_days_by_department, reports.STOCKOUT_DAYS_BY_DEPARTMENT_SQL),
    (reports.products_never_ordered, reports.PRODUCTS_NEVER_ORDERED_SQL),
    (reports.products_ordered_and_stocked_out, reports.PRODUCTS_ORDERED_AND_STOCKED_OUT_SQL),
    (reports.products_ordered_or_stocked_out, reports.PRODUCTS_ORDERED_OR_STOCKED_OUT_SQL),
    (reports.products_ordered_xor_stocked_out, reports.PRODUCTS_ORDERED_XOR_STOCKED_OUT_SQL),
    (reports.clients_with_orders, reports.CLIENTS_WITH_ORDERS_SQL),
    (reports.quantity_square_plus_one, reports.QUANTITY_SQUARE_PLUS_ONE_SQL),
    (reports.quantity_square_plus_one_columns, reports.QUANTITY_SQUARE_PLUS_ONE_SQL),
    (reports.store_units_by_area, reports.STORE_UNITS_BY_AREA_SQL),
    (rates.rate_gaps, rates.RATE_GAPS_SQL),
    (rates.rate_feed_load, rates.RATE_FEED_LOAD_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (histories.stockout_spells, histories.STOCKOUT_SPELLS_SQL),
    (histories.stockout_lost_units, histories.STOCKOUT_LOST_UNITS_SQL),
    (histories.rate_series, histories.RATE_SERIES_SQL),
    (histories.store_demand_forecast, histories.STORE_DEMAND_FORECAST_SQL),
    (names.master_names, names.MASTER_NAMES_SQL),
    (catch_up.lakehouse_catch_up, catch_up.LAKEHOUSE_CATCH_UP_SQL),
    (checks.table_row_counts, checks.TABLE_ROW_COUNTS_SQL),
    (checks.order_column_profile, checks.COLUMN_PROFILE_SQL),
    (checks.mart_key_check, checks.KEY_CHECK_SQL),
    (checks.order_rows_per_month_name, checks.ORDER_ROWS_PER_MONTH_NAME_SQL),
    (checks.product_table_diff, checks.TABLE_DIFF_SQL),
    (checks.orders_quarantine, checks.ORDERS_QUARANTINE_SQL),
    (checks.mart_contract_check, checks.MART_CONTRACT_CHECK_SQL),
    (layout.distribute_by_key, layout.DISTRIBUTE_BY_KEY_SQL),
    (layout.amplify_rows, layout.AMPLIFY_ROWS_SQL),
    (layout.layout_group_counts, layout.LAYOUT_GROUP_COUNTS_SQL),
    (exports.csv_export_roundtrip, exports.CSV_EXPORT_ROUNDTRIP_SQL),
    (exports.tsv_export_roundtrip, exports.TSV_EXPORT_ROUNDTRIP_SQL),
    (exports.json_lines_roundtrip, exports.JSON_LINES_ROUNDTRIP_SQL),
    (exports.avro_roundtrip, exports.AVRO_ROUNDTRIP_SQL),
    (exports.client_batch_view, exports.CLIENT_BATCH_VIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    source = os.path.join(data_root, folder)
    assert_same(query(spark, source), duckdb_over(source), sql)
