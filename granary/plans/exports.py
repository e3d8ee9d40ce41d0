"""Exports and round trips: delimited text, tab-separated dumps, JSON Lines
and Avro, plus the batch client table of the streaming pair.

Each export is read back under a declared schema, binding columns by
position for text, so a round trip keeps every value: quotes, separators,
line breaks, blanks, accented letters, empty strings and NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import new_lake
from granary.sources.files import (file_view, read_avro, read_csv_inferred, read_delimited,
                                   read_json, read_source, write_avro, write_delimited,
                                   write_json_lines)
from granary.specs import PRODUCTS, SHOPPERS, STORES


def csv_export_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients exported as comma-separated text with a header, read back."""
    path = f"{new_lake(spark, 'exports')}/shoppers_csv"
    write_delimited(read_source(spark, source_dir, "shoppers").select(*SHOPPERS.source_columns),
                    path, sep=",")
    return read_delimited(spark, path, SHOPPERS.schema, sep=",")


def tsv_export_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products dumped as tab-separated text with \\N for NULL, read back."""
    path = f"{new_lake(spark, 'exports')}/products_tsv"
    write_delimited(read_source(spark, source_dir, "products").select(*PRODUCTS.source_columns),
                    path, sep="\t")
    return read_delimited(spark, path, PRODUCTS.schema, sep="\t")


def json_lines_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores written as JSON Lines, appended once more, read back."""
    path = f"{new_lake(spark, 'exports')}/stores_json"
    stores = read_source(spark, source_dir, "stores").select(*STORES.source_columns)
    write_json_lines(stores, path, mode="overwrite")
    write_json_lines(stores, path, mode="append")
    return read_json(spark, path, STORES.schema)


def avro_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores written as Avro records under a named, nullable schema."""
    path = f"{new_lake(spark, 'exports')}/stores_avro"
    stores = read_source(spark, source_dir, "stores").select(*STORES.source_columns)
    write_avro(stores, path, record_name="store")
    return read_avro(spark, path).select(*STORES.source_columns)


def convert_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str,
                       sep: str = ",") -> DataFrame:
    """Change a delimited-text table into Parquet without cleaning it; names
    come from the header and types are inferred (an extra pass)."""
    read_csv_inferred(spark, csv_path, sep).write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path)


def create_table(spark: SparkSession, name: str, ddl: str, path: str,
                 partitioned_by: str | None = None) -> DataFrame:
    """Declare a Parquet table with a fixed schema at ``path`` (if absent)."""
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{part} LOCATION '{path}'")
    return spark.table(name)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove every row of a table, keeping its definition.  Tables over an
    external location refuse TRUNCATE, so zero rows are written over them
    with INSERT OVERWRITE instead."""
    empty = spark.createDataFrame([], spark.table(name).schema)
    empty.write.insertInto(name, overwrite=True)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def client_batch_view(spark: SparkSession, source_dir: str, view: str = "clients_batch") -> DataFrame:
    """Batch layer of the streaming pair: client id and name as Parquet,
    registered as a SQL view over the written files."""
    path = f"{new_lake(spark, 'exports')}/clients_batch"
    clients = read_source(spark, source_dir, "shoppers").select(
        F.col("id").alias("client_id"), F.col("fullname").alias("client_name"))
    clients.write.mode("overwrite").parquet(path)
    return file_view(spark, view, "parquet", path)


CSV_EXPORT_ROUNDTRIP_SQL = "SELECT id, fullname, location_area_id FROM shoppers"
TSV_EXPORT_ROUNDTRIP_SQL = "SELECT product_id, product_name, aisle_id, department_id FROM products"
JSON_LINES_ROUNDTRIP_SQL = ("SELECT store_id, location_area_id, store_type_id FROM stores "
                            "UNION ALL SELECT store_id, location_area_id, store_type_id FROM stores")
AVRO_ROUNDTRIP_SQL = "SELECT store_id, location_area_id, store_type_id FROM stores"
CLIENT_BATCH_VIEW_SQL = "SELECT id AS client_id, fullname AS client_name FROM shoppers"
