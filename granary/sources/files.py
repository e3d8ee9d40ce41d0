"""File readers and writers: Parquet, delimited text, JSON Lines and Avro.

Delimited text follows RFC 4180 quoting (a quote inside a field is doubled),
keeps leading and trailing blanks, allows line breaks inside quoted fields and
writes NULL as an explicit marker, so an empty string and NULL stay distinct
through a round trip.  Text that reads like the marker gets a backslash in
front, which reading takes away.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's Avro support is an external module; its class name loads it when the
# short name "avro" is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
# NULL marker for delimited text, as database dump tools write it.
NULL_MARKER = "\\N"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (HDFS, object store, local)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _text_options(sep: str, null_marker: str) -> dict[str, str]:
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": null_marker,
        "encoding": "UTF-8",
    }


def _text_like_marker(df: DataFrame, pattern: str, change) -> DataFrame:
    """``df`` with ``change`` applied to strings that match ``pattern``."""
    columns = []
    for field in df.schema.fields:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, T.StringType):
            value = F.when(value.rlike(pattern), change(value)).otherwise(value).alias(field.name)
        columns.append(value)
    return df.select(*columns)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite",
                    null_marker: str = NULL_MARKER, header: bool = True, partition_by: str | None = None,
                    compression: str = "none") -> None:
    """Write text with a header line; NULL becomes ``null_marker``.  With
    ``partition_by``, overwriting replaces only the values that ``df`` holds."""
    marked = _text_like_marker(df, rf"^\\*{re.escape(null_marker)}(?![\s\S])",
                               lambda text: F.concat(F.lit("\\"), text))
    writer = marked.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic")
    (writer.options(**_text_options(sep, null_marker))
       .option("header", header)
       .option("compression", compression)
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   null_marker: str = NULL_MARKER, header: bool = True) -> DataFrame:
    """Read text under a declared schema, binding columns by position.

    ``multiLine`` lets quoted fields hold line breaks; such files are read
    whole per file, so writers should produce many moderate files.
    """
    text = (spark.read.schema(schema)
            .options(**_text_options(sep, null_marker))
            .option("header", header)
            .option("multiLine", True)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))
    return _text_like_marker(text, rf"^\\+{re.escape(null_marker)}(?![\s\S])",
                             lambda value: F.substr(value, F.lit(2)))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Exploratory read: names from the header, types inferred (an extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep,
                          escape='"', multiLine=True)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line; appending adds files, never a second array."""
    df.write.mode(mode).json(path)


def read_json(spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = None,
              multiline: bool = False) -> DataFrame:
    """JSON Lines, or whole-file documents with ``multiline``; a top-level
    array yields one row per element and missing keys read as NULL."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


_AVRO_TYPES = {
    T.LongType: "long", T.IntegerType: "int", T.StringType: "string",
    T.DoubleType: "double", T.FloatType: "float", T.BooleanType: "boolean",
    T.BinaryType: "bytes",
}


def avro_schema(schema: T.StructType, record_name: str, namespace: str = "granary") -> str:
    """A named Avro record schema whose fields all allow null."""
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.DateType):
            avro_type: object = {"type": "int", "logicalType": "date"}
        elif isinstance(f.dataType, T.TimestampType):
            avro_type = {"type": "long", "logicalType": "timestamp-micros"}
        else:
            avro_type = _AVRO_TYPES.get(type(f.dataType))
            if avro_type is None:
                raise TypeError(f"no Avro mapping for {f.name}: {f.dataType}")
        fields.append({"name": f.name, "type": ["null", avro_type], "default": None})
    return json.dumps({"type": "record", "name": record_name, "namespace": namespace,
                       "fields": fields})


def write_avro(df: DataFrame, path: str, record_name: str, mode: str = "overwrite") -> None:
    (df.write.mode(mode).format(AVRO_FORMAT)
       .option("avroSchema", avro_schema(df.schema, record_name))
       .save(path))


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def file_view(spark: SparkSession, name: str, fmt: str, path: str, **options: str) -> DataFrame:
    """Declare a temporary SQL view directly over files."""
    opts = ", ".join(f"{k} '{v}'" for k, v in {"path": path, **options}.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING {fmt} OPTIONS ({opts})")
    return spark.table(name)


def merge_files(spark: SparkSession, path: str, target: str, partition_by: str | None = None) -> DataFrame:
    """Copy the Parquet table at ``path`` to the new folder ``target`` in files
    sized by the data (``spark.sql.adaptive.advisoryPartitionSizeInBytes``),
    however many small ones it had.  A large partition keeps several files."""
    keys = [partition_by] if partition_by else []
    spark.read.parquet(path).hint("rebalance", *keys).write.partitionBy(*keys).parquet(target)
    return spark.read.parquet(target)


def replace_partitions(df: DataFrame, path: str, column: str,
                       values: Iterable[object] | None = None) -> None:
    """Replace the partitions of ``path`` that ``df`` holds, and empty the
    listed ``values`` that ``df`` does not hold.

    Dynamic partition overwrite replaces only partitions that receive rows,
    so a listed value with no new rows would keep stale rows; those are
    overwritten with an empty partition instead.  Other partitions are left
    untouched, which makes reruns of a day idempotent.
    """
    seen = Observation(f"partitions_{column}")
    observed = df.observe(seen, F.collect_set(F.col(column)).alias("values"))
    (observed.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    written = {str(v) for v in (seen.get.get("values") or [])}
    spark = df.sparkSession
    data_schema = T.StructType([f for f in df.schema.fields if f.name != column])
    for value in sorted({str(v) for v in (values or [])} - written):
        (spark.createDataFrame([], data_schema)
         .write.mode("overwrite").parquet(f"{path}/{column}={value}"))
