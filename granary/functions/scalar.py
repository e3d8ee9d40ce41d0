"""Scalar functions callable from column expressions and from SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession

SQUARE_PLUS_ONE_SQL_NAME = "square_plus_one"


def square_plus_one(x: Column) -> Column:
    """x * x + 1 as a 64-bit integer; NULL stays NULL."""
    wide = x.cast("bigint")
    return wide * wide + 1


def register_square_plus_one(spark: SparkSession, name: str = SQUARE_PLUS_ONE_SQL_NAME) -> str:
    """Register ``name(x)`` for SQL with a declared BIGINT result.

    It is a SQL function, so Catalyst inlines it into generated code rather
    than shipping rows to a Python worker.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x BIGINT) "
              f"RETURNS BIGINT RETURN x * x + 1")
    return name
