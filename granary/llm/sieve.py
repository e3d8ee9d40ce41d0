"""A filter of fixed size that keeps rows whose key is probably among others, so
that large rows without a partner need not be shuffled to a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAP_BITS = 15  # what one bitmap of Spark's holds: 32,768 bits in 4 KB
MAPS = 512     # 2 MB in all, whatever the number of keys


def _code(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MAPS << MAP_BITS))


def sift(rows: DataFrame, key: str, members: DataFrame, member: str) -> DataFrame:
    """``rows`` whose ``key`` may be a ``member``: all that are, and the few
    others that share a bit with one.  The more members, the more others."""
    longest = max(rows.columns, key=len)  # longer names cannot clash with any column
    number, bits = f"{longest}_map", f"{longest}_bits"
    code = _code(F.col(member))
    maps = (members.select(F.shiftright(code, MAP_BITS).alias(number), code.bitwiseAND((1 << MAP_BITS) - 1).alias("bit"))
                   .groupBy(number).agg(F.bitmap_construct_agg("bit").alias(bits)))
    bit = _code(F.col(key)).bitwiseAND((1 << MAP_BITS) - 1)
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(maps), F.shiftright(_code(F.col(key)), MAP_BITS) == F.col(number))
                .where(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1).select(rows.columns))
