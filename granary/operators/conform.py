"""Spec-driven cleaning: required columns, renames, drops and deduplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.specs import TableSpec


def all_present(columns: list[str]) -> Column:
    """Every listed column is non-NULL (NaN counts as a value)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns], F.lit(True))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep rows whose required columns are present, drop the spec's dropped
    columns, rename, and keep rows equal in every column once.

    Text is kept exactly as it came: no trimming, case change or Unicode
    normalization, so different spellings stay different rows.
    """
    out = df.where(all_present(list(spec.required))) if spec.required else df
    out = out.select(*[F.col(c).alias(spec.renames.get(c, c))
                       for c in spec.source_columns if c not in spec.dropped])
    return out.dropDuplicates()


def drop_reasons(columns: list[str]) -> Column:
    """The first missing required column as 'missing <name>', else NULL."""
    reason = F.lit(None).cast("string")
    for c in reversed(columns):
        reason = F.when(F.col(c).isNull(), F.lit(f"missing {c}")).otherwise(reason)
    return reason
