"""Match rows against a table of open ranges (the alert rules).

A rule row means ``low < value < high`` for a quantity and a date, all bounds
strict; a NULL bound, quantity or date never matches, and repeated or
overlapping rules each emit a match.

Spark has no distributed join on ranges alone, so dates are cut into bins and
joined on equality.  A rule lies in the bins of one width, chosen by the length
of its date range, so that it never fills more than ``MAX_BINS + 1`` of them;
each row looks into its bin of every width.  The exact bounds decide after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_COLUMNS = ("quantity_less_than", "quantity_greater_than", "date_less_than",
                "date_greater_than")
MAX_BINS = 64
# Each width is MAX_BINS times the one before; the last covers any two dates.
BIN_DAYS = (32, 2_048, 131_072)


def _bin(day: Column, width: int) -> Column:
    return F.floor(day / F.lit(width))


def _binned_rules(rules: DataFrame) -> DataFrame:
    first = F.unix_date("date_greater_than") + 1
    last = F.unix_date("date_less_than") - 1
    bins = F.sequence(_bin(first, BIN_DAYS[-1]), _bin(last, BIN_DAYS[-1]))
    width = F.lit(BIN_DAYS[-1])
    for days in reversed(BIN_DAYS[:-1]):
        short = last - first < days * MAX_BINS
        bins = F.when(short, F.sequence(_bin(first, days), _bin(last, days))).otherwise(bins)
        width = F.when(short, F.lit(days)).otherwise(width)
    return (rules.select(*RULE_COLUMNS).where(first <= last)
            .select(*RULE_COLUMNS, width.alias("_width"), F.explode(bins).alias("_bin")))


def match_rules(rows: DataFrame, rules: DataFrame, quantity: str, date: str) -> DataFrame:
    """Each row of ``rows`` once per rule whose ranges strictly contain it.

    ``rows`` may be a stream; ``rules`` is a static table.
    """
    day = F.unix_date(F.col(date))
    places = F.array(*[F.struct(F.lit(w).alias("_width"), _bin(day, w).alias("_bin")) for w in BIN_DAYS])
    placed = rows.select("*", F.inline(places))
    inside = ((F.col("quantity_greater_than") < F.col(quantity))
              & (F.col(quantity) < F.col("quantity_less_than"))
              & (F.col("date_greater_than") < F.col(date)) & (F.col(date) < F.col("date_less_than")))
    return (placed.join(_binned_rules(rules), ["_width", "_bin"]).where(inside)
            .select(*[F.col(f"`{c}`") for c in rows.columns]))
