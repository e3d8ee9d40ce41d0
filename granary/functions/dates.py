"""Date helpers: feed date parsing, calendar attributes and backfill lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed date is valid when written yyyy-mm-dd, alone or followed by 'T' or a
# space and a time of day (hh:mm, optional seconds and fraction, optional zone).
FEED_DATE_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                     r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?"
                     r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?(?![\s\S])")


def parse_feed_date(text: Column) -> Column:
    """The calendar date of feed text, NULL for other separators, empty text,
    impossible dates or NULL."""
    return F.when(text.rlike(FEED_DATE_PATTERN),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_iso_date(text: Column) -> Column:
    """A plain yyyy-mm-dd date, NULL when absent or invalid."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\s\S])"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def utc_midnight(date: Column) -> Column:
    """00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * F.lit(86400))


def month_name_padded(date: Column) -> Column:
    """English month name blank-padded on the right to nine characters."""
    return F.rpad(F.date_format(date, "MMMM"), 9, " ")


def calendar_columns(date: Column) -> list[Column]:
    """Day, month, quarter, calendar year, weekday (Sunday = 1) and ISO week.

    The ISO week is paired with the calendar year, so 2021-01-03 is year
    2021, week 53, weekday 1.
    """
    return [
        F.dayofmonth(date).alias("day"),
        F.month(date).alias("month"),
        F.quarter(date).alias("quarter"),
        F.year(date).alias("year"),
        F.dayofweek(date).alias("week_day"),
        F.weekofyear(date).alias("week"),
    ]


def days_before(as_of: dt.date, n: int) -> list[dt.date]:
    """The ``n`` days before ``as_of``, oldest first, ``as_of`` excluded."""
    return [as_of - dt.timedelta(days=k) for k in range(n, 0, -1)]


def day_before(ds: dt.date) -> dt.date:
    return ds - dt.timedelta(days=1)


def as_date(value: object) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
