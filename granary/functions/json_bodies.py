"""Parsing of landed API response bodies with Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from granary.functions.dates import parse_iso_date

# Members of an exchange-rate response other than the rates, whose values are
# checked one by one.
RATE_BODY_SCHEMA = "success boolean, timestamp bigint, base string, date string"
SYMBOL_BODY_SCHEMA = "success boolean, symbols map<string,string>"


def is_json_object(body: Column) -> Column:
    """True when the text is one complete JSON object (not HTML, an array or
    truncated text), with nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))


def number_map(json: Column, member: str) -> Column:
    """An object member as a map to doubles: NULL for a value that is not a
    number, and no map when the member is absent or no object."""
    values = F.try_variant_get(F.try_parse_json(json), f"$.{member}", "map<string,variant>")

    def number(_: Column, value: Column) -> Column:
        kind = F.schema_of_variant(value)
        return F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.try_variant_get(value, "$", "double"))
    return F.transform_values(values, number)


def rate_fields(body: Column) -> list[Column]:
    """Typed members of a rate response body."""
    parsed = F.from_json(body, RATE_BODY_SCHEMA)
    return [
        parsed["success"].alias("success"),
        parsed["timestamp"].alias("body_timestamp"),
        parsed["base"].alias("base"),
        parse_iso_date(parsed["date"]).alias("body_date"),
        number_map(body, "rates").alias("rates"),
    ]


def symbol_map(body: Column) -> Column:
    """The ``symbols`` object of a successful symbols payload, else NULL."""
    parsed = F.from_json(body, SYMBOL_BODY_SCHEMA)
    return F.when(is_json_object(body) & F.coalesce(parsed["success"], F.lit(False)),
                  parsed["symbols"])
