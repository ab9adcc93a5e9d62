"""Texts of response bodies: JSON with exact numbers, and instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(value: Column) -> Column:
    """A double as decimal text that reads back equal: ``120.0``, and from ten million on ``1.2E+7``."""
    text = F.when(value == 0, "0.0").otherwise(value.cast("string"))
    return F.regexp_replace(text, "E([0-9])", "E+$1")


def instant_text(ms: Column) -> Column:
    """Epoch milliseconds as an ISO instant in UTC, without a fraction where it is zero."""
    at = F.timestamp_millis(ms)
    fraction = F.when(F.pmod(ms, F.lit(1000)) == 0, "").otherwise(F.date_format(at, ".SSS"))
    return F.concat(F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z"))


def body(symbol: Column, **numbers: Column) -> Column:
    """A JSON object of the symbol and further fields, whose values are JSON texts already."""
    start = F.to_json(F.struct(symbol.alias("symbol")))
    fields = [F.concat(F.lit(f',"{name}":'), value) for name, value in numbers.items()]
    return F.concat(F.substring(start, F.lit(1), F.length(start) - 1), *fields, F.lit("}"))


def quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), text, F.lit('"'))
