"""Scalar column expressions: routing, windows, case folding, instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickwise.config import DEFAULT_ROUTE, ROUTES, WINDOW_MS

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_upper(c: str | Column) -> Column:
    """Upper-cases ASCII letters only; every other character is left alone."""
    return F.translate(_col(c), _LOWER, _UPPER)


def unicode_upper_per_char(c: str | Column) -> Column:
    """Maps each character to its upper case one character at a time.

    A character whose upper case is longer than one character (such as the
    sharp s) is kept as it is, so the folded text has the same length.
    """
    chars = F.split(_col(c), "")
    upper = F.transform(chars, lambda ch: F.when(F.length(F.upper(ch)) == 1, F.upper(ch)).otherwise(ch))
    return F.array_join(upper, "")


def route(c: str | Column = "symbol", routes=ROUTES, default: str = DEFAULT_ROUTE) -> Column:
    """First matching branch, comparing the whole symbol ignoring ASCII case."""
    folded = ascii_upper(c)
    expr = None
    for literal, name in routes:
        cond = folded == F.lit(literal.upper())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def window_start(ms: str | Column = "record_ms", size_ms: int = WINDOW_MS) -> Column:
    """Epoch-aligned start of the tumbling window holding ``ms`` (floor)."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(size_ms).cast("long"))


def ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant."""
    return F.timestamp_millis(_col(ms))


def time_then_id(ms: str | Column, number: str | Column) -> Column:
    """One number that orders records by a time, then by an id; aggregates by hash, unlike a struct."""
    more_than_any_id = F.lit("20000000000000000000").cast(DecimalType(20, 0))
    return (_col(ms).cast(DecimalType(18, 0)) * more_than_any_id + _col(number)).cast(DecimalType(38, 0))
