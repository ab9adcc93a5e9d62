"""One overview row per quoted symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import route
from tickwise.operators.leverage import latest_leverage


def symbol_summary(timed: DataFrame, leverage_records: DataFrame) -> DataFrame:
    """Volume, first and last publish time, route, active windows, late drops and leverage.

    ``timed`` is the output of ``quotes_with_stream_time``.  Quotes are first
    reduced per (symbol, window), then per symbol, so the distinct-window
    count needs no distinct aggregate over raw rows; both steps aggregate
    map-side, which keeps a hot symbol cheap.
    """
    late = F.col("late").cast("long")
    per_window = timed.groupBy("symbol", "startTime").agg(
        F.count(F.lit(1)).alias("_n"), F.min("record_ms").alias("_first"),
        F.max("record_ms").alias("_last"), F.sum(late).alias("_late"))
    per_symbol = per_window.groupBy("symbol").agg(
        F.sum("_n").cast("long").alias("quotes"), F.min("_first").alias("first_ms"),
        F.max("_last").alias("last_ms"), F.count(F.lit(1)).alias("windows"),
        F.sum("_late").cast("long").alias("late"))
    return (per_symbol.join(latest_leverage(leverage_records), "symbol", "left")
            .select("symbol", "quotes", "first_ms", "last_ms", route("symbol").alias("route"),
                    "windows", "late", "leverage"))
