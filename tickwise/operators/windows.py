"""Tumbling-window counts, stream time, late records and the count changelogs.

A quote's window is the 30-second, epoch-aligned interval holding its publish
time ``record_ms``; ``tradeTime`` plays no part.  Stream time at a quote is
the greatest ``record_ms`` over all quotes up to it in log (``seq``) order;
a quote is late once its window ended at least ``grace`` before that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import GRACE_MS, ROWS_PER_BUCKET, WINDOW_MS
from tickwise.functions.columns import route, window_start
from tickwise.operators.scan import (distinct_by_seq_within, order_buckets, running_count,
                                     running_max_global)
from tickwise.sources.logs import valid_quotes


def with_window(df: DataFrame, time_col: str = "record_ms", size_ms: int = WINDOW_MS) -> DataFrame:
    """Adds ``startTime`` and ``endTime`` of the tumbling window holding ``time_col``."""
    start = window_start(time_col, size_ms)
    return df.withColumn("startTime", start).withColumn("endTime", start + F.lit(size_ms))


def count_per_window(quotes: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Quotes per symbol and window, late ones included."""
    return (with_window(quotes.select("symbol", "record_ms"), size_ms=size_ms)
            .groupBy("symbol", "startTime", "endTime").agg(F.count(F.lit(1)).alias("count")))


def quotes_with_stream_time(quote_log: DataFrame, grace_ms: int = GRACE_MS,
                            size_ms: int = WINDOW_MS,
                            rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Distinct quotes with ``stream_ms``, their window and a ``late`` flag.

    Copies are dropped in the same shuffle that orders the log into seq
    buckets, so the global running maximum costs one exchange of the log
    (its per-bucket carry-in aggregates map-side from the raw rows).  The
    seq bucket is kept as ``_qb`` for later ordered scans.
    """
    rows = valid_quotes(quote_log).select("seq", "symbol", "record_ms")
    buckets = order_buckets(rows, "seq", rows_per_bucket)
    rows = rows.withColumn("_qb", buckets.of())
    q = distinct_by_seq_within(rows, ["_qb"], buckets)
    q = running_max_global(q, "record_ms", "seq", buckets, "_qb", "stream_ms", carry_source=rows)
    q = with_window(q, size_ms=size_ms)
    return q.withColumn("late", F.col("endTime") <= F.col("stream_ms") - F.lit(grace_ms))


def late_records(timed: DataFrame) -> DataFrame:
    """Quotes left out of window counts, with the stream time that closed their window."""
    return timed.where("late").select("seq", "symbol", "record_ms", "stream_ms")


def window_counts_on_time(timed: DataFrame) -> DataFrame:
    """Window counts without late quotes, as the window store holds them."""
    return (timed.where(~F.col("late"))
            .groupBy("symbol", "startTime", "endTime").agg(F.count(F.lit(1)).alias("count")))


def window_count_changelog(timed: DataFrame) -> DataFrame:
    """Each window's count after every non-late quote, in log order."""
    on_time = timed.where(~F.col("late")).select("seq", "symbol", "startTime", "endTime", "_qb")
    counted = running_count(on_time, ["symbol", "startTime"], "seq", "_qb")
    return counted.select("seq", "symbol", "startTime", "endTime", "count")


def total_count_changelog(quote_log: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each symbol's running total after every quote, in log order.

    The log is shuffled once by (symbol, seq bucket): copies are dropped
    there and the running count runs per bucket with a carry-in from earlier
    buckets, so a hot symbol is spread over all its buckets.
    """
    q = valid_quotes(quote_log).select("seq", "symbol")
    buckets = order_buckets(q, "seq", rows_per_bucket)
    q = distinct_by_seq_within(q.withColumn("_qb", buckets.of()), ["symbol", "_qb"], buckets)
    return running_count(q, ["symbol"], "seq", "_qb").select("seq", "symbol", "count")


def window_total_reconcile(timed: DataFrame) -> DataFrame:
    """Per symbol: total quotes, quotes counted in windows and late drops."""
    late = F.col("late").cast("long")
    return (timed.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.sum(F.lit(1) - late).alias("windowed"),
                 F.sum(late).alias("late")))


def route_window_counts(quotes: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Quotes per route branch and window, late ones included."""
    return (with_window(quotes.select(route("symbol").alias("route"), "record_ms"), size_ms=size_ms)
            .groupBy("route", "startTime", "endTime").agg(F.count(F.lit(1)).alias("count")))


def approx_active_symbols_per_window(quote_rows: DataFrame, rsd: float = 0.02,
                                     size_ms: int = WINDOW_MS) -> DataFrame:
    """Estimated distinct symbols per window (HyperLogLog++ sketches).

    Replayed copies repeat their symbol, so they cannot change a distinct
    count: the raw rows are sketched map-side without a dedup shuffle, and
    only fixed-size sketches (about 3 KB at the default ``rsd``) cross the
    network.  A relative standard error of 2 % keeps estimates within 5 %
    plus one; small counts are estimated by linear counting, nearly exactly.
    """
    return (with_window(quote_rows.select("symbol", "record_ms"), size_ms=size_ms)
            .groupBy("startTime", "endTime")
            .agg(F.approx_count_distinct("symbol", rsd).alias("approx_symbols")))


def heavy_symbols(quotes: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of all quotes, with their counts."""
    per = quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("approx_count"))
    total = quotes.agg(F.count(F.lit(1)).alias("total"))  # one row
    return (per.join(F.broadcast(total), F.col("approx_count") >= F.lit(share) * F.col("total"))
            .select("symbol", "approx_count"))
