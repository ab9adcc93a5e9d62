"""The queryable window store and the published changelogs.

The window-count changelog carries one update per window revision.  The
store keeps, per (symbol, startTime), the update with the greatest ``seq``;
it is keyed by symbol *and* window, never by symbol alone.  Reducing with
``max_by(..., seq)`` is unchanged by replayed copies, so no dedup shuffle
is needed, and the reduction hash-aggregates map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import DAY_MS, MINUTE_MS, RETENTION_MS, WINDOW_MS
from tickwise.functions.columns import ms_to_timestamp
from tickwise.operators.scan import distinct_by_seq_within


def window_store(updates: DataFrame) -> DataFrame:
    """Last update per (symbol, startTime): symbol, startTime, endTime, count."""
    return updates.groupBy("symbol", "startTime").agg(
        F.max_by("endTime", "seq").alias("endTime"), F.max_by("count", "seq").alias("count"))


def retained(store: DataFrame, stream_ms: int | Column, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Windows still queryable at ``stream_ms``: those starting after ``stream_ms - retention``."""
    cut = (F.lit(stream_ms) if not isinstance(stream_ms, Column) else stream_ms) - F.lit(retention_ms)
    return store.where(F.col("startTime") > cut)


def window_store_as_of(updates: DataFrame, at_ms: int, retention_ms: int = RETENTION_MS) -> DataFrame:
    """The store as it stood at ``at_ms``: updates published by then, retention applied.

    Both conditions are plain column filters, so they reach the Parquet scan.
    """
    published = updates.where((F.col("record_ms") <= F.lit(at_ms))
                              & (F.col("startTime") > F.lit(at_ms - retention_ms)))
    return window_store(published)


def count_in_interval(updates: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Sums stored window counts whose start lies in ``[from_ms, to_ms]``, per symbol.

    Whole windows are selected by their start; the bounds are echoed.  The
    start filter is pushed to the scan before the store is reduced, which is
    exact because startTime is part of the store key.
    """
    selected = window_store(updates.where(F.col("startTime").between(F.lit(from_ms), F.lit(to_ms))))
    return (selected.groupBy("symbol").agg(F.sum("count").cast("long").alias("count"))
            .select("symbol", "count", F.lit(from_ms).cast("long").alias("start_ms"),
                    F.lit(to_ms).cast("long").alias("end_ms")))


def past_minutes_bounds(now_ms: int, minutes: int) -> tuple[int, int]:
    """``[now - minutes, now]`` in 64-bit milliseconds (no 32-bit wrap-around)."""
    return int(now_ms) - int(minutes) * MINUTE_MS, int(now_ms)


def count_past_minutes(updates: DataFrame, now_ms: int, minutes: int) -> DataFrame:
    """Quotes per symbol in the stored windows of the past ``minutes`` before ``now_ms``."""
    lo, hi = past_minutes_bounds(now_ms, minutes)
    counted = count_in_interval(updates, lo, hi)
    return counted.select("symbol", "count", ms_to_timestamp(F.col("start_ms")).alias("start"),
                          ms_to_timestamp(F.col("end_ms")).alias("end"))


def changelog_anomalies(updates: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Every distinct update breaking a changelog rule, one row per broken rule.

    Rules: ``misaligned`` start, ``bad_end``, ``non_positive`` count,
    ``count_decrease`` against the previous update of the same window, and
    ``before_start`` emission.  The previous-update lookup is a window per
    (symbol, startTime), a group that holds one window's revisions only;
    copies are dropped in the same shuffle.
    """
    distinct = distinct_by_seq_within(updates, ["symbol", "startTime"])
    prev = F.lag("count").over(Window.partitionBy("symbol", "startTime").orderBy("seq"))
    checked = distinct.withColumn("_prev", prev)
    rules = [
        ("misaligned", F.pmod(F.col("startTime"), F.lit(size_ms)) != 0),
        ("bad_end", F.col("endTime") != F.col("startTime") + F.lit(size_ms)),
        ("non_positive", F.col("count") < 1),
        ("count_decrease", F.col("count") < F.col("_prev")),
        ("before_start", F.col("record_ms") < F.col("startTime")),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in rules]),
                        lambda p: p.isNotNull())
    return (checked.withColumn("_problems", problems)
            .where(F.size("_problems") > 0)
            .withColumn("problem", F.explode("_problems"))
            .drop("_problems", "_prev"))


def compact_totals(updates: DataFrame) -> DataFrame:
    """Each symbol's total from its greatest-seq update, as log compaction keeps it."""
    return updates.groupBy("symbol").agg(F.max_by("count", "seq").alias("count"))


def changelog_reconcile(total_updates: DataFrame, window_updates: DataFrame) -> DataFrame:
    """Last published total against the sum of last published window counts, per symbol."""
    totals = compact_totals(total_updates).withColumnRenamed("count", "total")
    windowed = (window_store(window_updates).groupBy("symbol")
                .agg(F.sum("count").cast("long").alias("windowed")))
    return (totals.join(windowed, "symbol", "full")
            .withColumn("difference", F.col("total") - F.col("windowed"))
            .select("symbol", "total", "windowed", "difference"))


def day_of(ms: str | Column = "startTime") -> Column:
    """Day number of an epoch-millisecond time, the store's partition column."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.floor(c / F.lit(DAY_MS)).cast("long")
