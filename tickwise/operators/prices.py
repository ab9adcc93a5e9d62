"""Prices of quotes: exact medians, faulty prices, bars, and a snapshot of the market.

A price is faulty if it is zero or negative, or at least ``TOO_HIGH`` times its symbol's median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import DAY_MS, ROWS_PER_BUCKET, WINDOW_MS
from tickwise.functions.columns import time_then_id
from tickwise.operators.joins import bounded_lookup
from tickwise.operators.windows import with_window
from tickwise.session import checkpoint_dir
from tickwise.sources.logs import quotes

TOO_HIGH = 500_000
# Parts into which a median's value range is cut at a time.
PARTS = 1024


def exact_medians(values: DataFrame, key: str, value: str, rows_at_once: int = ROWS_PER_BUCKET) -> DataFrame:
    """(key, median): the middle value of each key, the lower one of two.

    Each round counts the values in equal parts of a key's range and goes on with the part that holds the
    median, until few enough values are left to be sorted in one task.  So a key with a third of all rows is
    spread over all tasks.  ``value`` is a double, never null or NaN.
    """
    values = values.select(F.col(key).alias("_k"), F.col(value).alias("_v"))
    ranges = values.groupBy("_k").agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.count(F.lit(1)).alias("_held"))
    ranges = bounded_lookup(ranges.withColumn("_rank", F.floor((F.col("_held") + 1) / 2)))
    inside = F.col("_v").between(F.col("_low"), F.col("_high"))
    while not ranges.where((F.col("_held") > rows_at_once) & (F.col("_low") < F.col("_high"))).isEmpty():
        share = (F.col("_v") - F.col("_low")) / (F.col("_high") - F.col("_low"))
        part = F.when(F.col("_v") >= F.col("_high"), PARTS - 1).otherwise(F.least(F.lit(PARTS - 2), F.floor(share * (PARTS - 1))))
        counted = (values.join(ranges, "_k").where(inside).groupBy("_k", "_rank", part.alias("_part"))
                   .agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.count(F.lit(1)).alias("_held")))
        upto = F.sum("_held").over(Window.partitionBy("_k").orderBy("_part"))  # PARTS rows at most
        ranges = bounded_lookup(counted.withColumn("_upto", upto).where(F.col("_rank").between(F.col("_upto") - F.col("_held") + 1, F.col("_upto")))
                                .select("_k", "_low", "_high", "_held", (F.col("_rank") - F.col("_upto") + F.col("_held")).alias("_rank")))
    left = values.join(ranges, "_k").where(inside).groupBy("_k", "_rank", "_v").agg(F.count(F.lit(1)).alias("_n"))
    reached = left.withColumn("_upto", F.sum("_n").over(Window.partitionBy("_k").orderBy("_v"))).where(F.col("_upto") >= F.col("_rank"))
    return reached.groupBy(F.col("_k").alias(key)).agg(F.min("_v").alias("median"))


def checked_prices(quote_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct quotes with ``problem``: ``zero``, ``negative``, ``too_high``, or null for a sound price.  NaN prices are left out."""
    checkpoint_dir(quote_log.sparkSession)
    priced = quotes(quote_log, ["symbol", "tradeValue", *(columns or [])]).where(~F.isnan("tradeValue")).checkpoint()
    medians = exact_medians(priced.where(F.col("tradeValue") > 0), "symbol", "tradeValue")
    problem = (F.when(F.col("tradeValue") == 0, "zero").when(F.col("tradeValue") < 0, "negative")
               .when(F.col("tradeValue") >= F.col("median") * TOO_HIGH, "too_high"))
    return priced.join(bounded_lookup(medians), "symbol", "left").withColumn("problem", problem).drop("median")


def price_anomalies(quote_log: DataFrame) -> DataFrame:
    """The quotes with a faulty price, and what is wrong."""
    return checked_prices(quote_log).where("problem is not null").select("seq", "symbol", "tradeValue", "problem")


def price_bars(quote_log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Open, high, low and close of the sound prices per symbol and window of publish time."""
    sound = with_window(checked_prices(quote_log, ["record_ms"]).where("problem is null"), size_ms=size_ms)
    sound = sound.withColumn("at", time_then_id("record_ms", "seq"))
    return sound.groupBy("symbol", "startTime", "endTime").agg(
        F.min_by("tradeValue", "at").alias("open"), F.max("tradeValue").alias("high"),
        F.min("tradeValue").alias("low"), F.max_by("tradeValue", "at").alias("close"), F.count(F.lit(1)).alias("count"))


def market_snapshot(quote_log: DataFrame, leverage_table: DataFrame, at_ms: int) -> DataFrame:
    """Each symbol's last sound price at ``at_ms``, its change since the day before, the day's range and the leverage."""
    day = at_ms // DAY_MS * DAY_MS
    known = checked_prices(quote_log, ["record_ms"]).where(F.col("problem").isNull() & (F.col("record_ms") <= at_ms))
    known = known.withColumn("at", time_then_id("record_ms", "seq"))
    today = F.col("record_ms") >= day
    prices = known.groupBy("symbol").agg(
        F.max_by("tradeValue", "at").alias("price"), F.max("record_ms").alias("price_ms"),
        F.max_by("tradeValue", F.when(~today, F.col("at"))).alias("previous_close"),
        F.max(F.when(today, F.col("tradeValue"))).alias("high"), F.min(F.when(today, F.col("tradeValue"))).alias("low"))
    return prices.join(leverage_table, "symbol", "left").select(
        "symbol", "price", "price_ms", "previous_close", (F.col("price") - F.col("previous_close")).alias("change"), "high", "low", "leverage")
