"""Watches over the feed: delays, repeated requests and unusual activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import ROWS_PER_BUCKET
from tickwise.functions.columns import time_then_id, window_start
from tickwise.operators.scan import order_buckets

HOUR_MS = 3_600_000
RETRY_MS = 60_000
# Quantile sketches keep ranks within 1/ACCURACY.
ACCURACY = 1000


def publish_delays(quotes: DataFrame) -> DataFrame:
    """Per hour of publication: quotes with a trade time, and the median and 95 % quantile of their delay.

    Quantiles come from sketches that merge, so an hour's delays are never sorted in one place; each is a real delay.
    """
    timed = quotes.where("tradeTime is not null").select(
        window_start("record_ms", HOUR_MS).alias("hour_ms"), (F.col("record_ms") - F.col("tradeTime")).alias("delay"))
    found = timed.groupBy("hour_ms").agg(
        F.count(F.lit(1)).alias("quotes"), F.percentile_approx("delay", [0.5, 0.95], ACCURACY).alias("at"))
    return found.select("hour_ms", "quotes", F.col("at")[0].alias("p50_ms"), F.col("at")[1].alias("p95_ms"))


def retries(requests: DataFrame, within_ms: int = RETRY_MS, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Requests that repeat the body of an earlier one at most ``within_ms`` before, and the last such request.

    The requests of a body are looked through in buckets of time, each in its own task; the first one of a bucket
    finds the one before it in a table of each bucket's last requests.
    """
    rows = requests.select("request_id", "received_ms", F.sha2("body", 256).alias("body"), time_then_id("received_ms", "request_id").alias("at"))
    rows = rows.withColumn("part", order_buckets(rows, "received_ms", rows_per_bucket).of())
    one = F.struct("request_id", "received_ms")
    near = rows.withColumn("before", F.lag(one).over(Window.partitionBy("body", "part").orderBy("at")))
    last = rows.groupBy("body", "part").agg(F.max_by(one, "at").alias("last"))
    carried = last.select("body", "part", F.lag("last").over(Window.partitionBy("body").orderBy("part")).alias("carried"))
    before = F.coalesce("before", "carried")
    return (near.join(carried, ["body", "part"]).withColumn("before", before)
            .withColumn("delay_ms", F.col("received_ms") - F.col("before.received_ms")).where(F.col("delay_ms") <= within_ms)
            .select("request_id", F.col("before.request_id").alias("retry_of"), "delay_ms"))


def unusual_activity(quotes: DataFrame, threshold: float = 6, least: float = 5) -> DataFrame:
    """Hours in which a symbol has far more or fewer quotes than its share of all quotes gives it.

    The score is the difference in standard deviations of a random count; hours with fewer than ``least``
    expected quotes are not judged.
    """
    found = quotes.groupBy("symbol", window_start("record_ms", HOUR_MS).alias("hour_ms")).agg(F.count(F.lit(1)).alias("quotes"))
    symbols = found.groupBy("symbol").agg(F.sum("quotes").alias("of_symbol"))
    # One row, with an entry for each hour of the log.
    hours = (found.groupBy("hour_ms").agg(F.sum("quotes").alias("of_hour"))
             .agg(F.collect_list(F.struct("hour_ms", "of_hour")).alias("hours"), F.sum("of_hour").alias("all")))
    expected = F.col("of_symbol") * F.col("hour.of_hour") / F.col("all")
    judged = (symbols.join(F.broadcast(hours))
              .withColumn("hours", F.filter("hours", lambda h: F.col("of_symbol") * h.of_hour / F.col("all") >= least))
              .select("symbol", "of_symbol", "all", F.explode("hours").alias("hour"))
              .select("symbol", "hour.hour_ms", expected.alias("expected")))
    scored = judged.join(found, ["symbol", "hour_ms"], "left").withColumn("quotes", F.coalesce("quotes", F.lit(0)))
    return (scored.withColumn("score", (F.col("quotes") - F.col("expected")) / F.sqrt("expected")).where(F.abs("score") >= threshold)
            .select("symbol", "hour_ms", "quotes", "expected", "score"))
