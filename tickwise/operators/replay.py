"""Replies to recorded read requests, as the application would have given them.

A count of quotes in a range of windows is the difference of two running counts, so that a request meets two records and
not every window that it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.config import MINUTE_MS, RETENTION_MS, ROWS_PER_BUCKET, WINDOW_MS
from tickwise.functions.columns import time_then_id
from tickwise.functions.responses import body, instant_text, number_text, quoted
from tickwise.operators.scan import asof_latest, order_buckets, running_count


def leverage_when_received(requests: DataFrame, updates: DataFrame, time_col: str = "record_ms") -> DataFrame:
    """Adds ``leverage``: of the symbol's updates received by ``time_col``, the last one's value.

    Updates have request_id, symbol, leverage and record_ms, the time of arrival.
    """
    ordered = updates.select("symbol", "leverage", "record_ms", time_then_id("record_ms", "request_id").alias("arrival"))
    found = asof_latest(requests, ordered, "symbol", time_col, "record_ms", "arrival", "leverage")
    return found.withColumn("leverage", F.col("_asof.value")).drop("_asof")


def quotes_in_windows(requests: DataFrame, quotes: DataFrame, size_ms: int = WINDOW_MS, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """(request_id, count): the symbol's quotes received by ``to_ms`` whose window starts at ``from_ms`` or later."""
    placed = quotes.select("request_id", "symbol", "record_ms")
    placed = placed.withColumn("_b", order_buckets(placed, "record_ms", rows_per_bucket).of())
    counted = running_count(placed, ["symbol"], ["record_ms", "request_id"], "_b", out="n").select("symbol", "record_ms", "n")
    first_start = F.ceil(F.col("from_ms") / F.lit(size_ms)) * F.lit(size_ms)
    ends = F.array(F.struct(F.lit(1).alias("sign"), F.col("to_ms").alias("at")), F.struct(F.lit(-1).alias("sign"), (first_start - 1).alias("at")))
    probes = requests.select("request_id", "symbol", F.explode(ends).alias("end")).select("request_id", "symbol", "end.sign", "end.at")
    found = asof_latest(probes, counted, "symbol", "at", "record_ms", "n", "n", rows_per_bucket=rows_per_bucket)
    total = F.sum(F.col("sign") * F.coalesce("_asof.value", F.lit(0)))
    return found.groupBy("request_id").agg(F.greatest(total, F.lit(0)).alias("count"))


def _reply(known: Column, text: Column) -> list[Column]:
    return [F.when(known, 200).otherwise(204).alias("status"), F.when(known, text).alias("body")]


def replies(reads: DataFrame, quotes: DataFrame, updates: DataFrame, retention_ms: int = RETENTION_MS) -> DataFrame:
    """(request_id, status, body): the reply to each ``leverage`` and ``count`` request.

    A request sees the accepted quotes and updates that were received by its time.  It gets 204 if there is nothing to tell,
    and 400 if it lacks its minutes.
    """
    asked = reads.where("kind = 'leverage'").select("request_id", "symbol", "requested_ms")
    leverage = leverage_when_received(asked, updates, "requested_ms").select(
        "request_id", *_reply(F.col("leverage").isNotNull(), body(F.col("symbol"), leverage=number_text(F.col("leverage")))))
    counts = reads.where("kind = 'count'")
    whole = counts.where("past_minutes is not null").select(
        "request_id", "symbol", F.col("requested_ms").alias("to_ms"), (F.col("requested_ms") - F.col("past_minutes").cast("long") * MINUTE_MS).alias("start_ms"))
    kept = whole.withColumn("from_ms", F.greatest(F.col("start_ms"), F.col("to_ms") - retention_ms + 1))
    text = body(F.col("symbol"), count=F.col("count").cast("string"), start=quoted(instant_text(F.col("start_ms"))), end=quoted(instant_text(F.col("to_ms"))))
    counted = kept.join(quotes_in_windows(kept, quotes), "request_id", "left").select("request_id", *_reply(F.coalesce(F.col("count") > 0, F.lit(False)), text))
    refused = counts.where("past_minutes is null").select("request_id", F.lit(400).alias("status"), F.lit(None).cast("string").alias("body"))
    return leverage.unionByName(counted).unionByName(refused)
