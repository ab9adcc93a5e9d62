"""Read requests answered in bulk: past-minutes counts and the windows behind them.

A count request selects the stored windows of exactly its symbol whose start
lies in ``[requested_ms - past_minutes * 60000, requested_ms]`` and that are
still retained at request time.  Requests are matched to windows with an
equi-join on (symbol, hour of window start): each request expands to the at
most 25 hours its retained range covers, so a hot symbol's requests and
windows meet hour by hour instead of all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.config import MINUTE_MS, RETENTION_MS
from tickwise.functions.columns import ms_to_timestamp
from tickwise.operators.scan import asof_latest

HOUR_MS = 3_600_000


def count_requests(read_requests: DataFrame) -> DataFrame:
    """Past-minutes count requests with their bounds ``from_ms`` and ``to_ms``."""
    reqs = read_requests.where((F.col("kind") == "count") & F.col("past_minutes").isNotNull())
    return reqs.select(
        "request_id", "symbol", "requested_ms",
        (F.col("requested_ms") - F.col("past_minutes").cast("long") * F.lit(MINUTE_MS)).alias("from_ms"),
        F.col("requested_ms").alias("to_ms"))


def _request_hours(requests: DataFrame, retention_ms: int) -> DataFrame:
    lo = F.greatest(F.col("from_ms"), F.col("requested_ms") - F.lit(retention_ms) + F.lit(1))
    hi = F.col("to_ms")
    usable = requests.withColumn("_lo", lo).where(F.col("_lo") <= hi)
    hours = F.sequence(F.floor(F.col("_lo") / HOUR_MS).cast("long"),
                       F.floor(hi / HOUR_MS).cast("long"))
    return usable.withColumn("_hour", F.explode(hours))


def _candidate_pairs(requests: DataFrame, windows: DataFrame, retention_ms: int) -> DataFrame:
    r = _request_hours(requests, retention_ms)
    w = windows.withColumn("_hour", F.floor(F.col("startTime") / HOUR_MS).cast("long"))
    cond = ((r["symbol"] == w["symbol"]) & (r["_hour"] == w["_hour"])
            & w["startTime"].between(r["_lo"], r["to_ms"]))
    return r.join(w, cond, "inner").drop(w["symbol"]).drop(w["_hour"])


def fetch_windows(requests: DataFrame, updates: DataFrame,
                  retention_ms: int = RETENTION_MS) -> DataFrame:
    """The individual windows the store held for each request at request time.

    A request first meets each selected window once, however often that was
    revised, if it was published by then.  These pairs are the rows of the
    answer; the as-of scan then finds the revision each of them saw.
    """
    window = F.struct("symbol", "startTime").alias("window")
    published = updates.groupBy("symbol", "startTime").agg(F.min("record_ms").alias("first_ms"))
    seen = (_candidate_pairs(requests, published, retention_ms)
            .where(F.col("first_ms") <= F.col("requested_ms")).select("request_id", "requested_ms", window))
    revisions = updates.select(window, "record_ms", "seq", F.struct("endTime", "count").alias("state"))
    found = asof_latest(seen, revisions, "window", "requested_ms", "record_ms", "seq", "state")
    return found.select("request_id", "window.symbol", "window.startTime", "_asof.value.endTime", "_asof.value.count")


def fetch_static_windows(requests: DataFrame, store: DataFrame,
                         retention_ms: int = RETENTION_MS) -> DataFrame:
    """The windows of a fixed store (no publish times) each request selects."""
    pairs = _candidate_pairs(requests, store.select("symbol", "startTime", "endTime", "count"),
                             retention_ms)
    return pairs.select("request_id", "symbol", "startTime", "endTime", "count")


def sum_per_request(requests: DataFrame, fetched: DataFrame) -> DataFrame:
    """One row per request with a selected window: the count sum and the bounds as instants."""
    sums = fetched.groupBy("request_id").agg(F.sum("count").cast("long").alias("count"))
    return (requests.join(sums, "request_id", "inner")
            .select("request_id", "symbol", "count", ms_to_timestamp(F.col("from_ms")).alias("start"),
                    ms_to_timestamp(F.col("to_ms")).alias("end")))
