"""Batch replay of the whole quote dataflow from both logs.

Rebuilds the processed quotes with the leverage in force at arrival, the
routed datasets, the final totals and the on-time window counts.  Each run
writes a new committed version of every output, so a rerun replaces what
readers see instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import GRACE_MS, ROWS_PER_BUCKET, WINDOW_MS
from tickwise.functions.columns import route
from tickwise.operators.leverage import leverage_at_arrival
from tickwise.operators.windows import quotes_with_stream_time, window_counts_on_time
from tickwise.schemas import _schema
from tickwise.sources.logs import leverage_rows, valid_quotes
from tickwise.sources.sinks import CommittedTable, next_version
from pyspark.sql.types import DoubleType, LongType, StringType

PROCESSED = _schema(("seq", LongType(), True), ("symbol", StringType(), True),
                    ("tradeValue", DoubleType(), True), ("tradeTime", LongType(), True),
                    ("record_ms", LongType(), True), ("leverage", DoubleType(), True),
                    ("route", StringType(), True))


def processed_at_arrival(quote_log: DataFrame, leverage_log: DataFrame,
                         rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Distinct quotes with the leverage in force at their publish time and their route."""
    raw = valid_quotes(quote_log).select("seq", "symbol", "tradeValue", "tradeTime", "record_ms")
    arrived = leverage_at_arrival(raw, leverage_rows(leverage_log), rows_per_bucket)
    return arrived.select("seq", "symbol", "tradeValue", "tradeTime", "record_ms", "leverage",
                          route("symbol").alias("route"))


def run_backfill(spark: SparkSession, quote_log: DataFrame, leverage_log: DataFrame, out_path: str,
                 grace_ms: int = GRACE_MS, size_ms: int = WINDOW_MS,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> dict[str, CommittedTable]:
    """Writes processed (partitioned by route), totals and on-time window counts as new versions."""
    tables = {name: CommittedTable(spark, f"{out_path}/{name}")
              for name in ("processed", "total_counts", "window_counts")}
    # The processed table is written first, so no other output is ever ahead of it.
    version = next_version(tables["processed"])
    processed = processed_at_arrival(quote_log, leverage_log, rows_per_bucket)
    tables["processed"].write(processed, version, partition_by=["route"], skip_committed=False)
    written = tables["processed"].read(PROCESSED, latest_only=True)
    totals = written.groupBy("symbol").agg(F.count(F.lit(1)).alias("count"))
    tables["total_counts"].write(totals, version, skip_committed=False)
    timed = quotes_with_stream_time(quote_log, grace_ms, size_ms, rows_per_bucket)
    tables["window_counts"].write(window_counts_on_time(timed), version, skip_committed=False)
    return tables
