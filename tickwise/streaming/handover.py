"""Starts the live quote dataflow from a history that was processed in batch.

The log's records up to a cut are processed at once: routed with the leverage in force when they were
published, and counted.  The results are stored as the state that ``start_topology`` finds before its first
micro-batch.  The live streams may then read the whole log: what the history held is known by its offset, so a copy that
turns up later adds nothing, and a window across the cut is counted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import GRACE_MS, WINDOW_MS
from tickwise.operators.quotes import quarantine_reasons
from tickwise.operators.windows import quotes_with_stream_time, window_counts_on_time
from tickwise.plans.backfill import processed_at_arrival
from tickwise.sources.logs import leverage_rows, valid_quotes
from tickwise.sources.sinks import CommittedTable
from tickwise.streaming.common import remember
from tickwise.streaming.publish import BEFORE_STREAM, TOTALS, WINDOWS, PublishedCounts, StreamTime


def middle_of(quote_log: DataFrame) -> int:
    """The offset half way between a log's first and last; 0 for an empty log."""
    ends = quote_log.agg(F.min("seq").alias("low"), F.max("seq").alias("high")).first()
    return 0 if ends["low"] is None else (ends["low"] + ends["high"]) // 2


def load_history(spark: SparkSession, quote_log: DataFrame, leverage_log: DataFrame, cut_seq: int, out_path: str,
                 grace_ms: int = GRACE_MS, size_ms: int = WINDOW_MS) -> None:
    """Processes the records with ``seq < cut_seq`` and stores them as the state before the first micro-batch.

    Done once for each ``out_path``: a later call changes nothing, whatever its cut.
    """
    processed = CommittedTable(spark, f"{out_path}/processed")
    if processed.is_committed(BEFORE_STREAM):
        return
    history = quote_log.where(F.col("seq") < F.lit(cut_seq))
    quotes = valid_quotes(history).select("seq", "symbol").distinct()
    totals = PublishedCounts(spark, f"{out_path}/total_counts", TOTALS)
    totals.begin_with(quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("count")))
    windows = PublishedCounts(spark, f"{out_path}/window_counts", WINDOWS)
    windows.begin_with(window_counts_on_time(quotes_with_stream_time(history, grace_ms, size_ms)))
    StreamTime(spark, f"{windows.path}/stream_time").advance(valid_quotes(history), BEFORE_STREAM)
    table = leverage_rows(leverage_log).groupBy("symbol").agg(F.max_by("leverage", "seq").alias("leverage"), F.max("seq").alias("seq"))
    CommittedTable(spark, f"{out_path}/leverage/snapshots").write(table, BEFORE_STREAM, key_column="batch_id")
    CommittedTable(spark, f"{out_path}/quarantine").write(quarantine_reasons(history), BEFORE_STREAM, key_column="batch_id")
    for stream in (out_path, totals.path, windows.path):
        # Copies may stay: offsets are only looked up, and dropping copies would shuffle the whole history each time.
        remember(history.select("seq"), BEFORE_STREAM, f"{stream}/seen")
    # Committed last: a load that stops before this is done again.
    processed.write(processed_at_arrival(history, leverage_log), BEFORE_STREAM, partition_by=["route"], key_column="batch_id")


def totals_at_handover(spark: SparkSession, out_path: str) -> DataFrame:
    """The history's total per symbol."""
    return PublishedCounts(spark, f"{out_path}/total_counts", TOTALS).snapshots.read(TOTALS, before_key=BEFORE_STREAM + 1).select("symbol", "count")
