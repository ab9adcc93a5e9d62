"""The whole quote dataflow as streams, and requests answered as they arrive.

The dataflow runs as separate streaming queries at the same time, each with its
own checkpoint, over the same input: the leverage table kept from the leverage
stream, the processed quotes (enriched with the leverage table as it stands
at each micro-batch, routed three ways), the running totals and the window
counts.  Spark streams do not share scans, so each query reads the input.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tickwise.config import DAY_MS, GRACE_MS, RETENTION_MS, WINDOW_MS
from tickwise.functions.columns import route
from tickwise.operators import ingest as ing
from tickwise.operators import services as svc
from tickwise.operators.joins import bounded_lookup
from tickwise.operators.scan import order_buckets, running_count
from tickwise.operators.store import day_of
from tickwise.schemas import QUOTE_LOG, REQUESTS, _schema
from tickwise.sources.sinks import CommittedTable
from tickwise.streaming.common import RunningStreams, run_until_caught_up, unseen_records
from tickwise.streaming.publish import publish_totals, publish_window_counts
from tickwise.streaming.tables import leverage_table, sync_leverage_table


PROCESSED = _schema(("seq", LongType(), True), ("symbol", StringType(), True),
                    ("tradeValue", DoubleType(), True), ("tradeTime", LongType(), True),
                    ("record_ms", LongType(), True), ("leverage", DoubleType(), True),
                    ("route", StringType(), True), ("batch_id", LongType(), True))
QUOTE_QUARANTINE = _schema(*[(f.name, f.dataType, True) for f in QUOTE_LOG.fields],
                           ("reason", StringType(), True), ("batch_id", LongType(), True))
LEVERAGE_ANSWERS = _schema(("request_id", LongType(), True), ("symbol", StringType(), True),
                           ("leverage", DoubleType(), True), ("batch_id", LongType(), True))
COUNT_ANSWERS = _schema(("request_id", LongType(), True), ("symbol", StringType(), True),
                        ("count", LongType(), True), ("start", TimestampType(), True),
                        ("end", TimestampType(), True), ("batch_id", LongType(), True))
QUOTE_LOG_OUT = _schema(("request_id", LongType(), True), ("symbol", StringType(), True),
                        ("tradeValue", DoubleType(), True), ("tradeTime", LongType(), True),
                        ("record_ms", LongType(), True), ("seq", LongType(), True),
                        ("day", LongType(), True))
LEVERAGE_LOG_OUT = _schema(("request_id", LongType(), True), ("symbol", StringType(), True),
                           ("leverage", DoubleType(), True), ("record_ms", LongType(), True),
                           ("seq", LongType(), True), ("day", LongType(), True))
_SEQ_MARK = _schema(("last_seq", LongType(), True), ("batch_id", LongType(), True))
REJECTS = _schema(*[(f.name, f.dataType, True) for f in REQUESTS.fields],
                  ("reason", StringType(), True), ("day", LongType(), True))


def enrich_processed(spark: SparkSession, quote_stream: DataFrame, leverage_path: str,
                     out_path: str, checkpoint: str, run: Callable = run_until_caught_up) -> CommittedTable:
    """Processed quotes: each micro-batch joined to the leverage table as it stands, then routed.

    Records with a null key or value are quarantined with a reason.  A later
    leverage update never changes or re-emits a row already published.
    """
    processed = CommittedTable(spark, f"{out_path}/processed")
    quarantine = CommittedTable(spark, f"{out_path}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if processed.is_committed(batch_id):
            return
        batch = unseen_records(batch, batch_id, f"{out_path}/seen")
        bad = batch.where(F.col("symbol").isNull() | F.col("tradeValue").isNull())
        reason = F.when(F.col("symbol").isNull(), F.lit("null_key")).otherwise(F.lit("null_value"))
        quarantine.write(bad.withColumn("reason", reason), batch_id, key_column="batch_id")
        table = bounded_lookup(leverage_table(spark, leverage_path))
        good = batch.where(F.col("symbol").isNotNull() & F.col("tradeValue").isNotNull())
        enriched = (good.join(table, "symbol", "left")
                    .select("seq", "symbol", "tradeValue", "tradeTime", "record_ms", "leverage",
                            route("symbol").alias("route")))
        processed.write(enriched, batch_id, partition_by=["route"], key_column="batch_id")

    run(quote_stream.writeStream.foreachBatch(handle), checkpoint)
    return processed


def start_topology(spark: SparkSession, quote_stream_factory, leverage_stream: DataFrame,
                   out_path: str, checkpoint_path: str, grace_ms: int = GRACE_MS,
                   size_ms: int = WINDOW_MS, every: str | None = None) -> tuple[dict[str, object], RunningStreams]:
    """Starts the leverage table, processed quotes, totals and window counts streams; returns what they keep, and them.

    Leverage goes on changing while quotes flow: a quote gets what the table holds when its micro-batch is processed.
    The quotes start once the first leverage updates are in the table.  With ``every``, a least time between
    micro-batches such as ``"10 seconds"``, the streams run until they are stopped.
    ``quote_stream_factory`` returns a new streaming DataFrame of the quote
    log for each query that reads it.
    """
    streams = RunningStreams(every)
    try:
        leverage_path = sync_leverage_table(spark, leverage_stream, f"{out_path}/leverage", f"{checkpoint_path}/leverage", run=streams)
        updates = CommittedTable(spark, f"{leverage_path}/upserts")
        while streams.queries[0].isActive and updates.latest_key() is None:
            time.sleep(0.2)
        processed = enrich_processed(spark, quote_stream_factory(), leverage_path, out_path, f"{checkpoint_path}/processed", run=streams)
        totals = publish_totals(spark, quote_stream_factory(), f"{out_path}/total_counts", f"{checkpoint_path}/total_counts", run=streams)
        windows = publish_window_counts(spark, quote_stream_factory(), f"{out_path}/window_counts",
                                        f"{checkpoint_path}/window_counts", grace_ms, size_ms, run=streams)
    except BaseException:
        streams.stop()
        raise
    return {"leverage": leverage_path, "processed": processed, "totals": totals, "windows": windows}, streams


def run_topology(spark: SparkSession, quote_stream_factory, leverage_stream: DataFrame,
                 out_path: str, checkpoint_path: str, grace_ms: int = GRACE_MS,
                 size_ms: int = WINDOW_MS) -> dict[str, object]:
    """Runs the streams of ``start_topology`` until all have caught up with their input."""
    kept, streams = start_topology(spark, quote_stream_factory, leverage_stream, out_path, checkpoint_path, grace_ms, size_ms)
    streams.wait()
    return kept


def answer_leverage_requests(spark: SparkSession, request_stream: DataFrame, leverage_path: str,
                             out_path: str, checkpoint: str) -> CommittedTable:
    """Answers each leverage read request with the leverage table as it stands."""
    answers = CommittedTable(spark, out_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        asked = batch.where(F.col("kind") == "leverage").select("request_id", "symbol")
        table = bounded_lookup(leverage_table(spark, leverage_path))
        found = asked.join(table, "symbol", "inner").select("request_id", "symbol", "leverage")
        answers.write(found, batch_id, key_column="batch_id")

    run_until_caught_up(request_stream.writeStream.foreachBatch(handle), checkpoint)
    return answers


def answer_count_requests(spark: SparkSession, request_stream: DataFrame, store_reader,
                          out_path: str, checkpoint: str,
                          retention_ms: int = RETENTION_MS) -> CommittedTable:
    """Answers each past-minutes count request against the live window store.

    ``store_reader()`` returns the window store (symbol, startTime, endTime,
    count) as it stands when the micro-batch runs.
    """
    answers = CommittedTable(spark, out_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = svc.count_requests(batch)
        fetched = svc.fetch_static_windows(requests, store_reader(), retention_ms)
        answers.write(svc.sum_per_request(requests, fetched), batch_id, key_column="batch_id")

    run_until_caught_up(request_stream.writeStream.foreachBatch(handle), checkpoint)
    return answers


def append_numbered(accepted: DataFrame, log: CommittedTable, marks: CommittedTable, batch_id: int) -> None:
    """Appends accepted requests to their log, with seqs that continue it in (record_ms, request_id) order."""
    last = marks.read(_SEQ_MARK, latest_only=True, before_key=batch_id).agg(F.max("last_seq").alias("m")).first()["m"]
    buckets = order_buckets(accepted, "record_ms")
    numbered = running_count(accepted.withColumn("_b", buckets.of()), [], ["record_ms", "request_id"],
                             "_b", out="_n")
    start = -1 if last is None else int(last)
    out = (numbered.withColumn("seq", F.col("_n") + F.lit(start)).drop("_n", "_b")
           .withColumn("day", day_of("record_ms")))
    out = out.persist()
    # The log is committed last: a batch that stops before it is done again with the same seqs.
    marks.write(out.agg(F.coalesce(F.max("seq"), F.lit(start)).alias("last_seq")), batch_id,
                key_column="batch_id")
    log.write(out, batch_id, partition_by=["day"])
    out.unpersist()


def ingest_requests(spark: SparkSession, request_stream: DataFrame, kind: str, out_path: str,
                    checkpoint: str, alias: bool = False) -> CommittedTable:
    """Validates request bodies, appends accepted records to a log and quarantines the rest.

    ``kind`` is ``quote`` or ``leverage``.  Accepted records get new seqs that
    continue the log in (received_ms, request_id) order; requests already in
    the log (a replayed file, a rerun) are skipped, so nothing is appended
    twice.  The log is partitioned by day of arrival, so the replay check
    reads only the days a micro-batch covers.
    """
    log = CommittedTable(spark, f"{out_path}/log")
    rejected = CommittedTable(spark, f"{out_path}/rejects")
    marks = CommittedTable(spark, f"{out_path}/last_seq")
    log_schema = QUOTE_LOG_OUT if kind == "quote" else LEVERAGE_LOG_OUT

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        batch = batch.dropDuplicates(["request_id"]).persist()
        if kind == "quote":
            parsed = ing.parse_quote_requests(batch)
            accepted = ing.accepted_quotes(parsed)
        else:
            parsed = ing.parse_leverage_requests(batch, alias)
            accepted = ing.accepted_leverage(parsed)
        parsed = parsed.persist()
        span = batch.agg(F.min("received_ms").alias("lo"), F.max("received_ms").alias("hi")).first()

        def earlier(table: CommittedTable, schema) -> DataFrame:
            """Requests of the batch's days that earlier batches have dealt with."""
            days = F.col("day").between(*[(span[k] or 0) // DAY_MS for k in ("lo", "hi")])
            return table.read(schema, before_key=batch_id).where(days).select("request_id")

        refused = ing.rejects(parsed).join(earlier(rejected, REJECTS), "request_id", "left_anti")
        rejected.write(refused.withColumn("day", day_of("received_ms")), batch_id, partition_by=["day"])
        append_numbered(accepted.join(earlier(log, log_schema), "request_id", "left_anti"), log, marks, batch_id)
        parsed.unpersist()
        batch.unpersist()

    run_until_caught_up(request_stream.writeStream.foreachBatch(handle), checkpoint)
    return log
