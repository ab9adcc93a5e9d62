"""The whole application on raw submissions: quotes and leverage updates taken in side by side.

One stream reads both request logs.  A quote gets the leverage that was in force when it was received, so
it waits until the leverage requests have passed its time, whichever log is read faster.  Each micro-batch

1. leaves out requests that an earlier one has handled,
2. validates the bodies, appends accepted records to the quote log and the leverage log, and sets the
   others aside with a reason,
3. enriches and routes the quotes whose time has come, and stores them as Avro, a dataset for each route,
4. publishes the totals per symbol and the window counts that it changed.

What is carried from batch to batch are the waiting quotes and, per symbol, the updates that can still
decide.  Leverage requests must arrive in time order across micro-batches (not within one), but for
``slack_ms``, by which quotes wait longer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from tickwise.functions.columns import route, time_then_id
from tickwise.operators import ingest as ing
from tickwise.operators.replay import leverage_when_received
from tickwise.operators.store import day_of
from tickwise.operators.windows import with_window
from tickwise.schemas import REQUESTS, _schema
from tickwise.sources.sinks import CommittedTable
from tickwise.streaming.common import run_until_caught_up, unseen_records
from tickwise.streaming.publish import TOTALS, WINDOWS, PublishedCounts
from tickwise.streaming.topology import append_numbered

PROCESSED = _schema(("symbol", StringType(), True), ("tradeValue", DoubleType(), True),
                    ("tradeTime", LongType(), True), ("leverage", DoubleType(), True),
                    ("request_id", LongType(), True), ("route", StringType(), True))
REJECTS = _schema(*[(f.name, f.dataType, True) for f in REQUESTS.fields],
                  ("reason", StringType(), True), ("kind", StringType(), True))
_WAITING = _schema(("request_id", LongType(), True), ("symbol", StringType(), True), ("tradeValue", DoubleType(), True),
                   ("tradeTime", LongType(), True), ("record_ms", LongType(), True))
_IN_FORCE = _schema(("request_id", LongType(), True), ("symbol", StringType(), True), ("leverage", DoubleType(), True),
                    ("record_ms", LongType(), True))
_CLOCK = _schema(("quote_ms", LongType(), True), ("leverage_ms", LongType(), True))


class Submissions:
    """The tables that the dataflow keeps under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        table = lambda name, **options: CommittedTable(spark, f"{self.path}/{name}", **options)
        self.logs = {kind: table(f"{kind}_log") for kind in ("quote", "leverage")}
        self.log_ends = {kind: table(f"{kind}_log_end") for kind in ("quote", "leverage")}
        self.rejects = table("rejects")
        self.processed = table("processed", avro_record="ProcessedQuote")
        self.totals = PublishedCounts(spark, f"{self.path}/total_counts", TOTALS)
        self.windows = PublishedCounts(spark, f"{self.path}/window_counts", WINDOWS)
        self.waiting, self.in_force, self.clock = table("waiting"), table("in_force"), table("clock")

    def process(self, batch: DataFrame, batch_id: int, slack_ms: int = 0) -> None:
        """Handles one micro-batch of requests with their ``kind``; a repeated batch changes nothing."""
        if self.clock.is_committed(batch_id):
            return
        accepted, rejects, held = {}, [], []
        for kind, parse, typed in (("quote", ing.parse_quote_requests, ing.accepted_quotes),
                                   ("leverage", ing.parse_leverage_requests, ing.accepted_leverage)):
            requests = batch.where(F.col("kind") == kind).select(*REQUESTS.fieldNames())
            fresh = unseen_records(requests, batch_id, f"{self.path}/seen_{kind}", "request_id", day_of("received_ms"))
            parsed = parse(fresh).persist()
            accepted[kind] = typed(parsed)
            append_numbered(accepted[kind], self.logs[kind], self.log_ends[kind], batch_id)
            rejects.append(ing.rejects(parsed).withColumn("kind", F.lit(kind)))
            held.append(parsed)
        self.rejects.write(rejects[0].unionByName(rejects[1]), batch_id)

        self.totals.add(accepted["quote"], batch_id)
        self.windows.add(with_window(accepted["quote"]), batch_id)

        earlier = {"latest_only": True, "before_key": batch_id}
        clock = self.clock.read(_CLOCK, **earlier).first()
        passed = {r["kind"]: r["ms"] for r in batch.groupBy("kind").agg(F.max("received_ms").alias("ms")).collect()}
        quote_ms, leverage_ms = (max((ms for ms in (passed.get(kind), clock and clock[f"{kind}_ms"]) if ms is not None), default=None)
                                 for kind in ("quote", "leverage"))
        quotes = self._still_waiting(batch_id).unionByName(accepted["quote"].select(*_WAITING.fieldNames()))
        updates = self.in_force.read(_IN_FORCE, **earlier).unionByName(accepted["leverage"].select(*_IN_FORCE.fieldNames()))
        ready = F.lit(False) if leverage_ms is None else F.col("record_ms") < F.lit(leverage_ms - slack_ms)
        self._store(quotes.where(ready), updates, 2 * batch_id)
        waiting = quotes.where(~ready)
        self.waiting.write(waiting, batch_id)

        # Quotes to come are no older than the newest quote so far or the oldest that waits.
        oldest = waiting.agg(F.min("record_ms").alias("ms")).first()["ms"]
        horizon = min((ms for ms in (oldest, None if quote_ms is None else quote_ms - slack_ms) if ms is not None), default=None)
        if horizon is not None:
            past = updates.where(F.col("record_ms") <= F.lit(horizon)).withColumn("arrival", time_then_id("record_ms", "request_id"))
            last = past.groupBy("symbol").agg(*[F.max_by(c, "arrival").alias(c) for c in ("request_id", "leverage", "record_ms")])
            updates = updates.where(F.col("record_ms") > F.lit(horizon)).unionByName(last)
        self.in_force.write(updates, batch_id)
        self.clock.write(batch.sparkSession.createDataFrame([(quote_ms, leverage_ms)], _CLOCK), batch_id)
        for parsed in held:
            parsed.unpersist()

    def _store(self, quotes: DataFrame, updates: DataFrame, key: int) -> None:
        enriched = leverage_when_received(quotes, updates).withColumn("route", route("symbol"))
        self.processed.write(enriched.select(*PROCESSED.fieldNames()), key, partition_by=["route"])

    def _still_waiting(self, batch_id: int) -> DataFrame:
        """The quotes that wait when micro-batch ``batch_id`` begins."""
        if self.processed.is_committed(2 * batch_id - 1):
            batch_id = 0
        return self.waiting.read(_WAITING, latest_only=True, before_key=batch_id)

    def finish(self) -> None:
        """Stores the quotes that still wait; for use once both logs have been read to their ends."""
        last = self.clock.latest_key()
        if last is not None:
            # The stream's batches have even keys here; this one lies between the last and the next of them.
            self._store(self._still_waiting(last + 1), self.in_force.read(_IN_FORCE, latest_only=True), 2 * last + 1)


def take_submissions(spark: SparkSession, quote_requests: DataFrame, leverage_requests: DataFrame, out_path: str, checkpoint: str,
                     slack_ms: int = 0, run: Callable = run_until_caught_up) -> Submissions:
    """Runs the dataflow over the streams of both request logs."""
    kept = Submissions(spark, out_path)
    both = quote_requests.withColumn("kind", F.lit("quote")).unionByName(leverage_requests.withColumn("kind", F.lit("leverage")))
    run(both.writeStream.foreachBatch(lambda batch, batch_id: kept.process(batch, batch_id, slack_ms)), checkpoint)
    return kept
