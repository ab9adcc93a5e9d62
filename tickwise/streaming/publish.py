"""Live counts from the quote stream, published as idempotent changelogs.

* Running totals per symbol, which never expire.
* 30-second window counts, which leave out the quotes whose window had closed when they arrived.
* Late records: just these quotes, as a side stream with the stream time that closed the window.

Each micro-batch drops the quotes that an earlier one had, adds the others to the last published counts
and publishes the counts that it changed.  Readers resolve a changelog to the last revision per key (per
symbol, or per symbol *and* window start, never symbol alone).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tickwise.config import GRACE_MS, ROWS_PER_BUCKET, WINDOW_MS
from tickwise.functions.columns import window_start
from tickwise.operators.scan import order_buckets, running_max_global, spread
from tickwise.operators.windows import with_window
from tickwise.schemas import _schema
from tickwise.sources.logs import valid_quotes
from tickwise.sources.sinks import CommittedTable
from tickwise.streaming.common import resolve_latest, run_until_caught_up, unseen_records

TOTALS = _schema(("symbol", StringType(), True), ("count", LongType(), True),
                 ("batch_id", LongType(), True))
WINDOWS = _schema(("symbol", StringType(), True), ("startTime", LongType(), True),
                  ("endTime", LongType(), True), ("count", LongType(), True),
                  ("batch_id", LongType(), True))
LATE = _schema(("seq", LongType(), True), ("symbol", StringType(), True),
               ("record_ms", LongType(), True), ("stream_ms", LongType(), True),
               ("batch_id", LongType(), True))
_MARK = _schema(("stream_ms", LongType(), True), ("batch_id", LongType(), True))

# Batches between snapshots of a resolved changelog.
SNAPSHOT_EVERY = 20
# The batch id of what is there before the first micro-batch.
BEFORE_STREAM = -1


class PublishedCounts(CommittedTable):
    """Counts by key that grow with each micro-batch, as a changelog of the counts it changed.

    Every ``snapshot_every`` batches the open counts are resolved into a snapshot, so that a batch reads a
    bounded number of earlier ones.  Counts that can't change any more go to ``closed`` once, and are
    not carried from snapshot to snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, snapshot_every: int = SNAPSHOT_EVERY):
        super().__init__(spark, path)
        self.schema = schema
        self.keys = [f for f in schema.fieldNames() if f not in ("count", "batch_id")]
        self.snapshot_every = snapshot_every
        self.snapshots = CommittedTable(spark, f"{self.path}/snapshots")
        self.closed = CommittedTable(spark, f"{self.path}/closed")

    def begin_with(self, counts: DataFrame) -> None:
        """Takes counts made elsewhere as the state before the first micro-batch."""
        self.snapshots.write(counts.select(*self.keys, "count"), BEFORE_STREAM, key_column="batch_id")

    def _last_snapshot(self, before: int | None = None) -> int | None:
        return self.snapshots.commits(before_key=before).agg(F.max("key").alias("k")).first()["k"]

    def _open(self, before: int | None = None) -> DataFrame:
        return self._since(self._last_snapshot(before), before)

    def _since(self, last: int | None, before: int | None = None) -> DataFrame:
        rows = self.read(self.schema, after_key=last, before_key=before)
        if last is not None:
            rows = rows.unionByName(self.snapshots.read(self.schema, after_key=last - 1, before_key=last + 1))
        return resolve_latest(rows, self.keys, ["batch_id"], ["batch_id", "count"])

    def add(self, rows: DataFrame, batch_id: int, is_closed: Column | None = None) -> None:
        """Counts ``rows`` on top of what earlier batches published; a repeated batch changes nothing.

        ``is_closed`` tells, by the keys, which counts no later batch can change.
        """
        if not self.is_committed(batch_id):
            added = rows.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("added"))
            before = self._open(batch_id).drop("batch_id")
            self.write(added.join(before, self.keys, "left").select(
                *self.keys, (F.col("added") + F.coalesce("count", F.lit(0))).alias("count")), batch_id, key_column="batch_id")
        if (batch_id + 1) % self.snapshot_every == 0:
            counts = self._open(batch_id + 1).drop("batch_id")
            if is_closed is not None:
                self.closed.write(counts.where(is_closed), batch_id, key_column="batch_id")
                counts = counts.where(~is_closed)
            self.snapshots.write(counts, batch_id, key_column="batch_id")

    def current(self) -> DataFrame:
        """The last published count of every key."""
        last = self._last_snapshot()
        counts = self._since(last)
        if last is not None:  # what was closed since then is still in the changelog
            counts = counts.unionByName(self.closed.read(self.schema, before_key=last + 1))
        return counts.drop("batch_id")


def publish_totals(spark: SparkSession, quote_stream: DataFrame, out_path: str, checkpoint: str,
                   snapshot_every: int = SNAPSHOT_EVERY, run: Callable = run_until_caught_up) -> PublishedCounts:
    """Counts distinct quotes per symbol; each micro-batch publishes its changed totals."""
    sink = PublishedCounts(spark, out_path, TOTALS, snapshot_every)

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = batch if sink.is_committed(batch_id) else unseen_records(batch, batch_id, f"{sink.path}/seen")
        sink.add(fresh, batch_id)

    quotes = valid_quotes(quote_stream).select("seq", "symbol")
    run(quotes.writeStream.foreachBatch(publish), checkpoint)
    return sink


def published_totals(sink: PublishedCounts) -> DataFrame:
    """The totals changelog resolved to each symbol's last published total."""
    return sink.current()


class StreamTime:
    """The greatest publish time of all micro-batches so far, kept as one number per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.marks = CommittedTable(spark, path)

    def before(self, batch_id: int) -> int | None:
        return self.marks.read(_MARK, latest_only=True, before_key=batch_id).agg(F.max("stream_ms").alias("m")).first()["m"]

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        newest = F.greatest(F.max("record_ms"), F.lit(self.before(batch_id)).cast("long"))
        self.marks.write(batch.agg(newest.alias("stream_ms")), batch_id, key_column="batch_id")

    def timed(self, batch: DataFrame, batch_id: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
        """Adds ``stream_ms``: the greatest publish time up to each quote, in log order."""
        before = self.before(batch_id)
        buckets = order_buckets(batch, "seq", rows_per_bucket)
        placed = batch.withColumn("_qb", buckets.of())
        timed = running_max_global(spread(placed, ["_qb"], buckets), "record_ms", "seq", buckets, "_qb", "stream_ms", carry_source=placed).drop("_qb")
        return timed if before is None else timed.withColumn("stream_ms", F.greatest(F.col("stream_ms"), F.lit(before)))


def publish_window_counts(spark: SparkSession, quote_stream: DataFrame, out_path: str,
                          checkpoint: str, grace_ms: int = GRACE_MS,
                          size_ms: int = WINDOW_MS, snapshot_every: int = SNAPSHOT_EVERY,
                          run: Callable = run_until_caught_up) -> PublishedCounts:
    """Counts distinct quotes per (symbol, 30 s window) and publishes each batch's revisions.

    Late quotes are left out by the same cut-off as in the batch jobs: a window is closed once it ended
    at least ``grace`` before the stream time at the quote.
    """
    sink = PublishedCounts(spark, out_path, WINDOWS, snapshot_every)
    clock = StreamTime(spark, f"{sink.path}/stream_time")

    def publish(batch: DataFrame, batch_id: int) -> None:
        if sink.is_committed(batch_id):
            on_time = with_window(batch, size_ms=size_ms)
        else:
            fresh = unseen_records(batch, batch_id, f"{sink.path}/seen")
            clock.advance(fresh, batch_id)
            on_time = (with_window(clock.timed(fresh, batch_id), size_ms=size_ms)
                       .where(F.col("endTime") > F.col("stream_ms") - F.lit(grace_ms)))
        newest = clock.before(batch_id + 1)
        closed = F.lit(False) if newest is None else F.col("endTime") <= F.lit(newest - grace_ms)
        sink.add(on_time, batch_id, closed)

    quotes = valid_quotes(quote_stream).select("seq", "symbol", "record_ms")
    run(quotes.writeStream.foreachBatch(publish), checkpoint)
    return sink


def published_windows(sink: PublishedCounts) -> DataFrame:
    """The window changelog resolved to the last revision per (symbol, startTime)."""
    return sink.current().select("symbol", "startTime", "endTime", "count")


def publish_late_records(spark: SparkSession, quote_stream: DataFrame, out_path: str,
                         checkpoint: str, grace_ms: int = GRACE_MS, size_ms: int = WINDOW_MS,
                         rows_per_bucket: int = ROWS_PER_BUCKET, run: Callable = run_until_caught_up) -> CommittedTable:
    """Side stream of the quotes refused by the window counts because their window closed.

    Stream time is carried across micro-batches as one number per batch (the
    batch's greatest publish time); inside a batch it is the running maximum
    in log order, computed with the bucketed scan.  A quote is refused when
    its window ended at least ``grace`` before the stream time at it.
    """
    quotes = valid_quotes(quote_stream).select("seq", "symbol", "record_ms")
    clock = StreamTime(spark, f"{out_path}/stream_time")
    sink = CommittedTable(spark, f"{out_path}/late")

    def publish(batch: DataFrame, batch_id: int) -> None:
        if sink.is_committed(batch_id):
            return
        batch = unseen_records(batch, batch_id, f"{out_path}/seen")
        end = window_start("record_ms", size_ms) + F.lit(size_ms)
        late = (clock.timed(batch, batch_id, rows_per_bucket).where(end <= F.col("stream_ms") - F.lit(grace_ms))
                .select("seq", "symbol", "record_ms", "stream_ms"))
        # The mark goes first: a batch that stops in between is done again and finds the same mark before it.
        clock.advance(batch, batch_id)
        sink.write(late, batch_id, key_column="batch_id")

    run(quotes.writeStream.outputMode("append").foreachBatch(publish), checkpoint)
    return sink


def late_records_table(sink: CommittedTable) -> DataFrame:
    """The late-records side stream published so far."""
    return sink.read(LATE)
