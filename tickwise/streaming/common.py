"""Shared pieces of the streaming jobs: sources, runs, exact dedup and resolved upserts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwise.schemas import TABLES
from tickwise.session import checkpoint_dir

# Log offsets per folder of the table of processed offsets: a micro-batch opens only the folders it touches.
SEQS_PER_RANGE = 10_000_000
_SEEN = "seq long, batch_id long, seq_range long"


def stream_source(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of one log or request table.

    ``path`` names a file, a folder of part files, or a pattern of either.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Runs a stream over everything available now, then stops.

    The checkpoint makes the run resumable: a later run with the same
    checkpoint continues after the last committed micro-batch.
    """
    running = RunningStreams()
    running(writer, checkpoint)
    running.wait()


class RunningStreams:
    """Streams that run at the same time: until they have caught up, or, with ``every``, without end.

    ``every`` is the least time between two micro-batches, such as ``"10 seconds"``.  An instance takes the
    place of ``run_until_caught_up`` wherever a job has a ``run`` parameter, and returns at once.
    """

    def __init__(self, every: str | None = None):
        self.every = every
        self.queries: list[StreamingQuery] = []

    def __call__(self, writer: DataStreamWriter, checkpoint: str) -> None:
        trigger = {"processingTime": self.every} if self.every else {"availableNow": True}
        self.queries.append(writer.option("checkpointLocation", checkpoint).trigger(**trigger).start())

    def wait(self) -> None:
        """Returns when all streams have ended; if one fails, stops the others and raises its error."""
        try:
            running = list(self.queries)
            while running:
                running = [q for q in running if not q.awaitTermination(1 if len(running) > 1 else 3600)]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def _seq_range(key: str) -> Column:
    return F.floor(F.col(key) / F.lit(SEQS_PER_RANGE))


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One of the rows for each ``key``.

    Rows are shuffled first, so that only what a task gets then is sorted, and not whole file splits too.
    """
    return rows.repartition(key).dropDuplicates([key])


def unseen_records(batch: DataFrame, batch_id: int, seen_path: str, key: str = "seq", key_range: Column | None = None) -> DataFrame:
    """The batch's records, one per ``key``, that no earlier micro-batch had; remembers their keys.

    ``key`` is a log offset, or another number; ``key_range`` is then a number that all copies of a record
    share and that few others share with a micro-batch, such as its day.

    However late a record lands, it counts once.  Offsets are kept in folders by range, and only the
    ranges that the batch touches are read.  A retried batch looks at earlier batches alone, so it
    finds the same records again.
    """
    spark = batch.sparkSession
    batch = batch.withColumn("seq_range", _seq_range(key) if key_range is None else key_range)
    # One row per range, which spans SEQS_PER_RANGE offsets or a day.
    ranges = [r["seq_range"] for r in batch.select("seq_range").distinct().collect()]
    batch = one_per_key(batch, key)
    try:
        seen = spark.read.schema(_SEEN).parquet(seen_path).where(F.col("seq_range").isin(ranges) & (F.col("batch_id") < batch_id))
        batch = batch.join(seen.select(F.col("seq").alias(key)), key, "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    checkpoint_dir(spark)
    fresh = batch.checkpoint()
    remember(fresh.select(F.col(key).alias("seq"), "seq_range"), batch_id, seen_path)
    return fresh.drop("seq_range")


def remember(keys: DataFrame, batch_id: int, seen_path: str) -> None:
    """Adds ``keys`` (seq, and seq_range unless they are log offsets) to what later calls of ``unseen_records`` know."""
    if "seq_range" not in keys.columns:
        keys = keys.withColumn("seq_range", _seq_range("seq"))
    (keys.select("seq", F.lit(batch_id).cast("long").alias("batch_id"), "seq_range")
     .write.mode("append").partitionBy("seq_range").parquet(seen_path))


def resolve_latest(upserts: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Reduces an upsert log to the row with the greatest ``order`` per key."""
    if len(order) == 1:
        picks = [F.max_by(c, order[0]).alias(c) for c in values]
        return upserts.groupBy(*keys).agg(*picks)
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_l")
    return upserts.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])


def resolve_with_snapshot(upserts, snapshots, schema, keys: list[str], order: str,
                          values: list[str]) -> DataFrame:
    """Resolves an upsert log from its latest snapshot plus the upserts committed after it.

    ``upserts`` and ``snapshots`` are ``CommittedTable``s keyed by batch id;
    a snapshot written at batch n holds the resolved rows (``order`` and
    ``values`` included) of batches up to n.
    """
    last = snapshots.latest_key()
    rows = upserts.read(schema, after_key=last)
    if last is not None:
        rows = rows.unionByName(snapshots.read(schema, latest_only=True))
    return resolve_latest(rows, keys, [order], [order, *[v for v in values if v != order]])
