"""Tables maintained live from their changelogs: the leverage table and the window store.

Each micro-batch is reduced to one upsert per key (the greatest-seq record of
the key in the batch) and appended to an upsert log as a committed batch.
The table is the upsert log resolved by greatest seq per key, so a replayed
or out-of-order record can never override a newer one, and a delete (null
leverage) removes the key.  The reduction aggregates map-side, so a hot key
costs one row per batch.

Every ``snapshot_every`` batches the resolved table (deletes kept as
tombstones, so an older replayed record cannot bring a key back) is written
as a snapshot; readers take the latest snapshot plus the upserts after it,
so reading does not grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from tickwise.schemas import LEVERAGE_LOG, _schema
from tickwise.sources.sinks import CommittedTable
from tickwise.streaming.common import resolve_with_snapshot, run_until_caught_up

# Batches between snapshots of a maintained table.
SNAPSHOT_EVERY = 20

LEVERAGE_UPSERTS = _schema(("symbol", StringType(), True), ("seq", LongType(), True),
                           ("leverage", DoubleType(), True), ("batch_id", LongType(), True))
WINDOW_UPSERTS = _schema(("symbol", StringType(), True), ("startTime", LongType(), True),
                         ("seq", LongType(), True), ("endTime", LongType(), True),
                         ("count", LongType(), True), ("batch_id", LongType(), True))
QUARANTINE = _schema(*[(f.name, f.dataType, True) for f in LEVERAGE_LOG.fields],
                     ("reason", StringType(), True), ("batch_id", LongType(), True))


def _resolved(spark: SparkSession, out_path: str, schema, keys: list[str],
              values: list[str]) -> DataFrame:
    """Latest snapshot plus later upserts, resolved by greatest seq per key (tombstones kept)."""
    return resolve_with_snapshot(CommittedTable(spark, f"{out_path}/upserts"),
                                 CommittedTable(spark, f"{out_path}/snapshots"),
                                 schema, keys, "seq", values)


def sync_leverage_table(spark: SparkSession, leverage_stream: DataFrame, out_path: str,
                        checkpoint: str, snapshot_every: int = SNAPSHOT_EVERY,
                        run: Callable = run_until_caught_up) -> str:
    """Maintains the leverage table from the leverage log stream; returns its folder."""
    upserts = CommittedTable(spark, f"{out_path}/upserts")
    quarantine = CommittedTable(spark, f"{out_path}/quarantine")
    snapshots = CommittedTable(spark, f"{out_path}/snapshots")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = batch.where(F.col("symbol").isNull()).withColumn("reason", F.lit("null_key"))
        quarantine.write(bad, batch_id, key_column="batch_id")
        reduced = (batch.where(F.col("symbol").isNotNull()).groupBy("symbol")
                   .agg(F.max("seq").alias("seq"), F.max_by("leverage", "seq").alias("leverage")))
        upserts.write(reduced, batch_id, key_column="batch_id")
        batch.unpersist()
        if (batch_id + 1) % snapshot_every == 0:
            state = _resolved(spark, out_path, LEVERAGE_UPSERTS, ["symbol"], ["leverage"])
            snapshots.write(state, batch_id, key_column="batch_id")

    run(leverage_stream.writeStream.foreachBatch(apply), checkpoint)
    return out_path


def leverage_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The leverage table as maintained so far: symbols whose last record is not a delete."""
    state = _resolved(spark, out_path, LEVERAGE_UPSERTS, ["symbol"], ["leverage"])
    return state.where(F.col("leverage").isNotNull()).select("symbol", "leverage")


def sync_window_store(spark: SparkSession, window_stream: DataFrame, out_path: str,
                      checkpoint: str, snapshot_every: int = SNAPSHOT_EVERY) -> str:
    """Maintains the window store from the published window changelog stream."""
    upserts = CommittedTable(spark, f"{out_path}/upserts")
    snapshots = CommittedTable(spark, f"{out_path}/snapshots")

    def apply(batch: DataFrame, batch_id: int) -> None:
        reduced = (batch.groupBy("symbol", "startTime")
                   .agg(F.max("seq").alias("seq"), F.max_by("endTime", "seq").alias("endTime"),
                        F.max_by("count", "seq").alias("count")))
        upserts.write(reduced, batch_id, key_column="batch_id")
        if (batch_id + 1) % snapshot_every == 0:
            state = _resolved(spark, out_path, WINDOW_UPSERTS, ["symbol", "startTime"],
                              ["endTime", "count"])
            snapshots.write(state, batch_id, key_column="batch_id")

    run_until_caught_up(window_stream.writeStream.foreachBatch(apply), checkpoint)
    return out_path


def window_store(spark: SparkSession, out_path: str) -> DataFrame:
    """The window store as maintained so far: last update per (symbol, startTime)."""
    state = _resolved(spark, out_path, WINDOW_UPSERTS, ["symbol", "startTime"], ["endTime", "count"])
    return state.select("symbol", "startTime", "endTime", "count")
