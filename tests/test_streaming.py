"""Streams equal batch results across micro-batches, restarts and replayed input."""

import os
import shutil
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwise import jobs
from tickwise.operators import windows as win
from tickwise.sources.logs import read_table
from tickwise.streaming.common import stream_source
from tickwise.streaming.publish import (late_records_table, publish_late_records, publish_totals,
                                        publish_window_counts, published_totals, published_windows)
from tickwise.streaming.tables import leverage_table, sync_leverage_table


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Writes a table as ``parts`` files in seq order; returns their paths."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("seq", "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def staged(data_dir):
    work = tempfile.mkdtemp(prefix="tickwise-stream-")
    staging, live = f"{work}/staging", f"{work}/live"
    os.makedirs(staging)
    os.makedirs(live)
    files = _split(f"{data_dir}/sf0.001/quote_log.parquet", staging, 4)
    yield work, live, files


def _land(files, live):
    """Copies files into the live folder with increasing modification times.

    The file source takes new files in modification-time order, which is the
    log order when segments land one after another.
    """
    for f in files:
        target = f"{live}/{os.path.basename(f)}"
        shutil.copy(f, target)
        stamp = time.time() + len(os.listdir(live))
        os.utime(target, (stamp, stamp))


def test_totals_survive_restart_and_replay(spark, data_dir, staged):
    work, live, files = staged
    expected = sorted(jobs.count_by_symbol(spark, f"{data_dir}/sf0.001").collect())
    _land(files[:2], live)
    src = lambda: stream_source(spark, live, "quote_log", max_files_per_trigger=1)
    sink = publish_totals(spark, src(), f"{work}/totals", f"{work}/ck", snapshot_every=3)
    _land(files[2:], live)
    sink = publish_totals(spark, src(), f"{work}/totals", f"{work}/ck", snapshot_every=3)
    assert sorted(published_totals(sink).collect()) == expected
    replay = f"{os.path.dirname(files[1])}/replayed-copy.parquet"
    shutil.copy(files[1], replay)
    _land([replay], live)
    sink = publish_totals(spark, src(), f"{work}/totals", f"{work}/ck")
    assert sorted(published_totals(sink).collect()) == expected


def test_window_counts_between_on_time_and_all(spark, data_dir, staged):
    work, live, files = staged
    _land(files, live)
    src = stream_source(spark, live, "quote_log", max_files_per_trigger=1)
    got = published_windows(publish_window_counts(spark, src, f"{work}/w", f"{work}/ckw", snapshot_every=2))
    log = read_table(spark, f"{data_dir}/sf0.001", "quote_log")
    timed = win.quotes_with_stream_time(log)
    lo = win.window_counts_on_time(timed).withColumnRenamed("count", "lo")
    hi = win.count_per_window(jobs.quotes(log)).withColumnRenamed("count", "hi")
    joined = hi.join(lo, ["symbol", "startTime", "endTime"], "left").join(
        got, ["symbol", "startTime", "endTime"], "full")
    bad = joined.where(F.col("hi").isNull()
                       | (F.col("lo").isNotNull() & F.col("count").isNull())
                       | (F.col("count") < F.coalesce(F.col("lo"), F.lit(0)))
                       | (F.col("count") > F.col("hi")))
    assert bad.count() == 0


def test_late_side_stream_equals_batch(spark, data_dir, staged):
    work, live, files = staged
    _land(files, live)
    src = stream_source(spark, live, "quote_log", max_files_per_trigger=1)
    sink = publish_late_records(spark, src, f"{work}/late", f"{work}/ckl", rows_per_bucket=50)
    got = late_records_table(sink).select("seq", "symbol", "record_ms", "stream_ms")
    expected = jobs.late_records(spark, f"{data_dir}/sf0.001")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_leverage_table_sync_equals_batch(spark, data_dir):
    work = tempfile.mkdtemp(prefix="tickwise-lev-")
    os.makedirs(f"{work}/staging")
    os.makedirs(f"{work}/live")
    _land(_split(f"{data_dir}/sf0.001/leverage_log.parquet", f"{work}/staging", 3), f"{work}/live")
    src = stream_source(spark, f"{work}/live", "leverage_log", max_files_per_trigger=1)
    table = leverage_table(spark, sync_leverage_table(spark, src, f"{work}/t", f"{work}/ck",
                                                      snapshot_every=2))
    base = f"{data_dir}/sf0.001"
    expected = jobs.leverage_table_as_of(spark, base, at_ms=2 ** 62)
    assert sorted(table.collect()) == sorted(expected.collect())


def test_window_store_sync_with_snapshots_equals_batch(spark, data_dir):
    from tickwise.streaming.tables import sync_window_store, window_store
    work = tempfile.mkdtemp(prefix="tickwise-store-")
    os.makedirs(f"{work}/staging")
    os.makedirs(f"{work}/live")
    _land(_split(f"{data_dir}/sf0.001/window_updates.parquet", f"{work}/staging", 5), f"{work}/live")
    src = stream_source(spark, f"{work}/live", "window_updates", max_files_per_trigger=1)
    store = window_store(spark, sync_window_store(spark, src, f"{work}/s", f"{work}/ck", snapshot_every=2))
    from tickwise.operators.store import window_store as reduce_store
    expected = reduce_store(read_table(spark, f"{data_dir}/sf0.001", "window_updates"))
    assert sorted(store.collect()) == sorted(expected.select("symbol", "startTime", "endTime", "count").collect())


def _staged_table(data_dir, name, parts):
    work = tempfile.mkdtemp(prefix=f"tickwise-{name}-")
    os.makedirs(f"{work}/staging")
    os.makedirs(f"{work}/live")
    files = _split_by(f"{data_dir}/sf0.001/{name}.parquet", f"{work}/staging", parts,
                      "request_id" if "request" in name else "seq")
    return work, files


def _split_by(src: str, folder: str, parts: int, key: str) -> list[str]:
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(key, "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_ingest_resumes_and_ignores_replays(spark, data_dir):
    from tickwise.streaming.topology import QUOTE_LOG_OUT, ingest_requests
    work, files = _staged_table(data_dir, "quote_requests", 3)
    live = f"{work}/live"
    src = lambda: stream_source(spark, live, "quote_requests", max_files_per_trigger=1)
    _land(files[:2], live)
    ingest_requests(spark, src(), "quote", f"{work}/out", f"{work}/ck")
    replay = f"{work}/staging/replayed.parquet"
    shutil.copy(files[0], replay)
    _land([files[2], replay], live)
    log = ingest_requests(spark, src(), "quote", f"{work}/out", f"{work}/ck")
    rows = log.read(QUOTE_LOG_OUT).collect()
    expected = jobs.quote_reject_reasons(spark, f"{data_dir}/sf0.001").count()
    total = read_table(spark, f"{data_dir}/sf0.001", "quote_requests").count()
    assert len(rows) == total - expected
    assert len({r["request_id"] for r in rows}) == len(rows)
    ordered = sorted(rows, key=lambda r: (r["record_ms"], r["request_id"]))
    assert [r["seq"] for r in ordered] == list(range(len(rows)))


def test_topology_stream_resumes_without_duplicates(spark, data_dir):
    from tickwise.streaming.topology import PROCESSED, run_topology
    work, files = _staged_table(data_dir, "quote_log", 3)
    lev_work, lev_files = _staged_table(data_dir, "leverage_log", 2)
    live, lev_live = f"{work}/live", f"{lev_work}/live"
    _land(lev_files, lev_live)
    quotes_src = lambda: stream_source(spark, live, "quote_log", max_files_per_trigger=1)
    lev_src = lambda: stream_source(spark, lev_live, "leverage_log", max_files_per_trigger=1)
    _land(files[:1], live)
    run_topology(spark, quotes_src, lev_src(), f"{work}/out", f"{work}/ck")
    _land(files[1:], live)
    out = run_topology(spark, quotes_src, lev_src(), f"{work}/out", f"{work}/ck")
    processed = out["processed"].read(PROCESSED)
    expected = jobs.route_quotes(spark, f"{data_dir}/sf0.001")
    assert sorted(processed.select("seq", "symbol", "route").collect()) == sorted(expected.collect())
    totals = sorted(published_totals(out["totals"]).collect())
    assert totals == sorted(jobs.count_by_symbol(spark, f"{data_dir}/sf0.001").collect())
