"""The submissions dataflow and the handover give the same result however their input is cut."""

import tempfile

import pytest

from tests.test_streaming import _land, _staged_table
from tickwise import jobs
from tickwise.operators.windows import with_window
from tickwise.sources.logs import quotes, read_table
from tickwise.streaming import handover
from tickwise.streaming.common import RunningStreams, stream_source
from tickwise.streaming.handover import load_history
from tickwise.streaming.publish import published_windows
from tickwise.streaming.submissions import PROCESSED, REJECTS, take_submissions
from tickwise.streaming.topology import start_topology


@pytest.mark.parametrize("first", ["quote_requests", "leverage_requests"])
def test_either_log_may_come_first(spark, data_dir, first):
    logs = {name: _staged_table(data_dir, name, 2) for name in ("quote_requests", "leverage_requests")}
    out = tempfile.mkdtemp(prefix="tickwise-submissions-")
    expected = sorted(jobs.submission_dataflow(spark, f"{data_dir}/sf0.001").collect(), key=repr)

    def run():
        streams = (stream_source(spark, f"{logs[name][0]}/live", name) for name in ("quote_requests", "leverage_requests"))
        return take_submissions(spark, *streams, out, f"{out}/_checkpoints")

    work, files = logs[first]
    _land(files, f"{work}/live")
    kept = run()  # only one log is there yet
    assert kept.processed.read(PROCESSED).isEmpty()
    for name, (work, files) in logs.items():
        if name != first:
            _land(files, f"{work}/live")
    run().finish()
    run().finish()  # nothing new
    rows = kept.processed.read(PROCESSED).select("request_id", "symbol", "tradeValue", "tradeTime", "leverage", "route")
    assert sorted(rows.collect(), key=repr) == expected
    assert sum(r["count"] for r in kept.totals.current().collect()) == sum(r["count"] for r in kept.windows.current().collect()) == len(expected)
    rejected = kept.rejects.read(REJECTS).where("kind = 'quote'").count()
    assert rejected + len(expected) == read_table(spark, f"{data_dir}/sf0.001", "quote_requests").count()


def test_handover_does_not_depend_on_its_cut(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    log = read_table(spark, base, "quote_log")
    total = {r["symbol"]: r["count"] for r in jobs.count_by_symbol(spark, base).collect()}
    for cut in (0, 10 ** 12):
        rows = jobs.backfill_handover(spark, base, cut_seq=cut).collect()
        assert {r["symbol"]: r["count"] for r in rows} == total
        assert all(r["history"] == (r["count"] if cut else 0) for r in rows)
    assert log.count() > sum(total.values())  # copies were there to be counted twice


def test_offsets_of_the_history_are_stored_without_a_shuffle(spark, data_dir, monkeypatch):
    base, plans, remember = f"{data_dir}/sf0.001", [], handover.remember

    def watched(keys, *rest):
        plans.append(keys._jdf.queryExecution().executedPlan().toString())
        remember(keys, *rest)

    monkeypatch.setattr(handover, "remember", watched)
    out = tempfile.mkdtemp(prefix="tickwise-history-")
    log = read_table(spark, base, "quote_log")
    load_history(spark, log, read_table(spark, base, "leverage_log"), 3000, out)
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans)
    stored = spark.read.parquet(f"{out}/seen").select("seq").distinct()
    assert sorted(stored.collect()) == sorted(log.where("seq < 3000").select("seq").distinct().collect())


def test_streams_run_until_stopped_and_count_windows_across_the_cut_whole(spark, data_dir):
    base, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="tickwise-live-")
    log = read_table(spark, base, "quote_log")
    load_history(spark, log, read_table(spark, base, "leverage_log"), 3000, out)
    source = lambda name: stream_source(spark, f"{base}/{name}.parque[t]", name)
    kept, streams = start_topology(spark, lambda: source("quote_log"), source("leverage_log"), out, f"{out}/_checkpoints", every="1 second")
    assert isinstance(streams, RunningStreams) and len(streams.queries) == 4
    try:
        for query in streams.queries:
            query.processAllAvailable()
            assert query.isActive
    finally:
        streams.stop()
    assert not any(query.isActive for query in streams.queries)
    on_time = sorted(jobs.window_counts_on_time(spark, base).collect())
    assert sorted(published_windows(kept["windows"]).collect()) == on_time
    assert with_window(quotes(log, ["symbol", "record_ms"])).count() == kept["processed"].read(jobs.PROCESSED).count()
