"""The batch backfill writes routed, total and window outputs; a rerun replaces them."""

import tempfile

from pyspark.sql.types import LongType, StringType

from tickwise import jobs
from tickwise.plans.backfill import PROCESSED, run_backfill
from tickwise.schemas import _schema
from tickwise.sources.logs import read_table

TOTALS = _schema(("symbol", StringType(), True), ("count", LongType(), True))
WINDOWS = _schema(("symbol", StringType(), True), ("startTime", LongType(), True),
                  ("endTime", LongType(), True), ("count", LongType(), True))


def test_rerun_replaces_outputs(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="tickwise-backfill-")
    quote_log = read_table(spark, base, "quote_log")
    leverage_log = read_table(spark, base, "leverage_log")
    run_backfill(spark, quote_log, leverage_log, out)
    tables = run_backfill(spark, quote_log, leverage_log, out)
    processed = tables["processed"].read(PROCESSED, latest_only=True)
    assert processed.count() == processed.select("seq").distinct().count()
    assert sorted(processed.select("seq", "symbol", "route").collect()) == sorted(
        jobs.route_quotes(spark, base).collect())
    assert sorted(tables["total_counts"].read(TOTALS, latest_only=True).collect()) == sorted(
        jobs.count_by_symbol(spark, base).collect())
    assert sorted(tables["window_counts"].read(WINDOWS, latest_only=True).collect()) == sorted(
        jobs.window_counts_on_time(spark, base).collect())
    routes = {r["route"] for r in processed.select("route").distinct().collect()}
    assert routes <= {"appl", "googl", "other"}
