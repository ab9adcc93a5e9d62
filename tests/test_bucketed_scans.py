"""Bucketed ordered scans give the same answer for any bucket size."""

import pytest
from pyspark.sql import functions as F

from tickwise.operators import leverage as lev
from tickwise.operators import scan
from tickwise.operators import windows as win
from tickwise.sources.logs import leverage_rows, quotes, read_table
from tickwise.streaming.common import one_per_key


@pytest.mark.parametrize("rows_per_bucket", [37, 1000])
def test_bucket_size_does_not_change_results(spark, data_dir, rows_per_bucket):
    base = f"{data_dir}/sf0.001"
    log = read_table(spark, base, "quote_log")
    levs = leverage_rows(read_table(spark, base, "leverage_log"))
    big = 10 ** 9

    def same(a, b):
        assert sorted(a.collect()) == sorted(b.collect())

    same(win.total_count_changelog(log, rows_per_bucket), win.total_count_changelog(log, big))
    timed_small = win.quotes_with_stream_time(log, rows_per_bucket=rows_per_bucket)
    timed_big = win.quotes_with_stream_time(log, rows_per_bucket=big)
    same(timed_small.drop("_qb"), timed_big.drop("_qb"))
    same(win.window_count_changelog(timed_small), win.window_count_changelog(timed_big))
    same(lev.leverage_history(levs, rows_per_bucket), lev.leverage_history(levs, big))
    q = quotes(log)
    same(lev.leverage_at_arrival(q, levs, rows_per_bucket).drop("_decided"),
         lev.leverage_at_arrival(q, levs, big).drop("_decided"))


def _most_rows_of_a_task(rows):
    found = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("rows")).collect()
    assert sum(r["rows"] for r in found) == 20_000
    return max(r["rows"] for r in found)


def _hot_log(spark):
    return spark.range(20_000).selectExpr("id as seq", "if(id < 0, 'B', 'A') as symbol", "1.0D as tradeValue", "id * 1000 as record_ms")


def test_a_hot_symbol_of_a_large_log_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 2500)
    log = _hot_log(spark)
    buckets = scan.order_buckets(log, "seq", 2500)
    placed = log.withColumn("_qb", buckets.of())
    assert _most_rows_of_a_task(scan.distinct_by_seq_within(placed, ["symbol", "_qb"], buckets)) <= 10_000


def test_stream_time_of_a_large_log_has_a_task_for_each_bucket(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 2500)
    assert _most_rows_of_a_task(win.quotes_with_stream_time(_hot_log(spark), rows_per_bucket=2500)) <= 4_000


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_quotes_with_a_price_are_shuffled_once_for_their_leverage(spark):
    log = _hot_log(spark).withColumn("tradeValue", F.col("seq").cast("double"))
    updates = spark.createDataFrame([(1, "A", 2.0, 5000), (2, "A", None, 9000)], "seq long, symbol string, leverage double, record_ms long")
    found = lev.leverage_at_arrival(log, updates)
    assert found.where("leverage = 2").count() == 4 and found.count() == 20_000
    found.collect()
    assert "ReusedExchange" in _plan(found)


def test_a_micro_batch_is_shuffled_before_it_is_sorted(spark):
    log = _hot_log(spark)
    once = one_per_key(log.unionByName(log), "seq")
    assert once.count() == 20_000
    plan = _plan(once)
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]
