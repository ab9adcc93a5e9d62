"""Approximate queries stay within their stated error bounds."""

from pyspark.sql import functions as F

from tickwise import jobs
from tickwise.operators.windows import with_window
from tickwise.sources.logs import quotes, read_table


def test_active_symbols_within_bound(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = jobs.approx_active_symbols_per_window(spark, base)
    exact = (with_window(quotes(read_table(spark, base, "quote_log")))
             .groupBy("startTime").agg(F.countDistinct("symbol").alias("e")))
    joined = got.join(exact, "startTime", "full")
    bad = joined.where(F.col("e").isNull() | F.col("approx_symbols").isNull()
                       | (F.abs(F.col("approx_symbols") - F.col("e")) > F.col("e") * 0.05 + 1))
    assert bad.count() == 0


def test_heavy_symbols_within_bound(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    q = quotes(read_table(spark, base, "quote_log"))
    n = q.count()
    exact = dict(q.groupBy("symbol").count().collect())
    got = dict(jobs.approx_heavy_symbols(spark, base).collect())
    for symbol, c in exact.items():
        if c >= 0.01 * n:
            assert symbol in got
        if c < 0.005 * n:
            assert symbol not in got
    for symbol, approx in got.items():
        assert abs(approx - exact[symbol]) <= 0.001 * n
