"""The seven sample payloads of the quote service, with results derived by hand."""

from pyspark.sql import functions as F

from tickwise.operators import leverage as lev
from tickwise.operators import quotes as qt
from tickwise.operators import store as st
from tickwise.operators import windows as win
from tickwise.schemas import LEVERAGE_LOG, QUOTE_LOG, WINDOW_UPDATES

T0 = 1_704_067_200_000  # 2024-01-01T00:00:00Z

LEVERAGE = [(1, "APPL", 144.54, T0), (3, "APPL", 201.22, T0 + 10_000), (5, "GOOGL", 333.33, T0 + 20_000)]
QUOTES = [
    (2, "APPL", "APPL", 123.45, 1_636_014_155_000, T0 + 5_000),
    (4, "GOOGL", "GOOGL", 100.45, 1_638_608_542_000, T0 + 15_000),
    (6, "NTFLX", "NTFLX", 101.05, 1_638_608_542_000, T0 + 29_999),
    (7, "NTFLX", "NTFLX", 113.44, None, T0 + 30_000),
]


def _frames(spark):
    return spark.createDataFrame(QUOTES, QUOTE_LOG), spark.createDataFrame(LEVERAGE, LEVERAGE_LOG)


def test_latest_leverage_and_enrichment(spark):
    quotes, levs = _frames(spark)
    table = lev.latest_leverage(levs)
    assert sorted(table.collect()) == [("APPL", 201.22), ("GOOGL", 333.33)]
    joined = quotes.join(table, "symbol", "left").select("seq", "leverage")
    assert dict(joined.collect()) == {2: 201.22, 4: 333.33, 6: None, 7: None}


def test_leverage_at_arrival(spark):
    quotes, levs = _frames(spark)
    arrived = lev.leverage_at_arrival(quotes, levs, rows_per_bucket=2).select("seq", "leverage")
    assert dict(arrived.collect()) == {2: 144.54, 4: None, 6: None, 7: None}


def test_routes_and_changelogs(spark):
    quotes, _ = _frames(spark)
    assert dict(qt.route_quotes(quotes).select("seq", "route").collect()) == {
        2: "appl", 4: "googl", 6: "other", 7: "other"}
    totals = win.total_count_changelog(quotes, rows_per_bucket=1).select("seq", "count")
    assert dict(totals.collect()) == {2: 1, 4: 1, 6: 1, 7: 2}
    timed = win.quotes_with_stream_time(quotes, rows_per_bucket=1)
    changelog = win.window_count_changelog(timed).select("seq", "startTime", "count").collect()
    assert {r["seq"]: (r["startTime"] - T0, r["count"]) for r in changelog} == {
        2: (0, 1), 4: (0, 1), 6: (0, 1), 7: (30_000, 1)}


def test_interval_selects_whole_windows_by_start(spark):
    quotes, _ = _frames(spark)
    counts = win.count_per_window(quotes).withColumn("seq", F.monotonically_increasing_id())
    updates = counts.select("seq", "symbol", "startTime", "endTime", "count",
                            F.col("endTime").alias("record_ms"))
    updates = spark.createDataFrame(updates.collect(), WINDOW_UPDATES)

    def ntflx(lo, hi):
        return {r["symbol"]: r["count"] for r in st.count_in_interval(updates, T0 + lo, T0 + hi).collect()}.get("NTFLX")

    assert ntflx(0, 30_000) == 2
    assert ntflx(1, 30_000) == 1
    assert ntflx(1, 29_999) is None
