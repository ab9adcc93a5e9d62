"""Properties that hold for any quote log, checked on generated logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.operators import quotes as qt
from tickwise.operators import windows as win
from tickwise.schemas import QUOTE_LOG
from tickwise.sources.logs import quotes

T0 = 1_748_822_400_000
DAY = 86_400_000
# Made-up keys: routed symbols, case variants, padding and a full-width look-alike.
SYMBOLS = ["APPL", "appl", "GOOGL", "Googl", "AAPL", " APPL", "ＡＰＰＬ", "KORV", "X"]


@st.composite
def quote_logs(draw):
    n = draw(st.integers(min_value=1, max_value=60))
    rows = []
    clock = T0
    for i in range(n):
        clock += draw(st.integers(min_value=0, max_value=40_000))
        late = draw(st.sampled_from([0, 0, 0, 30_000, DAY, DAY + 60_000]))
        symbol = draw(st.sampled_from(SYMBOLS))
        row = (i * 100, symbol, symbol, 1.0 + i, None, clock - late)
        rows.append(row)
        if draw(st.integers(min_value=0, max_value=9)) == 0:
            rows.append(row)  # a replayed copy of the same record
    return rows


SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SETTINGS
@given(rows=quote_logs())
def test_counts_agree(spark, rows):
    log = spark.createDataFrame(rows, QUOTE_LOG)
    q = quotes(log, ["symbol", "record_ms"])
    n = len({r[0] for r in rows})
    routes = qt.route_counts(q).collect()
    assert sum(r["count"] for r in routes) == n
    totals = dict(q.groupBy("symbol").count().collect())
    per_window = win.count_per_window(q).groupBy("symbol").agg(F.sum("count").alias("s"))
    assert {r["symbol"]: r["s"] for r in per_window.collect()} == totals
    running = win.total_count_changelog(log, rows_per_bucket=3).groupBy("symbol").agg(F.max("count").alias("m"))
    assert {r["symbol"]: r["m"] for r in running.collect()} == totals
    timed = win.quotes_with_stream_time(log, rows_per_bucket=4)
    for r in win.window_total_reconcile(timed).collect():
        assert r["total"] == r["windowed"] + r["late"] == totals[r["symbol"]]


@SETTINGS
@given(rows=quote_logs(), size=st.integers(min_value=1, max_value=10))
def test_bucket_size_is_invisible(spark, rows, size):
    log = spark.createDataFrame(rows, QUOTE_LOG)
    small = win.quotes_with_stream_time(log, rows_per_bucket=size)
    big = win.quotes_with_stream_time(log, rows_per_bucket=10 ** 9)
    cols = ["seq", "stream_ms", "late"]
    assert sorted(small.select(*cols).collect()) == sorted(big.select(*cols).collect())
    assert (sorted(win.window_count_changelog(small).collect())
            == sorted(win.window_count_changelog(big).collect()))


@st.composite
def leverage_cases(draw):
    symbols = ["A", "a", "B"]
    n_lev = draw(st.integers(min_value=0, max_value=15))
    levs = []
    for i in range(n_lev):
        value = draw(st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False)))
        levs.append((draw(st.integers(min_value=0, max_value=10_000)), draw(st.sampled_from(symbols)),
                     value, T0 + draw(st.integers(min_value=0, max_value=20)) * 1000))
    levs = list({r[0]: r for r in levs}.values())  # one record per seq
    quotes = [(i, draw(st.sampled_from(symbols)), "p", 1.0, None,
               T0 + draw(st.integers(min_value=0, max_value=20)) * 1000)
              for i in range(draw(st.integers(min_value=1, max_value=20)))]
    return quotes, levs


@SETTINGS
@given(case=leverage_cases(), size=st.integers(min_value=1, max_value=5))
def test_leverage_at_arrival_matches_brute_force(spark, case, size):
    from tickwise.operators.leverage import leverage_at_arrival
    from tickwise.schemas import LEVERAGE_LOG
    quote_rows, lev_rows = case
    got = {r["seq"]: r["leverage"] for r in leverage_at_arrival(
        spark.createDataFrame(quote_rows, QUOTE_LOG), spark.createDataFrame(lev_rows, LEVERAGE_LOG),
        rows_per_bucket=size).select("seq", "leverage").collect()}
    expected = {}
    for seq, symbol, _, _, _, t in quote_rows:
        seen = [r for r in lev_rows if r[1] == symbol and r[3] <= t]
        expected[seq] = max(seen)[2] if seen else None
    assert got == expected
