"""Boundary cases of time, order, case, deletes, parsing and look-backs."""

from pyspark.sql import Row

from tickwise.operators import ingest as ing
from tickwise.operators import leverage as lev
from tickwise.operators import quotes as qt
from tickwise.operators import store as st
from tickwise.operators import windows as win
from tickwise.schemas import LEVERAGE_LOG, QUOTE_LOG, REQUESTS, WINDOW_UPDATES

T0 = 1_704_067_200_000
DAY = 86_400_000


def test_late_cut_off_is_inclusive(spark):
    rows = [(1, "A", "A", 1.0, None, T0 + DAY), (2, "A", "A", 1.0, None, T0 + 29_999),
            (3, "A", "A", 1.0, None, T0 + 30_000)]
    timed = win.quotes_with_stream_time(spark.createDataFrame(rows, QUOTE_LOG), rows_per_bucket=1)
    assert [r["seq"] for r in win.late_records(timed).collect()] == [2]
    totals = win.window_total_reconcile(timed).collect()
    assert [(r["total"], r["windowed"], r["late"]) for r in totals] == [(3, 2, 1)]


def test_later_seq_wins_even_when_published_earlier(spark):
    rows = [(1, "A", 1.0, T0 + 10), (2, "A", 2.0, T0)]
    assert lev.latest_leverage(spark.createDataFrame(rows, LEVERAGE_LOG)).collect() == [("A", 2.0)]


def test_delete_removes_symbol(spark):
    levs = spark.createDataFrame([(1, "A", 1.0, T0), (2, "A", None, T0 + 1)], LEVERAGE_LOG)
    quotes = spark.createDataFrame([(3, "A", "A", 5.0, None, T0 + 2)], QUOTE_LOG)
    assert lev.latest_leverage(levs).collect() == []
    arrived = lev.leverage_at_arrival(quotes, levs)
    assert arrived.select("leverage").collect() == [Row(leverage=None)]
    reasons = lev.leverage_miss_reasons(arrived, levs).collect()
    assert [r["reason"] for r in reasons] == ["deleted"]


def test_case_is_kept_apart_except_in_routing(spark):
    # Made-up symbols: a lower-case key, the routed key and a look-alike.
    rows = [(1, "appl", "appl", 1.0, None, T0), (2, "APPL", "APPL", 1.0, None, T0),
            (3, "AAPL", "AAPL", 1.0, None, T0), (4, "ＡＰＰＬ", "ＡＰＰＬ", 1.0, None, T0)]
    quotes = spark.createDataFrame(rows, QUOTE_LOG)
    assert dict(qt.route_quotes(quotes).select("seq", "route").collect()) == {
        1: "appl", 2: "appl", 3: "other", 4: "other"}
    variants = {r["symbol"]: r["folded"] for r in qt.symbol_case_variants(quotes).collect()}
    assert variants == {"appl": "APPL", "APPL": "APPL"}


def test_request_validation_reasons(spark):
    # Made-up request bodies covering each check, in check order.
    bodies = [
        (1, '{"symbol": "A", "tradeValue": 1.5}', None),
        (2, '{"symbol": "A", "tradeValue": "1e2", "isoDateTime": "2021-11-04T08:22:35.123456789Z"}', None),
        (3, '{"symbol": "A", "tradeValue": 1', "bad_json"),
        (4, '[{"symbol": "A", "tradeValue": 1}]', "bad_json"),
        (5, '{"symbol": 12, "tradeValue": 1}', "bad_symbol"),
        (6, '{"tradeValue": 1}', "bad_symbol"),
        (7, '{"symbol": "A", "tradeValue": "12,50"}', "bad_value"),
        (8, '{"symbol": "A", "tradeValue": null}', "bad_value"),
        (9, '{"symbol": "A", "tradeValue": 1, "isoDateTime": "2021-11-04"}', "bad_time"),
        (10, '{"symbol": "A", "tradeValue": 1, "isoDateTime": "2021-11-04T08:22:35+02:00"}', "bad_time"),
        (11, '{"symbol": "A", "tradeValue": 1, "isoDateTime": null}', None),
        (12, '{"symbol": "  A ", "tradeValue": 1, "venue": "X"}', None),
        (13, '{"symbol": "A", "tradeValue": 1, "isoDateTime": "2021-02-30T00:00:00Z"}', "bad_time"),
    ]
    df = spark.createDataFrame([(i, 0, b) for i, b, _ in bodies], REQUESTS)
    parsed = {r["request_id"]: r for r in ing.parse_quote_requests(df).collect()}
    assert {i: parsed[i]["reason"] for i, _, _ in bodies} == {i: want for i, _, want in bodies}
    assert parsed[2]["tradeValue"] == 100.0
    assert parsed[2]["tradeTime"] == 1_636_014_155_123
    assert parsed[12]["symbol"] == "  A "


def test_leverage_alias(spark):
    # Made-up bodies: the alternative field name, and both names at once.
    rows = [(1, 0, '{"symbol": "A", "leveragePrice": 2.5}'),
            (2, 0, '{"symbol": "B", "leveragePrice": 1, "leverage": 3}')]
    df = spark.createDataFrame(rows, REQUESTS)
    plain = {r["request_id"]: (r["reason"], r["leverage"]) for r in ing.parse_leverage_requests(df).collect()}
    alias = {r["request_id"]: (r["reason"], r["leverage"])
             for r in ing.parse_leverage_requests(df, alias=True).collect()}
    assert plain == {1: ("bad_value", None), 2: (None, 3.0)}
    assert alias == {1: (None, 2.5), 2: (None, 3.0)}


def test_past_minutes_bounds(spark):
    updates = spark.createDataFrame([(1, "A", T0, T0 + 30_000, 4, T0 + 30_000)], WINDOW_UPDATES)
    assert st.count_past_minutes(updates, T0 + 60_000, -1).collect() == []
    huge = st.count_past_minutes(updates, T0 + 60_000, 40_000_000).collect()
    assert [(r["symbol"], r["count"]) for r in huge] == [("A", 4)]


def test_store_keeps_windows_apart_and_last_update(spark):
    rows = [(1, "A", T0, T0 + 30_000, 5, T0), (2, "A", T0 + 30_000, T0 + 60_000, 1, T0),
            (3, "A", T0, T0 + 30_000, 3, T0)]
    store = st.window_store(spark.createDataFrame(rows, WINDOW_UPDATES)).collect()
    assert sorted((r["startTime"] - T0, r["count"]) for r in store) == [(0, 3), (30_000, 1)]


def test_retention_cuts_exactly_by_window_start(spark):
    rows = [(1, "A", T0, T0 + 30_000, 1, T0), (2, "A", T0 + 30_000, T0 + 60_000, 1, T0)]
    store = st.window_store(spark.createDataFrame(rows, WINDOW_UPDATES))
    kept = st.retained(store, T0 + DAY).collect()
    assert [r["startTime"] - T0 for r in kept] == [30_000]


def test_requests_select_windows_as_of_request_time(spark):
    from tickwise.operators import services as svc
    from tickwise.schemas import READ_REQUESTS
    # Window T0 is revised at T0+40 s (count 2) and re-emitted lower at T0+90 s
    # under a higher seq (count 1); requests see the state current when made.
    updates = spark.createDataFrame([
        (1, "A", T0, T0 + 30_000, 2, T0 + 40_000),
        (2, "A", T0, T0 + 30_000, 1, T0 + 90_000),
        (3, "a", T0, T0 + 30_000, 7, T0 + 40_000),
    ], WINDOW_UPDATES)
    requests = spark.createDataFrame([
        (10, "count", "A", 5, T0 + 60_000),
        (11, "count", "A", 5, T0 + 120_000),
        (12, "count", "A", -1, T0 + 120_000),
        (13, "count", "A", 2_147_483_647, T0 + 120_000),
        (14, "count", "A", 5, T0 + 10_000),
        (15, "leverage", "A", None, T0 + 60_000),
    ], READ_REQUESTS)
    asked = svc.count_requests(requests)
    fetched = {r["request_id"]: r["count"] for r in svc.fetch_windows(asked, updates).collect()}
    assert fetched == {10: 2, 11: 1, 13: 1}
    # The bounds of request 13 lie before year 1, which Python datetimes cannot
    # hold, so only ids and counts are collected.
    summed = svc.sum_per_request(asked, svc.fetch_windows(asked, updates)).select("request_id", "count")
    answered = {r["request_id"]: r["count"] for r in summed.collect()}
    assert answered == {10: 2, 11: 1, 13: 1}


def test_requests_see_late_revisions_of_lower_seq_as_superseded(spark):
    from tickwise.operators import services as svc
    from tickwise.schemas import READ_REQUESTS
    # One window with 200 made-up revisions; every tenth is published a minute late, when newer ones are out.
    revisions = [(i, "A", T0, T0 + 30_000, i * 3, T0 + i * 1000 + (60_000 if i % 10 == 0 else 0)) for i in range(1, 201)]
    times = [T0 + t for t in (500, 1000, 9_999, 10_000, 75_500, 199_000, 200_000, 259_000, 260_000, 400_000)]
    requests = spark.createDataFrame([(n, "count", "A", 60, t) for n, t in enumerate(times)], READ_REQUESTS)
    updates = spark.createDataFrame(revisions + revisions[:50], WINDOW_UPDATES)
    found = {r["request_id"]: r["count"] for r in svc.fetch_windows(svc.count_requests(requests), updates).collect()}
    expected = {n: max(r for r in revisions if r[5] <= t)[4] for n, t in enumerate(times) if any(r[5] <= t for r in revisions)}
    assert found == expected
