"""Medians by narrowing ranges, quantiles of delays, and the texts of response bodies."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tickwise import jobs
from tickwise.functions.responses import body, instant_text, number_text
from tickwise.operators.prices import exact_medians
from tickwise.sources.logs import quotes, read_table


def test_medians_of_large_keys(spark):
    rng = random.Random(4)
    rows = [("hot", rng.lognormvariate(3, 1)) for _ in range(3000)] + [("hot", 1e9)] * 20 + [("same", 2.5)] * 500 + [("two", 1.0), ("two", 2.0), ("inf", float("inf"))]
    values = defaultdict(list)
    for key, value in rows:
        values[key].append(value)
    want = {k: sorted(v)[(len(v) - 1) // 2] for k, v in values.items()}
    for rows_at_once in (1, 50, 10 ** 6):
        found = exact_medians(spark.createDataFrame(rows, "symbol string, price double"), "symbol", "price", rows_at_once)
        assert {r["symbol"]: r["median"] for r in found.collect()} == want


def test_delay_quantiles_are_close(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    delays = defaultdict(list)
    for r in quotes(read_table(spark, base, "quote_log"), ["tradeTime", "record_ms"]).where("tradeTime is not null").collect():
        delays[r["record_ms"] // 3_600_000 * 3_600_000].append(r["record_ms"] - r["tradeTime"])
    found = jobs.publish_delay_by_hour(spark, base).collect()
    assert {r["hour_ms"]: r["quotes"] for r in found} == {h: len(d) for h, d in delays.items()}
    for r in found:
        hour = delays[r["hour_ms"]]
        for q, value in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"])):
            assert value in hour
            assert sum(d < value for d in hour) <= (q + 0.01) * len(hour) and sum(d <= value for d in hour) >= (q - 0.01) * len(hour)


def test_texts_of_bodies(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    numbers = {120.0: "120.0", -0.0: "0.0", 0.25: "0.25", 1.2e7: "1.2E+7", 9999999.5: "9999999.5"}
    rows = spark.createDataFrame([(n,) for n in numbers], "n double").select(number_text(F.col("n"))).collect()
    assert [r[0] for r in rows] == list(numbers.values())
    instants = {1748870400250: "2025-06-02T13:20:00.250Z", 0: "1970-01-01T00:00:00Z", -62198755200000: "-0001-01-01T00:00:00Z"}
    rows = spark.createDataFrame([(n,) for n in instants], "n long").select(instant_text(F.col("n"))).collect()
    assert [r[0] for r in rows] == list(instants.values())
    made = spark.createDataFrame([('a"\\é/\n',)], "s string").select(body(F.col("s"), count=F.lit("3"))).first()[0]
    assert made == '{"symbol":"a\\"\\\\é/\\n","count":3}'
