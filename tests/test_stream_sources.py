"""Streams over tables stored as folders, resumed runs, and records that land out of order."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwise import jobs
from tickwise.operators.ingest import parse_quote_requests
from tickwise.operators.scan import order_buckets
from tickwise.session import use_utc


def test_totals_of_a_folder_table_that_grows(spark, data_dir, tmp_path):
    """Part files land newest first and once more as a copy; a later run of the same job goes on."""
    log = pq.read_table(f"{data_dir}/sf0.001/quote_log.parquet").sort_by("seq")
    folder, half = tmp_path / "base/quote_log.parquet", log.num_rows // 2
    folder.mkdir(parents=True)
    expected = sorted(jobs.count_by_symbol(spark, f"{data_dir}/sf0.001").collect())
    pq.write_table(log.slice(half), folder / "part-0.parquet")
    first = jobs.total_counts_publish(spark, str(tmp_path / "base"), out=str(tmp_path / "out")).collect()
    assert first and sorted(first) != expected
    pq.write_table(log.slice(0, half), folder / "part-1.parquet")
    pq.write_table(log.slice(half // 2, half), folder / "part-2.parquet")
    assert sorted(jobs.total_counts_publish(spark, str(tmp_path / "base"), str(tmp_path / "out"), 1).collect()) == expected


GOOD = '{"symbol":"A","tradeValue":1.5}'


@pytest.mark.parametrize("body, reason", [
    (GOOD, None), (f" {GOOD}\n", None), ('{"symbol":"B","symbol":"A","tradeValue":"1.5"}', None), (GOOD + "}", "bad_json"), (GOOD + GOOD, "bad_json"),
    (GOOD + "," + GOOD, "bad_json"), (GOOD + " junk }", "bad_json"), (GOOD + "],[" + GOOD, "bad_json"), ("[1]", "bad_json"), (None, "bad_json"),
    ('{"symbol":"A","tradeValue":"1.5\\n"}', "bad_value"), ('{"symbol":"A","tradeValue":1,"isoDateTime":"2025-06-02T00:00:00Z\\n"}', "bad_time")])
def test_only_one_complete_object_is_accepted(spark, body, reason):
    """The bodies are made up, several of them broken on purpose."""
    use_utc(spark)
    row = parse_quote_requests(spark.createDataFrame([(1, 2, body)], "request_id long, received_ms long, body string")).first()
    assert row["reason"] == reason
    if reason is None:
        assert (row["symbol"], row["tradeValue"]) == ("A", 1.5)


def test_a_stray_time_does_not_fill_a_bucket(spark):
    rows = spark.range(20_000).select((F.lit(1_748_822_400_000) + F.col("id") * F.col("id") % 1_000_003 * 7).alias("t"))
    rows = rows.unionByName(spark.createDataFrame([(0,), (9_999_999_999_999,)], "t long"))
    buckets = order_buckets(rows, "t", rows_per_bucket=1000, min_buckets=1)
    found = rows.withColumn("b", buckets.of()).groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("b").collect()
    assert max(r["n"] for r in found) <= 2500 and max(r["b"] for r in found) < buckets.count
    assert all(a["hi"] < b["lo"] for a, b in zip(found, found[1:]))
