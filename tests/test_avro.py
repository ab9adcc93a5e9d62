"""Avro storage keeps every record of the four record types exactly."""

import tempfile

import pytest
from pyspark.errors import AnalysisException

from tickwise.schemas import LEVERAGE_LOG, QUOTE_LOG, WINDOW_UPDATES
from tickwise.sources import avro


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_round_trip_of_all_log_records(spark):
    # Made-up records: a null key, a null value, a delete, a long non-ASCII
    # key and padded keys.
    quotes = spark.createDataFrame([
        (1, "APPL", "APPL", 1.5, None, 10),
        (2, None, "X", 2.0, 5, 11),
        (3, "B", None, None, None, 12),
        (4, "KORVé中" + "Z" * 190, " KORV ", -0.0, 7, 13),
        (5, "  x ", "  x ", 1e300, -1, 14),
    ], QUOTE_LOG)
    levs = spark.createDataFrame([(1, "A", 2.5, 10), (2, "A", None, 11), (3, None, 1.0, 12)], LEVERAGE_LOG)
    windows = spark.createDataFrame([(1, "A", 0, 30_000, 0, 5), (2, "ＡＰＰＬ", 30_000, 60_000, 3, 6)],
                                    WINDOW_UPDATES)
    path = tempfile.mkdtemp(prefix="tickwise-avro-") + "/archive"
    written = avro.archive_logs(quotes, levs, windows, path)
    for name, original, fields in [("quotes", quotes, avro.QUOTE_FIELDS),
                                   ("leverage", levs, avro.LEVERAGE_FIELDS),
                                   ("windows", windows, avro.WINDOW_FIELDS)]:
        back = avro.read_avro(spark, written[name])
        assert back.columns == fields
        _same(avro.typed(back, original.select(*fields)), original.select(*fields))
    types = dict(avro.read_avro(spark, written["quotes"]).dtypes)
    assert types["tradeValue"] == "double" and types["tradeTime"] == "bigint"


def test_round_trip_of_processed_quotes_by_route(spark):
    # Made-up quotes: without a leverage, without a time, and with a padded symbol.
    processed = spark.createDataFrame([
        ("APPL", 1.5, 7, 2.0, 1), ("appl", -0.0, None, None, 2), (" GOOGL ", 1e300, -1, 0.5, 3), ("GOOGL", 3.0, 4, None, 4),
    ], "symbol string, tradeValue double, tradeTime long, leverage double, seq long")
    path = tempfile.mkdtemp(prefix="tickwise-avro-") + "/processed"
    avro.archive_processed(processed, path)
    back = avro.read_avro(spark, path)
    _same(back.select(*processed.columns), processed)
    routes = {r["seq"]: r["route"] for r in back.collect()}
    assert routes[1] == routes[2] and len(set(routes.values())) == 3


def test_a_failed_write_is_reported_as_it_is(spark):
    path = tempfile.mkdtemp(prefix="tickwise-avro-")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        avro.write_avro(spark.range(1), path, "Number")
