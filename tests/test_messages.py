"""Records survive their way through message bytes; damaged bytes are told apart."""

import pytest
from pyspark.sql import functions as F

from tickwise.schemas import LEVERAGE_PRICE, PROCESSED_QUOTE, QUOTES_PER_WINDOW, STOCK_QUOTE
from tickwise.sources.messages import decoded, encoded

# Made-up values at the edges of each type.
TEXTS = ["", "KORV", "ΑPPL", "x" * 300, "a\0b", "日本"]
DOUBLES = [-0.0, 1.5, float("inf"), float("nan"), 5e-324, -1e300]
LONGS = [0, -1, 63, 64, -(2 ** 63), 2 ** 63 - 1]


@pytest.mark.parametrize("record", [STOCK_QUOTE, LEVERAGE_PRICE, PROCESSED_QUOTE, QUOTES_PER_WINDOW])
def test_round_trip(spark, record):
    values = {"string": TEXTS, "double": DOUBLES, "bigint": LONGS}
    rows = [tuple(values[f.dataType.simpleString()][(i + k) % 6] for k, f in enumerate(record)) for i in range(6)]
    rows += [tuple(None if f.nullable else v for f, v in zip(record, rows[1]))]
    sent = spark.createDataFrame(rows, record).withColumn("m", encoded(record, 7, *record.fieldNames()))
    back = sent.select(decoded("m", record, 7).alias("r")).select("r.*").collect()
    assert [repr(tuple(r)) for r in back] == [repr((*r, None)) for r in rows]


def test_bytes_follow_the_format(spark):
    row = spark.createDataFrame([("AB", 1.0, -2)], STOCK_QUOTE).select(encoded(STOCK_QUOTE, 258, *STOCK_QUOTE.fieldNames())).first()
    assert bytes(row[0]) == b"\0\0\0\x01\x02" + b"\x04AB" + b"\0\0\0\0\0\0\xf0\x3f" + b"\x02\x03"


def test_damage_is_named(spark):
    good = b"\0\0\0\0\x01" + b"\x04AB" + b"\0\0\0\0\0\0\xf0\x3f" + b"\0"
    damaged = {good: None, None: "null_value", b"": "truncated", good[:3]: "truncated", good[:-1]: "truncated", good + b"\0": "truncated",
               b"\x01" + good[1:]: "not_avro", good[:4] + b"\x09" + good[5:]: "unknown_schema", good.replace(b"AB", b"\xff\xfe"): "truncated",
               good[:5] + b"\xff" * 20: "truncated", good[:5] + b"\x03" + good[6:]: "truncated"}
    rows = spark.createDataFrame([(m,) for m in damaged], "m binary").select(decoded(F.col("m"), STOCK_QUOTE, 1).alias("r")).collect()
    assert [r["r"]["problem"] for r in rows] == list(damaged.values())
    assert all((r["r"]["symbol"] is None) == (r["r"]["problem"] is not None) for r in rows)
