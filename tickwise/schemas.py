"""Fixed schemas of the logs, request tables and published results.

Records follow fixed layouts; nothing is inferred.  Times are epoch
milliseconds (BIGINT) in UTC.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# The quote topic: key `symbol`, value (payload_symbol, tradeValue, tradeTime),
# log offset `seq` and publish time `record_ms`.
QUOTE_LOG = _schema(("seq", LongType(), True), ("symbol", StringType(), True),
                    ("payload_symbol", StringType(), True),
                    ("tradeValue", DoubleType(), True), ("tradeTime", LongType(), True),
                    ("record_ms", LongType(), True))

# The compacted leverage topic; a null leverage is a delete of the key.
LEVERAGE_LOG = _schema(("seq", LongType(), True), ("symbol", StringType(), True),
                       ("leverage", DoubleType(), True), ("record_ms", LongType(), True))

# Published per-window count changelog.
WINDOW_UPDATES = _schema(("seq", LongType(), True), ("symbol", StringType(), True),
                         ("startTime", LongType(), True), ("endTime", LongType(), True),
                         ("count", LongType(), True), ("record_ms", LongType(), True))

# Published running-total changelog.
TOTAL_UPDATES = _schema(("seq", LongType(), True), ("symbol", StringType(), True),
                        ("count", LongType(), True), ("record_ms", LongType(), True))

# Raw bodies posted to the quote and leverage endpoints.
REQUESTS = _schema(("request_id", LongType(), True), ("received_ms", LongType(), True),
                   ("body", StringType(), True))

# Read calls on the two lookup endpoints.
READ_REQUESTS = _schema(("request_id", LongType(), True), ("kind", StringType(), True),
                        ("symbol", StringType(), True), ("past_minutes", IntegerType(), True),
                        ("requested_ms", LongType(), True))

TABLES = {
    "quote_log": QUOTE_LOG,
    "leverage_log": LEVERAGE_LOG,
    "window_updates": WINDOW_UPDATES,
    "total_updates": TOTAL_UPDATES,
    "quote_requests": REQUESTS,
    "leverage_requests": REQUESTS,
    "gateway_requests": REQUESTS,
    "read_requests": READ_REQUESTS,
}

# Record layouts of the stored record types (Avro records).
STOCK_QUOTE = _schema(("symbol", StringType(), False), ("tradeValue", DoubleType(), False),
                      ("tradeTime", LongType(), True))
LEVERAGE_PRICE = _schema(("symbol", StringType(), False), ("leverage", DoubleType(), False))
PROCESSED_QUOTE = _schema(("symbol", StringType(), False), ("tradeValue", DoubleType(), False),
                          ("tradeTime", LongType(), True), ("leverage", DoubleType(), True))
QUOTES_PER_WINDOW = _schema(("symbol", StringType(), False), ("startTime", LongType(), False),
                            ("endTime", LongType(), False), ("count", LongType(), False))

INTERVAL_RESULT = _schema(("symbol", StringType(), True), ("count", LongType(), True),
                          ("start", TimestampType(), True), ("end", TimestampType(), True))
