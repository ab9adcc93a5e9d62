"""Validation of raw request bodies posted to the quote and leverage endpoints.

Bodies are parsed with Spark's variant JSON parser (``try_parse_json``),
which keeps the JSON type of every field, so a number and a string holding
digits stay apart.  Each request gets the first failing check as ``reason``
(null when accepted), and accepted requests get typed fields.

Quote checks, in order: ``bad_json`` (not one complete JSON object),
``bad_symbol`` (symbol missing, null or not a string), ``bad_value``
(tradeValue missing, null, or neither a number nor a string holding a
decimal number), ``bad_time`` (isoDateTime present, non-null and not an
instant ``yyyy-MM-ddTHH:mm:ss`` with 0 to 9 fraction digits and a final Z).
Leverage checks are the first three, on field ``leverage``; with the alias
enabled a body without ``leverage`` takes ``leveragePrice`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.windows import with_window

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An instant in UTC: date, T, time, 0 to 9 fraction digits and a final Z.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type_of(field: Column) -> Column:
    """JSON type of a field: null when absent, ``VOID`` when JSON null."""
    return F.schema_of_variant(field)


def _parsed(body: Column) -> Column:
    """The body as a variant if it is one complete JSON object, else null.

    The parser stops after the first complete value, so a body followed by more text would pass.
    Such a body can't stand both as the only element of an array and as the only field of an object.
    """
    text = F.trim(body, F.lit(" \t\r\n"))
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}")))
    whole = text.startswith("{") & named.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    return F.when(whole, F.try_variant_get(alone, "$[0]", "variant"))


def _numeric_value(field: Column) -> tuple[Column, Column]:
    """(is valid, nearest double) for a JSON number or a string holding a decimal number."""
    kind = _type_of(field)
    text = F.try_variant_get(field, "$", "string")
    is_number = kind.rlike(_NUMBER_TYPES)
    is_text_number = (kind == "STRING") & text.rlike(DECIMAL_TEXT)
    value = (F.when(is_number, F.try_variant_get(field, "$", "double"))
             .when(is_text_number, text.try_cast("double")))
    return F.coalesce(is_number | is_text_number, F.lit(False)), value


def instant_ms(text: Column) -> Column:
    """Epoch milliseconds of a valid ISO instant ending in Z, extra digits floored; else null."""
    whole = F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("Z")),
                               F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    frac = F.regexp_extract(text, r"\.([0-9]{1,9})Z\z", 1)
    millis = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 3, "0").substr(1, 3).cast("long"))
    return F.when(text.rlike(ISO_INSTANT) & whole.isNotNull(), F.unix_millis(whole) + millis)


def parse_quote_requests(requests: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when accepted) and typed ``symbol``, ``tradeValue``, ``tradeTime``."""
    v = _parsed(F.col("body"))
    sym = _field(F.col("_v"), "symbol")
    val = _field(F.col("_v"), "tradeValue")
    ts = _field(F.col("_v"), "isoDateTime")
    ok_value, value = _numeric_value(val)
    ts_type = _type_of(ts)
    ts_text = F.try_variant_get(ts, "$", "string")
    ts_ms = instant_ms(ts_text)
    time_absent = ts_type.isNull() | (ts_type == "VOID")
    time_ok = time_absent | ((ts_type == "STRING") & ts_ms.isNotNull())
    reason = (F.when(F.col("_v").isNull(), F.lit("bad_json"))
              .when(F.coalesce(_type_of(sym) != "STRING", F.lit(True)), F.lit("bad_symbol"))
              .when(~ok_value, F.lit("bad_value"))
              .when(~time_ok, F.lit("bad_time")))
    return (requests.withColumn("_v", v)
            .withColumn("reason", reason)
            .withColumn("symbol", F.try_variant_get(sym, "$", "string"))
            .withColumn("tradeValue", value)
            .withColumn("tradeTime", F.when(time_absent, F.lit(None).cast("long")).otherwise(ts_ms))
            .drop("_v"))


def parse_leverage_requests(requests: DataFrame, alias: bool = False) -> DataFrame:
    """Adds ``reason`` (null when accepted) and typed ``symbol`` and ``leverage``.

    With ``alias``, a body that has no ``leverage`` field takes its value
    from ``leveragePrice``; when both exist, ``leverage`` is used.  A missing
    value is a reject, never a delete.
    """
    v = _parsed(F.col("body"))
    sym = _field(F.col("_v"), "symbol")
    lev = _field(F.col("_v"), "leverage")
    if alias:
        lev = F.when(_type_of(lev).isNull(), _field(F.col("_v"), "leveragePrice")).otherwise(lev)
    ok_value, value = _numeric_value(lev)
    reason = (F.when(F.col("_v").isNull(), F.lit("bad_json"))
              .when(F.coalesce(_type_of(sym) != "STRING", F.lit(True)), F.lit("bad_symbol"))
              .when(~ok_value, F.lit("bad_value")))
    return (requests.withColumn("_v", v)
            .withColumn("reason", reason)
            .withColumn("symbol", F.try_variant_get(sym, "$", "string"))
            .withColumn("leverage", value)
            .drop("_v"))


def _rows_where(df: DataFrame, cond: Column, columns: list[Column]) -> DataFrame:
    """The ``columns`` of the rows where ``cond`` holds, evaluated in one projection.

    A plain filter on the validation result would be pushed below the
    projection that parses the body, and the body would be parsed twice;
    emitting zero or one row per input row keeps a single parse.
    """
    kept = F.filter(F.array(F.when(cond, F.struct(*columns))), lambda row: row.isNotNull())
    return df.select(F.inline(kept))


def accepted_quotes(parsed: DataFrame) -> DataFrame:
    """Accepted quote requests as typed records stamped with their arrival time."""
    return _rows_where(parsed, F.col("reason").isNull(),
                       [F.col("request_id"), F.col("symbol"), F.col("tradeValue"), F.col("tradeTime"),
                        F.col("received_ms").alias("record_ms")])


def accepted_leverage(parsed: DataFrame) -> DataFrame:
    """Accepted leverage requests as typed updates stamped with their arrival time."""
    return _rows_where(parsed, F.col("reason").isNull(),
                       [F.col("request_id"), F.col("symbol"), F.col("leverage"),
                        F.col("received_ms").alias("record_ms")])


def accepted_requests(parsed: DataFrame) -> DataFrame:
    """Accepted requests as they were posted."""
    return _rows_where(parsed, F.col("reason").isNull(), [F.col("request_id"), F.col("received_ms"), F.col("body")])


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected requests with their body and reason."""
    return _rows_where(parsed, F.col("reason").isNotNull(),
                       [F.col("request_id"), F.col("received_ms"), F.col("body"), F.col("reason")])


def latest_from_requests(accepted: DataFrame) -> DataFrame:
    """Per symbol, the accepted update with the greatest (received_ms, request_id)."""
    last = accepted.groupBy("symbol").agg(
        F.max(F.struct(F.col("record_ms"), F.col("request_id"), F.col("leverage"))).alias("_l"))
    return last.select("symbol", F.col("_l.leverage").alias("leverage"),
                       F.col("_l.request_id").alias("request_id"))


def request_window_counts(accepted: DataFrame, size_ms: int) -> DataFrame:
    """Accepted submissions per symbol in tumbling windows of arrival time."""
    return (with_window(accepted.select("symbol", "record_ms"), size_ms=size_ms)
            .groupBy("symbol", "startTime", "endTime").agg(F.count(F.lit(1)).alias("count")))
