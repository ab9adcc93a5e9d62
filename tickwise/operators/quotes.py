"""Per-quote projections, routing and checks on the quote log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import route, unicode_upper_per_char
from tickwise.sources.logs import distinct_records


def processed_quotes(quotes: DataFrame, key: str = "symbol") -> DataFrame:
    """Projects quotes to the processed shape; the key is the symbol, leverage starts empty."""
    return quotes.select("seq", F.col(key).alias("symbol"), "tradeValue", "tradeTime",
                         F.lit(None).cast("double").alias("leverage"))


def route_quotes(quotes: DataFrame) -> DataFrame:
    """Each quote with its route branch."""
    return quotes.select("seq", "symbol", route("symbol").alias("route"))


def route_counts(quotes: DataFrame) -> DataFrame:
    """Number of quotes per route branch (aggregated map-side first)."""
    return quotes.groupBy(route("symbol").alias("route")).agg(F.count(F.lit(1)).alias("count"))


def key_payload_mismatch(quotes: DataFrame) -> DataFrame:
    """Quotes whose record key differs from the payload symbol (null-safe, exact)."""
    return (quotes.where(~F.col("symbol").eqNullSafe(F.col("payload_symbol")))
            .select("seq", "symbol", "payload_symbol"))


def symbol_case_variants(quotes: DataFrame) -> DataFrame:
    """Symbols whose per-character upper case is shared with another symbol.

    Quotes are first reduced to one row per symbol, so the folding and the
    grouping by folded form work on the (small) set of distinct symbols.
    """
    per_symbol = quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("quotes"))
    folded = per_symbol.withColumn("folded", unicode_upper_per_char("symbol"))
    shared = Window.partitionBy("folded")
    return (folded.withColumn("_n", F.count(F.lit(1)).over(shared))
            .where(F.col("_n") > 1)
            .select("folded", "symbol", "quotes"))


def quarantine_reasons(quote_log: DataFrame) -> DataFrame:
    """Distinct log records the dataflow cannot process, with all columns and a reason.

    A null key is ``null_key``; otherwise a null value (null ``tradeValue``)
    is ``null_value``.
    """
    bad = quote_log.where(F.col("symbol").isNull() | F.col("tradeValue").isNull())
    reason = F.when(F.col("symbol").isNull(), F.lit("null_key")).otherwise(F.lit("null_value"))
    return distinct_records(bad).withColumn("reason", reason)


def replay_copies(log: DataFrame, name: str) -> DataFrame:
    """Seqs that occur in more than one row of a log, with their number of rows."""
    return (log.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("log"), "seq", "copies"))
