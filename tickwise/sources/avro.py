"""Avro storage of the log record types.

Each record type is written as its own Avro dataset, with the record
layout's field names and types plus the log columns (``seq``, ``record_ms``)
that the stored records carry.  Fields that a log may hold as null (a null
key, a null value, a delete) are nullable unions in the written schema, so
every record reads back exactly as it went in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.functions.columns import route

# The short name needs the external Avro package registered; the file
# format class works wherever the Avro classes are on the class path.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")

# Stored column order of each record type: the record layout's fields first,
# then the log columns.
QUOTE_FIELDS = ["symbol", "tradeValue", "tradeTime", "seq", "record_ms", "payload_symbol"]
LEVERAGE_FIELDS = ["symbol", "leverage", "seq", "record_ms"]
WINDOW_FIELDS = ["symbol", "startTime", "endTime", "count", "seq", "record_ms"]
PROCESSED_FIELDS = ["symbol", "tradeValue", "tradeTime", "leverage", "seq"]


def _first_working(action):
    """Runs ``action`` with the short name, or with the class where the package is not registered."""
    try:
        return action(AVRO_FORMATS[0])
    except AnalysisException as err:
        if "Failed to find" not in str(err):
            raise
    return action(AVRO_FORMATS[1])


def write_avro(df: DataFrame, path: str, record_name: str, folders_by: tuple[str, ...] = ()) -> str:
    """Writes ``df`` as Avro records named ``record_name``; returns the format used.

    Each value of the columns ``folders_by`` gets a folder of its own.
    """
    def attempt(fmt: str) -> str:
        (df.write.format(fmt).option("recordName", record_name).partitionBy(*folders_by)
         .option("recordNamespace", "tickwise.records").mode("errorifexists").save(path))
        return fmt
    return _first_working(attempt)


def read_avro(spark: SparkSession, path: str | list[str], schema: StructType | None = None, base: str | None = None) -> DataFrame:
    """Reads Avro datasets written by :func:`write_avro`; folders below ``base`` named ``column=value`` give columns."""
    def attempt(fmt: str) -> DataFrame:
        reader = spark.read.format(fmt)
        if base:
            reader = reader.option("basePath", base)
        df = (reader.schema(schema) if schema else reader).load(path)
        df.schema  # resolves the format now, so a missing one falls through
        return df
    return _first_working(attempt)


def archive_logs(quote_records: DataFrame, leverage_records: DataFrame,
                 window_records: DataFrame, path: str) -> dict[str, str]:
    """Writes the three record types as Avro datasets under ``path``."""
    targets = {
        "quotes": (quote_records.select(*QUOTE_FIELDS), "StockQuote"),
        "leverage": (leverage_records.select(*LEVERAGE_FIELDS), "LeveragePrice"),
        "windows": (window_records.select(*WINDOW_FIELDS), "QuotesPerWindow"),
    }
    written = {}
    for name, (df, record) in targets.items():
        write_avro(df, f"{path}/{name}", record)
        written[name] = f"{path}/{name}"
    return written


def typed(df: DataFrame, like: DataFrame) -> DataFrame:
    """Casts the columns read back to the types of ``like`` (Avro long/double map one to one)."""
    types = dict(like.dtypes)
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in like.columns])


def archive_processed(processed: DataFrame, path: str) -> None:
    """Writes quotes with their leverage as Avro, a folder for each route branch."""
    write_avro(processed.select(*PROCESSED_FIELDS, route("symbol").alias("route")), path, "ProcessedQuote", ("route",))
