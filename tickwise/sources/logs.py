"""Read the logs and request tables with their fixed schemas, as files or streams.

Tables live as Parquet under a base folder, one ``<name>.parquet`` each.
Schemas are never inferred: each table has one constant layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def drop_copies(rows: DataFrame) -> DataFrame:
    """One of each set of identical rows.

    Doubles are not grouped by, which would turn -0.0 into 0.0; copies have the same ones.  So the other
    columns must tell different records apart.
    """
    doubles = [c for c, t in rows.dtypes if t == "double"]
    if not doubles:
        return rows.distinct()
    return rows.groupBy(*[c for c in rows.columns if c not in doubles]).agg(*[F.max(c).alias(c) for c in doubles]).select(*rows.columns)


def distinct_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``seq``: rows repeating a seq are replayed copies of one record.

    Copies are identical rows, so dropping repeated rows of ``seq`` and the
    ``columns`` a job needs is the same as keeping one row per seq; it
    aggregates by hash on the pruned columns only.
    """
    if columns:
        log = log.select("seq", *[c for c in columns if c != "seq"])
    return drop_copies(log)


def valid_quotes(quote_log: DataFrame) -> DataFrame:
    """Quote-log rows the dataflow can process: a key and a value.

    A null value shows as a null ``tradeValue``.  Copies are not removed here.
    """
    return quote_log.where(F.col("symbol").isNotNull() & F.col("tradeValue").isNotNull())


def quotes(quote_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct quotes: one row per seq with a non-null key and value.

    ``columns`` (besides ``seq``) limits what is kept and shuffled.
    """
    return distinct_records(valid_quotes(quote_log), columns)


def leverage_rows(leverage_log: DataFrame) -> DataFrame:
    """Leverage-log rows with a key; a null leverage is a delete.  Copies kept."""
    return leverage_log.where(F.col("symbol").isNotNull())
