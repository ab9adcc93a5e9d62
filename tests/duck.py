"""Helpers comparing Spark results with DuckDB results of the reference SQL."""

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ["quote_log", "leverage_log", "window_updates", "total_updates", "quote_requests",
          "leverage_requests", "read_requests", "gateway_requests"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    proj = [f'epoch_us("{c}") AS "{c}"' if str(t).startswith("TIMESTAMP") else f'"{c}"'
            for c, t in zip(rel.columns, rel.types)]
    rows = con.sql(f"SELECT {', '.join(proj)} FROM ({sql})").fetchall()
    return list(rel.columns), sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    df = df.select(*[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes])
    return df.columns, sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
