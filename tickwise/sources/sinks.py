"""Idempotent table writes without deleting anything.

A ``CommittedTable`` is a folder of write attempts keyed by a number (a
micro-batch id or a table version).  Each attempt writes into a new folder
and then appends one commit row; readers see only committed attempts, and
one attempt per key.  A retried micro-batch or a rerun therefore replaces
what it wrote before instead of adding to it, and no earlier file has to be
removed.

Layout::

    <path>/data/key=<key>/attempt=<attempt>/...   data of one attempt (optionally partitioned)
    <path>/_commits/key=<key>/                     JSON rows (attempt, committed_ms, has_rows)

All attempts share one base folder, so partitioned attempts are read
together with partition discovery.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tickwise.sources.avro import read_avro, write_avro

# Commit rows live in one folder per key (``_commits/key=<key>``), so checking
# one key reads one folder and reads after a key prune the older ones.
_COMMIT_ROW = StructType([StructField("attempt", StringType()), StructField("committed_ms", LongType()),
                          StructField("has_rows", BooleanType())])
_COMMIT_SCHEMA = StructType([*_COMMIT_ROW.fields, StructField("key", LongType())])


class CommittedTable:
    """A keyed sequence of committed writes (batches or versions).

    Rows are stored as Parquet, or as Avro records named ``avro_record``.
    """

    def __init__(self, spark: SparkSession, path: str, avro_record: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.avro_record = avro_record

    def _load(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        if self.avro_record:
            return read_avro(self.spark, paths, schema, f"{self.path}/data")
        reader = self.spark.read.option("basePath", f"{self.path}/data")
        return (reader.schema(schema) if schema else reader).parquet(*paths)

    def commits(self, after_key: int | None = None, before_key: int | None = None) -> DataFrame:
        """Committed (key, attempt) rows, the first commit of each key between the given ones."""
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.path}/_commits")
        except AnalysisException:
            rows = self.spark.createDataFrame([], _COMMIT_SCHEMA)
        if after_key is not None:
            rows = rows.where(F.col("key") > F.lit(int(after_key)))
        if before_key is not None:
            rows = rows.where(F.col("key") < F.lit(int(before_key)))
        first = rows.groupBy("key").agg(F.min(F.struct("committed_ms", "attempt", "has_rows")).alias("_c"))
        return first.select("key", F.col("_c.attempt").alias("attempt"),
                            F.col("_c.committed_ms").alias("committed_ms"),
                            F.coalesce(F.col("_c.has_rows"), F.lit(True)).alias("has_rows"))

    def is_committed(self, key: int) -> bool:
        try:
            found = self.spark.read.schema(_COMMIT_ROW).json(f"{self.path}/_commits/key={int(key)}")
        except AnalysisException:
            return False
        return found.limit(1).count() > 0

    def write(self, df: DataFrame, key: int, partition_by: list[str] | None = None,
              skip_committed: bool = True, key_column: str | None = None) -> bool:
        """Writes ``df`` as attempt of ``key``; returns False when ``key`` was already committed.

        ``key_column``, when given, is added to the rows with the key's value.
        """
        if skip_committed and self.is_committed(key):
            return False
        attempt = uuid.uuid4().hex
        if key_column:
            df = df.withColumn(key_column, F.lit(int(key)).cast("long"))
        target = f"{self.path}/data/key={int(key)}/attempt={attempt}"
        if self.avro_record:
            write_avro(df, target, self.avro_record, tuple(partition_by or ()))
        else:
            df.write.mode("errorifexists").partitionBy(*(partition_by or ())).parquet(target)
        # An empty partitioned write leaves no partition folders (at most a
        # schema-only file at the top); such attempts are marked so readers
        # skip them rather than mix the two layouts.
        has_rows = True
        if partition_by:
            has_rows = not self._load([target], df.schema).isEmpty()
        commit = self.spark.createDataFrame([(attempt, int(time.time() * 1000), has_rows)], _COMMIT_ROW)
        commit.coalesce(1).write.mode("append").json(f"{self.path}/_commits/key={int(key)}")
        return True

    def latest_key(self) -> int | None:
        """The greatest committed key, or None when nothing is committed."""
        row = self.commits().agg(F.max("key").alias("k")).first()
        return None if row["k"] is None else int(row["k"])

    def _paths(self, latest_only: bool, after_key: int | None, before_key: int | None) -> list[tuple[int, str]]:
        commits = self.commits(after_key, before_key)
        if latest_only:
            commits = commits.orderBy(F.col("key").desc()).limit(1)
        # One row per committed key: metadata, bounded by the number of batches.
        return [(r["key"], f"{self.path}/data/key={r['key']}/attempt={r['attempt']}")
                for r in commits.select("key", "attempt", "has_rows").collect() if r["has_rows"]]

    def read(self, schema: StructType, latest_only: bool = False,
             after_key: int | None = None, before_key: int | None = None) -> DataFrame:
        """Reads committed attempts with ``schema``: all or the latest, of the keys between the given ones."""
        paths = self._paths(latest_only, after_key, before_key)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self._load([p for _, p in paths], schema).select(*schema.fieldNames())


def next_version(table: CommittedTable) -> int:
    """The key for a new version of a versioned table."""
    row = table.commits().agg(F.max("key").alias("k")).first()
    return 1 if row["k"] is None else int(row["k"]) + 1
