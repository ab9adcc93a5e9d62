"""Intermediate tables in the shared folder, so that lost executors cost no recomputation, and the size of batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import scratch_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Rows reach Python in batches of about 2 MB, whatever the session default.

    By default only their number is limited.  Python workers stay from task to task and keep the memory of their largest
    batch, so long texts would take it from all later jobs.
    """
    spark.conf.set(BATCH_BYTES, "2m")


def saved(table: DataFrame, name: str) -> DataFrame:
    """Writes the table once as Parquet under the shared checkpoint folder and reads it back.

    What was shuffled for it is removed as soon as the table is written, as later steps read the table.
    """
    spark = table.sparkSession
    path = f"{scratch_path(spark, name)}/rows"
    usual = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, usual)
    return spark.read.schema(table.schema).parquet(path)
