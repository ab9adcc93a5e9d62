"""Exact duplicates by progressive refinement: length, then a prefix hash, then a full hash.

Each round keeps only the texts that still share their value with another text, as a fixed-size
membership filter that every task gets.  Only texts that agree in length and prefix are hashed in
full, and only hashes are shuffled, never texts.

Defined cases: a null text counts as empty; a null id is smaller than any other; rows that repeat
both id and text are marked alike, and ``drop_copies`` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.bits import bits_of, flag_members
from tickwise.operators.joins import bounded_lookup

PREFIX_CHARS = 64


def _shared(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def _refined(rows: DataFrame) -> DataFrame:
    """Adds ``copy_key``: the full hash of texts that may have copies, null for the others.

    ``rows`` has the columns id and text, and whatever else is to be carried along.
    """
    sized = rows.withColumn("size", F.octet_length("text"))
    sizes = bits_of(_shared(sized.select("size"), "size"), F.col("size"))
    started = flag_members(sized, F.col("size"), sizes, "same_size").withColumn(
        "start", F.when(F.col("same_size"), F.xxhash64("size", F.substring("text", 1, PREFIX_CHARS))))
    starts = bits_of(_shared(started.where("same_size").select("start"), "start"), F.col("start"))
    return (flag_members(started, F.col("start"), starts, "same_start")
            .withColumn("copy_key", F.when(F.col("same_start"), F.sha2("text", 256)))
            .drop("same_size", "same_start"))


def _groups(refined: DataFrame) -> DataFrame:
    return (refined.where("copy_key is not null").groupBy("copy_key")
            .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: id, ``keep_id`` (largest id of the equal texts), ``group_size``, ``kept``.

    ``carry`` names further columns, computed from the document's own columns.
    """
    carry = carry or {}
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       *[c.alias(f"carry_{k}") for k, c in carry.items()])
    refined = _refined(rows)
    # Texts without a hash get a key of their own, so that they spread over the tasks of the join.
    keyed = refined.withColumn("key", F.coalesce("copy_key", F.hex(F.xxhash64("id", "size")))).drop("text", "size", "start")
    marked = keyed.join(_groups(refined).withColumnRenamed("copy_key", "key"), "key", "left")
    alone = F.col("group_size").isNull()
    return marked.select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        *[F.col(f"carry_{k}").alias(k) for k in carry])


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, with one row for each distinct text: the one with the largest id.

    Only ids and hashes are shuffled to decide; whole documents are read again and filtered.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    copies = _refined(rows.withColumn("text_key", F.xxhash64("text"))).where("copy_key is not null")
    # Rows that repeat both id and text count as one copy here.
    once = copies.groupBy("copy_key", "text_key", "id").agg(F.count(F.lit(1)).alias("rows"))
    best = once.groupBy("copy_key").agg(F.max("id").alias("best"))
    judged = once.join(best, "copy_key").select("id", "text_key", (~F.col("id").eqNullSafe(F.col("best"))).alias("dropped"), F.col("rows") > 1).toDF(
        "copy_id", "copy_text", "dropped", "repeated")
    judged = bounded_lookup(judged.where("dropped or repeated"))
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_key"))
    met = keyed.join(judged, keyed["id"].eqNullSafe(judged["copy_id"]) & (keyed["text_key"] == judged["copy_text"]), "left")
    left = met.where("dropped is null or not dropped")
    repeated = left.where("repeated").dropDuplicates(["id", "text_key"])
    return left.where("repeated is null or not repeated").select("doc.*").unionByName(repeated.select("doc.*"))
