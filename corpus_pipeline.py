"""Prepares a text corpus for training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with their columns as they
were; the last one returns the packed sequences' pieces.  ``run`` writes every stage as a table in the
shared folder and starts the next one from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontaminate, exact, jaccard, language, packing
from tickwise.llm.queries import END_TOKEN, table, tokenizer_path
from tickwise.llm.store import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those that no learned language fits clearly better than another."""
    model = language.learn_languages(docs)
    judged = language.predict_languages(docs.select(F.struct("*").alias("doc"), "text"), model)
    return judged.where("not prediction.ambiguous").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates: the one with the smallest id."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the tokens of all documents in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path(), END_TOKEN))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
