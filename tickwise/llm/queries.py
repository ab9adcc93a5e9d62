"""The operators applied to the tables of a data folder; each query takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontaminate, exact, jaccard, language, licenses, minhash, packing, passages, pitman_yor, quality, token_counts

TOKENIZER = "byte_bpe_50k.json"
END_TOKEN = 2
TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, id_col: str = "doc_id") -> Column:
    """True for the documents whose id falls into the fold that is never learned from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text", held_out(4).alias("held_out"))
    model = language.learn_languages(docs.where("not held_out"))
    found = language.predict_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", F.col("prediction.lang").alias("lang_pred"), "prediction.score", "prediction.ambiguous")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into sequences of at most 1024."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), tokenizer_path(), END_TOKEN))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    found = decontaminate.mark_contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact.mark_copies(table(spark, folder, "documents"), carry={"text_sha256": digest})


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed 512 tokens."""
    counts = token_counts.token_prefixes(table(spark, folder, "documents"), tokenizer_path())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.license_spans(table(spark, folder, "documents"))
    phrases = F.filter("spans", lambda s: s.exact)
    labels = lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))))
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(F.transform(phrases, lambda s: s.start)).alias("first_word"),
                        F.array_max(F.transform(phrases, lambda s: s.start)).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s.cover)), F.lit(0.0)).alias("score"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 80 % of their five-word shingles."""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 85 % of their three-word shingles, and the first of each."""
    return minhash.near_duplicate_classes(table(spark, folder, "documents"), percent=85, words=3)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    docs = table(spark, folder, "documents")
    model = pitman_yor.learn(docs.where(~held_out(7)))
    found = pitman_yor.score(docs, model)
    return found.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                        "base_score", "score", "perplexity")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that several documents have."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is well written and not toxic."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    metadata = [F.col("source"), F.col("lang"), F.floor(F.log2(F.col("n_chars") + 1))]
    model = quality.learn_quality(docs, labels, metadata)
    return quality.score_quality(docs, model, metadata).withColumn("keep", F.col("quality") >= 0.5)
