"""Finds benchmark passages in training documents with a positional inverted index.

The index holds a posting (document, place) for every word of the documents that the test items use.
A phrase is looked up from its rarest words: their postings, moved back by the word's offset in the phrase,
are intersected first, and the few starts that remain are confirmed with the postings of all its other words.
Everything is joins and aggregations over the index; texts are read once.

Defined cases: a null text has no words; a null item id belongs to no item list but its phrases count as
hits; rows that repeat id and text get the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.bits import bits_of, only_members
from tickwise.llm.store import saved

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 32 << 20


def words_of(text: Column) -> Column:
    """Words of ASCII letters, ASCII digits and non-ASCII characters, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), BETWEEN_WORDS), "")


def _small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if the words in it are measured to fit."""
    size = table.agg(F.sum(F.octet_length("word") + 64)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Postings (doc, at, term) of the words in ``terms`` (word, term), and a table (id, doc, n_words) of all documents.

    ``doc`` stands for the id and text together, so that repeated ids cannot mix their texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), words_of(F.col(text_col)).alias("words"))
    postings = (rows.select("doc", F.posexplode("words").alias("at", "word")).join(_small(terms), "word")
                .select("doc", "at", "term"))
    return saved(postings, "postings"), rows.select("id", "doc", F.size("words").cast("long").alias("n_words"))


def phrases_of(items: DataFrame, length: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The different runs of ``length`` words (word array) with the sorted ids of their items; short items are one phrase."""
    words = items.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    return (words.select("item", "words", starts.alias("start"))
            .select("item", F.slice("words", F.col("start"), F.lit(length)).alias("phrase")).distinct())


def find_phrases(postings: DataFrame, phrases: DataFrame, window: int = 0) -> DataFrame:
    """Where phrases stand: (doc, start, phrase_id), of ``phrases`` (phrase_id, offset, term).

    With ``window`` above 0, each word after the rarest may stand up to that many words off its place: a proximity match.
    """
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    order = Window.partitionBy("phrase_id").orderBy("postings", "offset")
    ranked = (phrases.join(frequency, "term", "left").na.fill(0, ["postings"])
              .withColumn("rarity", F.row_number().over(order))
              .withColumn("complete", F.min("postings").over(Window.partitionBy("phrase_id")) > 0)
              .where("complete").drop("complete", "postings"))
    ranked = saved(ranked, "phrases")

    def moved(rarity: Column, of: DataFrame) -> DataFrame:
        """Starts that the postings of these words stand for."""
        return (of.join(F.broadcast(ranked.where(rarity).select("phrase_id", "offset", "term")), "term")
                .select("doc", "phrase_id", (F.col("at") - F.col("offset")).alias("start"), "offset"))

    shifts = [F.lit(d) for d in range(-window, window + 1)]
    found = moved(F.col("rarity") == 1, postings).drop("offset")
    key = F.xxhash64("doc", "phrase_id", "start")
    # The second-rarest list meets the first; a fixed-size filter spares the shuffle of what cannot meet.
    for rarity in (2, 3):
        longer = ranked.where(F.col("rarity") == rarity).select("phrase_id").distinct()
        near = moved(F.col("rarity") == rarity, postings).drop("offset")
        if window:
            near = near.withColumn("start", F.explode(F.array(*[F.col("start") + d for d in shifts])))
        near = only_members(near, key, bits_of(found, key)).distinct()
        alone = found.join(F.broadcast(longer), "phrase_id", "left_anti")
        found = saved(alone.unionByName(found.join(near, ["doc", "phrase_id", "start"], "left_semi")), "starts")
    # The few starts left ask for each of their other words.
    asked = (found.join(F.broadcast(ranked.where("rarity > 3")), "phrase_id")
             .select("doc", "phrase_id", "start", "offset", "term", (F.col("start") + F.col("offset")).alias("place")))
    if window:
        asked = asked.withColumn("place", F.explode(F.array(*[F.col("place") + d for d in shifts])))
    place = F.xxhash64("doc", "place", "term")
    there = only_members(postings.withColumnRenamed("at", "place"), place, bits_of(asked, place)).distinct()
    met = (asked.join(there, ["doc", "place", "term"], "left_semi").groupBy("doc", "phrase_id", "start")
           .agg(F.count_distinct("offset").alias("met")))
    needed = ranked.groupBy("phrase_id").agg(F.count(F.when(F.col("rarity") > 3, 1)).alias("needed"))
    return (found.join(F.broadcast(needed), "phrase_id").join(met, ["doc", "phrase_id", "start"], "left")
            .where("needed = coalesce(met, 0)").select("doc", "start", "phrase_id"))


def mark_contaminated(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id", item_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_hit (words inside a phrase of an item) and ``items``, the sorted item ids."""
    phrases = phrases_of(items, length, item_col, text_col).withColumn("phrase_id", F.xxhash64("phrase"))
    words = phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "word")).distinct()
    terms = words.select("word").distinct().withColumn("term", F.xxhash64("word"))
    postings, all_docs = build_index(docs, terms, id_col, text_col)
    found = saved(find_phrases(postings, words.select("phrase_id", "offset", F.xxhash64("word").alias("term"))), "matches")
    sizes = phrases.select("phrase_id", F.size("phrase").alias("size")).distinct()
    hits = (found.join(sizes, "phrase_id").select("doc", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("at"))
            .distinct().groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit")))
    by_item = (found.select("doc", "phrase_id").distinct().join(phrases.select("phrase_id", F.col("item").cast("string")), "phrase_id")
               .groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items")))
    none = F.array().cast("array<string>")
    return (all_docs.join(hits.join(by_item, "doc"), "doc", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"), "doc"))


def drop_contaminated(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id", item_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """The documents, all columns, without those that hold a phrase of an item."""
    found = mark_contaminated(docs, items, length, id_col, item_col, text_col)
    dropped = saved(found.where("n_hit > 0").select("doc").distinct(), "dropped")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("doc"))
    return rows.join(dropped, "doc", "left_anti").select("row.*")
