"""Near-duplicate documents: a grouped prefix join on word shingles.

Two documents link when their sets of shingles have a Jaccard similarity of at least ``percent``/100.

1. Screen.  A document with a partner shares most of its shingles, hence also several of those with
   the smallest hashes.  Shingles are only counted for this, so a passage that a third of
   all documents share costs no more than any other.
2. Group.  The sets that remain are ordered from their rarest shingle on.  Linked sets then share some of
   their first shingles (the prefix).  Sets with the same size and prefix form one group.
3. Filter pairs of groups.  A pair stays if its sizes and the number of shingles that its prefixes share
   allow a link.  Each group first meets only the first group of each of its shingles; what that brings
   together is a block, and only groups of different blocks are paired after it.  So the many pairs within
   a large class of near copies are never listed.
4. Expand and verify.  The members of a block are compared by their whole sets.  A large block is cut into
   parts; parts meet each other only for members that are not yet in the block's largest class.

Defined cases: a text without words, or null, has an empty set and links with nothing; one with fewer
words than a shingle has its whole sequence as its only shingle; repeated rows belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.bits import bits_of, flag_members, only_members
from tickwise.llm.components import components
from tickwise.llm.store import saved, use_small_batches
from tickwise.llm.words import SPACED, shingles, word_blocks

SPARE = 0.2  # share of a set by which the screen looks beyond the prefix; the more, the fewer sets pass by chance
COUNTERS = 1 << 18  # of the fixed-size table that orders shingles by frequency
PART_ROWS = 3000  # sets in each part of a large block


def _prefix(size: np.ndarray | int, percent: int):
    """How many first shingles any two linked sets must share one of."""
    return size - -(-size * percent // 100) + 1


def _sets(rows: DataFrame, words: int, kept) -> DataFrame:
    """(id, text_key, size, shingles) of rows (id, text_key, text): the first ``kept(size)`` of each sorted set."""
    id_type = rows.schema["id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), SPACED):
                runs, places = shingles(block, words)
                bounds = np.searchsorted(block.row[places], np.arange(block.rows + 1))
                sets = [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]
                sizes = np.array([len(s) for s in sets], np.int64)
                firsts = [s[:kept(len(s))] for s in sets]
                ends = np.cumsum([0, *map(len, firsts)])
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(block.first, block.rows) for c in ("id", "text_key")), pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(firsts).view(np.int64)))],
                    names=["id", "text_key", "size", "shingles"])

    return rows.mapInArrow(compute, f"id {id_type}, text_key long, size long, shingles array<long>")


def _by_rarity(sets: DataFrame, percent: int) -> DataFrame:
    """Adds ``prefix``: each set's first shingles, from the rarest on, by one order for all sets."""
    counted = (sets.select(F.explode("shingles").alias("s")).groupBy(F.pmod("s", F.lit(COUNTERS)).alias("slot"))
               .agg(F.count(F.lit(1)).alias("n")).toPandas())  # at most COUNTERS rows
    counts = np.zeros(COUNTERS, np.int32)
    counts[counted["slot"].to_numpy(np.int64)] = np.minimum(counted["n"].to_numpy(np.int64), np.iinfo(np.int32).max)
    given = sets.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("array<long>")
    def prefix(column: pd.Series) -> pd.Series:
        return pd.Series([s[np.lexsort((s, given.value[s % COUNTERS]))[:_prefix(len(s), percent)]] for s in column])

    return sets.withColumn("prefix", prefix("shingles"))


def _links(percent: int):
    def links(members: pd.DataFrame) -> pd.DataFrame:
        """A spanning set of the links among the members: at most one row per member."""
        keys, sets = members["text_key"].to_numpy(), members["shingles"].to_list()
        sizes = np.array([len(s) for s in sets])
        of = np.repeat(np.arange(len(sets)), sizes)
        _, token = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(token, kind="stable")
        of_token, starts = of[order], np.concatenate([[0], np.cumsum(np.bincount(token))])
        mine = np.concatenate([[0], np.cumsum(sizes)])
        new, found = np.ones(len(sets), bool), []
        for root in range(len(sets)):
            todo = [root] if new[root] else []
            new[root] = False
            while todo and new.any():
                i = todo.pop()
                lists = token[mine[i]:mine[i + 1]]
                shared = np.bincount(np.concatenate([of_token[starts[t]:starts[t + 1]] for t in lists]), minlength=len(sets))
                near = np.flatnonzero(new & (100 * shared >= percent * (sizes + sizes[i] - shared)))
                new[near] = False
                found += [(keys[root], keys[j]) for j in near]
                todo += near.tolist()
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)
    return links


def _may_link(percent: int, size: str, other: str, shared: Column) -> Column:
    """Whether prefixes that share so many shingles leave room for a link.

    Of the two sets, take the one whose prefix ends first.  What it shares with the other one is either in
    both prefixes or behind its own.
    """
    overlap = F.ceil(percent * (F.col(size) + F.col(other)) / (100 + percent))
    behind = F.ceil(F.greatest(size, other) * percent / 100) - 1
    return (100 * F.least(size, other) >= percent * F.greatest(size, other)) & (shared >= overlap - behind)


def _blocks(prefixed: DataFrame, percent: int) -> DataFrame:
    """(text_key, block) of all sets that may have a link; both ends of a link are in one block."""
    groups = prefixed.groupBy("group").agg(F.min("text_key").alias("text_key"), F.count(F.lit(1)).alias("members"))
    leaders = saved(prefixed.join(groups.select("text_key"), "text_key", "left_semi").select("group", "size", "prefix"), "groups")
    postings = leaders.select("group", "size", F.posexplode("prefix").alias("place", "s"))
    first = (postings.groupBy("s").agg(F.min(F.struct("group", "size")).alias("first"), F.max("group").alias("top"))
             .where("first.group < top").select("s", F.col("first.group").alias("b"), F.col("first.size").alias("b_size")))
    near = saved(postings.join(first, "s").where("group != b").groupBy(F.col("group").alias("a"), "size", "b", "b_size")
                 .agg(F.count(F.lit(1)).alias("n")).where(_may_link(percent, "size", "b_size", F.col("n"))).select("a", "b"), "near")

    met = components(near)
    placed = postings.join(met.select(F.col("node").alias("group"), "component"), "group", "left").withColumn("block", F.coalesce("component", "group"))
    open_ = placed.groupBy("s").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high").select("s")
    rest = saved(placed.join(open_, "s", "left_semi").select("s", "group", "size", "place", "block"), "open")
    # The first shingle that two linked sets share lies early, most of all in the smaller set.
    small = (rest.where(F.col("size") - F.col("place") >= F.ceil(2 * percent * F.col("size") / (100 + percent)))
             .select("s", F.col("group").alias("a"), F.col("size").alias("a_size"), F.col("place").alias("a_place"), F.col("block").alias("a_block")))
    fits = ((F.col("block") != F.col("a_block")) & (F.struct("a_size", "a") < F.struct("size", "group"))
            & (100 * F.col("a_size") >= percent * F.col("size"))
            & (F.least(F.col("a_size") - F.col("a_place"), F.col("size") - F.col("place"))
               >= F.ceil(percent * (F.col("size") + F.col("a_size")) / (100 + percent))))
    pairs = saved(small.join(rest, "s").where(fits).select("a", F.col("group").alias("b")).distinct(), "pairs")
    left = leaders.select(F.col("group").alias("a"), F.col("size").alias("a_size"), F.col("prefix").alias("a_prefix"))
    right = leaders.select(F.col("group").alias("b"), "size", "prefix")
    far = (pairs.join(left, "a").join(right, "b")
           .where(_may_link(percent, "a_size", "size", F.size(F.array_intersect("a_prefix", "prefix")))).select("a", "b"))

    blocks = components(near.unionByName(far)).select(F.col("node").alias("group"), F.col("component").alias("block"))
    alone = groups.where("members > 1").select("group").join(blocks, "group", "left_anti").withColumn("block", F.col("group"))
    return prefixed.select("text_key", "group").join(blocks.unionByName(alone), "group").select("text_key", "block")


def _verified(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect all linked members of each block."""
    def compare(tasks: DataFrame) -> DataFrame:
        return tasks.distinct().join(sets, "text_key").groupBy("block", "part", "with").applyInPandas(_links(percent), "a long, b long")

    def parts(rows: Column) -> Column:
        return F.ceil(rows / PART_ROWS)

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    sizes = members.groupBy("block").agg(parts(F.count(F.lit(1))).alias("parts"), F.min("text_key").alias("first"))
    placed = members.join(sizes, "block").withColumn("part", F.pmod("text_key", "parts"))
    # Every part also has the block's first member, at which the classes of the parts meet.
    guests = sizes.where("parts > 1").select(F.col("first").alias("text_key"), "block", each("parts").alias("part"))
    within = saved(compare(placed.select("text_key", "block", "part").unionByName(guests).withColumn("with", F.lit(-1).cast("long"))), "links")

    large = placed.where("parts > 1")
    if large.isEmpty():
        return within
    classes = components(within)
    known = saved(large.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
                  .select("text_key", "block", "part", "parts", F.coalesce("component", "text_key").alias("class")), "classes")
    largest = (known.groupBy("block", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("block")
               .agg(F.max(F.struct("n", "class")).alias("most"), F.sum("n").alias("all")).where("most.n < all")
               .select("block", F.col("most.class").alias("largest"), parts(F.col("all") - F.col("most.n")).alias("other_parts")))
    split = known.join(largest, "block")
    others = split.where("class != largest").select("text_key", "block", each("parts").alias("part"), F.pmod("text_key", "other_parts").alias("with"))
    everyone = split.select("text_key", "block", "part", each("other_parts").alias("with"))
    return within.unionByName(compare(others.unionByName(everyone)))


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, and component_id, the smallest id that links lead to."""
    use_small_batches(docs.sparkSession)

    def row_key(id_: Column, text_key: Column) -> Column:
        return F.xxhash64(id_, text_key)

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    screen = saved(_sets(rows, words, lambda n: _prefix(n, percent) + int(SPARE * n)), "screen")
    # Equal texts are looked at once.
    texts = screen.groupBy("text_key").agg(F.min("id").alias("id"))
    once = bits_of(texts, row_key(F.col("id"), F.col("text_key")))
    firsts = only_members(screen, row_key(F.col("id"), F.col("text_key")), once)
    tokens = firsts.select("text_key", "size", F.explode("shingles").alias("s"))
    common = bits_of(tokens.groupBy("s").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), F.col("s"))
    # A partner may be smaller by the threshold, and then looks less far beyond its prefix.
    needed = F.greatest(F.lit(1), F.floor(F.col("size") * SPARE * percent / 100))
    likely = (flag_members(tokens, F.col("s"), common, "shared").where("shared").groupBy("text_key", "size")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed))
    chosen = bits_of(likely.join(texts, "text_key"), row_key(F.col("id"), F.col("text_key")))
    sets = saved(_sets(only_members(rows, row_key(F.col("id"), F.col("text_key")), chosen), words, lambda n: n)
                 .where("size > 0").dropDuplicates(["text_key"]), "sets")

    prefixed = saved(_by_rarity(sets, percent).select("text_key", "size", "prefix", F.xxhash64("size", "prefix").alias("group")), "prefixes")
    members = saved(_blocks(prefixed, percent), "blocks")
    links = _verified(members, sets.select("text_key", "shingles"), percent)
    classes = components(links)
    named = (texts.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
             .withColumn("component", F.coalesce("component", "text_key")))
    smallest = named.where("component != text_key").select("component").distinct().join(named, "component").groupBy("component").agg(F.min("id").alias("smallest"))
    answer = named.join(smallest, "component", "left").select("text_key", F.coalesce("smallest", "id").alias("component_id"))
    # Documents without words stay by themselves, though their texts are equal.
    return (screen.select("id", "text_key", "size").join(answer, "text_key", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), "text_key"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, without those that link to one with a smaller id."""
    found = near_duplicates(docs, percent, words, id_col, text_col)
    dropped = saved(found.where(F.col(id_col) != F.col("component_id"))
                    .select(F.col(id_col).alias("dropped_id"), F.col("text_key").alias("dropped_text")).distinct(), "dropped")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("dropped_id"), F.xxhash64(text_col).alias("dropped_text"))
    return rows.join(dropped, ["dropped_id", "dropped_text"], "left_anti").select("doc.*")
