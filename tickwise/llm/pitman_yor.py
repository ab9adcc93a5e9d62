"""A language model of hierarchical Pitman-Yor restaurants.

Every word that was met has a restaurant, which seats the words that followed it; a text starts after the end of
another.  Each table of these restaurants is a customer of one shared parent, which gives every word one table and
keeps the rest for words never seen.  How many tables a word has in each restaurant is sampled by Gibbs sweeps, and what
the predictions are made of is averaged over the sweeps.

All pairs of words are counted, seated and looked up as Spark tables, so the model grows with its input.  Given the
parent's probabilities and one gamma variable per restaurant, the tables of all pairs are independent of each other, and
each pair's number is drawn from its exact conditional distribution.  With a discount of one half, the
number of ways to seat n customers at t tables has a closed form: no customer has to be moved on its own, however
often a pair occurs.  A pair met once always has one table.

Words that make up at least one in ``FREQUENT`` tokens are broadcast (their number is bounded by that definition), so no
hot word is a join key; all others meet in shuffled joins.

Defined cases: a null text counts as empty and has the end token alone; all unseen words are one event; with nothing
to learn from, that event is certain.  Draws are random: scores of two models of the same texts differ slightly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from tickwise.llm.store import saved
from tickwise.llm.words import SPACED, Block, word_blocks

FREQUENT = 1 << 20
BURN_IN, SWEEPS = 2, 3
DISCOUNT, STRENGTH = 0.5, 1.0  # the closed form needs this discount
END_WORD = np.uint64(0)
BLOCK = 4 << 20
HELD = 1_500_000  # counts that a task adds up before it passes them on


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text followed by its end, and where the tokens of each text start."""
    bounds = block.bounds()
    return np.insert(block.hash, bounds[1:], END_WORD), bounds + np.arange(block.rows + 1)


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each token; a text starts after the end of another."""
    return np.concatenate([[END_WORD], tokens[:-1]])


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for two words; ``_pair_column`` computes the same in Spark."""
    return (before << np.uint64(1)) ^ (before >> np.uint64(63)) ^ word


def _pair_column() -> Column:
    return F.shiftleft("before", 1).bitwiseXOR(F.shiftrightunsigned("before", 63)).bitwiseXOR(F.col("word"))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a word follows another, added up within the task while the pairs are few."""
    def added() -> tuple[np.ndarray, ...]:
        before, word, n = (np.concatenate(part) for part in zip(*held))
        _, first, of = np.unique(_pair(before, word), return_index=True, return_inverse=True)
        return before[first], word[first], np.bincount(of, n).astype(np.int64)

    def emit(before: np.ndarray, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(before)  # equal words side by side compress well
        return pa.RecordBatch.from_arrays([pa.array(before[order].view(np.int64)), pa.array(word[order].view(np.int64)), pa.array(n[order])],
                                          names=["before", "word", "n"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        for block in word_blocks(batch.column("text"), SPACED, BLOCK):
            tokens, _ = _tokens(block)
            held.append((_before(tokens), tokens, np.ones(len(tokens), np.int64)))
            if sum(len(part[0]) for part in held) > 2 * HELD:
                held = [added()]
                if len(held[0][0]) > HELD:
                    yield emit(*held.pop())
    if held:
        yield emit(*added())


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after a step of six to where it is exact enough."""
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def draw_tables(customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Numbers of tables t, with chances in proportion to (weight / 4) ** t times the ways to seat the customers at t tables.

    A Poisson variable with the same most likely value is drawn until it is accepted.
    """
    n, tables = customers.astype(float), np.ones(len(customers), np.int64)
    half = (2 * n - 1 + weight) / 2
    mode = n * weight / (half + np.sqrt(np.maximum(half * half - n * weight, 0)))  # where t and t + 1 are equally likely
    slope = np.log(np.maximum(weight, 1e-300) / np.maximum(mode, 1e-300))

    def excess(at: np.ndarray, t: np.ndarray) -> np.ndarray:
        return t * slope[at] + _log_gamma(2 * n[at] - t) - _log_gamma(n[at] - t + 1)

    left = np.flatnonzero(customers > 1)
    top = np.zeros(len(n))
    top[left] = excess(left, np.minimum(np.floor(mode[left]) + 1, n[left]))
    while left.size:
        t = 1 + rng.poisson(mode[left])
        fits = t <= n[left]
        fits[fits] = np.log(rng.random(fits.sum())) <= excess(left[fits], t[fits]) - top[left[fits]]
        tables[left[fits]] = t[fits]
        left = left[~fits]
    return tables


@F.pandas_udf(LongType())
def _tables(customers: pd.Series, weight: pd.Series) -> pd.Series:
    return pd.Series(draw_tables(customers.to_numpy(), weight.to_numpy(), np.random.default_rng()))


@F.pandas_udf(DoubleType())
def _gamma(shape: pd.Series) -> pd.Series:
    return pd.Series(np.random.default_rng().standard_gamma(shape.to_numpy()))


class Model(NamedTuple):
    tokens: int
    distinct: int
    words: DataFrame  # word, n, value: log10 of its chance in the parent and of what its restaurant leaves to the parent
    pairs: DataFrame  # pair, bonus: log10 of how much likelier the pair is than by its words' values
    unseen: float  # value of a word never seen


def _with_word(rows: DataFrame, key: str, words: DataFrame, value: str, often: Column) -> DataFrame:
    """Adds a word's value to rows that name it in ``key``; frequent words are broadcast."""
    values = words.select(F.col("word").alias(key), F.col(value).alias(f"{key}_{value}"), often.alias("often"))
    met = rows.join(F.broadcast(values.where("often").drop("often")), key, "left")
    rest = met.where(F.col(f"{key}_{value}").isNull()).select(*rows.columns).join(values.where("not often").drop("often"), key)
    return met.where(F.col(f"{key}_{value}").isNotNull()).unionByName(rest)


def _by_word(pairs: DataFrame) -> DataFrame:
    """Per word: its customers in the parent (guests), and the tables (opened) and customers (n) of its own restaurant."""
    none = F.lit(0).cast("long")
    roles = F.array(F.struct("word", F.col("tables").alias("guests"), none.alias("opened"), none.alias("n")),
                    F.struct(F.col("before").alias("word"), none.alias("guests"), F.col("tables").alias("opened"), F.col("n")))
    return _added(pairs.select(F.inline(roles)))


def _added(parts: DataFrame) -> DataFrame:
    return parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("guests", "opened", "n")))


def learn(texts: DataFrame, text_col: str = "text") -> Model:
    """Counts all pairs of words in the texts and samples their tables."""
    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(_count_pairs, "before long, word long, n long")
    pairs = saved(counted.groupBy("before", "word").agg(F.sum("n").alias("n")), "pairs")
    one = F.lit(1).cast("long")
    once = saved(_by_word(pairs.where("n = 1").withColumn("tables", one)), "once")
    seated = pairs.where("n > 1").withColumn("tables", one).withColumn("total", F.lit(0).cast("long"))
    rng, kept = np.random.default_rng(), []
    for sweep in range(BURN_IN + SWEEPS + 1):
        words = _added(once.unionByName(_by_word(seated)))
        words = saved(words.withColumn("chance", _gamma(F.col("guests") - DISCOUNT)).withColumn("room", _gamma(F.col("opened") + STRENGTH / DISCOUNT)), "words")
        tokens, distinct, guests, chances = words.agg(F.sum("n"), F.count("word"), F.sum("guests"), F.sum("chance")).first()
        tokens, guests = tokens or 0, guests or 0
        often = F.col("n") * FREQUENT >= tokens
        if sweep > BURN_IN:
            parent = (F.col("guests") - DISCOUNT) / (STRENGTH + guests)
            kept.append((words.select("word", "n", parent.alias("chance"), (STRENGTH + DISCOUNT * F.col("opened")).alias("room")),
                         (STRENGTH + DISCOUNT * distinct) / (STRENGTH + guests)))
        if sweep < BURN_IN + SWEEPS:
            share = 2 / ((chances or 0) + rng.standard_gamma(STRENGTH + DISCOUNT * distinct))
            given = _with_word(_with_word(seated.select("before", "word", "n", "total"), "word", words, "chance", often), "before", words, "room", often)
            drawn = given.withColumn("tables", _tables("n", F.col("word_chance") * F.col("before_room") * share))
            total = F.col("total") + F.col("tables") if sweep >= BURN_IN else F.col("total")
            seated = saved(drawn.select("before", "word", "n", "tables", total.alias("total")), "seated")
    means = reduce(DataFrame.unionByName, (words for words, _ in kept)).groupBy("word").agg(
        F.first("n").alias("n"), F.avg("chance").alias("chance"), F.avg("room").alias("room"))
    means = saved(means.withColumn("value", F.log10(F.col("chance") * F.col("room") / (F.col("n") + STRENGTH))), "means")
    mass = pairs.where("n = 1").select("before", "word", F.lit(1 - DISCOUNT).alias("mass")).unionByName(
        seated.select("before", "word", (F.col("n") - DISCOUNT * F.col("total") / SWEEPS).alias("mass")))
    mass = _with_word(_with_word(mass, "word", means, "chance", often), "before", means, "room", often)
    bonus = F.log10(1 + F.col("mass") / (F.col("word_chance") * F.col("before_room")))
    return Model(tokens, distinct, means.select("word", "n", "value"), saved(mass.select(_pair_column().alias("pair"), bonus.alias("bonus")), "bonus"),
                 float(np.log10(np.mean([unseen for _, unseen in kept]))))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_tokens, n_known, base_score (add-one unigrams), score (log10 of the text's probability), perplexity.

    Each token of a text is once the word that follows and once the word before, so a text's score is the sum of its
    tokens' values and of its pairs' bonuses.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    often = model.words.where(F.col("n") * FREQUENT >= model.tokens).toPandas()  # at most FREQUENT words
    often["word"] = often["word"].to_numpy(np.int64).view(np.uint64)
    often = often.sort_values("word")
    given = docs.sparkSession.sparkContext.broadcast(tuple(often[c].to_numpy() for c in ("word", "n", "value")))
    names = ["id", "n_tokens", "n_known", "base", "score", "words", "pairs"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, values = given.value
        for batch in batches:
            for block in word_blocks(batch.column("text"), SPACED, BLOCK):
                tokens, bounds = _tokens(block)
                at = np.minimum(np.searchsorted(words, tokens), max(0, len(words) - 1))
                met = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
                n, value = np.zeros(len(tokens)), np.zeros(len(tokens))
                n[met], value[met] = counts[at[met]], values[at[met]]

                def by_text(numbers: np.ndarray) -> pa.Array:
                    return pa.array(np.add.reduceat(numbers, bounds[:-1]))

                rare = np.flatnonzero(~met)
                ends = pa.array(np.searchsorted(rare, bounds).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(block.first, block.rows), pa.array(np.diff(bounds)), by_text(met.astype(np.int64)),
                    by_text(np.log10(n + 1)), by_text(value), pa.ListArray.from_arrays(ends, pa.array(tokens[rare].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(_pair(_before(tokens), tokens).view(np.int64)))], names=names)

    schema = f"id {id_type}, n_tokens long, n_known long, base double, score double, words array<long>, pairs array<long>"
    measured = saved(rows.mapInArrow(measure, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = measured.select("row", F.explode("words").alias("word")).join(model.words.where(F.col("n") * FREQUENT < model.tokens), "word", "left")
    met = measured.select("row", F.explode("pairs").alias("pair")).join(model.pairs, "pair")
    known, base, value = F.col("n").isNotNull().cast("long"), F.log10(F.coalesce("n", F.lit(0)) + 1), F.coalesce("value", F.lit(model.unseen))
    more = rare.select("row", known.alias("known"), base.alias("more_base"), value.alias("more")).unionByName(
        met.select("row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("more_base"), F.col("bonus").alias("more")))
    sums = more.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("known", "more_base", "more")))
    both = measured.drop("words", "pairs").join(sums, "row", "left").na.fill(0, ["known", "more_base", "more"])
    whole = F.col("score") + F.col("more")
    return both.select(F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"),
                       (F.col("base") + F.col("more_base") - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
                       whole.alias("score"), F.pow(F.lit(10.0), -whole / F.col("n_tokens")).alias("perplexity"))
