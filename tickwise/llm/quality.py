"""A quality classifier by co-training on two views of a document.

One logistic classifier sees the text (its words, and how it is written), the other the page's metadata.
Both start from the labelled documents.  In each round, either one labels all unlabelled documents that it is sure of,
and the other learns from a sample of them, in which rare kinds of documents have as many places as frequent ones.
In the end both are calibrated on labelled documents that neither has seen, and their evidence is added up for every document.

The classifiers are fitted on samples of at most ``LABELLED`` and ``UNLABELLED`` documents; every document is scored in each round.

Defined cases: a null text counts as empty, and null metadata is a value of its own; if labels of one kind are missing,
every document gets the share of good ones among the labels, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.store import saved
from tickwise.llm.words import ALNUM, Block, mix, word_blocks

LABELLED, UNLABELLED = 12_000, 6_000
SLOTS = 1 << 20
ROUNDS, SURE = 3, 0.97
STYLE_BINS = 24
_BYTE = np.arange(256)
# Kinds of bytes whose share tells how a text is written: capitals, digits, line ends, and everything else but words and spaces.
STYLES = [(_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 48) & (_BYTE <= 57), _BYTE == 10,
          (_BYTE > 32) & (_BYTE < 128) & ~ALNUM & ~((_BYTE >= 65) & (_BYTE <= 90))]


def text_features(block: Block) -> list[np.ndarray]:
    """The features that each text has: its different words, and its style in steps."""
    bounds, size = block.bounds(), np.maximum(1, np.diff(block.edges))
    words = (block.hash % np.uint64(SLOTS)).astype(np.int64)
    own = [np.unique(words[a:b]) for a, b in zip(bounds, bounds[1:])]
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[block.raw])])[block.edges]) / size for kind in STYLES]
    shares.append(np.array([len(o) for o in own]) / np.maximum(1, np.diff(bounds)) ** 0.8)
    steps = np.minimum(np.sqrt(np.array(shares)) * STYLE_BINS, STYLE_BINS - 1).astype(np.int64)
    style = (mix((np.arange(len(shares))[:, None] * STYLE_BINS + steps + 1).astype(np.uint64)) % np.uint64(SLOTS)).astype(np.int64)
    return [np.concatenate([o, s]) for o, s in zip(own, style.T)]


def metadata_features(columns: list[Column]) -> Column:
    """One feature for each value of each metadata column."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), F.coalesce(c.cast("string"), F.lit("\0"))), F.lit(SLOTS)) for i, c in enumerate(columns)])


class Linear(NamedTuple):
    weight: np.ndarray
    bias: float

    def margins(self, features: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(f) for f in features], np.int64)
        of = np.repeat(np.arange(len(features)), sizes)
        return np.bincount(of, self.weight[np.concatenate([*features, np.zeros(0, np.int64)])], len(features)) + self.bias


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(features: list[np.ndarray], good: np.ndarray, steps: int = 60, penalty: float = 1e-3, least: int = 5) -> Linear:
    """Logistic regression over features that at least ``least`` documents have, with one learning rate per feature."""
    sizes = np.array([len(f) for f in features])
    flat, of = np.concatenate(features), np.repeat(np.arange(len(features)), sizes)
    met = np.bincount(flat, minlength=SLOTS) >= least
    often, slots = met[flat], np.flatnonzero(met)
    flat, of = (np.cumsum(met) - 1)[flat[often]], of[often]
    balance = np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9)) / len(good)
    weight, bias, seen, seen_bias = np.zeros(len(slots)), 0.0, np.full(len(slots), 1e-8), 1e-8
    for _ in range(steps):
        error = (_chance(np.bincount(of, weight[flat], len(good)) + bias) - good) * balance
        slope = np.bincount(flat, error[of], len(slots)) + penalty * weight / len(slots) ** 0.5
        seen, seen_bias = seen + slope ** 2, seen_bias + error.sum() ** 2
        weight -= 0.3 * slope / np.sqrt(seen)
        bias -= 0.3 * error.sum() / seen_bias ** 0.5
    whole = np.zeros(SLOTS, np.float32)
    whole[slots] = weight
    return Linear(whole, bias)


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn a view's margins into log-odds (Platt's method, by Newton steps)."""
    x, w = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(30):
        p = _chance(w @ x)
        w -= np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - aim) + 1e-3 * w)
    return float(max(w[0], 0)), float(w[1])


class QualityModel(NamedTuple):
    views: list[Linear]  # text, metadata
    scales: list[tuple[float, float]]
    prior: float  # log-odds


def _featured(docs: DataFrame) -> DataFrame:
    """The features of both views for a sample of documents; a hash of the id orders them and tells which serve to calibrate."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), ALNUM):
                part = batch.slice(block.first, block.rows)
                words = pa.array([f.astype(np.int32) for f in text_features(block)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([words, *map(part.column, names[1:])], names=names)

    names = ["words", "metadata", "good", "view", "place"]
    given = docs.select("text", "metadata", "good", "view", F.xxhash64("id", F.lit(3)).alias("place"))
    return given.mapInArrow(compute, "words array<int>, metadata array<long>, good boolean, view int, place long")


def _fitted(sample: DataFrame, prior: float) -> QualityModel:
    """Fits and calibrates both views in one task, which the limits on samples keep small; only the weights come back."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        good, view, place = (rows.column(c).to_numpy() for c in ("good", "view", "place"))
        held, found = (view < 0) & (place % 4 == 0), []
        for i, name in enumerate(("words", "metadata")):
            features, learned = rows.column(name).to_numpy(), ((view < 0) & ~held) | (view == i)
            linear = fit(list(features[learned]), good[learned].astype(bool))
            found.append((linear.weight.tobytes(), float(linear.bias), *calibrate(linear.margins(list(features[held])), good[held].astype(bool))))
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), *map(pa.array, zip(*found))], names=["view", "weight", "bias", "scale", "shift"])

    one_task = sample.repartition(1).sortWithinPartitions("place", "good", "view")
    views = sorted(one_task.mapInArrow(train, "view long, weight binary, bias double, scale double, shift double").collect())
    return QualityModel([Linear(np.frombuffer(v["weight"], np.float32), v["bias"]) for v in views], [(v["scale"], v["shift"]) for v in views], prior)


def _drawn(scores: DataFrame, teacher: str, view: int) -> DataFrame:
    """(id, good, view): documents that the teacher is sure of, drawn evenly from all kinds and both labels."""
    chance = F.col(teacher)
    sure = scores.where(F.greatest(chance, 1 - chance) >= SURE).select("id", "kind", (chance > 0.5).alias("good"))
    sizes = sure.groupBy("kind", "good").agg(F.count(F.lit(1)).alias("n"))
    place = (F.xxhash64("id", F.lit(7)) / 2.0 ** 64 + 0.5) * F.col("n")  # about the place in a random order of its kind
    return sure.join(sizes, ["kind", "good"]).orderBy(place).limit(UNLABELLED).groupBy("id").agg(F.min("good").alias("good")).withColumn("view", F.lit(view))


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: list[Column], id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Co-trains on labelled and unlabelled documents; ``labels`` has the id and the boolean ``good``.

    The first metadata column tells the kinds of documents from which samples are drawn evenly.
    """
    labels = labels.where(F.col("good").isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min("good").alias("good"))
    chosen = labels.orderBy(F.xxhash64("id", F.lit(7))).limit(LABELLED).withColumn("view", F.lit(-1))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), metadata_features(metadata).alias("metadata"))
    labelled = saved(_featured(rows.join(F.broadcast(chosen), "id")), "labelled")
    sizes = {(r["held"], r["good"]): r["count"] for r in labelled.groupBy((F.col("place") % 4 == 0).alias("held"), "good").count().collect()}
    share = sum(n for (_, good), n in sizes.items() if good) / sum(sizes.values()) if sizes else 0.5
    prior = float(np.log(np.clip(share, 0.01, 0.99) / np.clip(1 - share, 0.01, 0.99)))
    if len(sizes) < 4:  # no good or no bad document to learn from or to calibrate with
        return QualityModel([], [], prior)
    keyed = docs.withColumn("_key", F.struct(F.col(id_col).alias("id"), F.get(metadata_features(metadata), F.lit(0)).alias("kind")))
    model = _fitted(labelled, prior)
    for _ in range(ROUNDS):
        scores = score_quality(keyed, model, metadata, "_key", text_col).select("_key.*", "by_text", "by_metadata")
        scores = saved(scores.where("id is not null").join(labels, "id", "left_anti"), "scores")
        picked = _drawn(scores, "by_metadata", 0).unionByName(_drawn(scores, "by_text", 1))
        model = _fitted(labelled.unionByName(_featured(rows.join(F.broadcast(picked), "id"))), prior)
    return model


def score_quality(docs: DataFrame, model: QualityModel, metadata: list[Column], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, quality (chance that it is good), and the chances by text and by metadata alone."""
    given = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), metadata_features(metadata).alias("metadata"))
    id_type = rows.schema["id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = given.value
        for batch in batches:
            for block in word_blocks(batch.column("text"), ALNUM):
                part = batch.slice(block.first, block.rows)
                odds = [np.full(block.rows, model.prior)] * 2
                if model.views:
                    about = np.array(part.column("metadata").flatten()).reshape(block.rows, -1)
                    odds = [scale * view.margins(features) + shift for view, (scale, shift), features in
                            zip(model.views, model.scales, (text_features(block), list(about)))]
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, map(_chance, [odds[0] + odds[1] - model.prior, *odds]))],
                                                 names=["id", "quality", "by_text", "by_metadata"])

    return rows.mapInArrow(compute, f"id {id_type}, quality double, by_text double, by_metadata double").withColumnRenamed("id", id_col)
