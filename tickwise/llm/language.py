"""Language identification with error-correcting output codes.

Each language has a codeword, and one binary classifier per bit decides from a text's byte trigrams
whether the bit is set.  The nearest codeword wins, where a bit weighs as much as its
classifier proved reliable.  A text whose second-nearest codeword is almost as near is flagged
as ambiguous.

Defined cases: a null text, or one without a letter, is ``und`` with score 0 and ambiguous; so is every
text if there was nothing to learn from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.store import use_small_batches
from tickwise.llm.words import SPACED, word_blocks

UNDECIDED = "und"
GRAMS = 1 << 16
LETTER = regex.compile(r"\p{L}")
SHARPNESS = 8.0  # turns the mean evidence of a trigram into that of a text
CLOSE = 0.1  # texts whose best two scores differ by less are ambiguous


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x bits, of -1 and 1
    evidence: np.ndarray  # bits x trigrams: log-odds that the bit is set
    weight: np.ndarray  # of each bit


def codewords(n: int) -> np.ndarray:
    """All different splits of up to six languages; random ones, 10 log2(n) of them, for more.

    Every bit splits the languages, and any two codewords differ in a quarter of the bits or more.
    """
    if n <= 6:
        bits = [[1 if i == 0 or not split >> i - 1 & 1 else -1 for i in range(n)] for split in range(1, 1 << max(0, n - 1))]
        return np.array(bits, float).reshape(len(bits), n).T
    rng, bits = np.random.default_rng(n), math.ceil(10 * math.log2(n))
    while True:
        code = rng.choice([-1.0, 1.0], (n, bits))
        differing = (bits - code @ code.T) / 2 + bits * np.eye(n)
        if (np.abs(code.sum(0)) < n).all() and differing.min() >= bits / 4:
            return code


def _trigrams(block) -> tuple[np.ndarray, np.ndarray]:
    """A number for the three bytes at each place, and whether they lie in one text."""
    data = np.zeros(len(block.data) + 2, np.uint32)
    data[:-2] = block.data
    number = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA6B) ^ data[2:] * np.uint32(0xC2B2AE35))
    inside = np.ones(len(block.data), bool)
    for back in (1, 2):
        last = block.edges[1:] - back
        inside[last[last >= 0]] = False
    return (number * np.uint32(0x27D4EB2F)) >> np.uint32(16), inside


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("lang").dictionary_encode()
        total = np.zeros((len(labels.dictionary), GRAMS), np.int64)
        of = labels.indices.to_numpy()
        for block in word_blocks(batch.column("text"), SPACED):
            grams, inside = _trigrams(block)
            for i in range(block.rows):
                part = slice(block.edges[i], block.edges[i + 1])
                np.add.at(total[of[block.first + i]], grams[part][inside[part]], 1)
        lang, gram = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([labels.dictionary.take(pa.array(lang)), pa.array(gram), pa.array(total[lang, gram])],
                                         names=["lang", "gram", "n"])


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 2000) -> LanguageModel:
    """Fits the bit classifiers on about ``per_language`` documents of each language, picked by their text's hash."""
    use_small_batches(docs.sparkSession)
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    code = codewords(len(languages))
    if not languages:
        return LanguageModel([], code, np.zeros((0, GRAMS), np.float32), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))]), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counts = np.zeros((len(languages), GRAMS))
    found = sample.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    np.add.at(counts, (np.searchsorted(languages, found["lang"].to_numpy(str)), found["gram"].to_numpy(int)), found["n"].to_numpy(float))
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    evidence = np.array([np.log(shares[bit > 0].mean(0) / shares[bit < 0].mean(0)) for bit in code.T]).reshape(-1, GRAMS)
    # Reliability: how far the classifier tells apart the two languages that it separates least.
    means = shares @ evidence.T
    margin = (means * code).min(0) if len(languages) > 1 else np.zeros(0)
    weight = np.clip(margin, 0.05, None)
    return LanguageModel(languages, code, evidence.astype(np.float32), weight / max(weight.sum(), 1e-9))


def _decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword of each row of margins, its score, and whether another one is about as near."""
    loss = np.logaddexp(0, -SHARPNESS * margins[:, None, :] * model.code[None]) @ model.weight
    odds = np.exp(-SHARPNESS * (loss - loss.min(1, keepdims=True)))
    odds /= odds.sum(1, keepdims=True)
    best = odds.argmax(1)
    second = np.sort(odds, 1)[:, -2] if odds.shape[1] > 1 else np.zeros(len(odds))
    return best, odds.max(1), odds.max(1) - second < CLOSE


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds ``prediction``: a struct of lang, score from 0 to 1, and ambiguous."""
    use_small_batches(docs.sparkSession)
    given = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, column = given.value, pa.Array.from_pandas(texts, type=pa.large_string())
        lang, score, close = np.full(len(texts), UNDECIDED, object), np.zeros(len(texts)), np.ones(len(texts), bool)
        for block in word_blocks(column, SPACED) if model.languages else ():
            grams, inside = _trigrams(block)
            grams, part = grams[inside], np.concatenate([[0], np.cumsum(inside)])[block.edges]
            margins = np.zeros((block.rows, len(model.evidence)))
            for bit, evidence in enumerate(model.evidence):
                total = np.concatenate([[0], np.cumsum(evidence[grams], dtype=np.float64)])
                margins[:, bit] = (total[part[1:]] - total[part[:-1]]) / np.maximum(1, np.diff(part))
            rows = slice(block.first, block.first + block.rows)
            best, score[rows], close[rows] = _decode(model, margins)
            lang[rows] = np.array(model.languages, object)[best]
        silent = np.array([t is None or not LETTER.search(t) for t in texts], bool)
        lang[silent], score[silent], close[silent] = UNDECIDED, 0.0, True
        return pd.DataFrame({"lang": lang, "score": score, "ambiguous": close})

    return docs.withColumn("prediction", predict(F.col(text_col)))
