import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import sentence
from tickwise.llm import language, pitman_yor, quality

LETTERS = {"aa": "abcdeou", "bb": "eijklmn", "cc": "eopqrst"}  # three made-up languages


def test_languages_of_new_texts(spark, odd_docs, no_docs):
    rng = random.Random(7)
    rows = [(lang, sentence(rng, rng.randint(4, 60), letters)) for lang, letters in LETTERS.items() for _ in range(60)]
    docs = spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string")
    model = language.learn_languages(docs)
    new = [(lang, sentence(rng, 20, letters)) for lang, letters in LETTERS.items() for _ in range(20)] + [("und", None), ("und", ""), ("und", "12 !")]
    found = language.predict_languages(spark.createDataFrame(new, "lang string, text string"), model).collect()
    assert all(r["prediction"]["lang"] == r["lang"] for r in found)
    assert all(0 <= r["prediction"]["score"] <= 1 and r["prediction"]["ambiguous"] == (r["lang"] == "und") for r in found)
    nothing = language.learn_languages(no_docs)
    assert {r["prediction"]["lang"] for r in language.predict_languages(odd_docs, nothing).collect()} == {"und"}
    assert language.predict_languages(no_docs, model).isEmpty()


def test_codewords_differ_in_many_bits():
    for n in range(2, 61):
        code = language.codewords(n)
        assert (abs(code.sum(0)) < n).all()  # every bit tells some languages from others
        assert min((code[a] != code[b]).sum() for a in range(n) for b in range(a)) >= max(1, code.shape[1] // 4)


def test_likelihoods_match_counts_and_beat_them_on_new_texts(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    follows = {w: rng.choices(words, k=3) for w in words}

    def text():
        out = [rng.choice(words)]
        while len(out) < 80:
            out.append(rng.choice(follows[out[-1]]))
        return " ".join(out)

    learned, new = [text() for _ in range(60)], [(i, text()) for i in range(20)] + [(20, None), (21, "unseen W1")]
    model = pitman_yor.learn(spark.createDataFrame([(t,) for t in [*learned, None]], "text string"))
    seen = Counter(w for t in [*learned, ""] for w in [*t.split(), None])
    total, distinct = sum(seen.values()), len(seen)
    found = {r["doc_id"]: r for r in pitman_yor.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    for i, t in new:
        tokens = [*(t or "").lower().split(), None]
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(tokens), sum(seen[w] > 0 for w in tokens))
        assert math.isclose(found[i]["base_score"], sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in tokens), rel_tol=1e-9)
    assert sum(found[i]["score"] for i in range(20)) > 0.7 * sum(found[i]["base_score"] for i in range(20))
    model = pitman_yor.learn(no_docs)
    assert pitman_yor.score(odd_docs, model).where("score is null or isnan(score)").isEmpty()
    assert pitman_yor.score(odd_docs, model).count() == len(odd_rows)


def test_rare_words_meet_their_counts_in_the_join(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "a b c d a"), (2, "a b x")], "doc_id long, text string")
    whole = pitman_yor.score(texts, pitman_yor.learn(texts)).select("doc_id", "n_known", F.round("base_score", 9)).collect()
    monkeypatch.setattr(pitman_yor, "FREQUENT", 4)
    split = pitman_yor.score(texts, pitman_yor.learn(texts)).select("doc_id", "n_known", F.round("base_score", 9)).collect()
    assert sorted(whole) == sorted(split)


def seated_one_by_one(texts, sweeps, rng):
    """Chances of a word after another: each customer in turn leaves its table and is seated again."""
    d, s = pitman_yor.DISCOUNT, pitman_yor.STRENGTH
    rooms, parent = {}, Counter()  # sizes of the tables by (before, word); the parent's customers
    pairs = [p for t in texts for p in zip([None, *t.split()], [*t.split(), None])]
    for p in pairs:
        rooms.setdefault(p, []).append(1)
        parent[p[1]] += 1
    customers, opened = Counter(u for u, _ in pairs), Counter(u for u, _ in pairs)
    total = Counter()

    def chance(w):
        return (parent[w] - d) / (s + sum(parent.values()))

    for sweep in range(sweeps):
        for u, w in pairs:
            tables = rooms[u, w]
            at = rng.choices(range(len(tables)), tables)[0]
            tables[at] -= 1
            if not tables[at]:
                tables.pop(at)
                opened[u] -= 1
                parent[w] -= 1
            # The parent gives a word one table, so the last customer of a word comes back to a new one.
            new = (s + d * opened[u]) * chance(w) if parent[w] else 1
            at = rng.choices(range(len(tables) + 1), [*(n - d for n in tables), new])[0]
            if at == len(tables):
                tables.append(0)
                opened[u] += 1
                parent[w] += 1
            tables[at] += 1
        if sweep >= sweeps // 10:
            for u in customers:
                for w in parent:
                    seats = rooms.get((u, w), [])
                    total[u, w] += (sum(seats) - d * len(seats) + (s + d * opened[u]) * chance(w)) / (s + customers[u])
    return {p: n / (sweeps - sweeps // 10) for p, n in total.items()}


def test_likelihoods_equal_those_of_customers_seated_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "SWEEPS", 6)
    texts = ["a b a b a b c", "a b c c c a", "b a b a d", "c a b"] * 3
    chances = seated_one_by_one(texts, 3000, random.Random(11))
    model = pitman_yor.learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    new = ["a b a", "c c b", "a a", ""]  # words met often, whose chances hardly change from sweep to sweep
    found = {r["doc_id"]: r["score"] for r in pitman_yor.score(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).collect()}
    for i, t in enumerate(new):
        exact = sum(math.log10(chances[p]) for p in zip([None, *t.split()], [*t.split(), None]))
        assert abs(found[i] - exact) < 0.06 * (len(t.split()) + 1)


def test_numbers_of_tables_follow_their_distribution():
    rng = np.random.default_rng(12)
    ways = {(1, 1): 1.0}  # of seating n customers at t tables, by the rule for one more customer
    for n in range(1, 12):
        for t in range(1, n + 2):
            ways[n + 1, t] = (n - t / 2) * ways.get((n, t), 0) + ways.get((n, t - 1), 0)
    for n, weight in [(1, 5.0), (2, 0.1), (2, 300.0), (5, 3.0), (12, 0.5), (12, 20.0)]:
        chance = np.array([ways[n, t] * (weight / 4) ** t for t in range(1, n + 1)])
        drawn = pitman_yor.draw_tables(np.full(40_000, n), np.full(40_000, weight), rng)
        assert np.allclose(np.bincount(drawn, minlength=n + 1)[1:] / 40_000, chance / chance.sum(), atol=0.015)
    many = pitman_yor.draw_tables(np.full(1000, 10 ** 9), np.full(1000, 20.0), rng)
    assert abs(many.mean() - 11) < 0.6  # hardly any limit by the customers: one table and a Poisson number of others


def test_quality_of_unlabelled_documents(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        good = i % 3 > 0
        text = sentence(rng, 60) if good else " ".join([sentence(rng, 2)] * 30)
        rows.append((i, text, "book" if good == (rng.random() < 0.9) else "spam", good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good boolean")
    labels = docs.where("doc_id < 250").select("doc_id", "good")
    model = quality.learn_quality(docs, labels, [F.col("source")])
    found = quality.score_quality(docs, model, [F.col("source")]).join(docs, "doc_id").where("doc_id >= 250").collect()
    assert np.mean([(r["quality"] >= 0.5) == r["good"] for r in found]) > 0.95
    assert quality.score_quality(odd_docs, model, [F.col("source")]).count() == len(odd_rows)
    unlabelled = quality.learn_quality(docs, labels.limit(0), [F.col("source")])
    assert {r["quality"] for r in quality.score_quality(docs, unlabelled, [F.col("source")]).collect()} == {0.5}
    assert quality.score_quality(no_docs, model, [F.col("source")]).isEmpty()


def test_quality_learns_from_rare_kinds_of_unlabelled_documents(spark, monkeypatch):
    """Only 15 of 1,500 unlabelled documents come from a source without labels, and their texts are good."""
    monkeypatch.setattr(quality, "UNLABELLED", 100)
    rng = random.Random(10)
    rows = []
    for i in range(2700):
        rare = i >= 1200 and i % 100 == 0
        good = rare or rng.random() < 0.5
        text = sentence(rng, 60) if good else " ".join([sentence(rng, 2)] * 30)
        rows.append((i, text, "rare" if rare else "book" if good == (rng.random() < 0.8) else "spam", good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good boolean")
    model = quality.learn_quality(docs, docs.where("doc_id < 1200").select("doc_id", "good"), [F.col("source")])
    new = spark.createDataFrame([(1, "", "rare"), (2, "", "unknown")], "doc_id long, text string, source string")
    found = {r["doc_id"]: r["by_metadata"] for r in quality.score_quality(new, model, [F.col("source")]).collect()}
    assert found[1] > found[2] + 0.1
