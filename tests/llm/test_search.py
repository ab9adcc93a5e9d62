import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import sentence
from tickwise.llm import decontaminate, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_contamination_matches_brute_force(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(10)
    long_text = odd_rows[6][1].split()
    items = [(1, " ".join(long_text[100:130])), (2, " ".join(long_text[120:125]) + " " + sentence(rng, 30)), (3, "MIT licensed"), (4, "mit License"),
             (5, None), (6, " "), (7, sentence(rng, 40)), (None, odd_rows[3][1]), (8, "12 34")]
    phrases = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            phrases.setdefault(tuple(own[k:k + 10]), set()).add(item)
    want = []
    for doc_id, text, *_ in odd_rows:
        own, hit, met = words(text), set(), set()
        for phrase, of in phrases.items():
            for k in range(len(own) - len(phrase) + 1):
                if tuple(own[k:k + len(phrase)]) == phrase:
                    hit |= {*range(k, k + len(phrase))}
                    met |= {str(i) for i in of if i is not None}
        want.append((doc_id, len(own), len(hit), sorted(met)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r)[:4] for r in decontaminate.mark_contaminated(odd_docs, tests).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    kept = decontaminate.drop_contaminated(odd_docs, tests)
    assert kept.columns == odd_docs.columns and kept.count() == sum(not w[2] for w in want)
    assert decontaminate.mark_contaminated(no_docs, tests).isEmpty()
    assert decontaminate.mark_contaminated(odd_docs, tests.limit(0)).where("n_hit > 0").isEmpty()


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "red green blue grey black"), (2, "red green so blue grey black"), (3, "black grey blue")], "doc_id long, text string")
    phrases = spark.createDataFrame([(9, i, w) for i, w in enumerate("red green blue grey black".split())], "phrase_id long, offset int, word string")
    terms = phrases.select("word", F.xxhash64("word").alias("term"))
    postings, names = decontaminate.build_index(docs, terms)
    asked = phrases.select("phrase_id", "offset", F.xxhash64("word").alias("term"))
    ids = lambda found: {r["id"] for r in found.join(names, "doc").collect()}
    assert ids(decontaminate.find_phrases(postings, asked)) == {1}
    assert ids(decontaminate.find_phrases(postings, asked, window=1)) == {1, 2}


def test_license_phrases_and_changed_notices(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(11)
    notice = licenses.NOTICES["mit"].split()
    del notice[9]
    texts = ["Under the MIT License, or CC-BY-NC. cc by nc!", sentence(rng, 30) + " " + " ".join(notice), "permission is hereby granted", "the mit license", None]
    found = {r["doc_id"]: r for r in licenses.license_spans(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert sorted((s["label"], s["start"], s["end"]) for s in found[0]["spans"]) == [("cc-by-nc", 5, 8), ("cc-by-nc", 8, 11), ("mit", 0, 4)]
    assert [(s["label"], s["exact"], s["start"]) for s in found[1]["spans"]] == [("mit", False, 30)]
    assert not found[2]["spans"] and not found[3]["spans"] and (found[4]["n_words"], found[4]["spans"]) == (0, [])
    odd = licenses.license_spans(odd_docs).collect()
    assert sorted(r["n_words"] for r in odd) == sorted(len(words(t)) for _, t, *_ in odd_rows)
    assert licenses.license_spans(no_docs).isEmpty()


def test_pipeline_stages(spark, odd_docs, no_docs, tmp_path):
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    for name, docs in (("odd", odd_docs.withColumn("size", F.lit(1)).withColumn("group", F.lit(2))), ("empty", no_docs)):
        folder = str(tmp_path / name)
        docs.write.parquet(f"{folder}/documents.parquet")
        items.write.parquet(f"{folder}/benchmark.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
        packed = corpus_pipeline.run(spark, folder)
        assert packed.isEmpty() == (name == "empty")
        assert {r["doc_id"] for r in packed.collect()} <= {r["doc_id"] for r in docs.collect()}
