import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, sentence
from tickwise.llm import exact, jaccard, passages
from tickwise.llm.components import components


def test_exact_copies_match_grouping_by_text(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[text or ""].append(doc_id)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((i, best[t or ""], len(groups[t or ""]), len(groups[t or ""]) == 1 or i == best[t or ""]) for i, t, *_ in odd_rows)
    assert Counter(map(tuple, exact.mark_copies(odd_docs).collect())) == want


def test_one_row_of_each_text_stays_with_its_columns(odd_docs, odd_rows):
    clashing = odd_docs.withColumn("copy_key", F.lit(1)).withColumn("size", F.lit(2)).withColumn("doc", F.lit(3)).withColumn("id", F.lit(4))
    kept = exact.drop_copies(clashing)
    assert kept.columns == clashing.columns
    rows = kept.collect()
    assert sorted(r["text"] or "" for r in rows) == sorted({t or "" for _, t, *_ in odd_rows})


def brute_force_classes(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    classes = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    classes[a] = classes[b] = min(classes[a], classes[b])
    return {(i, len(s), classes[i]) for i, s in sets.items()}


def made_up_copies():
    """A chain of texts, each a little different from the one before, and texts that share one passage."""
    rng = random.Random(1)
    common, chain = sentence(rng, 60), sentence(rng, 150).split()
    texts = [common + " " + sentence(rng, rng.randint(20, 200)) for _ in range(12)] + [common]
    for _ in range(15):
        chain[rng.randrange(len(chain))] = sentence(rng, 1)
        texts.append(" ".join(chain))
    return [*enumerate([*texts, "", None, "a b", "A  b", "a b c"])]


def test_near_duplicate_classes_match_brute_force(spark, monkeypatch):
    rows = made_up_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_force_classes(rows)
    assert {tuple(r)[:3] for r in jaccard.near_duplicates(docs).collect()} == want
    monkeypatch.setattr(jaccard, "PART_ROWS", 4)  # blocks are cut into parts
    assert {tuple(r)[:3] for r in jaccard.near_duplicates(docs).collect()} == want
    kept = {r["doc_id"] for r in jaccard.drop_near_duplicates(docs).collect()}
    assert kept == {i for i, _, first in want if i == first}


def test_near_duplicates_of_odd_rows(odd_docs, odd_rows):
    found = jaccard.near_duplicates(odd_docs).collect()
    assert len(found) == len(odd_rows)
    classes = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in found}
    assert {classes[i, 116] for i in (3, 7, 8)} == {3} and classes[13, 0] == 13
    assert jaccard.drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_components_of_a_path_and_a_star(spark):
    edges = [(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(100)] + [(5000, 5000 + i) for i in range(50)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[a] for a, _ in edges[:100]}) == 1 and len(set(found.values())) == 2


def test_planted_passages_are_found(spark):
    rng = random.Random(2)
    shared, edited = sentence(rng, 70), None
    words = shared.split()
    words[35] = "edited"
    edited = " ".join(words)
    texts = [sentence(rng, 100) + " " + shared + " " + sentence(rng, 30), shared + " " + sentence(rng, 200), sentence(rng, 50) + " " + edited,
             sentence(rng, 300), " ".join(shared.split()[:30]) + " " + sentence(rng, 80), None, "", "short"]
    found = passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2}
    for doc, start in ((0, 100), (1, 0), (2, 50)):
        assert any(r["first_word"] <= start + 5 and r["last_word"] >= start + 64 for r in found if r["doc_id"] == doc)


def test_passages_behind_common_text_are_found(spark):
    """Two texts share 10 words more than the 45 that many others have too, which alone are no passage."""
    rng = random.Random(12)
    texts, wanted = [], set()
    for _ in range(12):
        common = sentence(rng, 45)
        texts += [sentence(rng, 40) + " " + common + " " + sentence(rng, 40) for _ in range(12)]
        longer = common + " " + sentence(rng, 10)
        wanted |= {len(texts), len(texts) + 1}
        texts += [sentence(rng, 40) + " " + longer + " " + sentence(rng, 40) for _ in range(2)]
    found = passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == wanted


def test_comparisons_grow_with_the_texts_that_share_too_little(spark, monkeypatch):
    """Texts with the same 45 words: three times as many lead to about three times the compared pairs, not nine times."""
    rng, saved = random.Random(14), passages.saved
    common, compared = sentence(rng, 45), {}

    def counted(table, name):
        table = saved(table, name)
        if name == "pairs":
            compared[n] = compared.get(n, 0) + table.count()
        return table

    monkeypatch.setattr(passages, "saved", counted)
    for n in (80, 240):
        texts = [sentence(rng, 40) + " " + common + " " + sentence(rng, 40) for _ in range(n)]
        assert passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).isEmpty()
    assert 0 < compared[240] < 4.5 * compared[80]


def test_copies_of_a_text_have_its_passages(spark):
    rng = random.Random(15)
    shared = sentence(rng, 60)
    texts = [shared + " " + sentence(rng, 40)] * 3 + [sentence(rng, 20) + " " + shared] + [sentence(rng, 49)] * 2
    found = {tuple(r) for r in passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert found == {(0, 0, 99, 2), (1, 0, 99, 0), (2, 0, 99, 0), (0, 0, 59, 3), (1, 0, 59, 3), (2, 0, 59, 3), (3, 20, 79, 0)}


def test_edited_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(13)
    texts = []
    for i in range(150):
        words = sentence(rng, 52).split()
        texts.append(sentence(rng, 30 + i) + " " + " ".join(words) + " " + sentence(rng, 60))
        words[20] = words[23] = "edited"
        texts.append(sentence(rng, 180 - i) + " " + " ".join(words) + " " + sentence(rng, 60))
    runs = [[hash(tuple(t.split()[i:i + 5])) for i in range(len(t.split()) - 4)] for t in texts]
    wanted = {i for i in range(len(texts)) if passages.covered(np.array(runs[i]), np.array(runs[i ^ 1]), 5, 46)}
    found = passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert len(wanted) == 300 and len(wanted & {r["doc_id"] for r in found}) >= 0.98 * len(wanted)


def test_compact_windows_match_all_stretches():
    """Every stretch of the least length lies in the window of its smallest place, and windows reach as far as they can."""
    rng = np.random.default_rng(3)
    hashes, row = rng.integers(0, 1 << 63, 400, np.uint64), np.repeat([0, 1, 2], [150, 5, 245])
    windows = {c: (a, b) for a, c, b in zip(*passages.compact_windows(hashes, row, 12))}
    for text in (0, 2):
        low, high = np.flatnonzero(row == text)[[0, -1]]
        for s in range(low, high - 10):
            c = s + int(hashes[s:s + 12].argmin())
            a, b = c, c
            while a > low and hashes[a - 1] > hashes[c]:
                a -= 1
            while b < high and hashes[b + 1] > hashes[c]:
                b += 1
            assert windows[c] == (a, b)


def test_empty_table(no_docs):
    assert exact.mark_copies(no_docs).isEmpty() and exact.drop_copies(no_docs).isEmpty()
    assert jaccard.near_duplicates(no_docs).isEmpty() and passages.repeated_passages(no_docs).isEmpty()


def test_passages_of_odd_rows(odd_docs):
    assert {r["doc_id"] for r in passages.repeated_passages(odd_docs).collect()} >= {3, 4, 5, 9, 10, 19, 20}


def test_schema_of_kept_documents(odd_docs):
    assert odd_docs.schema.simpleString() == exact.drop_copies(odd_docs).schema.simpleString()
    assert SCHEMA.count(",") + 1 == len(odd_docs.columns)
