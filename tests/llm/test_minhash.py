"""Near-duplicate classes by MinHash against all pairs."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.test_duplicates import brute_force_classes, made_up_copies
from tickwise.llm import minhash


def test_classes_match_all_pairs(spark, monkeypatch):
    rows = made_up_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_force_classes(rows)
    assert {tuple(r)[:3] for r in minhash.near_duplicate_classes(docs).collect()} == want
    monkeypatch.setattr(minhash, "PART_SHINGLES", 300)  # blocks are cut into parts
    found = minhash.near_duplicate_classes(docs).collect()
    assert {tuple(r)[:3] for r in found} == want and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_odd_rows_and_none(odd_docs, odd_rows, no_docs):
    found = minhash.near_duplicate_classes(odd_docs.withColumn("size", F.lit(1)).withColumn("node", F.lit(2))).collect()
    assert len(found) == len(odd_rows)
    classes = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in found}
    assert {classes[i, 116] for i in (3, 7, 8)} == {3} and classes[13, 0] == 13
    assert minhash.near_duplicate_classes(no_docs).isEmpty()


def test_signatures_estimate_similarity():
    """Bins agree about as often as the similarity says, for small sets with many empty bins too."""
    rng = np.random.default_rng(8)
    for size in (8, 60, 2000):
        shares = []
        for _ in range(60):
            both = rng.integers(0, 1 << 63, size, np.uint64)
            a, b = both[: size - size // 8], both[size // 8:]
            pair = minhash.signatures(np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)]), 2)
            shares.append((pair[0] == pair[1]).mean())
        assert abs(np.mean(shares) - (size - 2 * (size // 8)) / size) < 0.04
