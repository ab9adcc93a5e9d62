import os
import random
from pathlib import Path

import pytest

# Python workers need the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    """Made-up words, so that texts only share what a test plants."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: copies, near copies, nulls, repeated rows and ids, empty and long texts."""
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (3, 5, 40, 120, 120, 300, 5000)]
    near = base[3].split()
    near[60] = "changed"
    texts = [*base, base[3], base[3].upper(), " ".join(near), base[4] + " and more", None, None, "", " \n", "12 34 !?", "é ß 日本語", "x" * 30000,
             "Released under the MIT License.", base[5] + " " + base[2], base[2] + "\n" + base[4]]
    rows = [(i, t, "en" if i % 2 else None, "web", 0) for i, t in enumerate(texts)]
    return [*rows, rows[3], (2, "another text of a repeated id", "en", None, None), (None, base[3], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
