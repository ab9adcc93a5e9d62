import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import packing, token_counts
from tickwise.llm.bpe import PrefixBpe

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'", "'re", "'s", "é", "1", "²", "\x1c", "\xa0", "!", "word", "<|endoftext|>", "<|endo", "日本", "🙂", "'ll", "ing"]


def test_every_prefix_count_matches_the_library(tokenizer):
    rng, library, own = random.Random(4), Tokenizer.from_file(tokenizer), PrefixBpe(tokenizer)
    for _ in range(400):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        want = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]
        assert np.cumsum(np.frombuffer(own.steps(text), np.int8)).tolist() == want, text
        assert own.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_budget_questions(odd_docs, odd_rows, no_docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    counts = token_counts.token_prefixes(odd_docs, tokenizer).select(
        "*", token_counts.tokens_at(F.col("prefix_steps"), F.lit(25)).alias("at"), token_counts.longest_within(F.col("prefix_steps"), F.lit(10)).alias("fits"))
    found = counts.collect()
    want = [(i, len((t or "").encode()), count(t), count((t or "")[:25])) for i, t, *_ in odd_rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["n_bytes"], r["n_tokens"], r["at"]) for r in found), key=key) == sorted(want, key=key)
    text = odd_rows[3][1]
    assert {r["fits"] for r in found if r["doc_id"] == 3} == {max(k for k in range(len(text)) if count(text[:k]) <= 10)}
    assert token_counts.token_prefixes(no_docs, tokenizer).isEmpty()


def test_packing_round_trip(odd_docs, odd_rows, no_docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    packed = packing.pack(packing.token_pieces(odd_docs, tokenizer, 2, with_ids=True)).cache()
    pieces, sequences = packed.collect(), {}
    for r in pieces:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["ids"]))
    total = 0
    for parts in sequences.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
        total += end
    assert total == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in odd_rows)
    assert len(sequences) <= -(-total // 1024) + 1
    longest = sorted((r for r in pieces if r["doc_id"] == 6), key=lambda r: r["piece"])
    assert [i for r in longest for i in r["ids"]] == [*library.encode(odd_rows[6][1]).ids, 2]
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    assert whole == {k: [i for _, _, ids in sorted(v) for i in ids] for k, v in sequences.items()}
    assert packing.pack(packing.token_pieces(no_docs, tokenizer, 2)).isEmpty()


def test_slack_is_minimal():
    rng = random.Random(6)
    for _ in range(30):
        counts = {rng.randint(1, 40): rng.randint(1, 4) for _ in range(5)}
        sums = {max(counts)}
        for length, n in counts.items():
            for _ in range(n - (length == max(counts))):
                sums |= {s + length for s in sums if s + length <= 50}
        used = packing.fullest(counts, 50)
        assert sum(k * n for k, n in used.items()) == max(sums) and all(counts[k] >= n for k, n in used.items())
