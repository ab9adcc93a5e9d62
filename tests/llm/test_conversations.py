"""The conversation operators against plain versions, on made-up turns."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickwise.llm.prefix_trie import prefix_trie
from tickwise.llm.repair import cheapest_edits, conversation_digests, repair_conversations

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def plain_edits(kinds):
    """Cheapest edits by searching all of them in order of cost, then of their letters."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(kinds) and state in (0, 3):
            return edits
        for role, to in NEXT[state].items():
            if role != "s":
                heapq.heappush(heap, (cost + 3, edits + "I", i, to))
        if i < len(kinds):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
            if kinds[i] != 8:
                extra, own = 3 * (kinds[i] >= 4), "sua-"[kinds[i] % 4]
                for role, to in NEXT[state].items():
                    if role == own:
                        heapq.heappush(heap, (cost + extra, edits + "K", i + 1, to))
                    if role != "s":
                        heapq.heappush(heap, (cost + extra + 3, edits + "R", i + 1, to))


def test_edits_match_a_plain_search():
    rng = random.Random(6)
    for _ in range(3000):
        kinds = bytes(rng.choices(range(9), k=rng.randint(0, 13)))
        assert cheapest_edits(kinds)[0] == plain_edits(kinds), kinds
    long = bytes([1, 2] * 50_000)
    assert cheapest_edits(long)[0] == "K" * 100_000


def test_repaired_turns(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Hello. "), (1, 6, "assistant", "And"),
             (2, None, None, None), (None, 0, "user", "Alone?"), (3, 0, "tool", "x.")]
    docs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("kind", F.lit(1)).withColumn("conv", F.lit(2))
    repaired, report = repair_conversations(docs)
    found = {r["conv"]: (r["cost"], r["audit"], r["sha256"]) for r in conversation_digests(repaired).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {1: (8, "KKDKD", sha("system:Be kind.\nuser:Hi.\nassistant:Hello. ")), 2: (4, "D", sha("")),
                     None: (3, "KI", sha("user:Alone?\nassistant:")), 3: (4, "D", sha(""))}
    counts = {r["conv"]: tuple(r)[1:] for r in report.collect()}
    assert counts[1] == (2, 0, 1, 1, 2) and counts[2] == (0, 1, 0, 0, 0)
    assert repair_conversations(docs.limit(0))[0].isEmpty()


def plain_trie(convs):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node], saved[node],
                  hashlib.sha256(ends.encode()).hexdigest()))
        if node:
            children[node[:-1]].append(node)
    return rows


@pytest.mark.parametrize("container_turns", [10 ** 6, 30, 1])
def test_trie_matches_a_plain_one(spark, container_turns):
    rng = random.Random(7)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "yes", "nö", "a, b"]))
    convs = {i: tuple(say() for _ in range(rng.randint(0, 5))) for i in range(120)}
    convs |= {200 + i: convs[7] for i in range(60)} | {300: tuple(say() for _ in range(400))}
    rows = [(c, i, role or None, text or None) for c, turns in convs.items() for i, (role, text) in enumerate(turns)] + [(c, None, None, None) for c in convs]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("head", F.lit(1))
    found = list(map(tuple, prefix_trie(turns, container_turns=container_turns).collect()))
    assert len(found) == len(set(found)) and set(found) == plain_trie(convs)


def test_trie_of_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
