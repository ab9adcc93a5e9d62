"""Repairs the turn structure of conversations by their cheapest edits.

A sound conversation is an optional system turn and then one or more pairs of user and assistant, or nothing; roles are
told by their first letter.  Blank and repeated turns must be deleted.  A turn whose text breaks off may stay at a price.

The cheapest edits come from a dynamic program over four states (what the conversation so far ends in) that runs from the
last turn to the first.  It is computed in blocks of ``BLOCK`` turns: what a block does to a vector of costs depends only on the
kinds of its turns and on the differences between the costs, so all cases are worked out beforehand and looked up.  To name the
edits, each block is expanded again behind its looked-up costs; of equally cheap edits, the first in the alphabet is taken.

Defined cases: null roles and texts count as one space; turns without a number come first; turns with the same number are
ordered by role and text; conversations may have a null id; a role with another first letter is never kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickwise.llm.store import saved

KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 3, 4, 3, 3  # costs
BLOCK = 4  # turns
# Kinds of turns: the role's place in ROLES, plus OPEN_END if the text breaks off; or DROP.
ROLES, OPEN_END, DROP, KINDS = "sua", 4, 8, 9
# States: nothing yet, after system, after user, after assistant.  A user or assistant turn leads to INTO.
INTO = (2, 2, 3, 2)
ADDED = ("user", "user", "assistant", "user")
SPACE = r"\x20\x09-\x0D"
FLAGS = ("blank", "duplicate", "truncated")


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in INTO:
        costs = [min(c, INSERT + costs[INTO[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


AT_END = _with_inserts([0, 99, 99, 0])


def _keeps(kind: int, state: int) -> int | None:
    """The state after a turn that stays as it is, or None if it may not."""
    role = 3 if kind == DROP else kind % OPEN_END
    if role == 0:
        return 1 if state == 0 else None
    return INTO[state] if role < 3 and (role == 2) == (state == 2) else None


def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least costs from each state on, before a turn of this kind, given those behind it."""
    costs = [DELETE + c for c in after]
    if kind != DROP:
        extra = BROKEN_OFF if kind >= OPEN_END else 0
        for state in range(4):
            costs[state] = min(costs[state], extra + REROLE + after[INTO[state]])
            if (kept := _keeps(kind, state)) is not None:
                costs[state] = min(costs[state], extra + KEEP + after[kept])
    return _with_inserts(costs)


class Blocks:
    """What every block of turns does to every normalised vector of costs (its least cost is 0)."""

    def __init__(self):
        self.vectors, self.index = [AT_END], {AT_END: 0}
        self.step = []
        for vector in self.vectors:  # grows until no step leads to a new vector
            row = []
            for kind in range(KINDS):
                costs = _before(kind, vector)
                normal = tuple(c - min(costs) for c in costs)
                if normal not in self.index:
                    self.index[normal] = len(self.vectors)
                    self.vectors.append(normal)
                row.append(self.index[normal])
            self.step.append(row)
        kinds = np.array(list(product(range(KINDS), repeat=BLOCK)))
        to = np.repeat(np.arange(len(self.vectors))[:, None], len(kinds), 1)
        for column in kinds.T[::-1]:
            to = np.array(self.step)[to, column]
        self.to = to.tolist()


def block_code(kinds: bytes) -> int:
    """A block's place among all blocks in order."""
    code = 0
    for kind in kinds:
        code = code * KINDS + kind
    return code


@lru_cache(maxsize=1)
def block_tables() -> Blocks:
    return Blocks()


def _cheapest(kinds: bytes) -> tuple[str, tuple[str | None, ...]]:
    """The edits' first letters (Keep, Rerole, Delete, Insert), and the role that each one gives."""
    tables = block_tables()
    rest = len(kinds) // BLOCK * BLOCK
    vector = 0
    for kind in reversed(kinds[rest:]):
        vector = tables.step[vector][kind]
    behind = [0, vector]  # the costs behind each block, from the last one on
    for start in range(rest - BLOCK, -1, -BLOCK):
        vector = tables.to[vector][block_code(kinds[start:start + BLOCK])]
        behind.append(vector)
    edits, roles, state = [], [], 0

    def go(edit: str, role: str | None, to: int) -> int:
        edits.append(edit)
        roles.append(role)
        return to

    for start, vector in zip(range(0, len(kinds) + 1, BLOCK), reversed(behind[:-1])):
        costs = [tables.vectors[vector]]
        for kind in reversed(kinds[start:start + BLOCK]):
            costs.append(_before(kind, costs[-1]))
        for kind in kinds[start:start + BLOCK]:
            here, after = costs.pop(), costs[-1]
            while here[state] != DELETE + after[state] and here[state] == INSERT + here[INTO[state]]:
                state = go("I", ADDED[state], INTO[state])
            extra, kept = BROKEN_OFF * (OPEN_END <= kind < DROP), _keeps(kind, state)
            if here[state] == DELETE + after[state]:
                state = go("D", None, state)
            elif kept is not None and here[state] == extra + KEEP + after[kept]:
                state = go("K", None, kept)
            else:
                state = go("R", ADDED[state], INTO[state])
    while AT_END[state]:
        state = go("I", ADDED[state], INTO[state])
    return "".join(edits), tuple(roles)


_of_short = lru_cache(maxsize=1 << 16)(_cheapest)


def cheapest_edits(kinds: bytes) -> tuple[str, tuple[str | None, ...]]:
    """``_cheapest``, remembered for short conversations."""
    return _of_short(kinds) if len(kinds) <= 64 else _cheapest(kinds)


def classified_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv, turn, place, role, text, kind, first fault): each conversation's turns in order, from place 0."""
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(a) for c, a in ((role, "role"), (text, "text"))])
    rows = rows.withColumn("same", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    order = (F.asc_nulls_first("turn"), "role", "same")
    placed = (rows.withColumn("place", F.row_number().over(Window.partitionBy("conv").orderBy(*order)) - 1)
              .withColumn("seen", F.row_number().over(Window.partitionBy("conv", "same").orderBy("place")) > 1).drop("same"))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("seen"), "duplicate")
             .when(F.col("text").rlike(f"[^.!?{SPACE}][{SPACE}]*\\z"), "truncated"))
    role_kind = F.lit(3)
    for i, letter in enumerate(ROLES):
        role_kind = F.when(F.col("role").startswith(letter), i).otherwise(role_kind)
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), DROP)
            .otherwise(role_kind + F.when(F.col("fault") == "truncated", OPEN_END).otherwise(0)))
    return placed.withColumn("fault", fault).withColumn("kind", kind.cast("int")).drop("seen")


def _conversations(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """(conversation, its rows) of record batches sorted by conversation; rows are read as they are used."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv", *columns))))
    return groupby(rows, key=lambda row: row[0])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1 << 14)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _sorted_by_conversation(rows: DataFrame, order: str) -> DataFrame:
    return rows.repartition("conv").sortWithinPartitions("conv", order)


def repaired_turns(classified: DataFrame) -> DataFrame:
    """(conv, at, edit, cost, role, text): each conversation's edits in order, with the turns that they leave.

    A deleted turn has a null role and text; an inserted one has an empty text.
    """
    conv = classified.schema["conv"].dataType
    schema = pa.schema([("conv", to_arrow_type(conv)), ("at", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv, turns in _conversations(batches, "kind"):
                place = 0
                for at, (edit, role) in enumerate(zip(*cheapest_edits(bytes(t[1] for t in turns)))):
                    yield conv, at, None if edit == "I" else place, edit, role
                    place += edit != "I"
        return _in_batches(rows(), schema)

    found = _sorted_by_conversation(classified.select("conv", "place", "kind"), "place").mapInArrow(
        edits, f"conv {conv.simpleString()}, at long, place long, edit string, new_role string")
    old = classified.select(F.col("conv").alias("of"), F.col("place").cast("long").alias("old"), "role", "text", "fault")
    edit = F.col("edit")
    broken = F.when((edit != "D") & (F.col("fault") == "truncated"), BROKEN_OFF).otherwise(0)
    cost = F.when(edit == "D", DELETE).when(edit == "I", INSERT).when(edit == "R", REROLE).otherwise(KEEP) + broken
    return (found.join(old, found["conv"].eqNullSafe(old["of"]) & (found["place"] == old["old"]), "left")
            .select("conv", "at", "edit", cost.cast("long").alias("cost"),
                    F.when(edit != "D", F.coalesce("new_role", "role")).alias("role"),
                    F.when(edit != "D", F.coalesce("text", F.lit(""))).alias("text")))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv, cost, audit, sha256): the edits' letters, and the hash of the repaired turns as lines ``role:text``.

    Turns pass one after another, so no conversation is held as a whole.
    """
    conv = repaired.schema["conv"].dataType
    schema = pa.schema([("conv", to_arrow_type(conv)), ("cost", pa.int64()), ("audit", pa.string()), ("sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv, turns in _conversations(batches, "edit", "cost", "role", "text"):
                total, audit, digest, between = 0, bytearray(), hashlib.sha256(), ""
                for _, edit, cost, role, text in turns:
                    total += cost
                    audit += edit.encode()
                    if edit != "D":
                        digest.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield conv, total, audit.decode(), digest.hexdigest()
        return _in_batches(rows(), schema)

    return _sorted_by_conversation(repaired, "at").mapInArrow(digests, f"conv {conv.simpleString()}, cost long, audit string, sha256 string")


def structure_report(classified: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, turns by first fault, and neighbours whose roles don't follow one another."""
    pair = F.concat(F.substring(F.lag("role").over(Window.partitionBy("conv").orderBy("place")), 1, 1), F.substring("role", 1, 1))
    counts = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in FLAGS]
    return classified.withColumn("pair", pair).groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"), *counts,
        F.count(F.when(~F.col("pair").isin("su", "ua", "au"), 1)).alias("illegal"))


def repair_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns (see ``repaired_turns``), and a report of each conversation's structure before its repair."""
    classified = saved(classified_turns(turns, conv, turn, role, text), "turns")
    return repaired_turns(classified), structure_report(classified)
