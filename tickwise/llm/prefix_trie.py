"""The trie of all conversations' beginnings: who shares which first turns, and what storing them once would save.

A burst trie.  At first all conversations lie in one container under the root.  A container with too many turns
bursts: its head becomes a node of its own, and its conversations go to new containers by their next turn.  What
remains is small enough for one task, which sorts a container's conversations and sweeps over them, keeping
the nodes of the present path open.  Equal conversations are one entry with a weight, however many there are.

Turns are known by a 128-bit hash of role and text; texts themselves are read once.  A conversation's
hashes make up one row.

Defined cases: null roles and texts are empty; conversations are given by rows of turns, and a row without a place (null)
stands for a conversation that may have no turns; turns with the same place are ordered by their hash; rows without a
conversation id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.store import saved

CONTAINER_TURNS = 50_000
NODE = pa.schema([("head", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                  ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends_sha256", pa.string())])
NODE_SQL = "head binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends_sha256 string"
NONE_END = hashlib.sha256().hexdigest()


def _hash(*parts: str | Column) -> Column:
    """The first 16 bytes of a SHA-256."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1 << 14)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each sequence: its conversations' number, the smallest id, and the hash of their ids in order, comma-joined."""
    def found():
        for key, convs in groupby(_rows(batches), key=lambda row: row[0]):
            digest, n, first = hashlib.sha256(), 0, None
            for _, conv in convs:
                digest.update(f",{conv}".encode() if n else f"{conv}".encode())
                first, n = conv if first is None else first, n + 1
            yield key, n, first, digest.hexdigest()
    return _batches(found(), pa.schema([("key", pa.binary()), ("weight", pa.int64()), ("smallest", pa.int64()), ("ends", pa.string())]))


def distinct_sequences(turns: DataFrame, conv: str, place: str, role: str, text: str) -> DataFrame:
    """(ids, sizes, weight, smallest, ends): every distinct conversation once."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    hashed = turns.where(F.col(conv).isNotNull()).select(F.col(conv).alias("conv"), F.when(F.col(place).isNotNull(), F.struct(
        F.col(place).alias("place"), _hash(F.length(role).cast("string"), F.lit(":"), role, text).alias("id"),
        F.octet_length(text).cast("long").alias("size"))).alias("turn"))
    whole = hashed.groupBy("conv").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    whole = saved(whole.select("conv", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))
                  .withColumn("key", _hash(F.array_join(F.transform("ids", F.hex), ""))), "sequences")
    members = whole.select("key", "conv").repartition("key").sortWithinPartitions("key", "conv").mapInArrow(
        _members, "key binary, weight long, smallest long, ends string")
    # Each sequence is taken from the conversation that it is named after.
    return whole.join(members, (whole["conv"] == members["smallest"]) & (whole["key"] == members["key"])).select(
        "ids", "sizes", "weight", "smallest", "ends")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each container, whose conversations come sorted by their turns."""
    def nodes():
        for head, rows in groupby(_rows(batches), key=lambda row: row[0]):
            depths, parents, n_convs, smallest, sizes, ends = [], [], [], [], [], []
            path, before, start = [], (), 0
            for _, start, above, ids, row_sizes, weight, first, end in rows:
                shared = 0
                for a, b in zip(before, ids[start:]):
                    if a != b:
                        break
                    shared += 1
                if path:
                    del path[shared + 1:]
                for depth in range(start + len(path), len(ids) + 1):
                    parents.append(path[-1] if path else -1)
                    path.append(len(depths))
                    depths.append(depth)
                    n_convs.append(0)
                    smallest.append(first)
                    sizes.append(row_sizes[depth - 1] if depth else 0)
                    ends.append(NONE_END)
                n_convs[path[-1]] += weight
                smallest[path[-1]] = min(first, smallest[path[-1]])
                ends[path[-1]] = end
                before = ids[start:]
            children, leaves, saved_bytes = [0] * len(depths), [0] * len(depths), [0] * len(depths)
            for node in range(len(depths) - 1, -1, -1):  # children have higher numbers than their parents
                leaves[node] = leaves[node] or 1
                saved_bytes[node] += (n_convs[node] - 1) * sizes[node]
                parent = parents[node]
                if parent >= 0:
                    children[parent] += 1
                    n_convs[parent] += n_convs[node]
                    leaves[parent] += leaves[node]
                    saved_bytes[parent] += saved_bytes[node]
                    smallest[parent] = min(smallest[parent], smallest[node])
            for node, parent in enumerate(parents):
                yield (None if node else head, smallest[node], depths[node], smallest[parent] if node else above, n_convs[node],
                       children[node], leaves[node], saved_bytes[node], ends[node])
    return _batches(nodes(), NODE)


def prefix_trie(turns: DataFrame, conv: str = "conv_id", place: str = "turn", role: str = "role", text: str = "text",
                container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    A node is named by its smallest member (``conv_id``) and its ``depth``; members are the conversations that begin with it.
    ``n_leaves`` and ``saved`` are summed over its subtree: the nodes without children, and the bytes of each
    node's last text for every member but one.  ``ends_sha256`` tells which conversations end there.
    """
    entries = distinct_sequences(turns, conv, place, role, text).select(
        _hash(F.lit("")).alias("head"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("above"),
        F.array().cast("array<binary>").alias("path"), "ids", "sizes", "weight", "smallest", "ends")
    waiting, containers, burst = saved(entries, "entries"), [], []
    while True:
        rest = F.size("ids") - F.col("depth")
        # As many rows as there are containers, of which few are large.
        large = saved(waiting.groupBy("head").agg(F.sum(rest).alias("turns"), F.count(F.lit(1)).alias("entries"), F.min("smallest").alias("named"))
                      .where((F.col("turns") > container_turns) & (F.col("entries") > 1)).select("head", "named"), "large")
        if large.isEmpty():
            containers.append(waiting)
            break
        containers.append(waiting.join(large, "head", "left_anti"))
        opened = saved(waiting.join(large, "head"), "opened")
        size = F.when(F.col("depth") > 0, F.try_element_at("sizes", F.col("depth"))).otherwise(0)
        here = F.col("depth") == F.size("ids")
        burst.append(opened.groupBy("head", "depth", "above", "path").agg(
            F.min("smallest").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max(size).alias("size"),
            F.count_distinct(F.when(~here, F.try_element_at("ids", F.col("depth") + 1))).alias("n_children"), F.max(F.when(here, F.col("ends"))).alias("ends")))
        waiting = saved(opened.where(~here).select(
            _hash("head", F.try_element_at("ids", F.col("depth") + 1)).alias("head"), (F.col("depth") + 1).alias("depth"), F.col("named").alias("above"),
            F.concat("path", F.array("head")).alias("path"), "ids", "sizes", "weight", "smallest", "ends"), "entries")
    rows = containers[0]
    for more in containers[1:]:
        rows = rows.unionByName(more)
    swept = (rows.select("head", "depth", "above", "ids", "sizes", "weight", "smallest", "ends")
             .repartition("head").sortWithinPartitions("head", "ids").mapInArrow(_sweep, NODE_SQL))
    if not burst:
        return swept.drop("head")
    # What lies below a burst head is added up from the containers' heads and the burst heads themselves.
    swept = saved(swept, "nodes")
    top = burst[0]
    for more in burst[1:]:
        top = top.unionByName(more)
    top = saved(top, "burst")
    own = (F.col("n_convs") - 1) * F.col("size")
    paths = rows.select("head", "path").dropDuplicates(["head"])
    below = (swept.where("head is not null").join(paths, "head").select(F.explode("path").alias("head"), "n_leaves", "saved")
             .unionByName(top.select(F.explode(F.concat("path", F.array("head"))).alias("head"), F.lit(0).cast("long").alias("n_leaves"), own.alias("saved"))))
    sums = below.groupBy("head").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    named = top.join(sums, "head").select("conv_id", F.col("depth").cast("long").alias("depth"), F.col("above").alias("parent_conv_id"), "n_convs",
                                          "n_children", "n_leaves", "saved", F.coalesce("ends", F.lit(NONE_END)).alias("ends_sha256"))
    return swept.drop("head").unionByName(named)
