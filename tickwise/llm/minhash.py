"""Near-duplicate documents by one-permutation hashing, banded buckets and stars of candidate pairs.

1. Signature.  One hash deals a document's shingles into ``BINS`` bins, each of which keeps its smallest value.
   An empty bin borrows from another: it tries all bins in a random order of its own and takes the first filled one.
2. Buckets.  The bins are cut into ``BANDS`` bands; documents that agree in a whole band share a bucket.  At a similarity of
   0.85 two documents share at least one with a chance of more than 0.9999999.
3. Stars.  A bucket's documents are not paired with each other but with one centre, the one that shares most buckets
   with others.  Pairs are confirmed on the full sets of shingles.
4. Rest.  Buckets that are not in one class after that make up blocks.  Their documents outside the block's main class are looked
   up in an inverted index of the block's shingles, which finds all links that the stars have missed without listing
   pairs.  Large blocks are cut into parts of bounded size.

Equal sets are looked at once.

Defined cases: a text without words, or null, has an empty set and links with nothing; one with fewer words than a
shingle has its whole sequence as its only shingle; repeated rows belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.store import saved
from tickwise.llm.words import SPACED, mix, shingles, word_blocks
from tickwise.operators.joins import bounded_lookup

PART_SHINGLES = 2_000_000  # in each part of a large block
BANDS, BAND_BINS = 32, 6
BINS = BANDS * BAND_BINS
ROWS_AT_ONCE = 4096
EMPTY = np.iinfo(np.uint64).max
# The order in which each bin, when empty, tries the others.
TRIES = np.random.Generator(np.random.PCG64(11)).permuted(np.tile(np.arange(BINS, dtype=np.uint8), (BINS, 1)), axis=1)
WEIGHTS = np.random.Generator(np.random.PCG64(12)).integers(0, 1 << 63, BINS, np.uint64) | np.uint64(1)


def signatures(runs: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The filled bins of each of ``rows`` sets; ``runs`` are their shingles and ``row`` tells whose, in order."""
    signature = np.full(rows * BINS, EMPTY, np.uint64)
    slot = row * BINS + (runs >> np.uint64(40)).astype(np.int64) % BINS
    order = np.argsort(slot, kind="stable")
    used, first = np.unique(slot[order], return_index=True)
    if len(used):
        signature[used] = np.minimum.reduceat(mix(runs[order]), first)
    signature = signature.reshape(rows, BINS)
    for own in signature:
        filled = own != EMPTY
        if filled.any() and not filled.all():
            have, lack = np.flatnonzero(filled), np.flatnonzero(~filled)
            own[lack] = own[have[TRIES[lack][:, have].argmin(1)]]
    return signature


def _signed(rows: DataFrame, words: int) -> DataFrame:
    """(id, text_key, size, set_key, bands) of rows (id, text_key, text); equal sets have equal keys."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), SPACED):
                runs, places = shingles(block, words)
                of = block.row[places]
                for low in range(0, block.rows, ROWS_AT_ONCE):
                    n = min(ROWS_AT_ONCE, block.rows - low)
                    bounds = np.searchsorted(of, np.arange(low, low + n + 1))
                    sets = [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]
                    sizes = np.array([len(s) for s in sets], np.int64)
                    signature = signatures(np.concatenate(sets), np.repeat(np.arange(n), sizes), n)
                    bands = mix((signature * WEIGHTS).reshape(n, BANDS, BAND_BINS).sum(2, dtype=np.uint64))
                    keys = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
                    yield pa.RecordBatch.from_arrays([
                        *(batch.column(c).slice(block.first + low, n) for c in ("id", "text_key")), pa.array(sizes), pa.array(keys.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, np.int32)), pa.array(bands.ravel().view(np.int64)))],
                        names=["id", "text_key", "size", "set_key", "bands"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {id_type}, text_key long, size long, set_key long, bands array<long>")


def _full_sets(rows: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of rows (node, text)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), SPACED):
                runs, places = shingles(block, words)
                bounds = np.searchsorted(block.row[places], np.arange(block.rows + 1))
                sets = [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(block.first, block.rows),
                                                  pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], names=["node", "shingles"])

    return rows.mapInArrow(compute, "node long, shingles array<long>")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, linked) of the pairs (a, b), by their full sets."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.select("a", "b", (100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).alias("linked"))


def _new_links(percent: int):
    def links(task: pd.DataFrame) -> pd.DataFrame:
        """Links of the outside sets to sets of other classes, one for each class."""
        sets, classes, nodes = task["shingles"].to_list(), task["class"].to_numpy(), task["node"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        _, token = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(token, kind="stable")
        having, starts = np.repeat(np.arange(len(sets)), sizes)[order], np.concatenate([[0], np.cumsum(np.bincount(token))])
        own, found = np.concatenate([[0], np.cumsum(sizes)]), []
        for i in np.flatnonzero(task["outside"].to_numpy()):
            shared = np.bincount(np.concatenate([having[starts[t]:starts[t + 1]] for t in token[own[i]:own[i + 1]]]), minlength=len(sets))
            near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (classes != classes[i]))
            found += [(nodes[i], nodes[j]) for j in near[np.unique(classes[near], return_index=True)[1]]]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)
    return links


def _missed(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between sets that share a bucket but not yet a class."""
    placed = members.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node")).drop("component")
    mixed = (placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.min("node").alias("first"))
             .where("low < high").select("bucket", "first"))
    rest = saved(placed.join(mixed, "bucket"), "rest")
    blocks = components(rest.select(F.col("node").alias("a"), F.col("first").alias("b"))).withColumnRenamed("component", "block")
    rest = saved(rest.select("node", "size", "class").distinct().join(blocks, "node"), "blocks")
    of_class = rest.groupBy("block", "class").agg(F.sum("size").alias("held"))
    parts = lambda held: F.ceil(held / PART_SHINGLES)
    sizes = of_class.groupBy("block").agg(F.max(F.struct("held", "class")).alias("main"), F.sum("held").alias("all"))
    sizes = sizes.select("block", F.col("main.class").alias("main"), parts(F.col("all")).alias("parts"), parts(F.col("all") - F.col("main.held")).alias("outside_parts"))
    rest = rest.join(sizes, "block")
    number = lambda n: F.pmod(F.xxhash64("node"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["node", "class", "block"]
    # Each part of the outside sets meets each part of all.
    outside = rest.where("class != main").select(*columns, number(F.col("outside_parts")).alias("part"), each("parts").alias("with"), F.lit(True).alias("outside"))
    everyone = rest.select(*columns, each("outside_parts").alias("part"), number(F.col("parts")).alias("with"), F.lit(False).alias("outside"))
    tasks = outside.unionByName(everyone).groupBy(*columns, "part", "with").agg(F.max("outside").alias("outside"))
    return saved(tasks.join(sets, "node").groupBy("block", "part", "with").applyInPandas(_new_links(percent), "a long, b long"), "missed")


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all linked sets; ``members`` has bucket, node and size."""
    counts = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    shares = members.join(counts, "bucket").groupBy("node").agg(F.sum("n").alias("shares"))
    centres = members.join(shares, "node").groupBy("bucket").agg(F.max(F.struct("shares", "node", "size")).alias("top"))
    centres = centres.select("bucket", F.col("top.node").alias("a"), F.col("top.size").alias("a_size"))
    fits = (F.col("a") != F.col("node")) & (100 * F.least("size", "a_size") >= percent * F.greatest("size", "a_size"))
    stars = members.join(centres, "bucket").where(fits).select("a", F.col("node").alias("b")).distinct()
    links = saved(_compared(stars, sets, percent).where("linked").select("a", "b"), "stars")
    return components(links.unionByName(_missed(members, components(links), sets, percent)))


def near_duplicate_classes(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest id that links lead to), and kept (it is its own)."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    signed = saved(_signed(rows, words), "signatures")
    nodes = signed.where("size > 0").groupBy(F.col("set_key").alias("node")).agg(F.min(F.struct("text_key", "id")).alias("one"), F.min("id").alias("smallest"))
    # Of equal sets, one takes part.
    one = F.struct("text_key", "id")
    banded = signed.where("size > 0").withColumn("one", one).join(nodes.select("one"), "one", "left_semi")
    buckets = banded.select("set_key", "size", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), F.col("set_key").alias("node"), "size").distinct()
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("bucket")
    members = saved(buckets.join(shared, "bucket", "left_semi"), "buckets")
    chosen = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "one")
    texts = rows.withColumn("one", one).join(bounded_lookup(chosen), "one").select("node", "text")
    sets = saved(_full_sets(texts, words).dropDuplicates(["node"]), "sets")
    classes = _links(members, sets, percent)

    named = nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    answer = named.join(smallest, "component").select(F.col("node").alias("set_key"), "component_id")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return signed.select("id", "size", "set_key").join(answer, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
