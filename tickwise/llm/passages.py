"""Near-duplicate passages inside different documents, found with compact windows.

Under one hash function, all subsequences of a text that have the same smallest shingle form a compact window
(left, centre, right): any stretch within left and right that holds the centre.  The
windows are the nodes of the Cartesian tree over the text's hashes; only those that hold a stretch of
the least length are kept, about two for each such length of text.

Where windows of two hash functions overlap by the least length, their centres together are a key.  Every document is
compared, shingle by shingle, with the first document of its key, so a passage that a third of all documents share
costs about one row per document.  A small share of the keys finds most passages; then all keys
follow for what these passages leave open.

Documents may have less in common with the first one than with each other.  If so, they go on alike where the first one
ends to agree.  So what is still open gets a new key, the shingles on both sides of that end, and meets the first
document of the new key.  Text that is common but shorter than a passage goes on differently everywhere and is done after one comparison.

Defined cases: a null text, or one shorter than a passage, has no passage; a passage repeated within one document only
is not reported; equal texts are compared as one, and each of them is reported; rows that repeat id and text count as one document.
A stretch that lies in a reported passage is not looked up again, so of passages that overlap the shorter may be missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.bits import SLOTS, bits_of, only_members
from tickwise.llm.exact import drop_copies
from tickwise.llm.store import saved
from tickwise.llm.words import SPACED, mix, shingles, word_blocks

HASHES = 6  # hash functions, of which two must agree
FIRST_KEYS = 16  # one in so many keys is looked up first
SHARE = 0.8  # of a passage's shingles that the other text must have
BLOCK_PLACES = 1 << 18
KEYS = "key long, doc long, place int, open boolean"
OUTCOME = "doc long, other long, first int, last int, key long, place int, open boolean"


def _smaller_before(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each value the place of the nearest smaller one before it in its text, else -1: the Cartesian tree's left edges."""
    found, stack, text = np.full(len(values), -1), [], None
    for i, (value, own) in enumerate(zip(values.tolist(), owner.tolist())):
        if own != text:
            stack, text = [], own
        while stack and stack[-1][0] >= value:
            stack.pop()
        if stack:
            found[i] = stack[-1][1]
        stack.append((value, i))
    return found


def compact_windows(hashes: np.ndarray, row: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(left, centre, right) of all windows that hold a stretch of ``least`` places within one row."""
    n = len(hashes) - least + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none
    bits = np.uint64(max(1, len(hashes).bit_length()))
    low = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)  # ties: the first place is smaller
    keys, width = low, 1
    while width * 2 <= least:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    low = np.minimum(low[:n], low[least - width:least - width + n])
    starts = np.flatnonzero(row[:n] == row[least - 1:])
    at = (low[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Stretches of the least length with one centre follow each other.
    new = np.flatnonzero(np.diff(at, prepend=-1))
    if not len(new):
        return none, none, none
    centre, left = at[new], starts[new]
    right = starts[np.append(new[1:], len(at)) - 1] + least - 1
    # A window may reach farther than that, up to the next smaller centre or the text's end.
    far_left, far_right = left == centre - least + 1, right == centre + least - 1
    edge = np.searchsorted(row, row[centre]), np.searchsorted(row, row[centre], "right") - 1
    before = _smaller_before(keys[centre], row[centre])
    after = _smaller_before(keys[centre][::-1], row[centre][::-1])[::-1]
    after = np.where(after >= 0, len(centre) - 1 - after, -1)
    left = np.where(far_left, np.where(before >= 0, centre[before] + 1, edge[0]), left)
    right = np.where(far_right, np.where(after >= 0, centre[after] - 1, edge[1]), right)
    return left, centre, right


def _sequences(rows: DataFrame, words: int, least: int) -> DataFrame:
    """Per text: doc, its shingles in order as 32-bit hashes, and its windows by hash function and place."""
    names = ["doc", "runs", "hash_no", "left", "centre", "right"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), SPACED):
                runs, places = shingles(block, words, short=False)
                runs, row, found = runs.astype(np.uint32), block.row[places], []
                for i in range(HASHES):
                    left, centre, right = compact_windows(_hashed(runs, i), row, least)
                    found.append((row[centre], np.full(len(centre), i, np.int8), left, centre, right))
                owner, hash_no, *edges = (np.concatenate(x) for x in zip(*found))
                order, texts = np.argsort(owner, kind="stable"), np.arange(block.rows + 1)
                first = np.searchsorted(row, owner)
                ends = pa.array(np.searchsorted(owner[order], texts).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (hash_no, *((e - first).astype(np.int32) for e in edges))]
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, texts).astype(np.int32)), pa.array(runs.view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(block.first, block.rows), runs, *lists], names=names)

    return rows.select("doc", "text").mapInArrow(compute, "doc long, runs array<int>, hash_no array<byte>, left array<int>, centre array<int>, right array<int>")


def _hashed(runs: np.ndarray, hash_no: np.ndarray | int) -> np.ndarray:
    return mix((runs.astype(np.uint64) << np.uint64(3)) + np.asarray(hash_no).astype(np.uint64) + np.uint64(1))


class Windows(NamedTuple):
    """The windows of some texts; places are counted over all of these texts."""

    doc: np.ndarray  # of each window
    row: np.ndarray
    first: np.ndarray  # place where the window's text starts
    key: np.ndarray
    hash_no: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray
    reach: np.ndarray  # for each place, how far the known passages go that start there or before

    def known(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether one known passage holds all from low to high."""
        return self.reach[low] >= high


def _window_blocks(batch: pa.RecordBatch) -> Iterator[Windows]:
    """Windows of a batch of texts, about ``BLOCK_PLACES`` places at a time; a longer text is a block."""
    sizes = pc.list_value_length(batch.column("runs")).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes) // BLOCK_PLACES
    for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(block)) + 1):
        if not len(rows) or not sizes[rows].sum():
            continue
        part = batch.slice(rows[0], len(rows))
        runs = part.column("runs").flatten().to_numpy().view(np.uint32)
        starts = np.concatenate([[0], np.cumsum(sizes[rows])])
        row = np.repeat(np.arange(len(rows)), pc.list_value_length(part.column("centre")).to_numpy(zero_copy_only=False))
        hash_no, left, centre, right = (part.column(c).flatten().to_numpy() for c in ("hash_no", "left", "centre", "right"))
        first = starts[row]
        reach = np.full(len(runs), -1)
        if "known" in part.schema.names:
            spans = part.column("known").flatten()
            of = np.repeat(starts[:-1], pc.fill_null(pc.list_value_length(part.column("known")), 0).to_numpy(zero_copy_only=False))
            np.maximum.at(reach, of + spans.field("first").to_numpy(), of + spans.field("last").to_numpy())
            reach = np.maximum.accumulate(reach)
        centre = first + centre
        yield Windows(part.column("doc").to_numpy()[row], row, first, _hashed(runs[centre], hash_no), hash_no, first + left, centre, first + right, reach)


def _keys(texts: DataFrame, least: int, repeated: DataFrame | None = None) -> DataFrame:
    """(key, doc, place, open): overlapping windows of two hash functions; open unless a known passage holds both centres.

    Without ``repeated``, one in ``FIRST_KEYS`` keys; else all of windows whose own keys may be repeated.
    """
    given = None
    if repeated is not None:
        masks = np.zeros(SLOTS // 64, np.int64)
        # At most SLOTS / 64 rows; they are saved so that what was shuffled for them, all texts, is removed.
        for r in saved(bits_of(repeated, F.col("key")), "masks").toLocalIterator():
            masks[r["mask_no"]] = r["mask"]
        given = texts.sparkSession.sparkContext.broadcast(masks.view(np.uint64))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in _window_blocks(batch):
                met = np.arange(len(w.key))
                if given:
                    slot = w.key % np.uint64(SLOTS)
                    met = np.flatnonzero(given.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                a, b = overlaps(w.left[met], w.centre[met], w.right[met], w.hash_no[met], w.row[met], least)
                a, b = met[a], met[b]
                key = mix(w.key[a] + mix(w.key[b]))
                once = np.unique(mix(key ^ mix(w.row[a].astype(np.uint64))), return_index=True)[1]  # a text has a key once
                if not given:
                    once = once[key[once] % np.uint64(FIRST_KEYS) == 0]
                a, b = a[once], b[once]
                is_open = ~w.known(np.minimum(w.centre[a], w.centre[b]), np.maximum(w.centre[a], w.centre[b]))
                yield pa.RecordBatch.from_arrays([pa.array(key[once].view(np.int64)), pa.array(w.doc[a]), pa.array((w.centre[a] - w.first[a]).astype(np.int32)),
                                                  pa.array(is_open)], names=["key", "doc", "place", "open"])

    return texts.mapInArrow(compute, KEYS)


def _open_windows(texts: DataFrame) -> DataFrame:
    """(key): the windows' own keys that several windows have, one of them outside the known passages."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in _window_blocks(batch):
                yield pa.RecordBatch.from_arrays([pa.array(w.key.view(np.int64)), pa.array(~w.known(w.left, w.right))], names=["key", "open"])

    found = texts.mapInArrow(compute, "key long, open boolean").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("open").alias("open"))
    return found.where("n > 1 and open").select("key")


def overlaps(left: np.ndarray, centre: np.ndarray, right: np.ndarray, hash_no: np.ndarray, row: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of windows of two hash functions that have a stretch of ``least`` places with both centres in common.

    Windows of one function are in order of row and place.
    """
    # Where such stretches of a window start; within one function, no two windows have the same start.
    start = (row << 32) + np.maximum(left, centre - least + 1)
    end = (row << 32) + np.minimum(centre, right - least + 1)
    own = [np.flatnonzero(hash_no == i) for i in range(HASHES)]
    one, two = [], []
    for i, a in enumerate(own):
        for b in own[i + 1:]:
            low, high = np.searchsorted(end[b], start[a]), np.searchsorted(start[b], end[a], "right")
            n = high - low
            one.append(np.repeat(a, n))
            two.append(b[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)])
    return np.concatenate(one), np.concatenate(two)


def covered(own: np.ndarray, other: np.ndarray, words: int, least: int) -> list[tuple[int, int]]:
    """Stretches of ``own``, at least ``least`` long, of which the share ``SHARE`` is in ``other``; from their first to their last match."""
    if not len(other):
        return []
    known = np.sort(other)
    met = np.flatnonzero(known[np.minimum(known.searchsorted(own), len(known) - 1)] == own)
    if len(met) < SHARE * least:
        return []
    # One changed word breaks as many shingles as they have words.
    cuts = np.flatnonzero(np.diff(met) > 2 * words) + 1
    found = []
    for part in np.split(met, cuts):
        # Ends where matches are sparse are given up until the rest is dense enough.
        a, b = 0, len(part)
        while b > a and (b - a) < SHARE * (part[b - 1] - part[a] + 1):
            if part[min(a + 1, b - 1)] - part[a] >= part[b - 1] - part[max(b - 2, a)]:
                a += 1
            else:
                b -= 1
        if b > a and part[b - 1] - part[a] + 1 >= least:
            found.append((int(part[a]), int(part[b - 1])))
    return found


def next_keys(own: np.ndarray, other: np.ndarray, place: np.ndarray, other_place: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, place, which): new keys at both ends of the stretches around ``place`` that agree with the other text.

    A new key is made of the old one and the shingles on both sides of the end; ``which`` tells the old one's number.
    """
    found, shift = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], other_place - place
    for by in set(shift.tolist()):
        which = np.flatnonzero(shift == by)
        low, high = max(0, -by), min(len(own), len(other) - by)
        ends = np.concatenate([[low - 1], low + np.flatnonzero(own[low:high] != other[low + by:high + by]), [high]])
        at = np.maximum(1, np.searchsorted(ends, place[which]))
        end, side = np.concatenate([ends[at - 1], ends[at]]), np.repeat([-1, 1], len(at))
        inside = np.flatnonzero((end >= 0) & (end < len(own)) & (end - side >= 0) & (end - side < len(own)))
        end, side, old = end[inside], side[inside], np.concatenate([which, which])[inside]
        found.append((mix(key[old] ^ (_hashed(own[end], 1 + side) + mix(_hashed(own[end - side], 1 + side)))), end, old))
    return tuple(np.concatenate(x) for x in zip(*found))


def _compared(keys: DataFrame, texts: DataFrame, words: int, least: int, follow: bool, chained: bool) -> DataFrame:
    """Compares each document with the first one of its keys.

    Rows are passages (doc, other, first, last) or, with ``follow``, new keys (doc, key, place, open), ``chained`` to the old ones.
    """
    groups = (keys.groupBy("key").agg(F.min("doc").alias("other"), F.max("doc").alias("last"), F.min_by("place", "doc").alias("other_place"),
                                      F.max("open").alias("any_open"), F.min_by("open", "doc").alias("other_open"))
              .where("other < last and any_open").drop("last", "any_open"))
    links = keys.join(groups, "key").where("doc != other and (open or other_open)")
    if follow:
        pairs = links.groupBy("doc", "other").agg(F.collect_list(F.struct("key", "place", "other_place", "open")).alias("keys"))
    else:
        pairs = links.select("doc", "other").distinct().withColumn("keys", F.array().cast("array<struct<key:long,place:int,other_place:int,open:boolean>>"))
    pairs = saved(pairs, "pairs")
    # Texts without a pair are left out before the joins shuffle them.
    own, others = (only_members(texts.select("doc", "runs"), F.col("doc"), bits_of(pairs, F.col(c))) for c in ("doc", "other"))
    others = others.select(F.col("doc").alias("other"), F.col("runs").alias("other_runs"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, other_ids = batch.column("doc").to_numpy(), batch.column("other").to_numpy()
            (own_at, own_runs), (its_at, its_runs), (keys_at, old) = (_lists(batch.column(c)) for c in ("runs", "other_runs", "keys"))
            own_runs, its_runs = own_runs.to_numpy().view(np.uint32), its_runs.to_numpy().view(np.uint32)
            keys, places, other_places, opens = (old.field(c).to_numpy(zero_copy_only=False) for c in ("key", "place", "other_place", "open"))
            keys = keys.view(np.uint64) if chained else np.zeros(len(keys), np.uint64)
            spans, ends = [], []
            for i, (doc, other) in enumerate(zip(ids.tolist(), other_ids.tolist())):
                own, its, of = own_runs[own_at[i]:own_at[i + 1]], its_runs[its_at[i]:its_at[i + 1]], slice(keys_at[i], keys_at[i + 1])
                passages = covered(own, its, words, least)
                spans += [(doc, other, a, b) for a, b in passages] + [(other, doc, a, b) for a, b in covered(its, own, words, least)]
                if not follow:
                    continue
                place, is_open = places[of], opens[of]
                for a, b in passages:
                    is_open = is_open & ((place < a) | (place > b))
                key, end, which = next_keys(own, its, place, other_places[of], keys[of])
                ends.append((np.full(len(key), doc), key.view(np.int64), end, is_open[which]))
            yield from _outcome(spans, ends)

    return saved(pairs.join(own, "doc").join(others, "other").mapInArrow(verify, OUTCOME), "compared")


def _lists(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Where each list starts among the values of all, and these values."""
    ends = np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))
    return np.concatenate([[0], ends]).astype(np.int64), column.flatten()


def _outcome(spans: list[tuple], ends: list[tuple]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in OUTCOME.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.bool_()]
    if spans:
        yield pa.RecordBatch.from_arrays([*(pa.array(x, k) for x, k in zip(zip(*spans), kinds)), *(pa.nulls(len(spans), k) for k in kinds[4:])], names=names)
    if ends:
        doc, key, place, is_open = (np.concatenate(x) for x in zip(*ends))
        order = np.lexsort((~is_open, key, doc))  # a document has a key once, and an open one stays
        new = (np.diff(doc[order], prepend=0) != 0) | (np.diff(key[order], prepend=0) != 0)
        new[:1] = True
        at = order[new]
        yield pa.RecordBatch.from_arrays([pa.array(doc[at]), *(pa.nulls(len(at), k) for k in kinds[1:4]), pa.array(key[at]), pa.array(place[at].astype(np.int32)),
                                          pa.array(is_open[at])], names=names)


def repeated_passages(docs: DataFrame, least_words: int = 50, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``least_words`` words that another document has too, one row each.

    Columns: id, first_word and last_word (from 0), and same_as, the id of another document that has the passage.
    """
    least = least_words - words + 1
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = saved(_sequences(drop_copies(rows, "id").withColumn("doc", text_key), words, least).where(F.size("runs") >= least), "sequences")
    passage = lambda outcome: outcome.where("key is null").select("doc", "other", "first", "last")
    found = passage(_compared(_keys(texts, least), texts, words, least, follow=False, chained=False))
    known = found.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("known"))
    marked = texts.join(known, "doc", "left")
    keys, chained = saved(_keys(marked, least, _open_windows(marked)), "keys"), False
    while not keys.isEmpty():
        outcome = _compared(keys, texts, words, least, follow=True, chained=chained)
        found = found.unionByName(passage(outcome))
        keys, chained = outcome.where("key is not null").select("key", "doc", "place", "open"), True
    spans = found.groupBy("doc", "first", "last").agg(F.min("other").alias("other"))
    # Copies of a text have its passages, and are a passage themselves.
    names = rows.select("id", text_key.alias("doc")).groupBy("doc", "id").agg(F.count(F.lit(1)).alias("rows"))
    groups = names.groupBy("doc").agg(F.min("id").alias("least_id"), F.max("id").alias("greatest_id"), F.count(F.lit(1)).alias("n"))
    whole = texts.select("doc", F.lit(0).alias("first"), (F.size("runs") - 1).alias("last")).join(groups.where("n > 1"), "doc")
    copies = names.join(whole, "doc").select("id", "first", "last", F.when(~F.col("id").eqNullSafe(F.col("least_id")), F.col("least_id"))
                                             .otherwise(F.nullif("greatest_id", "least_id")).alias("same_as"))
    others = groups.select(F.col("doc").alias("other"), F.col("least_id").alias("same_as"))
    return (spans.join(others, "other").join(names, "doc").select("id", "first", "last", "same_as").unionByName(copies)
            .groupBy("id", "first", "last").agg(F.min("same_as").alias("same_as"))
            .select(F.col("id").alias(id_col), F.col("first").cast("long").alias("first_word"), (F.col("last") + words - 1).cast("long").alias("last_word"), "same_as"))
