"""Packs tokenised documents into sequences by minimum bin slack.

A document longer than a sequence is cut so that only its first piece is shorter than a sequence.  Only the number of
pieces of each length matters for the packing, and there are at most ``room`` lengths, whatever the
input.  For each new sequence, a subset-sum program over a bitset finds the fullest combination of
lengths that are left, and the combination is used as often as its lengths last.  Spark then gives
every piece the place that its rank among the pieces of its length stands for.

Defined cases: a null or empty text is its end token alone; ids may be null or repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.bpe import id_encoder
from tickwise.llm.store import saved, use_small_batches

PIECES_PER_RANKING = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, end_token: int, room: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``room`` tokens: id, piece, start, length, ids_crc32, and ``ids`` if asked for."""
    use_small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found, row = [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(encoder.ids(text), end_token).astype("<u4")
                    ends = range(len(ids) % room or room, len(ids) + 1, room)
                    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                        data = ids[start:end]
                        found.append((piece, start, end - start, zlib.crc32(data), *[data.astype("i4")] * with_ids))
                        row.append(i)
                columns = list(zip(*found)) or [()] * (len(names) - 1)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row, pa.int64())), *map(pa.array, map(list, columns), kinds)], names=names)

    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The fullest combination of the lengths left that holds the largest of them: length to number."""
    largest = max(counts)
    sums, within, steps = 1 << largest, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        free = min(counts[length] - (length == largest), (room - largest) // length)
        take = 1
        while free > 0 and not sums >> room & 1:
            take = min(take, free)
            steps.append((length, take, sums))
            sums |= sums << length * take & within
            free, take = free - take, take * 2
        if sums >> room & 1:
            break
    rest, used = sums.bit_length() - 1, {largest: 1}
    for length, take, before in reversed(steps):
        if not before >> rest & 1:
            used[length] = used.get(length, 0) + take
            rest -= length * take
    return used


def plan_places(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, end rank, number per sequence, first sequence, offset)."""
    left, ranked, places, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        used = fullest(left, room)
        times, offset = min(left[x] // n for x, n in used.items()), 0
        for length, n in used.items():
            first = ranked[length]
            ranked[length] = first + times * n
            places.append((length, first, ranked[length], n, sequence, offset))
            offset += length * n
            left[length] -= times * n
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack(pieces: DataFrame, room: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the pieces; no two pieces overlap, and no sequence has gaps."""
    pieces = saved(pieces, "pieces")
    spark = pieces.sparkSession
    short = pieces.where(F.col("length") < room)
    # At most one row per length.
    counts = {r["length"]: r["n"] for r in short.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = F.broadcast(spark.createDataFrame(
        plan_places(counts, room), "of long, first long, until long, per long, first_sequence long, first_offset long"))
    # Pieces of one length are ranked in parts, so that a frequent length is no task of its own.
    parts = sum(counts.values()) // PIECES_PER_RANKING + 1
    parted = short.withColumn("part", F.pmod(F.xxhash64(id_col, "piece", "start", "ids_crc32"), F.lit(parts)))
    sizes = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    order = Window.partitionBy("length", "part").orderBy(id_col, "piece", "ids_crc32")
    ranked = (parted.withColumn("own", F.row_number().over(order) - 1).join(before, ["length", "part"])
              .withColumn("rank", F.col("own") + F.col("before")))
    nth = F.col("rank") - F.col("first")
    placed = (ranked.join(places, (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until")))
              .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("per")))
              .withColumn("offset", F.col("first_offset") + nth % F.col("per") * F.col("length")))
    full = (pieces.where(F.col("length") == room)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    columns = [*pieces.columns, "sequence_id", "offset"]
    return full.select(columns).unionByName(placed.select(columns))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids themselves, one row per sequence; the pieces must carry their ``ids``."""
    return (packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))
