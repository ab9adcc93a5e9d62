"""Finds license notices in texts by diagonal voting.

Every run of three words of a text is joined with the places where a notice has the same run.  A match
votes for the diagonal "place in the text minus place in the notice".  An exact notice has all
its votes on one diagonal; words that were added or dropped move the rest to a diagonal
nearby, so neighbouring diagonals are merged before the span is verified: its votes must cover
most of the notice, within about the notice's length.

Defined cases: a null text counts as empty and has no labels; ids may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.words import ALNUM, shingles, word_blocks

RUN = 3
# Phrases that name a license by themselves: every exact place counts.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Longer notices, which may be worded a little differently.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in "
                "compliance with the license",
    "gpl-3": "licensed under the gnu general public license version 3",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "mpl-2": "subject to the terms of the mozilla public license v 2 0",
    "cc-by": "licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-sa": "licensed under a creative commons attribution sharealike 4 0 international license",
}


def notice_runs(spark: SparkSession) -> DataFrame:
    """The runs of all phrases and notices with their places: a small fixed table."""
    texts = [(k, t, True) for k, t in PHRASES.items()] + [(k, t, False) for k, t in NOTICES.items()]
    rows = []
    for no, (label, text, exact) in enumerate(texts):
        for block in word_blocks(pa.array([text]), ALNUM):
            runs, places = shingles(block, RUN)
            rows += [(int(r), no, label, exact, int(p), len(runs)) for r, p in zip(runs.view(np.int64), places)]
    return spark.createDataFrame(rows, "run long, notice int, label string, exact boolean, place int, runs int")


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), ALNUM):
            runs, places = shingles(block, RUN)
            ends = np.searchsorted(block.row[places], np.arange(block.rows + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(block.first, block.rows), pa.array(np.diff(block.bounds()).astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(runs.view(np.int64)))],
                names=["id", "n_words", "runs_of_text"])


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", cover: float = 0.7, drift: int = 3) -> DataFrame:
    """One row per document: id, n_words and ``spans``, an array of (label, exact, start, end, cover).

    ``cover`` is the least share of a notice's runs that a span must have, and ``drift`` the number of
    words by which neighbouring diagonals may differ.  Phrases take exact matches only.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    runs = rows.mapInArrow(_word_runs, f"id {id_type}, n_words long, runs_of_text array<long>").withColumn("row", F.monotonically_increasing_id())
    matches = (runs.select("row", "id", "n_words", F.posexplode_outer("runs_of_text").alias("at", "run"))
               .join(F.broadcast(notice_runs(docs.sparkSession)), "run", "left")
               .where("notice is not null or at is null or at = 0"))  # one row of each text always stays
    diagonals = (matches.withColumn("diagonal", F.col("at") - F.col("place"))
                 .groupBy("row", "id", "n_words", "notice", "label", "exact", "runs", "diagonal")
                 .agg(F.count("place").alias("votes"), F.min("at").alias("low"), F.max("at").alias("high")))
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    parted = diagonals.withColumn("new", F.when(
        F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > drift), 1).otherwise(0))
    merged = (parted.withColumn("span", F.sum("new").over(order))
              .groupBy("row", "id", "n_words", "notice", "label", "exact", "runs", "span")
              .agg(F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high")))
    share = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    length = F.col("high") - F.col("low") + 1
    verified = F.when(F.col("exact"), share == 1).otherwise((share >= cover) & (length <= F.col("runs") / cover))
    found = F.when(verified, F.struct("label", "exact", F.col("low").cast("long").alias("start"),
                                      (F.col("high") + RUN).cast("long").alias("end"), share.alias("cover")))
    return (merged.groupBy("row", "id", "n_words").agg(F.collect_list(found).alias("spans"))
            .select(F.col("id").alias(id_col), "n_words", "spans"))
