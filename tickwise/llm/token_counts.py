"""Token counts of every prefix of every text.

``prefix_steps`` holds one signed byte per character: the change of the exact token count when the
character is added.  ``tokens_at`` and ``longest_within`` answer truncation and budget questions
from it without encoding anything again.

Defined cases: a null text counts as empty and has no tokens; ids may be null or repeated, since each
row is answered alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.bpe import prefix_encoder


def token_prefixes(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_bytes, n_tokens and prefix_steps, as the tokenizer file encodes the text."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = part.column("text").to_pylist()
                steps = [encoder.steps(t) for t in texts]
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array([int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps], pa.int64()),
                    pa.array(steps, pa.binary())], names=["id", "n_bytes", "n_tokens", "prefix_steps"])

    return (rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long, prefix_steps binary")
            .withColumnRenamed("id", id_col))


def _counts(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)


def _at(steps, chars):
    return None if steps is None or chars is None else int(_counts(steps[:max(0, chars)])[-1:].sum())


def _within(steps, budget):
    if steps is None or budget is None:
        return None
    fits = np.flatnonzero(_counts(steps) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def tokens_at(steps: Column, chars: Column) -> Column:
    """Tokens of the text's first ``chars`` characters."""
    return F.udf(_at, "long")(steps, chars)


def longest_within(steps: Column, budget: Column) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    return F.udf(_within, "long")(steps, budget)
