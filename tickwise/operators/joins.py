"""Lookup joins against per-symbol tables with a checked broadcast.

A lookup table (the latest leverage per symbol, the set of known symbols)
grows with the number of symbols, not with the facts joined to it, but its
size is not bounded by the plan.  It is therefore materialised once as a
reliable checkpoint in the shared checkpoint folder, counted, and broadcast
only when it has at most ``max_rows`` rows.  A larger table is joined with a
shuffle, where adaptive execution splits a hot key across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint_dir

# About 2 M rows of (symbol, value) stay well under a 100 MB broadcast.
BROADCAST_ROWS = 2_000_000


def bounded_lookup(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The table, materialised once, marked for broadcast only within ``max_rows`` rows."""
    checkpoint_dir(table.sparkSession)
    saved = table.checkpoint(eager=True)
    return F.broadcast(saved) if saved.limit(max_rows + 1).count() <= max_rows else saved
