"""tickwise: keyed market-data streams (quotes and leverage) on Apache Spark.

The library ingests and validates records, keeps the latest leverage per
symbol, enriches quotes with the current or as-of leverage, routes them by
symbol, maintains running and 30-second tumbling-window counts with late-data
handling, and answers lookups and time-range counts.  Every job is a Spark
DataFrame or Structured Streaming plan, so the same logic serves a live
stream and a historical backfill.
"""

__version__ = "0.1.0"
