"""DataFrame -> DataFrame operators of the quote dataflow (batch and, where Spark allows, streaming)."""
