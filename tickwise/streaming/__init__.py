"""Structured Streaming jobs: live counts, table maintenance, enrichment and request answering.

Every job reads its logs as file streams with fixed schemas, keeps its
progress in a checkpoint folder (so a stopped job resumes where it left
off), and publishes through ``CommittedTable`` sinks, so a retried
micro-batch replaces its own output instead of adding to it.
"""
