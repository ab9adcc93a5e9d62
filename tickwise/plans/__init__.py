"""Multi-step batch plans: the symbol overview and the full dataflow backfill."""
