"""Readers and writers: the logs and request tables, Avro storage, idempotent sinks."""
