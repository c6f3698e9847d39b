"""Incremental jobs: file ingest, idempotent sinks, streaming pipelines."""
