"""Incremental ingest of landed ledger files with Structured Streaming."""
