"""Structured Streaming jobs: file-stream ingest and running counts."""
