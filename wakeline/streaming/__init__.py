"""Incremental jobs on Structured Streaming: ingest and running vessel state."""
