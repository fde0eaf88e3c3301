"""Structured Streaming versions of the ingest and current-state jobs."""
