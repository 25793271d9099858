"""Structured Streaming versions of the record ingest and the window job."""
