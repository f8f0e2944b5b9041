"""Structured Streaming versions of trip ingest and the running zone and wait reports."""
