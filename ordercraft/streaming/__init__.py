"""Structured Streaming ingest and live reports over the raw tables as they arrive."""
