"""Structured Streaming jobs: capture ingest and continuously updated reports."""
