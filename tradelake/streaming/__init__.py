"""Structured Streaming versions of the ingest and the hourly and per-seller reports."""
