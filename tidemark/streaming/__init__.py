"""Structured Streaming versions of the ingestion jobs and event counts."""
