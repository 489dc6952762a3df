"""Structured Streaming versions of the ingestion and aggregation jobs."""
