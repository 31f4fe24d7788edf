"""Structured Streaming versions of the ingestion, merge and report jobs."""
