"""Streaming ingestion into bronze tables. Each run processes the data that arrived since the last run, then stops."""
