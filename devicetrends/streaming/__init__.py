"""Structured Streaming versions of the matrix and of extract ingestion."""
