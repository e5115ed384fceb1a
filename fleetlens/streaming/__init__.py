"""Structured Streaming variants of the staging jobs."""
