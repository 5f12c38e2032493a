"""Structured Streaming forms of the staging and mart jobs."""
