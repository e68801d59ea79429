"""Structured Streaming jobs. Each `start_*` function returns the query that it started."""
