"""Spark jobs that build trip and stop tables from real-time transit feeds and report on them."""

__version__ = "0.1.0"
