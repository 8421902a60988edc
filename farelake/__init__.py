"""Spark jobs that load taxi trip files into a tested star schema and run analytics on it."""

__version__ = "0.1.0"
