"""Ingest, rank and profile a film and television catalogue on Apache Spark."""

__version__ = "0.1.0"
