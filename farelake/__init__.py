"""Ingest taxi trip messages from a broker into bronze, silver and gold tables in plain PySpark."""

__version__ = "0.1.0"
